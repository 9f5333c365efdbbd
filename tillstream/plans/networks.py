"""Graph-based fraud analysis: users linked by cards, and cards and users linked by merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillstream.functions.amounts import is_finite_alert
from tillstream.functions.common import is_non_empty
from tillstream.model import CARD_COL
from tillstream.operators import graphs
from tillstream.operators.joins import lookup_join
from tillstream.operators.scoring import confirmed_frauds
from tillstream.operators.similarity import find_similar_sets
from tillstream.sources import dataset
from tillstream.sources.scratch import materialize


def find_shared_card_rings(payments: DataFrame) -> DataFrame:
    """Return each user connected to another through shared cards, with the size of their ring."""
    user_cards_df = materialize(
        payments.filter(is_non_empty("user_id") & is_non_empty(CARD_COL))
        .groupBy("user_id", CARD_COL)
        .agg(count_if(is_finite_alert()).alias("alerts"))
    )
    # Linking a card's users to its minimum user ID connects them all with one edge per user-card pair.
    owners_df = user_cards_df.groupBy(CARD_COL).agg(F.min("user_id").alias("owner"))
    user_owners_df = materialize(
        lookup_join(user_cards_df, owners_df, [CARD_COL], "inner").drop(CARD_COL)
    )
    edges_df = user_owners_df.filter(col("user_id") != col("owner")).select(
        col("user_id").alias("a"), col("owner").alias("b")
    )
    user_stats_df = user_owners_df.groupBy("user_id").agg(
        count_if(col("user_id") == col("owner")).alias("cards"),
        F.sum("alerts").alias("alerts"),
    )
    members_df = materialize(
        graphs.connected_components(edges_df)
        .toDF("user_id", "component")
        .join(user_stats_df, "user_id")
    )
    rings_df = members_df.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("cards").alias("ring_cards"),
        F.sum("alerts").alias("ring_alerts"),
    )
    return lookup_join(members_df, rings_df, ["component"], "inner").select(
        "user_id", *rings_df.columns[1:]
    )


def card_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users linked directly or transitively by shared cards."""
    return find_shared_card_rings(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def compute_hops_to_fraud(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each reachable user's distance over shared cards to the nearest user with confirmed fraud."""
    eligible_df = payments.filter(is_non_empty("user_id"))
    cards_df = (
        eligible_df.filter(is_non_empty(CARD_COL))
        .groupBy(CARD_COL)
        .agg((F.min("user_id") < F.max("user_id")).alias("is_shared"))
    )
    edges_df = (
        eligible_df.filter(is_non_empty(CARD_COL))
        .select(CARD_COL, "user_id")
        .distinct()
    )
    # Most cards have a single user and add no paths, so prune them before the traversal.
    edges_df = lookup_join(
        edges_df, cards_df.filter("is_shared"), [CARD_COL], "left_semi"
    ).toDF("hub", "node")
    sources_df = (
        confirmed_frauds(eligible_df, labels)
        .select(col("user_id").alias("node"))
        .distinct()
    )
    return graphs.nearest_sources(edges_df, sources_df).toDF(
        "user_id", "hops", "nearest_source"
    )


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-card hops from each user to the nearest user with confirmed fraud."""
    return compute_hops_to_fraud(*dataset.read_payments_and_labels(spark, data_dir))


def propagate_risk(
    payments: DataFrame,
    labels: DataFrame,
    iterations: int = 20,
    restart_probability: float = 0.15,
) -> DataFrame:
    """Run personalized PageRank over users and merchants, restarting at users with confirmed fraud."""
    eligible_df = payments.filter(is_non_empty("user_id") & is_non_empty("merchant"))
    sources_df = (
        confirmed_frauds(eligible_df, labels)
        .select(lit("user").alias("kind"), col("user_id").alias("node"))
        .distinct()
    )
    with graphs.two_sided_graph(
        eligible_df.withColumnRenamed("user_id", "user"), "user", "merchant"
    ) as graph:
        seeds_df = materialize(
            graph.nodes.join(sources_df, ["kind", "node"], "left_semi").select(
                "id", "shards"
            )
        )
        seeds_df = seeds_df.withColumn("rank", lit(1 / max(seeds_df.count(), 1)))
        ranks_df = graphs.personalized_page_rank(
            graph, seeds_df, iterations, restart_probability
        )
    return graph.nodes.join(ranks_df, "id", "left").select(
        "kind", "node", coalesce("rank", lit(0.0)).alias("risk")
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from confirmed fraud across users and merchants to rank those not yet detected."""
    return propagate_risk(*dataset.read_payments_and_labels(spark, data_dir))


def find_alert_cores(payments: DataFrame) -> DataFrame:
    """Compute the degree and k-core number of each card and merchant in the bipartite alert graph."""
    alerts_df = payments.filter(
        is_non_empty(CARD_COL) & is_non_empty("merchant") & is_finite_alert()
    )
    with graphs.two_sided_graph(
        alerts_df.withColumnRenamed(CARD_COL, "card"), "card", "merchant"
    ) as graph:
        cores_df = graphs.core_numbers(graph, first_kind="card")
    return graph.nodes.join(cores_df, "id").select(
        "kind", "node", "degree", col("core").cast("int")
    )


def alert_network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards and merchants that are densely connected by alerts."""
    return find_alert_cores(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_similar_merchants(
    payments: DataFrame, threshold: float = 0.5, min_customers: int = 10
) -> DataFrame:
    """Return merchant pairs whose customer sets have a Jaccard similarity of at least ``threshold``."""
    customers_df = payments.filter(
        is_non_empty("merchant") & is_non_empty("user_id")
    ).select("merchant", "user_id")
    pairs_df = find_similar_sets(
        customers_df.toDF("name", "member"), threshold, min_customers
    )
    return pairs_df.toDF("merchant_a", "merchant_b", "shared", "similarity")


def similar_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with largely the same customers, which suggests collusion or one business under two names."""
    return find_similar_merchants(dataset.read_table(spark, data_dir, dataset.PAYMENTS))
