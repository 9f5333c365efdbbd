"""Iterative graph algorithms on DataFrames.

Each algorithm checkpoints its state to shared storage between iterations, so query plans stay short and
a lost executor costs at most one iteration. None of them collects a node's full adjacency list in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.common import ceil_div
from tillstream.operators.joins import lookup_join, filter_by_keys
from tillstream.session import get_shuffle_partitions, get_group_split_threshold
from tillstream.sources.scratch import materialize, create_workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``a, b``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration, so even a
    long chain takes a logarithmic number of iterations. Each hash seed is reused for three iterations,
    since a star collapses as soon as its lowest node has become its centre. The first iterations order
    by node value instead, which immediately contracts stars centred on their smallest node.
    """
    both_directions = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    edges_df = materialize(edges_df.select(both_directions).distinct())
    mappings = []
    for iteration in count():
        hashes = {
            endpoint: (
                xxhash64(lit((iteration + 1) // 3), endpoint)
                if iteration > 1
                else lit(0)
            )
            for endpoint in "ab"
        }
        sort_keys = [
            struct(hashes[endpoint].alias("hash"), col(endpoint).alias("node"))
            for endpoint in "ab"
        ]
        mapping_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min(least(*sort_keys))["node"].alias("component")
        )
        mappings.append(mapping_df)
        for endpoint in "ab":
            edges_df = (
                lookup_join(
                    edges_df, mapping_df.toDF(endpoint, "merged"), [endpoint], "inner"
                )
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges_df = materialize(edges_df.filter(col("a") != col("b")).distinct())
        if edges_df.isEmpty():
            break

    # Compose the mappings in reverse, smallest graph first, so the full node list is joined only once.
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("component", "final"), ["component"]
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def nearest_sources(links: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes are neighbours if they share a ``hub``.

    ``links`` has distinct ``node, hub`` rows and ``sources_df`` has distinct ``node`` rows. Returns each
    reachable ``node`` with its ``hops`` and the lowest ``source`` at that distance. The search traverses
    the hubs, so the nodes of a large hub are never joined pairwise. The links are sorted once by each
    endpoint, so an iteration with a small frontier reads only the links it needs.
    """
    links = materialize(links)
    links_by_node_df, links_by_hub_df = (
        materialize(links.sortWithinPartitions(endpoint))
        for endpoint in ("node", "hub")
    )
    workspace = create_workspace(links.sparkSession, "search")
    levels = []

    def save_level(level_df: DataFrame) -> None:
        committed = workspace.commit(f"level={len(levels)}", level_df)
        levels.append(
            links.sparkSession.read.schema(level_df.schema).parquet(committed.path)
        )

    save_level(
        sources_df.select("node", lit(0).alias("hops"), col("node").alias("source"))
    )
    while not (frontier_df := levels[-1]).isEmpty():
        outgoing_df = lookup_join(
            filter_by_keys(links_by_node_df, frontier_df.select("node")),
            frontier_df,
            ["node"],
            "inner",
        )
        hubs_df = outgoing_df.groupBy("hub").agg(F.min("source").alias("source"))
        reached_df = lookup_join(
            filter_by_keys(links_by_hub_df, outgoing_df.select("hub")),
            hubs_df,
            ["hub"],
            "inner",
        )
        reached_df = reached_df.select("node", lit(len(levels)).alias("hops"), "source")
        # A neighbour of the frontier is unvisited unless it is in one of the last two levels.
        for level_df in levels[-2:]:
            reached_df = reached_df.unionByName(level_df)
        nearest_df = reached_df.groupBy("node").agg(
            F.min("hops").alias("hops"), F.min("source").alias("source")
        )
        save_level(nearest_df.filter(col("hops") == len(levels)))
    return (
        links.sparkSession.read.schema(frontier_df.schema)
        .parquet(workspace.path)
        .drop("level")
    )


def find_reachable_nodes(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return every ``id`` reachable from ``start_nodes_df`` via ``edges_df``, an acyclic map from ``id`` to ``next``.

    Uses pointer doubling, so a chain of length n takes log n iterations.
    """
    reached_df = start_nodes_df.select("id")
    edges_df = materialize(edges_df)
    while not edges_df.isEmpty():
        successors_df = edges_df.join(reached_df, "id", "left_semi").select(
            col("next").alias("id")
        )
        reached_df = materialize(reached_df.unionByName(successors_df).distinct())
        two_hop_df = lookup_join(
            edges_df, edges_df.toDF("next", "after_next"), ["next"], "inner"
        )
        edges_df = materialize(two_hop_df.select("id", col("after_next").alias("next")))
    return reached_df


@dataclass(frozen=True)
class BipartiteGraph:
    """A weighted bipartite graph, partitioned for message passing.

    ``nodes`` has ``id, kind, node, degree, strength, shards``. ``edges`` has each edge in both
    directions and is partitioned once, by source node. To avoid skew, the edges of a high-degree node
    are split across several shards, and the node's value is replicated to each shard.
    """

    nodes: DataFrame
    edges: DataFrame

    def send(self, values_df: DataFrame) -> DataFrame:
        """Join ``values_df``, which must have ``id`` and ``shards``, to the outgoing edges of its nodes."""
        replicated_df = values_df.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        ).drop("shards")
        return self.edges.join(replicated_df.hint("shuffle_hash"), ["id", "shard"])


@contextmanager
def two_sided_graph(
    links: DataFrame, left: str, right: str
) -> Iterator[BipartiteGraph]:
    """Yield the bipartite graph of ``links``. The two column names are the node kinds, and row counts are edge weights."""
    spark = links.sparkSession
    pairs_df = materialize(links.groupBy(left, right).agg(F.count("*").alias("weight")))
    endpoints = array(
        *(
            struct(lit(kind).alias("kind"), col(kind).alias("node"))
            for kind in (left, right)
        )
    )
    nodes_df = materialize(
        pairs_df.select("weight", inline(endpoints))
        .groupBy("kind", "node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn(
            "shards", ceil_div("degree", get_group_split_threshold(spark)).cast("int")
        )
        .withColumn("id", monotonically_increasing_id())
    )
    for kind in (left, right):
        node_attrs_df = nodes_df.filter(col("kind") == kind).select(
            col("node").alias(kind),
            struct("id", "shards", "strength").alias(f"{kind}_end"),
        )
        pairs_df = lookup_join(pairs_df, node_attrs_df, [kind], "inner")

    def build_directed_edge(src: str, dst: str):
        return struct(
            col(f"{src}_end.id"),
            pmod(F.hash(f"{dst}_end.id"), f"{src}_end.shards").alias("shard"),
            col(f"{dst}_end.id").alias("to"),
            col(f"{dst}_end.shards").alias("to_shards"),
            (col("weight") / col(f"{src}_end.strength")).alias("share"),
        )

    edges_df = materialize(
        pairs_df.select(
            inline(
                array(
                    build_directed_edge(left, right), build_directed_edge(right, left)
                )
            )
        )
    )
    edges_df = edges_df.repartition(
        get_shuffle_partitions(spark), "id", "shard"
    ).persist()
    try:
        yield BipartiteGraph(nodes_df, edges_df)
    finally:
        edges_df.unpersist()


def personalized_page_rank(
    graph: BipartiteGraph, seeds_df: DataFrame, iterations: int, restart_prob: float
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``id`` reached from ``seeds_df``, which has ``id, shards, rank``."""
    restarts_df = seeds_df.select(
        "id", "shards", (col("rank") * restart_prob).alias("rank")
    )
    contribution_cols = [
        col("to").alias("id"),
        col("to_shards").alias("shards"),
        expr(f"rank * share * {1 - restart_prob}D AS rank"),
    ]
    ranks_df = seeds_df
    for iteration in range(1, iterations + 1):
        contributions_df = (
            graph.send(ranks_df).select(*contribution_cols).unionByName(restarts_df)
        )
        ranks_df = contributions_df.groupBy("id", "shards").agg(
            F.sum("rank").alias("rank")
        )
        if iteration % 5 == 0 or iteration == iterations:
            ranks_df = materialize(ranks_df)
    return ranks_df.drop("shards")


def core_numbers(
    graph: BipartiteGraph, first_kind: str, patience: int = 8
) -> DataFrame:
    """Compute the ``core`` number of each ``id`` (k-core decomposition).

    Starting from its degree, each node takes the h-index of its neighbours' estimates until convergence
    (Montresor, De Pellegrini and Miorandi, 2013). The two node kinds are updated alternately. Estimates are
    counted before they are ranked, and m edges allow only about 2√m distinct values. A node whose
    estimate reaches 1 has converged and supports no higher core, so it is pruned with all its edges.

    A decrease propagates two edges per iteration, which is slow along a chain. So every ``patience``
    iterations, each chain that has started to decrease is decremented as a whole.
    """
    core_desc_window = Window.partitionBy("to").orderBy(desc("core"))

    def compute_h_index(estimates_df: DataFrame) -> DataFrame:
        counts_df = graph.send(estimates_df).groupBy("to", "to_shards", "core").count()
        candidates_df = counts_df.withColumn(
            "core", least("core", F.sum("count").over(core_desc_window))
        )
        return (
            candidates_df.groupBy("to", "to_shards")
            .agg(F.max("core"))
            .toDF("id", "shards", "core")
            .filter("core > 1")
        )

    active_nodes_df = graph.nodes.filter(
        (col("kind") == first_kind) & (col("degree") > 1)
    )
    estimates_df, previous_sum = (
        active_nodes_df.select("id", "shards", col("degree").alias("core")),
        -1,
    )
    # Estimates never increase, so an unchanged sum means they have converged.
    for iteration in count():
        if (current_sum := estimates_df.agg(F.sum("core")).first()[0]) in (
            previous_sum,
            None,
        ):
            break
        if iteration and iteration % patience == 0:
            cascading_df = _find_cascading_nodes(
                graph,
                materialize(estimates_df.unionByName(compute_h_index(estimates_df))),
            )
            flagged_df = estimates_df.join(
                cascading_df.withColumn("fall", lit(1)), "id", "left"
            ).fillna(0, "fall")
            estimates_df = flagged_df.select(
                "id", "shards", (col("core") - col("fall")).alias("core")
            ).filter("core > 1")
        previous_sum, estimates_df = current_sum, materialize(
            compute_h_index(compute_h_index(estimates_df))
        )
    cores_df = graph.nodes.select("id").join(
        estimates_df.unionByName(compute_h_index(estimates_df)), "id", "left"
    )
    return materialize(cores_df.select("id", coalesce("core", lit(1)).alias("core")))


def _find_cascading_nodes(graph: BipartiteGraph, estimates_df: DataFrame) -> DataFrame:
    """Return the ``id`` of each node that a cascade is guaranteed to push below its upper bound ``core``.

    A node with estimate k needs k neighbours with estimates of at least k. A node with no slack decreases
    as soon as one of those neighbours does. So in a connected component of such nodes with the same estimate,
    a single node with too few neighbours lowers all of them, regardless of the distance between them.
    """
    neighbour_counts_df = (
        graph.send(estimates_df)
        .groupBy(col("to").alias("id"), col("core").alias("offer"))
        .count()
    )
    support = coalesce(F.sum(when(col("offer") >= col("core"), col("count"))), lit(0))
    by_node = estimates_df.join(neighbour_counts_df, "id", "left").groupBy(
        "id", "shards", "core"
    )
    no_slack_df = materialize(
        by_node.agg((support - col("core")).alias("spare")).filter("spare <= 0")
    )
    same_core_edges_df = lookup_join(
        graph.send(no_slack_df),
        no_slack_df.select(col("id").alias("to"), "core"),
        ["to", "core"],
        "left_semi",
    )
    components_df = materialize(
        connected_components(
            same_core_edges_df.select("id", "to").toDF("a", "b")
        ).withColumnRenamed("node", "id")
    )
    cascading_components_df = (
        components_df.join(no_slack_df.filter("spare < 0"), "id")
        .select("component")
        .distinct()
    )
    return lookup_join(
        components_df, cascading_components_df, ["component"], "left_semi"
    ).select("id")
