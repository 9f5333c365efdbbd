"""Data transfer jobs: database mirroring, table migration, schema upgrade and loading a constrained table."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, isnull, lit, when
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tillstream.functions.messages import get_header
from tillstream.model import (
    DATABASE_ERRORS_TOPIC,
    KEY_COL,
    MAX_LENGTH,
    POSITION_COLS,
    PROCESSING_ERRORS_TOPIC,
    SCORE_FIELDS_SCHEMA,
    SCORED_SCHEMA,
    TRANSACTION_SCHEMA,
    conform_to_schema,
)
from tillstream.operators import envelopes, quarantine
from tillstream.operators.frames import decode_frames, frame_body
from tillstream.operators.joins import lookup_join
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.streaming import loading, moving, upgrading

MIRRORED_KEYS = {
    dataset.PAYMENTS: [KEY_COL],
    dataset.LOG: ["id"],
    dataset.LABELS: [KEY_COL],
    dataset.SCHEMAS: ["subject", "schema_version"],
}

_MIRRORED_COLUMNS = """table_name string, row_key string, id bigint, transaction_id string, credit_card_num string,
    user_id string, amount double, merchant string, location string, timestamp string, logged_at timestamp,
    modified_at timestamp, confirmed_fraud boolean, reviewed_at timestamp, subject string, schema_version bigint,
    schema_id bigint, schema_text string"""

# Schema of another team's payments table: user and amount are non-nullable, merchant names have
# a length limit, and installments is only a boolean flag.
CONSTRAINED_SCHEMA = StructType(
    [
        *(
            StructField(
                field.name,
                field.dataType,
                field.name not in (KEY_COL, "user_id", "amount"),
                {MAX_LENGTH: 255} if field.name == "merchant" else {},
            )
            for field in [*TRANSACTION_SCHEMA, *SCORE_FIELDS_SCHEMA]
        ),
        StructField("installments", BooleanType()),
    ]
)

# The next payment frame schema: drops the card number, renames location to city, adds currency and widens installments to long.
UPGRADED_TOPIC = "upgraded_transactions"
UPGRADED_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Transaction",
        "fields": [
            {"name": "transaction_id", "type": "string"},
            {"name": "user_id", "type": "string"},
            {"name": "amount", "type": "double"},
            {"name": "merchant", "type": "string"},
            {"name": "city", "type": "string", "aliases": ["location"]},
            {"name": "timestamp", "type": "string"},
            {"name": "currency", "type": "string", "default": "USD"},
            {"name": "channel", "type": ["string", "null"], "default": "unknown"},
            {"name": "installments", "type": ["long", "null"], "default": 1},
        ],
    }
)


def mirror_database(
    spark: SparkSession, data_dir: str, prefix: str = "mirror-"
) -> DataFrame:
    """Replicate four tables through envelope topics and return the union of the replicas' rows."""
    workspace = Workspace(spark, data_dir, "mirror")
    replicas = {
        name: workspace.keyed_table(name, key) for name, key in MIRRORED_KEYS.items()
    }
    moving.mirror_tables(
        dataset.FolderDatabase(spark, data_dir),
        replicas,
        workspace.topics,
        prefix,
        workspace.root / "checkpoints",
    )
    output_schema = StructType.fromDDL(_MIRRORED_COLUMNS)
    replica_dfs = (
        replica.read().withColumns(
            {"table_name": lit(name), "row_key": concat_ws("/", *replica.key)}
        )
        for name, replica in replicas.items()
        if replica.exists()
    )
    return reduce(
        DataFrame.unionByName,
        (conform_to_schema(df, output_schema) for df in [spark.range(0), *replica_dfs]),
    )


def migrate_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored payments, the raw backlog and the submissions through the topics into a new keyed table."""
    workspace = Workspace(spark, data_dir, "migration")
    table = workspace.keyed_table("payments")
    sources = (
        workspace.read(dataset.PAYMENTS),
        workspace.stream(dataset.RAW),
        workspace.stream(dataset.SUBMISSIONS),
    )
    moving.migrate_payments(
        *sources,
        workspace.registry,
        workspace.topics,
        table,
        workspace.root / "checkpoints",
    )
    return conform_to_schema(
        table.read() if table.exists() else spark.range(0), SCORED_SCHEMA
    )


def upgrade_topic_schema(
    spark: SparkSession, data_dir: str, schema_text: str = UPGRADED_SCHEMA
) -> DataFrame:
    """Re-encode the raw topic with a new schema. Return one row per message, with its new fields and body if upgraded."""
    workspace = Workspace(spark, data_dir, "upgrade")
    upgrading.start_schema_upgrade(
        workspace.stream(dataset.RAW),
        workspace.registry,
        schema_text,
        workspace.topics,
        UPGRADED_TOPIC,
        workspace.schedule("upgrade"),
    ).awaitTermination()
    schema = workspace.registry.latest(f"{UPGRADED_TOPIC}-value")
    upgraded = decode_frames(workspace.topics.read(UPGRADED_TOPIC), [schema]).select(
        *POSITION_COLS,
        lit("upgraded").alias("outcome"),
        *(field.name for field in schema.fields),
        F.hex(frame_body()).alias("body_hex"),
    )
    outcome = when(
        get_header(quarantine.REASON_HEADER) == "incompatible", "incompatible"
    ).otherwise("unsound")
    rejected = workspace.topics.read(PROCESSING_ERRORS_TOPIC).select(
        *POSITION_COLS, outcome.alias("outcome")
    )
    return upgraded.unionByName(rejected, allowMissingColumns=True)


def load_constrained_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending envelopes into a table with constraints. Return one row per message with its outcome."""
    workspace = Workspace(spark, data_dir, "constrained-load")
    table = workspace.keyed_table("payments")
    table.create(CONSTRAINED_SCHEMA)
    loading.start_loading(
        workspace.stream(dataset.CLEAN),
        table,
        workspace.topics,
        workspace.schedule("loading"),
        fixed_types=StructType(),
    ).awaitTermination()

    decoded = envelopes.decode_envelopes(
        workspace.read(dataset.CLEAN).select(*POSITION_COLS, "msg_value")
    )
    rejected = workspace.topics.read(DATABASE_ERRORS_TOPIC).select(
        "msg_partition",
        get_header(quarantine.OFFSET_HEADER).cast("bigint").alias("msg_offset"),
        get_header(quarantine.REASON_HEADER).alias("reason"),
    )
    keyed = decoded.select(
        *POSITION_COLS, envelopes.field_value(KEY_COL, StringType()).alias(KEY_COL)
    )
    with_reasons = keyed.join(rejected, list(POSITION_COLS), "left")
    outcome = when(isnull(KEY_COL), "unusable").otherwise(
        coalesce("reason", lit("loaded"))
    )
    stored = table.read(fields=["amount"]).withColumnRenamed("amount", "stored_amount")
    return lookup_join(with_reasons, stored, [KEY_COL]).select(
        *POSITION_COLS, KEY_COL, outcome.alias("outcome"), "stored_amount"
    )
