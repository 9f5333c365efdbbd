"""Schemas, thresholds and topic names shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstream.functions.common import backticked

KEY_COL = "transaction_id"
CARD_COL = "credit_card_num"

# Payment fields in serialization order. All are required.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType(), False),
        StructField("credit_card_num", StringType(), False),
        StructField("user_id", StringType(), False),
        StructField("amount", DoubleType(), False),
        StructField("merchant", StringType(), False),
        StructField("location", StringType(), False),
        StructField("timestamp", StringType(), False),
    ]
)
ALERT_SCHEMA = StructType(
    [field for field in TRANSACTION_SCHEMA if field.name != CARD_COL]
)

# Fields added by later wire schema versions and by scoring, respectively.
EXTRAS_SCHEMA = StructType(
    [StructField("channel", StringType()), StructField("installments", IntegerType())]
)
SCORE_FIELDS_SCHEMA = StructType(
    [StructField("is_fraud", BooleanType()), StructField("processed_at", StringType())]
)

DECODED_SCHEMA = StructType([*TRANSACTION_SCHEMA, *EXTRAS_SCHEMA])
SCORED_SCHEMA = StructType([*TRANSACTION_SCHEMA, *SCORE_FIELDS_SCHEMA])
LOADED_SCHEMA = StructType([*TRANSACTION_SCHEMA, *EXTRAS_SCHEMA, *SCORE_FIELDS_SCHEMA])

# Field types supported in an envelope schema, mapped to Spark types.
ENVELOPE_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "int32": IntegerType(),
    "int64": LongType(),
}

# Column metadata keys for table constraints: maximum string length in code points, and no NaN or infinity.
MAX_LENGTH = "max_length"
FINITE_ONLY = "finite_only"

HEADERS_TYPE = ArrayType(
    StructType([StructField("key", StringType()), StructField("value", BinaryType())])
)
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_time", TimestampType()),
        StructField("headers", HEADERS_TYPE),
    ]
)
POSITION_COLS = ("msg_partition", "msg_offset")

# Ordering key for messages in a directory-backed topic: writer epoch, then source offset.
ORDER_COL = "msg_order"
ORDER_TYPE = StructType(
    [StructField("epoch", LongType()), StructField("offset", LongType())]
)
ORDERED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, StructField(ORDER_COL, ORDER_TYPE)]
)

# Header that marks a message as an insert, update or delete. A message without it is never a delete.
ACTION_HEADER = "tillstream.action"

# Amounts strictly above ALERT_THRESHOLD raise an alert; those strictly above FLAG_THRESHOLD are flagged.
ALERT_THRESHOLD = 1000.0
FLAG_THRESHOLD = 10000.0

# Default topic names and the schema registry subject for the raw topic.
RAW_TOPIC = "raw_transactions"
CLEAN_TOPIC = "clean_transactions"
ALERT_TOPIC = "fraud_alerts_topic"
VALIDATION_ERRORS_TOPIC = "validation_errors"
PROCESSING_ERRORS_TOPIC = "dlq_processing_errors"
APPLICATION_ERRORS_TOPIC = "dlq_application_errors"
DATABASE_ERRORS_TOPIC = "dlq_database_errors"
RAW_SUBJECT = "raw_transactions-value"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling columns missing from ``df`` with null."""
    source_types = dict(df.dtypes)
    if len({name.lower() for name in source_types}) < len(source_types):
        # Spark resolves names case-insensitively, so rename extra columns to avoid ambiguous references.
        df = df.toDF(
            *(
                name if name in schema.names else f"_{index}"
                for index, name in enumerate(df.columns)
            )
        )

    def build_select_expr(field: StructField) -> str:
        name = backticked(field.name)
        target_type = field.dataType.simpleString()
        if source_types.get(field.name) == target_type:
            return name
        return f"CAST({name if field.name in source_types else 'NULL'} AS {target_type}) AS {name}"

    return df.selectExpr(*map(build_select_expr, schema))
