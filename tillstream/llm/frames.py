"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstream.llm.arrays import SLICE_BYTES, iter_text_slices
from tillstream.session import configure_session

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PAGE_BITS = 12


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and default to small Arrow batches, since rows hold whole documents."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "16m")
    return configure_session(spark)


def make_text_udf(
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    max_slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF. It receives non-null texts and must return one array per schema field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_slice(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(func(texts), arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *map(process_slice, iter_text_slices(texts, max_slice_bytes)),
            ]
        )

    udf = arrow_udf(process_batch, schema)
    return lambda text: udf(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def compute_mean_vectors(df: DataFrame, max_keys: int) -> dict:
    """Return the mean ``vector`` per ``key``, weighted by ``weight``, using map-side partial aggregation."""
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("vector"), col("weight").cast("double"))
    )
    means = (
        df.where(col("weight") > 0)
        .groupBy("key")
        .agg(mean.alias("mean"))
        .take(max_keys + 1)
    )
    if len(means) > max_keys:
        raise ValueError(f"expected at most {max_keys} different keys")
    return {key: np.array(vector) for key, vector in sorted(means)}


def rows_before(counts: DataFrame) -> DataFrame:
    """Return the exclusive prefix sum of ``count``, ordered by the integer ``key``, as ``before``.

    Sums are computed within key ranges (pages), so the global window only processes one row per page.
    """

    def exclusive_prefix_sum(window) -> Column:
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("count")

    paged_df = counts.withColumn("page", shiftright("key", _PAGE_BITS))
    page_totals = paged_df.groupBy("page").agg(F.sum("count").alias("count"))
    page_offsets = page_totals.select(
        "page", exclusive_prefix_sum(Window.orderBy("page")).alias("start")
    )
    offset_in_page = exclusive_prefix_sum(Window.partitionBy("page").orderBy("key"))
    return paged_df.join(page_offsets, "page").select(
        "key", (col("start") + offset_in_page).alias("before")
    )


def text_byte_length(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text, or zero for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, id_col: str, max_ids: int, seed: int
) -> DataFrame:
    """Sample at most ``max_ids`` labelled ids by hash and return their rows in ``docs`` with a binary ``label``.

    ``labels`` contains the id and ``label``. Null labels are ignored and conflicting labels resolve to 0.
    """
    valid_labels = labels.where(col("label").isNotNull() & col(id_col).isNotNull())
    # Only the lowest hashes can be selected, so pre-filter to about twice the sample size before the shuffle.
    uniform_hash = pmod(xxhash64(lit(seed), id_col), lit(1 << 53)) / float(1 << 53)
    candidates = valid_labels.where(
        uniform_hash < (2 * max_ids + 100) / max(valid_labels.count(), 1)
    )
    deduped_labels = candidates.groupBy(id_col).agg(
        F.min((col("label").cast("double") > 0).cast("int")).alias("label")
    )
    sampled_labels = deduped_labels.orderBy(uniform_hash, id_col).limit(max_ids)
    return docs.drop("label").join(broadcast(sampled_labels), id_col)
