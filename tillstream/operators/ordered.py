"""Skew-aware window computations over groups that may be too large for one task.

A standard window sends each group to a single task, so one hot card or merchant stalls the
whole job. Here a counting pass detects the oversized groups. Their rows are range-partitioned
into consecutive slices, each slice is processed by its own task, and a small broadcast partial
aggregate supplies the state from the preceding slices. All other groups use a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.common import as_column
from tillstream.operators.joins import top_n_per_key
from tillstream.session import get_shuffle_partitions, get_group_split_threshold
from tillstream.sources.scratch import materialize

_SLICE_COL = "_slice"
_UNSLICED = -1


class SkewSplit(NamedTuple):
    """Rows split into ordinary and oversized (skewed) groups."""

    ordinary: DataFrame
    oversized: DataFrame | None
    slices: int


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> SkewSplit:
    """Separate the groups that are large enough to cause task skew from the rest.

    Rows are counted per hash bucket rather than per key, so the count shuffles very little data
    and its result has a bounded size. If ``df`` is expensive to compute, pass a DataFrame with a
    similar key distribution as ``sized_by`` to be counted instead.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_threshold = get_group_split_threshold(spark)
    bucket = pmod(xxhash64(lit(0), *keys), lit(max(1024, 8 * num_partitions)))
    bucket_counts = dict(
        (df if sized_by is None else sized_by).groupBy(bucket).count().collect()
    )
    skew_threshold = max(
        min_threshold, sum(bucket_counts.values()) / (2 * num_partitions)
    )
    hot_buckets = {
        bucket_id: count
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    }
    if not hot_buckets:
        return SkewSplit(df, None, 0)
    is_hot = bucket.isin(list(hot_buckets))
    return SkewSplit(
        df.filter(~is_hot),
        df.filter(is_hot),
        min(
            4 * num_partitions, math.ceil(4 * sum(hot_buckets.values()) / min_threshold)
        ),
    )


class MergeableAggregate(NamedTuple):
    """An aggregate over consecutive rows that can be computed by merging partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    """Merges two partial aggregates: first the one farther from the current row, then the nearer one."""
    positional: bool = False
    zero: int | None = None


def total(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate that is 0 for an empty window frame."""
    return MergeableAggregate(
        as_column(value),
        F.sum,
        lambda far, near: coalesce(far + near, far, near),
        zero=0,
    )


def highest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.max, greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.min, least)


def nearest_non_null(value: Column | str) -> MergeableAggregate:
    """Return an aggregate that selects the non-null value closest to the current row."""
    return MergeableAggregate(
        as_column(value),
        lambda v: last(v, True),
        lambda far, near: coalesce(near, far),
        positional=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    Ordinary and oversized groups are only unioned when the result is requested, so chained scans
    shuffle the ordinary groups once. ``is_stored`` indicates that the oversized groups are
    materialized, which is required before a scan because it reads them twice.
    """

    ordinary: DataFrame
    oversized: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    is_stored: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        sized_by: DataFrame | None = None,
    ):
        return cls.from_split(split_skewed_groups(df, keys, sized_by), keys, order_cols)

    @classmethod
    def from_split(
        cls, split: SkewSplit, keys: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        ordinary_df = split.ordinary.withColumn(_SLICE_COL, lit(_UNSLICED))
        if split.oversized is None:
            return cls(ordinary_df, None, keys, order_cols)
        partitioned_df = split.oversized.repartitionByRange(
            split.slices, *keys, *order_cols
        )
        # Range boundaries are sampled, so materialize to keep slice ids stable for downstream steps.
        return cls(
            ordinary_df,
            materialize(partitioned_df.withColumn(_SLICE_COL, spark_partition_id())),
            keys,
            order_cols,
        )

    @property
    def sliced(self) -> DataFrame:
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        oversized_df = (
            None if self.oversized is None else self.oversized.withColumns(columns)
        )
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), oversized=oversized_df
        )

    def before(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the group's rows before the current row."""
        return self._scan(aggregates, asc, max_by)

    def after(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the group's rows after the current row."""
        return self._scan(aggregates, desc, min_by)

    def preceding(self, output_col: str, value_col: str, limit: int) -> OrderedGroups:
        """Add an array of the non-null ``value_col`` values from up to ``limit`` preceding rows."""
        window = (
            Window.partitionBy(*self.keys, _SLICE_COL)
            .orderBy(*self.order)
            .rowsBetween(-limit, -1)
        )

        def merge_slices(materialized_df: DataFrame, df: DataFrame) -> DataFrame:
            last_rows_df = top_n_per_key(
                materialized_df,
                [*self.keys, _SLICE_COL],
                list(map(desc, self.order)),
                limit,
                "_place",
            )
            tail = sort_array(collect_list(struct("_place", value_col)), asc=False)[
                value_col
            ]
            prior_slices = (
                Window.partitionBy(*self.keys)
                .orderBy(_SLICE_COL)
                .rowsBetween(-limit, -1)
            )
            tails_df = last_rows_df.groupBy(*self.keys, _SLICE_COL).agg(
                tail.alias("_tail")
            )
            df = self._carry(
                df,
                tails_df,
                {"_tail": flatten(collect_list("_tail").over(prior_slices))},
                asc,
            )
            combined = coalesce(concat("_tail", output_col), output_col)
            last_n = F.slice(
                combined, greatest(size(combined) - limit + 1, lit(1)), limit
            )
            return df.withColumn(output_col, last_n).drop("_tail")

        return self._extend(
            {output_col: collect_list(value_col).over(window)}, merge_slices
        )

    def _scan(
        self,
        aggregates: Mapping[str, MergeableAggregate],
        direction: Callable,
        last_by: Callable,
    ) -> OrderedGroups:
        def build_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        def aggregate_slice(agg: MergeableAggregate) -> Column:
            if agg.positional:
                return last_by(
                    agg.value, when(agg.value.isNotNull(), struct(*self.order))
                )
            return agg.aggregate(agg.value)

        def merge_slices(materialized_df: DataFrame, df: DataFrame) -> DataFrame:
            partials = materialized_df.groupBy(*self.keys, _SLICE_COL)
            partials = partials.agg(
                *(
                    aggregate_slice(agg).alias(f"_far_{name}")
                    for name, agg in aggregates.items()
                )
            )
            group_window = build_window(self.keys, [_SLICE_COL])
            carry_cols = {
                f"_far_{name}": agg.aggregate(col(f"_far_{name}")).over(group_window)
                for name, agg in aggregates.items()
            }
            df = self._carry(df, partials, carry_cols, direction)
            return df.withColumns(
                {
                    name: agg.combine(col(f"_far_{name}"), col(name))
                    for name, agg in aggregates.items()
                }
            ).drop(*carry_cols)

        slice_window = build_window([*self.keys, _SLICE_COL], self.order)
        scanned = self._extend(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            },
            merge_slices,
        )
        filled_cols = {
            name: coalesce(name, lit(agg.zero))
            for name, agg in aggregates.items()
            if agg.zero is not None
        }
        return scanned.with_columns(**filled_cols) if filled_cols else scanned

    def _extend(
        self,
        window_cols: Mapping[str, Column],
        merge_slices: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> OrderedGroups:
        """Add the per-slice ``window_cols``, then apply ``merge_slices`` to the materialized oversized groups."""
        extended = replace(self, ordinary=self.ordinary.withColumns(dict(window_cols)))
        if self.oversized is None:
            return extended
        materialized_df = (
            self.oversized if self.is_stored else materialize(self.oversized)
        )
        return replace(
            extended,
            oversized=merge_slices(
                materialized_df, materialized_df.withColumns(dict(window_cols))
            ),
            is_stored=False,
        )

    def _carry(
        self,
        df: DataFrame,
        partials_df: DataFrame,
        carry_cols: Mapping[str, Column],
        direction: Callable,
    ) -> DataFrame:
        """Join each slice to the partial aggregates carried over from its group's other slices.

        Only one group can span the boundary between two slices, so the broadcast has fewer rows
        than there are slices.
        """
        slice_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COL))
        )
        carry_df = (
            partials_df.withColumns({**carry_cols, "_place": slice_rank})
            .filter(col("_place") > 1)
            .drop("_place")
        )
        return df.join(broadcast(carry_df), [*self.keys, _SLICE_COL], "left")


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their ``first`` and ``last`` rank and the group's ``size``."""
    histogram_df = df.groupBy(*keys, value_col).count()
    cumulative_counts = (
        OrderedGroups.of(histogram_df, keys, [value_col], sized_by=df)
        .before(below=total("count"))
        .after(above=total("count"))
    )
    last_rank = col("below") + col("count")
    return cumulative_counts.rows.select(
        *keys,
        value_col,
        (col("below") + 1).alias("first"),
        last_rank.alias("last"),
        (last_rank + col("above")).alias("size"),
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lookbacks: Mapping[str, int],
    previous: str,
) -> DataFrame:
    """Replace each column in ``lookbacks`` with its per-group rolling sum over that lookback window.

    ``time_col`` must be an integer column. A window includes its lower bound and excludes rows at
    the current row's time. The ``previous`` column is set to the time of the latest earlier row.
    Sums are differences of prefix sums, so the cost is linear regardless of window size. They are
    exact for integers and decimals.
    """
    split = split_skewed_groups(df, keys)

    def prefix_window(offset: int):
        return (
            Window.partitionBy(*keys)
            .orderBy(time_col)
            .rangeBetween(Window.unboundedPreceding, -offset)
        )

    def prefix_sum(name: str, offset: int) -> Column:
        return coalesce(F.sum(name).over(prefix_window(offset)), lit(0))

    rolling_sums = {
        name: prefix_sum(name, 1) - prefix_sum(name, lookback + 1)
        for name, lookback in lookbacks.items()
    }
    ordinary_df = split.ordinary.withColumns(
        {**rolling_sums, previous: F.max(time_col).over(prefix_window(1))}
    )
    if split.oversized is None:
        return ordinary_df

    # In an oversized group a window may span many slices, so use a sweep line. Each row emits events
    # that query the running sums, add its values, and subtract them when they leave their window.
    passthrough_cols = [
        name for name in df.columns if name not in (*keys, id_col, *lookbacks)
    ]

    def make_event(
        delay: int, signs: Mapping[str, int], is_query: bool = False
    ) -> Column:
        return struct(
            (col(time_col) + delay).alias("_at"),
            lit(0 if is_query else 1 + delay).cast("bigint").alias("_phase"),
            when(lit(is_query), struct(*passthrough_cols)).alias("_row"),
            *(
                when(lit(name in signs), col(name) * signs.get(name, 1)).alias(
                    f"_add_{name}"
                )
                for name in lookbacks
            ),
        )

    expiry_events = [
        make_event(
            lookback, {name: -1 for name in lookbacks if lookbacks[name] == lookback}
        )
        for lookback in set(lookbacks.values())
    ]
    events_df = split.oversized.select(
        *keys,
        id_col,
        inline(
            array(
                make_event(0, {}, is_query=True),
                make_event(0, dict.fromkeys(lookbacks, 1)),
                *expiry_events,
            )
        ),
    )
    running_sums = OrderedGroups.from_split(
        SkewSplit(events_df.limit(0), events_df, split.slices),
        keys,
        ["_at", "_phase", id_col],
    ).before(
        **{name: total(f"_add_{name}") for name in lookbacks},
        **{previous: highest(when(col("_phase") == 1, col("_at")))},
    )
    return ordinary_df.unionByName(
        running_sums.rows.filter(col("_phase") == 0).select(
            *keys, id_col, "_row.*", *lookbacks, previous
        )
    )
