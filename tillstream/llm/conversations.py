"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Keeping a turn (K) is free. Relabeling it with the expected role (R) or inserting an empty turn (I)
costs 2, and deleting it (D) costs 3. Blank and duplicate turns are always deleted; retaining a truncated
turn adds 1. Ties are broken by choosing the lexicographically smallest sequence of edit codes.

The search is implemented in :mod:`tillstream.llm.trellis`. A task processes one span of a conversation
at a time. Most conversations are a single span; oversized ones are distributed across the cluster, and
only a small summary of each span is needed to stitch the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    greatest,
    isnull,
    lag,
    least,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    try_subtract,
    unhex,
    when,
    xxhash64,
)

from tillstream.llm import trellis
from tillstream.llm.arrays import lengths_to_offsets, to_byte_buffer, segment_sums
from tillstream.llm.frames import configure_text_session, text_byte_length
from tillstream.operators.joins import lookup_join, small_lookup_join
from tillstream.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_SPAN_KEYS = ["conversation", "span"]
_MOVE_LENGTHS = np.array([len(move) for move in trellis.MOVES])
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_CONTEXT_SCHEMA = "struct<closing: int, entry: int, steps: bigint, is_last: boolean, initial: string, turn: bigint>"
_TRIALS_SCHEMA = "array<struct<opening: int, exits: array<int>, steps: array<bigint>>>"


def repair_conversations(
    turns_df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    *,
    chunk_turns: int | None = None,
    span_turns: int = 16_384,
    span_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per edit. The non-deletion rows, ordered by ``step``, form the repaired conversation.

    Output columns: the id, ``step`` (zero-based), ``edit``, ``cost``, and the resulting ``role`` and
    ``text``. Edits other than insertions also have the original ``turn``, ``fault`` (the first match in
    :data:`FAULTS`), ``illegal`` (whether the transition from the previous role was invalid), and
    ``gaps`` (how many turn numbers were skipped before it).

    Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text is
    treated as empty, a repeated row is a duplicate, and all null ids form one conversation. Texts are
    never truncated, other columns are ignored, and empty input gives empty output. Chunk and span
    sizes do not affect the result.
    """
    configure_text_session(turns_df.sparkSession)
    normalized_df = turns_df.select(
        struct(col(id_col).alias("id")).alias("conversation"),
        col(turn_col).cast("long").alias("turn"),
        coalesce(col(role_col).cast("string"), lit("")).alias("role"),
        coalesce(col(text_col).cast("string"), lit("")).alias("text"),
    )
    annotated_df = _annotate_turns(
        _assign_spans(normalized_df, chunk_turns, span_turns, span_bytes)
    )

    def compute_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _rebatch_by_span(batches):
            yield from _with_moves(spans, chunk_turns).to_batches()

    schema = (
        annotated_df.schema.toNullable()
        .add("move", "string")
        .add("state", "integer")
        .add("step", "long")
    )
    return _explode_edits(
        annotated_df.mapInArrow(compute_moves, schema)
    ).withColumnRenamed("id", id_col)


def audit_repairs(edits_df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Aggregate :func:`repair_conversations` output into one row per conversation with fault counts and total cost.

    ``audit`` holds the concatenated edit codes, and ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. The digest must be computed sequentially, so each conversation streams through
    a single task, which keeps only one batch and the audit string in memory.
    """
    configure_text_session(edits_df.sparkSession)
    metrics = {
        "gaps": col("gaps"),
        **{fault: col("fault") == fault for fault in FAULTS},
    }
    metrics |= {"illegal": col("illegal"), "cost": col("cost")}
    line = when(
        col("edit") != "D", concat(lit("\n"), "role", lit(":"), "text")
    ).otherwise("")
    metric_cols = (
        coalesce(value.cast("long"), lit(0)).alias(name)
        for name, value in metrics.items()
    )
    metrics_df = edits_df.select(
        col(id_col).alias("id"), *metric_cols, "step", "edit", line.alias("line")
    )
    metric_names = list(metrics)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = []
        for _, chunks in groupby(
            _iter_conversation_chunks(batches, metric_names), key=lambda chunk: chunk[0]
        ):
            totals = 0
            audit = bytearray()
            digest = hashlib.sha256()
            skip_bytes = 1
            for _, conv_id, sums, edit_codes, lines in chunks:
                totals = totals + sums
                audit += memoryview(edit_codes)
                digest.update(lines[skip_bytes:])
                skip_bytes = 0 if len(lines) else skip_bytes
            summaries.append(
                (conv_id, *totals.tolist(), audit.decode(), digest.hexdigest())
            )
            if len(summaries) == 10_000:
                yield to_record_batch(summaries)
                summaries = []
        if summaries:
            yield to_record_batch(summaries)

    def to_record_batch(summaries: list[tuple]) -> pa.RecordBatch:
        conv_ids, *value_columns = zip(*summaries)
        return pa.record_batch(
            [pa.array(conv_ids, conv_ids[0].type), *map(pa.array, value_columns)],
            schema.names,
        )

    schema = (
        metrics_df.select("id", *metric_names)
        .schema.toNullable()
        .add("audit", "string")
        .add("repaired_sha256", "string")
    )
    sorted_df = metrics_df.repartition("id").sortWithinPartitions("id", "step")
    return sorted_df.mapInArrow(summarize, schema).withColumnRenamed("id", id_col)


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    return (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _encode_turn(fault: Column) -> Column:
    role_code = array_position(lit(list(trellis.ROLE_INITIALS)), left("role", lit(1)))
    usable_code = when(fault.isNull(), role_code).when(
        fault == "truncated", role_code + trellis.TRUNCATED
    )
    return usable_code.otherwise(trellis.UNUSABLE).cast("tinyint")


def _assign_spans(
    turns_df: DataFrame, chunk_turns: int | None, span_turns: int, span_bytes: int
) -> DataFrame:
    """Add ``span`` and, for multi-span conversations, the ``seen`` duplicate flag and the span's ``context``."""
    sizes_df = turns_df.groupBy("conversation").agg(
        count("*").alias("turns"), F.sum(text_byte_length("text")).alias("bytes")
    )
    turns_per_span = least(
        lit(span_turns), ceil(col("turns") * (span_bytes / (col("bytes") + 1)))
    )
    oversized_df = materialize(
        sizes_df.filter(col("turns") > turns_per_span).select(
            "conversation", turns_per_span.alias("fitting")
        )
    )
    # A single span can have any id, but a literal is constant-folded out of the window keys, causing an extra shuffle.
    single_span_cols = {
        "span": xxhash64("conversation"),
        "seen": lit(False),
        "context": lit(None).cast(_CONTEXT_SCHEMA),
    }
    if oversized_df.isEmpty():
        return turns_df.withColumns(single_span_cols)

    # Break ties between identical rows by input partition id. Materialize the row ids so they are stable across retries.
    sort_cols = ["conversation", "turn", "role", "text", "reader"]
    long_df = small_lookup_join(
        turns_df, oversized_df, ["conversation"], "inner"
    ).withColumn("reader", spark_partition_id())
    indexed_df = materialize(
        long_df.orderBy(*sort_cols).withColumn("place", monotonically_increasing_id())
    )
    content_hash = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    indexed_df = indexed_df.withColumns(
        {"span": expr("place div fitting"), "content": content_hash}
    )
    first_seen_df = indexed_df.groupBy("conversation", "content").agg(
        F.min("place").alias("place")
    )
    flagged_df = indexed_df.join(
        materialize(first_seen_df.select("place", lit(True).alias("is_first"))),
        "place",
        "left",
    )
    flagged_df = flagged_df.withColumn("seen", isnull("is_first"))
    multi_span_df = lookup_join(
        flagged_df,
        materialize(_compute_span_contexts(flagged_df, chunk_turns)),
        _SPAN_KEYS,
        "inner",
    )
    single_span_df = small_lookup_join(
        turns_df, oversized_df, ["conversation"], "left_anti"
    ).withColumns(single_span_cols)
    return single_span_df.unionByName(multi_span_df.select(*single_span_df.columns))


def _compute_span_contexts(flagged_df: DataFrame, chunk_turns: int | None) -> DataFrame:
    """Compute each span's boundary context: the cost-to-go at its end, and the state, role and turn before it.

    For some turn sequences the costs never become independent of the initial cost vector, and correcting
    those iteratively would take one Spark job per span. Instead, each span is evaluated speculatively
    for every possible cost vector, and the matching trial is selected.
    """

    def compute_trials(codes: np.ndarray) -> list[dict]:
        lengths = np.full(len(trellis.COST_VECTORS), len(codes))
        tiled_codes = np.tile(codes, len(trellis.COST_VECTORS))
        costs = trellis.backward_costs(
            tiled_codes, lengths, trellis.COST_VECTORS, chunk_turns
        )
        paths = [
            trellis.trace_best_path(tiled_codes, lengths, costs.behind, state)
            for state in trellis.STATES
        ]
        start_cost_ids = (
            (costs.opening[:, None] == trellis.COST_VECTORS).all(2).argmax(1)
        )
        exit_states = np.transpose(
            [path.after[len(codes) - 1 :: len(codes)] for path in paths]
        )
        step_counts = np.transpose(
            [segment_sums(_MOVE_LENGTHS[path.moves], lengths) for path in paths]
        )
        return [
            {"opening": o, "exits": e, "steps": s}
            for o, e, s in zip(
                start_cost_ids, exit_states.tolist(), step_counts.tolist()
            )
        ]

    def evaluate_spans(spans: pa.Array) -> pa.Array:
        fields = {
            "opening": pa.int32(),
            "exits": pa.list_(pa.int32()),
            "steps": pa.list_(pa.int64()),
        }
        return pa.array(
            [compute_trials(span.values.to_numpy()) for span in spans],
            pa.list_(pa.struct(fields)),
        )

    def stitch_spans(spans: pa.Table) -> pa.Table:
        spans, num_spans = spans.sort_by("span"), len(spans)
        start_cost_ids, *list_fields = (
            spans["trials"].combine_chunks().flatten().flatten()
        )
        start_cost_ids = start_cost_ids.to_numpy().reshape(num_spans, -1)
        exit_states, step_counts = (
            field.flatten().to_numpy().reshape(*start_cost_ids.shape, -1)
            for field in list_fields
        )
        end_cost_ids = np.zeros(num_spans, np.int32)
        entry_states = np.zeros(num_spans, np.int32)
        step_offsets = np.zeros(num_spans, np.int64)
        for span in range(num_spans - 1, 0, -1):
            end_cost_ids[span - 1] = start_cost_ids[span, end_cost_ids[span]]
        for span in range(num_spans - 1):
            trial_index = span, end_cost_ids[span], entry_states[span]
            entry_states[span + 1], step_offsets[span + 1] = (
                exit_states[trial_index],
                step_offsets[span] + step_counts[trial_index],
            )
        prev_span_fields = [
            spans[name].take([None, *range(num_spans - 1)]).combine_chunks()
            for name in ("initial", "turn")
        ]
        context_fields = [
            end_cost_ids,
            entry_states,
            step_offsets,
            np.arange(num_spans) == num_spans - 1,
            *prev_span_fields,
        ]
        context = pa.StructArray.from_arrays(
            context_fields, ["closing", "entry", "steps", "is_last", "initial", "turn"]
        )
        return spans.select(_SPAN_KEYS).append_column("context", context)

    codes = sort_array(
        collect_list(
            struct("place", _encode_turn(_classify_fault(col("seen"))).alias("code"))
        )
    )["code"]
    last_turn_aggs = max_by(left("role", lit(1)), "place").alias("initial"), F.max(
        "turn"
    ).alias("turn")
    spans_df = flagged_df.groupBy(*_SPAN_KEYS).agg(
        codes.alias("codes"), *last_turn_aggs
    )
    trials_df = spans_df.withColumn(
        "trials", arrow_udf(evaluate_spans, _TRIALS_SCHEMA)("codes")
    ).drop("codes")
    schema = spans_df.select(
        *_SPAN_KEYS, lit(None).cast(_CONTEXT_SCHEMA).alias("context")
    ).schema.toNullable()
    return trials_df.groupBy("conversation").applyInArrow(stitch_spans, schema)


def _annotate_turns(turns_df: DataFrame) -> DataFrame:
    """Partition turns by span, sort them within each span, and add their faults and trellis codes."""
    duplicate_window = Window.partitionBy(*_SPAN_KEYS, "role", "text").orderBy(
        "turn", "seen"
    )
    flagged_df = turns_df.repartition(*_SPAN_KEYS).withColumn(
        "seen", col("seen") | (row_number().over(duplicate_window) > 1)
    )
    sort_cols = ["turn", "role", "text", "seen"]
    context = col("context")
    span_window = Window.partitionBy(*_SPAN_KEYS).orderBy(*sort_cols)
    role_initial = left("role", lit(1))
    role_transition = concat(
        coalesce(lag(role_initial).over(span_window), context["initial"]), role_initial
    )
    annotation_cols = {
        "opens": row_number().over(span_window) == 1,
        "fault": _classify_fault(col("seen")),
        "illegal": coalesce(~role_transition.isin("su", "ua", "au"), lit(False)),
        "gaps": greatest(
            try_subtract(
                "turn", coalesce(lag("turn").over(span_window), context["turn"])
            )
            - 1,
            lit(0),
        ),
    }
    annotated_df = flagged_df.withColumns(annotation_cols).sortWithinPartitions(
        *_SPAN_KEYS, *sort_cols
    )
    defaults = {"closing": 0, "entry": trellis.START, "steps": 0, "is_last": True}
    return annotated_df.select(
        "conversation.id",
        "turn",
        "role",
        "text",
        *annotation_cols,
        _encode_turn(col("fault")).alias("code"),
        *(
            coalesce(context[name], lit(default)).alias(name)
            for name, default in defaults.items()
        ),
    )


def _rebatch_by_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that are split only at span boundaries."""
    buffered = []
    for batch in filter(len, batches):
        span_starts = np.flatnonzero(batch["opens"])
        if len(span_starts) and (buffered or span_starts[-1]):
            yield pa.Table.from_batches([*buffered, batch[: span_starts[-1]]])
            buffered, batch = [], batch[span_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _with_moves(spans: pa.Table, chunk_turns: int | None) -> pa.Table:
    """Add each turn's ``move`` (its edit codes), its starting ``state``, and the ``step`` of its first edit."""
    starts = np.flatnonzero(spans["opens"])
    codes = spans["code"].to_numpy()
    lengths = np.diff(starts, append=len(spans))
    end_cost_ids, entry_states, step_offsets, is_last = (
        spans[n].to_numpy()[starts] for n in ("closing", "entry", "steps", "is_last")
    )
    costs = trellis.backward_costs(
        codes, lengths, trellis.COST_VECTORS[end_cost_ids], chunk_turns
    )
    path = trellis.trace_best_path(codes, lengths, costs.behind, entry_states)

    last_turns = (starts + lengths - 1)[is_last]
    trailing_inserts = np.zeros(len(spans), np.int64)
    trailing_inserts[last_turns] = np.take(
        trellis.CLOSING_INSERTIONS, path.after[last_turns]
    )
    move_strings = pa.array(
        [move + "I" * num_inserts for num_inserts in range(3) for move in trellis.MOVES]
    )
    edit_offsets = lengths_to_offsets(_MOVE_LENGTHS[path.moves])[:-1]
    return (
        spans.append_column(
            "move",
            move_strings.take(path.moves + trailing_inserts * len(trellis.MOVES)),
        )
        .append_column("state", pa.array(path.before, pa.int32()))
        .append_column(
            "step",
            pa.array(
                edit_offsets + np.repeat(step_offsets - edit_offsets[starts], lengths)
            ),
        )
    )


def _explode_edits(moves_df: DataFrame) -> DataFrame:
    edit, position = col("edit"), col("place")
    # Every edit except a deletion emits a turn, which flips the expected role.
    emitted_turns = length(replace(left("move", position), lit("D")))
    expected_role = when(
        (col("state") == trellis.ASKED) == (emitted_turns % 2 == 0), "assistant"
    ).otherwise("user")
    edit_costs = create_map(
        *(lit(item) for pair in trellis.EDIT_COSTS.items() for item in pair)
    )
    keeps_truncated_turn = edit.isin("K", "R") & col("fault").eqNullSafe("truncated")
    return moves_df.select(
        "*", posexplode(split("move", "")).alias("place", "edit")
    ).select(
        "id",
        (col("step") + position).alias("step"),
        edit,
        (
            edit_costs[edit]
            + keeps_truncated_turn.cast("int") * trellis.TRUNCATION_COST
        ).alias("cost"),
        when(edit.isin("I", "R"), expected_role).otherwise(col("role")).alias("role"),
        when(edit == "I", "").otherwise(col("text")).alias("text"),
        *(
            when(edit != "I", col(name)).alias(name)
            for name in ("turn", "fault", "illegal", "gaps")
        ),
    )


def _iter_conversation_chunks(
    batches: Iterator[pa.RecordBatch], metric_names: list[str]
) -> Iterator[tuple]:
    """Yield ``(sequence number, id, metric sums, edit codes, lines)`` for each conversation in each batch."""
    sequence_number = 0
    for batch in filter(len, batches):
        is_first_step = batch["step"].to_numpy() == 0
        starts = np.union1d([0], np.flatnonzero(is_first_step))
        sums = np.add.reduceat(
            np.column_stack([batch[name].to_numpy() for name in metric_names]), starts
        )
        (edit_codes, _), (lines, offsets) = to_byte_buffer(
            batch["edit"]
        ), to_byte_buffer(batch["line"])
        for conv_id, chunk_sums, (start, end) in zip(
            batch["id"].take(starts), sums, pairwise([*starts.tolist(), len(batch)])
        ):
            sequence_number += bool(is_first_step[start])
            yield sequence_number, conv_id, chunk_sums, edit_codes[start:end], lines[
                offsets[start] : offsets[end]
            ]
