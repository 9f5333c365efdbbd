"""Last stage: load a topic into a table, on Parquet or over JDBC."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.field_types import kind_of, type_of
from tillstream.functions.messages import (
    arrival_order,
    header,
    make_headers,
    messages_in_place,
    place_columns,
)
from tillstream.model import (
    ACTION_HEADER,
    DATABASE_ERRORS,
    HEADERS,
    LOADED,
    ORDERED_MESSAGE,
    PROCESSING_ERRORS,
    RAW_SUBJECT,
    conform,
)
from tillstream.operators import envelopes, quarantine
from tillstream.operators.frames import decode_frames, frame_schemas
from tillstream.operators.joins import lookup_small
from tillstream.sources.files import SMALL_ROW_GROUPS
from tillstream.sources.jdbc import JdbcTable
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.scratch import materialize, scratch_scope
from tillstream.sources.sparse import field_id
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, cached, start

# The header in which a dead letter names the constraint of the database that it broke.
CONSTRAINT_HEADER = "tillstream.constraint"

_ARRIVAL = ["epoch", "offset", "partition"]
# Of more new fields than this in one batch, only those that this share of its messages declare get columns.
_FEW_FIELDS, _COMMON_SHARE = 16, 0.1


class _Layout(NamedTuple):
    """Where the fields of a batch go.

    ``columns`` has the kind of each declared field that has or gets a column, and ``disputed`` those
    of them that some message declares otherwise. Every sound message declares the ``universal`` ones
    with that kind. The flags say whether there is anything else.
    """

    columns: dict[str, str]
    disputed: dict[str, str]
    universal: set[str]
    has_sparse: bool
    has_deletes: bool
    has_faults: bool


def refused_letters(
    screened: DataFrame, error_topic: str = DATABASE_ERRORS
) -> DataFrame:
    """The dead letters for the messages in which :func:`~tillstream.operators.envelopes.screen` found a fault."""
    return messages_in_place(
        screened.filter(isnotnull("fault")), quarantine.sink_letter(error_topic)
    )


def load_envelopes(
    messages: DataFrame,
    table: KeyedTable | JdbcTable,
    topics: Topics,
    delivery: str | None = None,
    *,
    fixed_types: StructType = LOADED,
    error_topic: str = DATABASE_ERRORS,
    keep_clashes: bool = False,
    max_columns: int = 200,
) -> None:
    """Upsert a batch of envelopes by the table's key, and quarantine each one that cannot be loaded.

    Each field takes its value from the key's last message that declares it, and the table gains every
    field that appears, under its own name and type. A message whose action header says ``delete``
    removes its key. No message stops the load: it is refused if it is unsound, has no key, gives a
    field another type, breaks a constraint of the table, or holds a value that the database turns down.

    :param fixed_types: the types that fields must have even while the table lacks their columns.
    :param keep_clashes: load a field outside ``fixed_types`` whose type clashes with the table's as
        ``<name>:<type>``, instead of refusing the message.
    :param max_columns: the width from which new fields are stored as sparse cells. So are rare fields,
        and those of a message that is wider than this by itself. They are read like any other.
    """
    table.forget_if_dropped()
    target = table.definition()
    known = StructType(
        [*target, *(field for field in fixed_types if field.name not in target.names)]
    )
    binding = [
        field
        for field in known
        if not keep_clashes or field.name in (*fixed_types.names, *table.key)
    ]
    messages = conform(messages, ORDERED_MESSAGE)
    arrival = arrival_order(messages)
    deletes = header(ACTION_HEADER).eqNullSafe("delete")
    heads = envelopes.common_heads(messages)
    screened = envelopes.screen(messages, StructType(binding), table.key, heads)
    screened = screened.withColumns(
        {"deletes": deletes, **{part: arrival[part] for part in _ARRIVAL}}
    )
    violation = when(~col("deletes"), envelopes.violation(target))
    with scratch_scope():
        # Unwrapped, a batch is some ten times the size of its files. In a cache, every later step would read
        # all of that, in the tasks of the first. Files are compressed, split anew and read by column.
        stripped = envelopes.strip_heads(
            screened.withColumn("fault", coalesce("fault", violation)), heads
        )
        screened = envelopes.restore_heads(
            materialize(stripped, **SMALL_ROW_GROUPS), heads
        )
        layout = _lay_out(screened, table, known, keep_clashes, max_columns)
        judged = (
            _write(screened, layout, table, target, delivery, keep_clashes)
            if layout.columns
            else screened
        )
        if layout.has_faults or judged is not screened:
            topics.publish(refused_letters(judged, error_topic), delivery)


def start_loading(
    messages: DataFrame,
    table: KeyedTable | JdbcTable,
    topics: Topics,
    schedule: Schedule,
    **options,
) -> StreamingQuery:
    """Run :func:`load_envelopes`, with its ``options``, on a stream. The table is created if it is missing."""
    return start(
        messages,
        lambda batch, delivery: load_envelopes(
            batch, table, topics, delivery, **options
        ),
        schedule,
    )


def start_appending(
    messages: DataFrame,
    registry: SchemaRegistry,
    table: AppendTable | JdbcTable,
    topics: Topics,
    schedule: Schedule,
    *,
    subject: str = RAW_SUBJECT,
    error_topic: str = PROCESSING_ERRORS,
) -> StreamingQuery:
    """Append every sound frame of a stream to a table without a key, and quarantine the rest."""
    schemas = frame_schemas(registry, subject)
    sound = col("fault").isNull()

    def write(batch: DataFrame, delivery: str) -> None:
        versions = schemas(batch)
        names = [field.name for field in versions[-1].fields]
        letter = when(~sound, quarantine.decode_letter(error_topic)).alias("letter")
        with cached(
            decode_frames(batch, versions).select(*place_columns(batch), *names, letter)
        ) as decoded:
            table.append(
                decoded.filter(col("letter").isNull()).select(*names), delivery
            )
            topics.publish(
                messages_in_place(decoded.filter(isnotnull("letter")), col("letter")),
                delivery,
            )

    return start(messages, write, schedule)


def start_inspection(
    letters: DataFrame, table: AppendTable | JdbcTable, schedule: Schedule
) -> StreamingQuery:
    """Keep a table of the key, reason and original payload of each application dead letter."""
    return start(quarantine.inspect(letters), table.append, schedule)


def _sound(screened: DataFrame) -> DataFrame:
    return screened.filter(isnull("fault"))


def _lay_out(
    screened: DataFrame,
    table: KeyedTable | JdbcTable,
    known: StructType,
    keep_clashes: bool,
    max_columns: int,
) -> _Layout:
    """Decide which fields get columns. Only their names reach the driver; of two kinds, the first to arrive holds."""
    # A faulty message counts as declaring one field without a name, so that the same pass shows whether there is any.
    names, kinds = (
        expr(f"IF(fault IS NULL, {own}, array(NULL)) AS {own}")
        for own in ("field_names", "field_types")
    )
    shapes = screened.groupBy(names, kinds, "deletes").agg(
        F.min(struct(*_ARRIVAL)).alias("since"), count("*").alias("messages")
    )
    declared = shapes.selectExpr(
        "*",
        "size(field_names) AS width",
        "posexplode(arrays_zip(field_names, field_types))",
    )
    summary = {
        "kind": "min(struct(since, col.field_types AS kind)).kind",
        "is_disputed": "min(col.field_types) != max(col.field_types)",
        "place": "max(pos)",
        "messages": "sum(messages)",
        "declarers": "sum(IF(array_position(field_names, col.field_names) = pos + 1, messages, 0))",
        "is_wanted": f"min(width) <= {max_columns}",
        "deletes": "bool_or(deletes)",
    }
    fields = declared.groupBy(col("col.field_names").alias("name")).agg(
        *(expr(f"{value} AS {name}") for name, value in summary.items())
    )
    if table.sparse.exists():
        settled = (
            table.sparse.catalog.read()
            .select("name", lit(True).alias("is_sparse"))
            .distinct()
        )
        fields = fields.join(settled, "name", "left").withColumn(
            "is_wanted", expr("is_wanted AND isnull(is_sparse)")
        )
    taken = {*known.names, *table.key}
    ranking = (
        col("name").isin(*taken).desc_nulls_first(),
        desc("is_wanted"),
        desc("messages"),
        "place",
        "name",
    )
    found = fields.orderBy(*ranking).take(len(taken) + max_columns + _FEW_FIELDS + 2)
    ranked = [field for field in found if field.name is not None]

    wanted = [field for field in ranked if field.is_wanted and field.name not in taken]
    for field in wanted:
        is_worth_it = len(
            wanted
        ) <= _FEW_FIELDS or field.messages >= _COMMON_SHARE * max(
            f.messages for f in ranked
        )
        if (
            is_worth_it
            and len(taken) < max_columns
            and table.takes_column(field.name, taken)
        ):
            taken.add(field.name)
    placed = sorted(
        (field for field in ranked if field.name in taken),
        key=lambda field: (field.place, field.name),
    )
    columns = {
        f.name: kind_of(known[f.name].dataType) if f.name in known.names else f.kind
        for f in placed
    }
    clashing = {
        f.name: columns[f.name]
        for f in placed
        if f.is_disputed or f.kind != columns[f.name]
    }
    disputed = {
        name: kind
        for name, kind in clashing.items()
        if not keep_clashes or name in table.key
    }
    has_sparse = len(placed) < len(ranked) or len(disputed) < len(clashing)
    # Every sound message declares the key.
    sound = max((field.declarers for field in ranked), default=0)
    universal = {
        field.name
        for field in placed
        if field.declarers == sound and field.name not in clashing
    }
    has_deletes = any(field.deletes for field in ranked)
    return _Layout(
        columns, disputed, universal, has_sparse, has_deletes, len(ranked) < len(found)
    )


def _write(
    screened: DataFrame,
    layout: _Layout,
    table: KeyedTable | JdbcTable,
    target: StructType,
    delivery: str | None,
    keep_clashes: bool,
) -> DataFrame:
    """Write the catalog, the columns and the cells, and return ``screened``, or a copy with the faults found.

    The catalog goes first, so that a batch which is replayed after a stop is laid out as before.
    """
    if layout.disputed:
        conflict = when(envelopes.contradicts(layout.disputed), "column_conflict")
        screened = screened.withColumn("fault", coalesce("fault", conflict))
    kinds = {name: kind for name, kind in layout.columns.items() if kind != "other"}
    values = {
        name: envelopes.field_value(name, type_of(kind)) for name, kind in kinds.items()
    }
    sets = {
        name: envelopes.declares(name, kind)
        for name, kind in kinds.items()
        if name not in table.key
    }
    key = [
        values[name].alias(neutral)
        for name, neutral in zip(table.key, table.sparse.key)
    ]
    deletes = col("deletes")
    if layout.has_deletes:
        values = {
            field.name: lit(None).cast(field.dataType) for field in target
        } | values
        for name in values.keys() - set(table.key):
            values[name], sets[name] = when(~deletes, values[name]), deletes | sets.get(
                name, lit(False)
            )
    sets = {
        name: condition
        for name, condition in sets.items()
        if name not in layout.universal
    }

    def cells(messages: DataFrame) -> DataFrame:
        updates = _sound(messages).filter(~deletes)
        return updates.select(
            *key, *_ARRIVAL, inline(envelopes.other_fields(kinds))
        ).select("*", field_id())

    if layout.has_sparse:
        screened = _refuse(
            screened, _register(cells(screened), table, layout, keep_clashes)
        )
    options = {
        "columns": values,
        "order": _ARRIVAL,
        "sets": sets,
        "deleted": deletes if layout.has_deletes else None,
    }
    if (
        refused := table.upsert(
            _sound(screened), delivery, skip_refused=True, **options
        )
    ) is not None:
        screened = _refuse(screened, refused)
    if layout.has_sparse or (layout.has_deletes and table.sparse.exists()):
        deletions = (
            _sound(screened).filter(deletes).select(*key, *_ARRIVAL)
            if layout.has_deletes
            else None
        )
        table.sparse.write(cells(screened), delivery, _ARRIVAL, deletions)
    return screened


def _register(
    cells: DataFrame, table: KeyedTable | JdbcTable, layout: _Layout, keep_clashes: bool
) -> DataFrame:
    """Enter the fields of ``cells`` in the table's catalog, and return the messages with a cell that it cannot take."""
    too_long = (
        table.is_too_long(col("text"))
        | table.is_too_long(concat_ws(":", "name", "kind"))
    ).eqNullSafe(True)
    declared = cells.filter(~too_long).select(
        "name", "kind", struct(*_ARRIVAL, "place").alias("since")
    )
    table.sparse.register(declared, layout.columns, keep_clashes)
    entered = table.sparse.catalog.read().select(
        "field_id", lit(True).alias("is_entered")
    )
    reason = when(too_long, "too_long").when(isnull("is_entered"), "column_conflict")
    refused = lookup_small(cells, entered, ["field_id"]).filter(reason.isNotNull())
    return refused.groupBy(*_ARRIVAL).agg(
        F.min(reason).alias("reason"), lit(None).cast("string").alias("constraint")
    )


def _refuse(screened: DataFrame, refused: DataFrame) -> DataFrame:
    """Give the messages at the places of ``refused`` its ``reason`` as their fault, and note the ``constraint``."""
    if (refused := materialize(refused)).isEmpty():
        return screened
    noted = concat(
        coalesce("headers", array().cast(HEADERS)),
        make_headers({CONSTRAINT_HEADER: col("constraint")}),
    )
    changed = {
        "fault": coalesce("fault", "reason"),
        "headers": when(isnull("constraint"), col("headers")).otherwise(noted),
    }
    return (
        lookup_small(screened, refused, _ARRIVAL)
        .withColumns(changed)
        .drop("reason", "constraint")
    )
