"""The command line: one subcommand for each stage of the flow, and ``run`` for any job over a dataset."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream import model
from tillstream.plans import erasure
from tillstream.plans.catalog import discover_jobs
from tillstream.sources.dataset import FolderDatabase, stream_parquet
from tillstream.sources.exports import Cursor, IncrementalExport, export_database
from tillstream.sources.jdbc import JdbcDatabase, JdbcTable
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.synthetic import to_submissions, generate_transactions
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import FolderTopics, KafkaTopics, Topics
from tillstream.streaming import alerting, ingest, loading, moving, scoring, upgrading
from tillstream.streaming.runner import Schedule

_KAFKA_PREFIX = "kafka://"


class _Context:
    """The sources and destinations that the options of a command describe."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def topics(self) -> Topics:
        address = self.options.topics
        if address.startswith(_KAFKA_PREFIX):
            return KafkaTopics(self.spark, address.removeprefix(_KAFKA_PREFIX))
        return FolderTopics(self.spark, address, self.options.max_files)

    def source(self) -> DataFrame:
        if self.options.from_parquet:
            return stream_parquet(
                self.spark, self.options.from_parquet, self.options.max_files
            )
        return self.topics().stream(self.options.from_topic)

    def schedule(self) -> Schedule:
        return Schedule(self.options.checkpoint, self.options.every)

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry(
            self.spark, self.options.known_schemas, self.options.schemas
        )

    def database(self, option: str = "jdbc") -> JdbcDatabase:
        url = getattr(self.options, option)
        path = getattr(self.options, f"{option}_options")
        properties = json.loads(Path(path).read_text()) if path else {}
        return JdbcDatabase(
            self.spark, url, properties, text_type=self.options.text_type
        )

    def table(
        self, key: Sequence[str] = (), name: str | None = None
    ) -> JdbcTable | KeyedTable | AppendTable:
        name = name or self.options.table
        if self.options.jdbc:
            return JdbcTable(self.database(), name, key)
        return (
            KeyedTable(self.spark, name, key) if key else AppendTable(self.spark, name)
        )


def _generate(context: _Context) -> None:
    """Append made-up submissions to a Parquet folder, for load tests."""
    options = context.options
    made_up = generate_transactions(
        context.spark, options.rows, options.seed, tuple(options.amounts)
    )
    to_submissions(made_up).write.mode("append").parquet(options.output)


def _ingest(context: _Context) -> StreamingQuery:
    """Validate submissions and publish them as frames."""
    return ingest.start_ingest(
        context.source(), context.registry(), context.topics(), context.schedule()
    )


def _score(context: _Context) -> StreamingQuery:
    """Decode frames, flag large amounts and publish envelopes."""
    return scoring.start_scoring(
        context.source(),
        context.registry(),
        context.topics(),
        context.schedule(),
        threshold=context.options.threshold,
    )


def _alert(context: _Context) -> StreamingQuery:
    """Publish alerts for large amounts in frames or JSON messages."""
    source = context.source()
    topics = context.topics()
    schedule = context.schedule()
    if context.options.format == "json":
        return alerting.start_json_alerting(
            source, topics, schedule, threshold=context.options.threshold
        )
    return alerting.start_frame_alerting(
        source,
        context.registry(),
        topics,
        schedule,
        threshold=context.options.threshold,
    )


def _load(context: _Context) -> StreamingQuery:
    """Upsert envelopes into a keyed table, creating and widening it as needed."""
    options = context.options
    return loading.start_loading(
        context.source(),
        context.table(options.key),
        context.topics(),
        context.schedule(),
        fixed_types=(
            model.LOADED_SCHEMA if options.key == [model.KEY_COL] else StructType()
        ),
        keep_clashes=options.keep_clashes,
    )


def _append(context: _Context) -> StreamingQuery:
    """Append every sound frame to a table without a key."""
    return loading.start_append_load(
        context.source(),
        context.registry(),
        context.table(),
        context.topics(),
        context.schedule(),
    )


def _inspect(context: _Context) -> StreamingQuery:
    """Keep a table of the key, reason and payload of application dead letters."""
    return loading.start_dead_letter_inspection(
        context.source(), context.table(), context.schedule()
    )


def _export(context: _Context) -> None:
    """Publish a database's tables to topics: whole, or with --marks only their new rows."""
    options = context.options
    topics = context.topics()
    database = (
        context.database()
        if options.jdbc
        else FolderDatabase(context.spark, options.dataset)
    )
    if not options.marks:
        export_database(database, topics, options.prefix, enveloped=options.envelopes)
        return
    for table in database.tables():
        cursor = Cursor(options.id_column, options.changed_column or ())
        marks = f"{options.marks}/{table}"
        export = IncrementalExport(
            context.spark,
            topics,
            options.prefix + table,
            marks,
            cursor,
            options.envelopes,
            options.late_polls,
        )
        export.poll(database.read(table))


def _mirror(context: _Context) -> None:
    """Keep copies of tables in another database, publishing only their inserts, updates and deletes."""
    options = context.options
    keys = dict(copy.split("=") for copy in context.options.copy)
    copies = {
        name: context.table(key.split(","), options.into + name)
        for name, key in keys.items()
    }
    source = (
        context.database("from_jdbc")
        if options.from_jdbc
        else FolderDatabase(context.spark, options.dataset)
    )
    moving.mirror_tables(
        source, copies, context.topics(), options.prefix, options.checkpoint
    )


def _migrate(context: _Context) -> None:
    """Fill a new keyed table with stored payments, a backlog of frames and new submissions, in that order."""
    options, spark = context.options, context.spark
    streams = (
        stream_parquet(spark, path, options.max_files)
        for path in (options.backlog, options.submissions)
    )
    stored = spark.read.parquet(options.stored)
    table = context.table([model.KEY_COL])
    moving.migrate_payments(
        stored,
        *streams,
        context.registry(),
        context.topics(),
        table,
        options.checkpoint,
    )


def _upgrade(context: _Context) -> StreamingQuery:
    """Rewrite a topic of frames into another one, under one new schema."""
    options = context.options
    schema = Path(context.options.new_schema).read_text()
    return upgrading.start_schema_upgrade(
        context.source(),
        context.registry(),
        schema,
        context.topics(),
        options.to_topic,
        context.schedule(),
        subject=f"{options.from_topic}-value",
    )


def _erase(context: _Context) -> None:
    """Write a copy of a dataset without the payments of some users, and the list of what was removed."""
    options, spark = context.options, context.spark
    users = spark.read.text(options.users).toDF("user_id")
    erasure.erase(
        users, erasure.load_personal_data_tables(spark, options.dataset), options.output
    )


def _run(context: _Context) -> None:
    """Run a job over a dataset folder, and write or show its result."""
    options = context.options
    result = discover_jobs()[options.job](context.spark, options.dataset)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        handler, *, topics: bool = False, registry: bool = False, jdbc: bool = False
    ):
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        if topics:
            sub.add_argument(
                "--topics",
                required=True,
                help=f"a folder of topics, or {_KAFKA_PREFIX}HOST:PORT",
            )
            sub.add_argument(
                "--max-files", type=int, help="the most files that a micro-batch reads"
            )
        if registry:
            sub.add_argument(
                "--schemas", help="the folder in which schemas are registered"
            )
            sub.add_argument(
                "--known-schemas",
                help="a Parquet table of schemas registered elsewhere",
            )
        if jdbc:
            sub.add_argument("--jdbc", help="a JDBC URL")
            sub.add_argument(
                "--jdbc-options",
                help="a JSON file with the user, password and other JDBC options",
            )
            sub.add_argument(
                "--text-type",
                default="TEXT",
                help="the database's column type for text",
            )
        return sub

    def stage(
        handler, source: str | None, *, registry: bool = False, table: bool = False
    ):
        sub = command(handler, topics=True, registry=registry, jdbc=table)
        sub.add_argument(
            "--from-parquet",
            required=source is None,
            help="read this Parquet file or folder",
        )
        if source:
            sub.add_argument(
                "--from-topic",
                default=source,
                help="read this topic (default: %(default)s)",
            )
        sub.add_argument(
            "--checkpoint", required=True, help="where this job keeps its read position"
        )
        sub.add_argument(
            "--every", help="keep running at this interval, such as '10 seconds'"
        )
        if table:
            sub.add_argument(
                "--table",
                required=True,
                help="the table's folder, or with --jdbc its name",
            )
        return sub

    generate = command(_generate)
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--amounts",
        type=float,
        nargs=2,
        default=[5.0, 1000.0],
        metavar=("LOWEST", "HIGHEST"),
    )
    generate.add_argument("--output", required=True)

    stage(_ingest, None, registry=True)
    stage(_score, model.RAW_TOPIC, registry=True).add_argument(
        "--threshold", type=float, default=model.FLAG_THRESHOLD
    )
    alert = stage(_alert, model.RAW_TOPIC, registry=True)
    alert.add_argument("--format", choices=["frames", "json"], default="frames")
    alert.add_argument("--threshold", type=float, default=model.ALERT_THRESHOLD)
    load = stage(_load, model.CLEAN_TOPIC, table=True)
    load.add_argument(
        "--key",
        nargs="+",
        default=[model.KEY_COL],
        help="the fields of the payload that identify a row",
    )
    load.add_argument(
        "--keep-clashes",
        action="store_true",
        help="load a retyped extra field as NAME:TYPE",
    )
    stage(_append, model.RAW_TOPIC, registry=True, table=True)
    stage(_inspect, model.APPLICATION_ERRORS_TOPIC, table=True)

    export = command(_export, topics=True, jdbc=True)
    export.add_argument(
        "--dataset", help="a folder of Parquet tables, if there is no --jdbc"
    )
    export.add_argument(
        "--prefix", required=True, help="what precedes the table's name in its topic's"
    )
    export.add_argument(
        "--marks",
        help="the folder that remembers how far each table has been published",
    )
    export.add_argument(
        "--envelopes",
        action="store_true",
        help="send each row with its schema, for 'load'",
    )
    export.add_argument("--id-column", default="id")
    export.add_argument(
        "--changed-column",
        action="append",
        help="a time column that also marks edited rows as new",
    )
    export.add_argument(
        "--late-polls",
        type=int,
        default=0,
        help="for how many polls gaps between ids stay open",
    )

    mirror = command(_mirror, topics=True, jdbc=True)
    origin = mirror.add_mutually_exclusive_group(required=True)
    origin.add_argument("--dataset", help="the folder of Parquet tables to copy from")
    origin.add_argument("--from-jdbc", help="the JDBC URL of the database to copy from")
    mirror.add_argument(
        "--from-jdbc-options",
        help="a JSON file with the JDBC options for that database",
    )
    mirror.add_argument("--copy", nargs="+", required=True, metavar="TABLE=KEY[,KEY]")
    mirror.add_argument(
        "--prefix", required=True, help="what precedes the table's name in its topic's"
    )
    mirror.add_argument(
        "--into",
        default="",
        help="what precedes the table's name in its copy's folder or name",
    )
    mirror.add_argument(
        "--checkpoint", required=True, help="where digests and read positions are kept"
    )

    migrate = command(_migrate, topics=True, registry=True, jdbc=True)
    for source in "stored", "backlog", "submissions":
        migrate.add_argument(
            f"--{source}", required=True, help="a Parquet file or folder"
        )
    migrate.add_argument(
        "--table", required=True, help="the new table's folder, or with --jdbc its name"
    )
    migrate.add_argument(
        "--checkpoint", required=True, help="where the stages keep their read positions"
    )

    upgrade = stage(_upgrade, model.RAW_TOPIC, registry=True)
    upgrade.add_argument(
        "--new-schema", required=True, help="a file with the Avro schema"
    )
    upgrade.add_argument("--to-topic", required=True)

    erase = command(_erase)
    erase.add_argument(
        "--dataset",
        required=True,
        help="a folder with one <table>.parquet for each table",
    )
    erase.add_argument(
        "--users", required=True, help="a text file with one user id on each line"
    )
    erase.add_argument("--output", required=True, help="the folder for the copies")

    run = command(_run)
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--dataset",
        required=True,
        help="a folder with one <table>.parquet for each table",
    )
    run.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    query = options.handler(
        _Context(SparkSession.builder.appName("tillstream").getOrCreate(), options)
    )
    if query:
        query.awaitTermination()
