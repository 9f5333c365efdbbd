"""JDBC database access: catalog metadata, partitioned table reads, and staging tables for writes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import encode, lit
from pyspark.sql.types import DecimalType, StructField, StructType

from tillstream.functions.common import backticked
from tillstream.model import FINITE_ONLY, MAX_LENGTH
from tillstream.sources.files import generate_unique_name

# Hidden table that records the Spark type of each column with no exact SQL equivalent.
TYPE_METADATA_TABLE = "_column_types"
ANNOTATED_TYPES = ("tinyint", "smallint", "timestamp_ntz")

# SQLSTATE classes caused by invalid data: data exceptions and constraint violations.
_REJECTION_SQLSTATE_CLASSES = ("22", "23")
# SQLSTATE class for an unknown or inaccessible table.
_UNKNOWN_OBJECT_SQLSTATE_CLASS = "42"
_DERBY_URL_PREFIX = "jdbc:derby:"
# Databases whose floating-point columns support NaN and infinity, and those that measure text length in UTF-16.
_NON_FINITE_URL_PREFIXES = ("jdbc:postgresql:", "jdbc:h2:", "jdbc:oracle:")
_UTF16_URL_PREFIXES = (_DERBY_URL_PREFIX, "jdbc:h2:")
_SORTABLE_TEXT_TYPE_PATTERN = re.compile("(var|bp|n|nvar)?char|text", re.IGNORECASE)

_SQL_TYPES = {
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "boolean": "BOOLEAN",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}

# JDBC has no API for listing CHECK constraints. These queries take a schema name and a table name.
_STANDARD_CHECK_CONSTRAINTS_SQL = """SELECT k.CONSTRAINT_NAME, k.CHECK_CLAUSE FROM INFORMATION_SCHEMA.CHECK_CONSTRAINTS k
    JOIN INFORMATION_SCHEMA.TABLE_CONSTRAINTS c
        ON c.CONSTRAINT_SCHEMA = k.CONSTRAINT_SCHEMA AND c.CONSTRAINT_NAME = k.CONSTRAINT_NAME
    WHERE c.TABLE_SCHEMA = ? AND c.TABLE_NAME = ?"""
_DERBY_CHECK_CONSTRAINTS_SQL = """SELECT c.CONSTRAINTNAME, k.CHECKDEFINITION FROM SYS.SYSCHECKS k
    JOIN SYS.SYSCONSTRAINTS c ON c.CONSTRAINTID = k.CONSTRAINTID
    JOIN SYS.SYSTABLES t ON t.TABLEID = c.TABLEID JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID
    WHERE s.SCHEMANAME = ? AND t.TABLENAME = ?"""
# Derby reports the backing index of a UNIQUE constraint as non-unique if its columns are nullable.
_DERBY_UNIQUE_CONSTRAINTS_SQL = """SELECT g.CONGLOMERATENAME, c.CONSTRAINTNAME FROM SYS.SYSKEYS k
    JOIN SYS.SYSCONGLOMERATES g ON g.CONGLOMERATEID = k.CONGLOMERATEID
    JOIN SYS.SYSCONSTRAINTS c ON c.CONSTRAINTID = k.CONSTRAINTID
    JOIN SYS.SYSTABLES t ON t.TABLEID = c.TABLEID JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID
    WHERE s.SCHEMANAME = ? AND t.TABLENAME = ?"""


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


class ColumnMetadata(NamedTuple):
    """Catalog metadata for a column. ``size`` is 0 if unspecified, and ``default`` is a SQL expression."""

    jdbc_type: int
    size: int
    nullable: bool
    default: str | None
    generated: bool


class JdbcDatabase:
    """A JDBC database. ``properties`` holds credentials and other options for Spark's JDBC source.

    :param connections: maximum number of tasks that read or write concurrently.
    :param text_type: SQL type for string columns, for databases that do not support ``TEXT``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        text_type: str = "TEXT",
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.text_type = text_type
        self.holds_non_finite = url.startswith(_NON_FINITE_URL_PREFIXES)

    def tables(self, hidden: bool = False) -> list[str]:
        """List the tables now in the connection's current schema. Names that start with ``_`` are hidden."""
        rows = self.metadata("getTables", "%", [None], "TABLE_NAME", "TABLE_TYPE")
        return sorted(
            name
            for name, table_type in rows
            if table_type in ("TABLE", "BASE TABLE") and (hidden or name[0] != "_")
        )

    def schema(self, name: str) -> StructType:
        """Return a table's schema without reading any rows."""
        return self._reader(name).load().schema

    def definition(self, name: str) -> StructType:
        """Return :meth:`schema` annotated with the database's nullability, length and finiteness constraints."""
        columns = self.columns(name)

        def add_constraints(field: StructField) -> StructField:
            column = columns[field.name]
            dtype = field.dataType.simpleString()
            limits = {}
            if dtype == "string" and column.size:
                limits[MAX_LENGTH] = column.size
            if dtype in ("double", "float") and not self.holds_non_finite:
                limits[FINITE_ONLY] = True
            is_optional = (
                column.nullable or column.default is not None or column.generated
            )
            return StructField(field.name, field.dataType, is_optional, limits)

        return StructType(list(map(add_constraints, self.schema(name))))

    def columns(self, name: str) -> dict[str, ColumnMetadata]:
        fields = (
            "DATA_TYPE",
            "COLUMN_SIZE",
            "IS_NULLABLE",
            "COLUMN_DEF",
            "IS_AUTOINCREMENT",
            "IS_GENERATEDCOLUMN",
        )
        rows = self.metadata(
            "getColumns", name, ["%"], "TABLE_NAME", "COLUMN_NAME", *fields
        )
        columns = {}
        for table, column, jdbc_type, size, nullable, default, *generated_flags in rows:
            if table == name:
                is_generated = "YES" in generated_flags
                columns[column] = ColumnMetadata(
                    int(jdbc_type),
                    max(int(size or 0), 0),
                    nullable != "NO",
                    None if is_generated else default,
                    is_generated,
                )
        return columns

    def checks(self, name: str) -> list[list[str | None]]:
        """Return the name and clause of each CHECK constraint, or an empty list if the catalog does not expose them."""
        query = (
            _DERBY_CHECK_CONSTRAINTS_SQL
            if self.url.startswith(_DERBY_URL_PREFIX)
            else _STANDARD_CHECK_CONSTRAINTS_SQL
        )
        try:
            return self._rows(query, self._current_schema(), name)
        except Exception as error:
            if self._has_state(error, _UNKNOWN_OBJECT_SQLSTATE_CLASS):
                return []
            raise

    def unique_indexes(self, name: str) -> dict[str, list[str]]:
        """Return the columns of each unique index or constraint, excluding expression and partial indexes."""
        constraints = {}
        indexes = {}
        columns = self.columns(name)
        if self.url.startswith(_DERBY_URL_PREFIX):
            constraints = dict(
                self._rows(_DERBY_UNIQUE_CONSTRAINTS_SQL, self._current_schema(), name)
            )
        fields = ("INDEX_NAME", "COLUMN_NAME", "NON_UNIQUE", "FILTER_CONDITION")
        for index, column, non_unique, filter_condition in self.metadata(
            "getIndexInfo", name, [False, True], *fields
        ):
            if (
                index
                and not filter_condition
                and (index in constraints or non_unique.lower() in ("false", "f", "0"))
            ):
                indexes.setdefault(constraints.get(index, index), []).append(column)
        return {
            index: index_cols
            for index, index_cols in indexes.items()
            if columns.keys() >= {*index_cols}
        }

    def longest_name(self) -> int:
        """Return the maximum column name length in bytes, or 0 if there is no limit."""
        with self._connection() as connection:
            return connection.getMetaData().getMaxColumnNameLength()

    def is_too_long(self, text: Column, size: int = 0) -> Column:
        """Check whether ``text`` exceeds ``size`` or the length of ``text_type``. A cast would silently truncate it."""
        limits = [
            limit
            for limit in (size, *map(int, re.findall(r"\((\d+)\)", self.text_type)))
            if limit
        ]
        length = (
            F.length(encode(text, "UTF-16BE")) / 2
            if self.url.startswith(_UTF16_URL_PREFIXES)
            else F.length(text)
        )
        return length > min(limits) if limits else lit(False)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result as a DataFrame."""
        options = {
            "fetchsize": "10000",
            **self.properties,
            "url": self.url,
            "query": statement,
        }
        return self.spark.read.format("jdbc").options(**options).load()

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first integer or time column, or else its text key.

        Filters on the result are pushed down to the database.
        """
        df = self._reader(name).load()
        range_cols = [
            column
            for column, dtype in df.dtypes
            if dtype in ("int", "bigint", "date", "timestamp")
        ]
        if not range_cols:
            if not (predicates := self._text_ranges(name)):
                return df
            return self.spark.read.jdbc(
                self.url,
                quoted(name),
                predicates=predicates,
                properties=self._read_options(name),
            )
        column = quoted(range_cols[0])
        low, high = self.first_row(
            f"SELECT MIN({column}), MAX({column}) FROM {quoted(name)}", 2
        )
        if low is None:
            return df
        return self._reader(name).load(
            partitionColumn=range_cols[0],
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        )

    def _text_ranges(self, name: str) -> list[str]:
        """Build predicates that partition a table evenly on its first key column, or else its first sortable text column."""
        keys = self.metadata("getPrimaryKeys", name, [], "KEY_SEQ", "COLUMN_NAME")
        columns = self.metadata(
            "getColumns", name, ["%"], "TABLE_NAME", "COLUMN_NAME", "TYPE_NAME"
        )
        text_cols = [
            c
            for table, c, type_name in columns
            if table == name and _SORTABLE_TEXT_TYPE_PATTERN.match(type_name)
        ]
        candidates = [
            column for key_seq, column in keys if key_seq == "1" and column in text_cols
        ] or text_cols
        if not candidates:
            return []
        column = quoted(candidates[0])
        table = quoted(name)
        count = int(self.first_row(f"SELECT COUNT({column}) FROM {table}", 1)[0])
        sorted_query = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        offsets = (
            sorted({count * i // self.connections for i in range(1, self.connections)})
            if count
            else []
        )
        values = (
            self.first_row(
                f"{sorted_query} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY", 1
            )[0]
            for offset in offsets
        )
        # Backslash escaping in literals varies by database, so values that contain one are not used as bounds.
        bounds = [
            literal(value)
            for value in dict.fromkeys(values)
            if value and "\\" not in value
        ]
        if not bounds:
            return []
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]

    def _current_schema(self) -> str:
        with self._connection() as connection:
            return connection.getSchema()

    def _read_options(self, name: str) -> dict[str, str]:
        type_overrides = []
        if self.metadata("getTables", TYPE_METADATA_TABLE, [None], "TABLE_NAME"):
            type_overrides = self._rows(
                f'SELECT "column", "type" FROM {quoted(TYPE_METADATA_TABLE)} WHERE "table" = ?',
                name,
            )
        custom_schema = ", ".join(
            f"{backticked(column)} {dtype}" for column, dtype in type_overrides
        )
        return {"fetchsize": "10000", "customSchema": custom_schema, **self.properties}

    def _reader(self, name: str):
        return self.spark.read.format("jdbc").options(
            **self._read_options(name), url=self.url, dbtable=quoted(name)
        )

    def _rows(self, query: str, *params: str) -> list[list[str | None]]:
        """Fetch a small result set, such as a catalog lookup or an aggregate, as strings."""
        with self._connection() as connection:
            statement = connection.prepareStatement(query)
            rows = []
            for i, param in enumerate(params, 1):
                statement.setString(i, param)
            result_set = statement.executeQuery()
            num_columns = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append([result_set.getString(i + 1) for i in range(num_columns)])
        return rows

    def first_row(self, query: str, num_columns: int) -> list[str | None]:
        return next(iter(self._rows(query)), [None] * num_columns)

    def metadata(
        self, method: str, table: str, extra_args: list, *columns: str
    ) -> list[list[str | None]]:
        """Call a JDBC ``DatabaseMetaData`` ``method`` for a table and return the given ``columns`` of the result."""
        with self._connection() as connection:
            result_set = getattr(connection.getMetaData(), method)(
                None, connection.getSchema(), table, *extra_args
            )
            rows = []
            while result_set.next():
                rows.append([result_set.getString(column) for column in columns])
        return rows

    def refuses_a_value(self, error: Exception) -> bool:
        """Return whether a write failed because of its data rather than the connection or the statement."""
        return self._has_state(error, _REJECTION_SQLSTATE_CLASSES)

    def _has_state(
        self, error: Exception, sqlstate_classes: str | tuple[str, ...]
    ) -> bool:
        cause = getattr(error, "java_exception", None) or getattr(
            error, "_origin", None
        )
        while cause is not None:
            is_sql_exception = is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            )
            if is_sql_exception and (cause.getSQLState() or "").startswith(
                sqlstate_classes
            ):
                return True
            cause = cause.getCause()
        return False

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def sql_type(self, field: StructField) -> str:
        dtype = field.dataType.simpleString()
        dialect_types = {
            "string": self.text_type,
            "binary": "BYTEA" if self.url.startswith("jdbc:postgresql:") else "BLOB",
        }
        return (
            dtype.upper()
            if isinstance(field.dataType, DecimalType)
            else (_SQL_TYPES | dialect_types)[dtype]
        )

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its quoted name, and drop the table on exit."""
        name = quoted(f"_staging_{generate_unique_name()}")
        options = {
            "batchsize": "10000",
            **self.properties,
            "url": self.url,
            "dbtable": name,
        }
        df.limit(0).write.format("jdbc").options(**options).save()
        try:
            df.write.format("jdbc").options(
                **options, numPartitions=self.connections
            ).mode("append").save()
            yield name
        finally:
            self.execute(f"DROP TABLE {name}")

    @contextmanager
    def _connection(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
