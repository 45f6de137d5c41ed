"""Distributed reads from and writes to a relational database over JDBC.

All statements are standard SQL, including ``MERGE``. The JDBC driver jar must be on Spark's classpath.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from streetbook.functions.codes import STREET_LENGTH
from streetbook.operators.relational import conform_to_schema
from streetbook.schema import Table
from streetbook.sinks.store import ConcurrentUpdateError

# Prefix of the connection settings: ``url``, ``connections`` and any JDBC property, such as ``user``.
JDBC_CONFIG_PREFIX = "spark.streetbook.jdbc."

_KEY_TYPE = "VARCHAR(32000)"
_MAX_UPLOAD_ATTEMPTS = 3
# Disable predicate pushdown, since a database may ignore case or trailing spaces, or refuse to compare long text.
_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "pushDownPredicate": "false",
}

# SQLSTATEs for a missing table in Derby, PostgreSQL, MySQL, Db2 and SQL Server, and the class for a duplicate key.
_TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42P01", "42S02", "42704", "S0002")
_CONSTRAINT_VIOLATION_SQLSTATE_CLASS = "23"

_LEASE_TABLE = "refresh_lease"
_LEASE_SECONDS = 12 * 3600


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``connections`` is the maximum number of concurrent tasks per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    lease: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the session's JDBC settings."""
        settings = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        if "url" not in settings:
            raise RuntimeError(
                f"set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach"
            )
        url = settings.pop("url")
        connections = settings.pop("connections", cls.connections)
        return cls(spark, url, settings, int(connections))

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL and returns the affected row count. All statements commit atomically."""
        with self._statement() as statement:
            yield statement.executeLargeUpdate

    @contextmanager
    def exclusively(self, lease_seconds: int = _LEASE_SECONDS) -> Iterator[Database]:
        """Yield a client holding the exclusive lease, or raise immediately if another run holds it.

        A crashed run's lease expires after ``lease_seconds``. A slow run that loses its lease can no longer commit.
        """
        holder_id = uuid.uuid4().hex
        now = int(time.time())
        if not self.has_table(_LEASE_TABLE):
            with self.transaction() as execute:
                execute(
                    f"CREATE TABLE {_LEASE_TABLE} (id INT NOT NULL PRIMARY KEY, holder CHAR(32), ends_at NUMERIC(12))"
                )
        try:
            with self.transaction() as execute:
                execute(f"DELETE FROM {_LEASE_TABLE} WHERE ends_at < {now}")
                execute(
                    f"INSERT INTO {_LEASE_TABLE} VALUES (1, '{holder_id}', {now + lease_seconds})"
                )
        except Py4JJavaError as error:
            if _get_sql_state(error).startswith(_CONSTRAINT_VIOLATION_SQLSTATE_CLASS):
                raise ConcurrentUpdateError(
                    f"another run holds the row in {_LEASE_TABLE}"
                ) from error
            raise
        try:
            yield replace(self, lease=holder_id)
        finally:
            with self.transaction() as execute:
                execute(f"DELETE FROM {_LEASE_TABLE} WHERE holder = '{holder_id}'")

    def confirm_lease(self, execute: Callable[[str], int]) -> None:
        """Abort the transaction if this run acquired the lease but no longer holds it."""
        if self.lease and not execute(
            f"UPDATE {_LEASE_TABLE} SET ends_at = ends_at + 1 WHERE holder = '{self.lease}'"
        ):
            raise ConcurrentUpdateError("the lease has lapsed and gone to another run")

    def has_table(self, table_name: str) -> bool:
        """Return whether a table exists. Errors other than a missing table are re-raised."""
        try:
            with self._statement() as statement:
                statement.executeQuery(f"SELECT 1 FROM {table_name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _get_sql_state(error) not in _TABLE_NOT_FOUND_SQLSTATES:
                raise
            return False
        return True

    def ensure(self, table: Table) -> None:
        """Create a table and an index on its key if the table doesn't exist."""
        if not self.has_table(table.name):
            self._create(table)
            with self.transaction() as execute:
                execute(
                    f"CREATE INDEX {table.name}_by_key ON {table.name} ({', '.join(map(quoted, _get_indexable_columns(table)))})"
                )

    def columns(self, table: Table) -> dict[str, str]:
        """Map each column to its quoted database identifier, which may differ in case."""
        db_columns = self.spark.read.jdbc(
            self.url, table.name, properties=self._options()
        ).columns
        identifiers = {name.lower(): quoted(name) for name in db_columns}
        return {column: identifiers[column] for column in table.columns}

    def read(self, table: Table, boundaries: Sequence[str] = ()) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first key column at the given ``boundaries``."""
        predicates = None
        if boundaries:
            key_column = self.columns(table)[table.keys[0]]
            predicates = [
                f"{key_column} < '{boundaries[0]}' OR {key_column} IS NULL",
                *(
                    f"{key_column} >= '{start}' AND {key_column} < '{end}'"
                    for start, end in pairwise(boundaries)
                ),
                f"{key_column} >= '{boundaries[-1]}'",
            ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self._options()
        )
        return conform_to_schema(df, _to_jdbc_table(table))

    def even_cuts(self, table: Table) -> str:
        """Build an aggregate of balanced partition boundaries for :meth:`read`. Digits sort alike in any collation."""
        numeric_key = (
            f"abs(try_cast(rpad({table.keys[0]}, {STREET_LENGTH}, '0') AS bigint))"
        )
        fractions = ", ".join(
            f"{n / self.connections}D" for n in range(self.connections)
        )
        quantiles = f"slice(percentile_approx({numeric_key}, array({fractions}), 1000), 2, {self.connections})"
        return f"coalesce(array_distinct(transform({quantiles}, n -> lpad(string(n), {STREET_LENGTH}, '0'))), array())"

    def count(self, table_name: str) -> int:
        """Return a table's row count, computed in the database."""
        with self._statement() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def staging_table(self, template: Table) -> Iterator[str]:
        """Create an empty staging table with the schema of ``template``, yield its name, and drop it on exit."""
        staging = replace(template, name=f"stage_{uuid.uuid4().hex[:20]}")
        self._create(staging)
        try:
            yield staging.name
        finally:
            with self.transaction() as execute:
                execute(f"DROP TABLE {staging.name}")

    def upload(self, df: DataFrame, expected_count: int, staging_name: str) -> None:
        """Load ``df`` into a :meth:`staging_table` and verify that it holds ``expected_count`` rows.

        Each task commits independently, so a task that is retried after its commit writes duplicates.
        If the row count doesn't match, the table is cleared and the upload is retried.
        """
        for _ in range(_MAX_UPLOAD_ATTEMPTS):
            df.write.jdbc(self.url, staging_name, "append", self._options())
            if self.count(staging_name) == expected_count:
                return
            with self.transaction() as execute:
                execute(f"DELETE FROM {staging_name}")
        raise RuntimeError(
            f"couldn't upload exactly {expected_count} rows to {staging_name}"
        )

    @contextmanager
    def _statement(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        jdbc_properties = getattr(jvm, "java.util.Properties")()
        for key, value in self.properties.items():
            jdbc_properties.setProperty(key, value)
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, jdbc_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _options(self) -> dict[str, str]:
        return {
            **_JDBC_OPTIONS,
            "numPartitions": str(self.connections),
            **self.properties,
        }

    def _create(self, table: Table) -> None:
        """Create a table through Spark, whose JDBC dialects know each database's unbounded text type."""
        empty_df = self.spark.sql(
            f"SELECT {', '.join(f'NULL AS {column}' for column in table.columns)} LIMIT 0"
        )
        key_types = ", ".join(
            f"{key} {_KEY_TYPE}"
            for key in _get_indexable_columns(table)
            if table.types[key] == "string"
        )
        type_options = {"createTableColumnTypes": key_types} if key_types else {}
        conform_to_schema(empty_df, _to_jdbc_table(table)).write.jdbc(
            self.url, table.name, "error", self._options() | type_options
        )


def quoted(column: str) -> str:
    """Quote a column name as a case-sensitive SQL identifier."""
    return f'"{column}"'


def _get_sql_state(error: Py4JJavaError) -> str:
    return (
        error.java_exception.getSQLState()
        if "getSQLState" in dir(error.java_exception)
        else None
    ) or ""


def _to_jdbc_table(table: Table) -> Table:
    """Return the table definition used in the database, where array columns are stored as strings."""
    return replace(table, ddl=table.ddl.replace("array<string>", "string"))


def _get_indexable_columns(table: Table) -> list[str]:
    """Return the short, non-null key columns. The others keep the database's unbounded text type."""
    short_columns = ("code", "code_ext", "status", "old_code", "new_code")
    return [
        key
        for key in table.keys
        if key in short_columns or table.types[key] != "string"
    ]


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session's JDBC settings.

    A local session without these settings falls back to an empty in-memory Derby database that is dropped on exit.
    It is embedded in Spark's JVM and opens no port.
    """
    if spark.conf.get(JDBC_CONFIG_PREFIX + "url", None) or not re.fullmatch(
        r"local(\[.*])?", spark.sparkContext.master
    ):
        yield Database.from_settings(spark)
        return
    getattr(spark._jvm, "java.lang.System").setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:streetbook-{uuid.uuid4().hex}"
    with Database(spark, url, {"create": "true"}).transaction():
        pass
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError), Database(
            spark, url, {"drop": "true"}
        ).transaction():
            pass
