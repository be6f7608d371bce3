"""JDBC database access and the database-backed result store."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import cached, is_local, create_local_dataframe, new_work_dir
from aspectflow.functions.clock import to_naive_utc
from aspectflow.schema import PRED_COLUMNS, RESULTS_SCHEMA

JDBC_URL_CONF_KEY = "spark.aspectflow.jdbc.url"
RESULT_TABLE = "sentiment_analysis"

# A batch's ids are looked up with one range per id block, using the smallest block size that fits _MAX_RANGES.
_BLOCK_BITS, _MAX_RANGES = (24, 40, 56), 256

_MAX_APPEND_ATTEMPTS = 3

# SQLSTATE codes for "table not found" in PostgreSQL, Derby and ODBC-style databases.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42S02")


@dataclass(frozen=True)
class Database:
    """JDBC database client. Read and write errors propagate to the caller.

    ``properties`` are JDBC properties such as ``user``, ``password`` and ``driver``. ``max_connections`` limits how
    many tasks connect to the database concurrently.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Connect as ``spark.aspectflow.jdbc.url`` and ``.maxConnections`` say; other settings there are properties."""
        prefix = JDBC_URL_CONF_KEY.removesuffix("url")
        conf_keys = [key for key in spark.conf.getAll if key.startswith(prefix)]
        settings = {key.removeprefix(prefix): spark.conf.get(key) for key in conf_keys}
        if "url" not in settings:
            raise RuntimeError(
                f"set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
            )
        url = settings.pop("url")
        max_connections = int(settings.pop("maxConnections", cls.max_connections))
        return cls(spark, url, settings, max_connections)

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> Self:
        """Create a client for a local embedded Derby database. It needs no server, but only one process can open it."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot share an embedded database; set {JDBC_URL_CONF_KEY}"
            )
        if urlparse(db_dir).scheme not in ("", "file"):
            raise RuntimeError(
                f"an embedded database needs a local folder, not {db_dir}; set {JDBC_URL_CONF_KEY}"
            )
        # Stop Derby from writing a log file to the working directory. Errors still propagate.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark, f"jdbc:derby:{urlparse(db_dir).path};create=true", max_connections=4
        )

    @property
    def text_type(self) -> str:
        """The SQL column type for text of any length."""
        return "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate."""
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows using one transaction per partition."""
        df.write.jdbc(self.url, table, "append", self._options())

    def has_table(self, table: str) -> bool:
        try:
            self.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                raise
            return False
        return True

    def create_table(self, table: str, columns: Mapping[str, str]) -> None:
        """Create a table with constraints, which Spark's writer cannot declare."""
        definitions = ", ".join(
            f'"{name}" {definition}' for name, definition in columns.items()
        )
        self.execute(f"CREATE TABLE {table} ({definitions})")

    def rename_table(self, table: str, new_name: str) -> None:
        """Rename a table within its schema."""
        template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        self.execute(template.format(table, new_name.rpartition(".")[2]))

    def execute(self, statement: str, parameters: Sequence[str] = ()) -> None:
        """Execute a single SQL statement in its own transaction."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            prepared = connection.prepareStatement(statement)
            for position, value in enumerate(parameters, 1):
                prepared.setString(position, value)
            prepared.execute()

    def _options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.properties,
        }


@dataclass(frozen=True)
class ResultDatabase:
    """JDBC result store keyed by ``id``. Appends are idempotent: existing ids are skipped.

    The table holds the eleven result columns. Rows assigned fallback codes are recorded in ``<table>_failures``.
    """

    database: Database
    table: str = RESULT_TABLE

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._read_where("1 = 1")

    def read_since(self, start: datetime) -> DataFrame:
        """Read rows processed at or after ``start``, pushing the filter down to the database."""
        return self._read_where(f'"processed_at" >= {_timestamp_literal(start)}')

    def read_newest_before(self, cutoff: datetime, limit: int) -> DataFrame:
        """Read the latest ``limit`` rows whose ``processed_at`` is before ``cutoff`` or null. Nulls sort last."""
        query = (
            f'SELECT * FROM {self.table} WHERE "processed_at" < {_timestamp_literal(cutoff)} OR "processed_at" IS NULL '
            f'ORDER BY "processed_at" DESC NULLS LAST, "id" DESC FETCH FIRST {limit:d} ROWS ONLY'
        )
        return self.database.read(f"({query}) newest").to(RESULTS_SCHEMA)

    def failures(self) -> DataFrame:
        """Return ``id``, ``model_version`` and ``error_message`` for rows that failed scoring."""
        if self.database.has_table(f"{self.table}_failures"):
            return self.database.read(f"{self.table}_failures")
        return create_local_dataframe(
            self.database.spark,
            [],
            "id bigint, model_version string, error_message string",
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows with new ids, creating the table if needed. Ids must be unique within ``df``."""
        text_type = self.database.text_type
        columns = {
            "review": f"{text_type} NOT NULL",
            **dict.fromkeys(PRED_COLUMNS, "INTEGER"),
            "processed_at": "TIMESTAMP",
        }
        if "error_message" not in df.columns:
            return self._append(df, self.table, columns)
        with cached(df):
            # Write failure records first so readers never mistake a failed row for a review that mentions no aspects.
            if not (
                failed_df := df.filter(F.col("error_message").isNotNull())
            ).isEmpty():
                failure_columns = [
                    name
                    for name in ("model_version", "error_message")
                    if name in df.columns
                ]
                self._append(
                    failed_df,
                    f"{self.table}_failures",
                    dict.fromkeys(failure_columns, text_type),
                )
            self._append(df, self.table, columns)

    def _append(self, df: DataFrame, table: str, columns: Mapping[str, str]) -> None:
        """Insert new rows, retrying the remaining ones after a duplicate key error.

        This error occurs when Spark retries a task that has already committed.
        """
        pending_df = df = df.select("id", *columns)
        if self.database.has_table(table):
            pending_df = self._unseen(df, table)
        else:
            self.database.create_table(
                table, {"id": "BIGINT NOT NULL PRIMARY KEY", **columns}
            )
            if "processed_at" in columns:
                self.database.execute(
                    f'CREATE INDEX {table.rpartition(".")[2]}_by_time ON {table} ("processed_at")'
                )
        for attempts_left in reversed(range(_MAX_APPEND_ATTEMPTS)):
            sorted_df = pending_df.repartition(
                self.database.max_connections, "id"
            ).sortWithinPartitions("id")
            try:
                self.database.insert(sorted_df, table)
                return
            except Py4JJavaError as error:
                if not attempts_left or "duplicate key" not in str(error):
                    raise
            pending_df = self._unseen(df, table)

    def _unseen(self, df: DataFrame, table: str) -> DataFrame:
        for bits in _BLOCK_BITS:
            blocks = df.groupBy(F.shiftright("id", bits)).agg(
                F.min("id").alias("low"), F.max("id").alias("high")
            )
            if (
                len(id_ranges := blocks.orderBy("low").take(_MAX_RANGES + 1))
                <= _MAX_RANGES
            ):
                break
        num_partitions = self.database.max_connections
        splits_per_range = -(-num_partitions // max(len(id_ranges), 1))
        predicates = []
        for id_range in id_ranges:
            stride = (id_range.high - id_range.low) // splits_per_range + 1
            for low in range(id_range.low, id_range.high + 1, stride):
                predicates.append(
                    f'"id" BETWEEN {low} AND {min(low + stride - 1, id_range.high)}'
                )
        existing_ids = (
            self.database.read(table, predicates or ["1 = 0"])
            .select("id")
            .coalesce(num_partitions)
        )
        return df.join(existing_ids, "id", "left_anti")

    def _read_where(self, condition: str) -> DataFrame:
        """Read matching rows, partitioned by id modulo the connection count to avoid skew from clustered ids."""
        num_partitions = self.database.max_connections
        predicates = [
            f'{condition} AND ABS(MOD("id", {num_partitions})) = {index}'
            for index in range(num_partitions)
        ]
        return self.database.read(self.table, predicates).to(RESULTS_SCHEMA)


def get_session_database(spark: SparkSession) -> Database:
    """Return the configured database, or a new embedded one for a local session with no JDBC URL."""
    if spark.conf.get(JDBC_URL_CONF_KEY, None) is None:
        return Database.embedded(spark, new_work_dir(spark, "database"))
    return Database.from_session(spark)


def _timestamp_literal(timestamp: datetime) -> str:
    return f"CAST('{to_naive_utc(timestamp).isoformat(' ')}' AS TIMESTAMP)"
