"""Model registry backed by a directory or a database. Updates are atomic, so readers never see a partial change."""

import secrets
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.schema import METRIC_COLUMNS, MODEL_VERSIONS_SCHEMA, require_columns
from aspectflow.sources.database import Database
from aspectflow.sources.snapshots import Snapshot, SnapshotTable

REGISTRY_TABLE = "model_versions"


class RegistryError(RuntimeError):
    """Raised when a registry operation is invalid or no matching entry exists."""


class Registry(ABC):
    """Base class for registries that store model versions as ``MODEL_VERSIONS_SCHEMA`` rows."""

    spark: SparkSession

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the registry has been created."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current rows. Raises if the registry is missing or unreadable, rather than returning no rows."""

    @abstractmethod
    def register(self, entry_df: DataFrame) -> None:
        """Append a row from ``build_registry_entry``. Raises ``RegistryError`` if its version is already registered."""

    @abstractmethod
    def _start_with(self, versions_df: DataFrame) -> None: ...

    @abstractmethod
    def _promote(self, column: str, value: str) -> None: ...

    def create(self, versions_df: DataFrame | None = None) -> Self:
        """Create the registry, empty or seeded from ``versions_df``. Raises if it already exists."""
        if self.exists():
            raise RegistryError("the registry exists already")
        initial_df = (
            create_local_dataframe(self.spark, [], MODEL_VERSIONS_SCHEMA)
            if versions_df is None
            else versions_df
        )
        self._start_with(
            require_columns(initial_df, MODEL_VERSIONS_SCHEMA.names).to(
                MODEL_VERSIONS_SCHEMA
            )
        )
        return self

    def entry(self, version: str) -> DataFrame:
        """Return the row for ``version``, or an empty DataFrame if it is not registered."""
        return self.read().filter(F.col("version") == version)

    def promote_version(self, version: str) -> None:
        """Promote a version to production and demote all others."""
        self._promote("version", version)

    def promote_path(self, model_path: str) -> None:
        """Promote a model by path and demote all others. Raises ``RegistryError`` unless exactly one version matches."""
        self._promote("model_path", model_path)


class FolderRegistry(Registry):
    """A registry that commits each change as a new snapshot. If two writes conflict, the later one raises."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = SnapshotTable(spark, path)

    def exists(self) -> bool:
        return self._table.current().number > 0

    def read(self) -> DataFrame:
        return self._table.read()

    def register(self, entry_df: DataFrame) -> None:
        base_snapshot = self._table.current()
        versions_df = self._table.read(base_snapshot)
        _require_new_version(versions_df, entry_df)
        self._table.replace(
            versions_df.unionByName(entry_df.to(MODEL_VERSIONS_SCHEMA)), base_snapshot
        )

    def _start_with(self, versions_df: DataFrame) -> None:
        self._table.replace(versions_df, Snapshot())

    def _promote(self, column: str, value: str) -> None:
        base_snapshot = self._table.current()
        versions_df = self._table.read(base_snapshot)
        _require_unique_match(versions_df, column, value)
        self._table.replace(
            versions_df.withColumn("is_production", F.col(column) == value),
            base_snapshot,
        )


class DatabaseRegistry(Registry):
    """A registry in a relational table, keyed by ``version``. A promotion is a single ``UPDATE``."""

    def __init__(self, database: Database, table: str = REGISTRY_TABLE):
        self.spark = database.spark
        self._database = database
        self._table = table

    def exists(self) -> bool:
        return self._database.has_table(self._table)

    def read(self) -> DataFrame:
        return self._database.read(self._table).to(MODEL_VERSIONS_SCHEMA)

    def register(self, entry_df: DataFrame) -> None:
        _require_new_version(self.read(), entry_df)
        self._database.insert(entry_df.to(MODEL_VERSIONS_SCHEMA), self._table)

    def _start_with(self, versions_df: DataFrame) -> None:
        columns = {
            "version": "VARCHAR(50) NOT NULL PRIMARY KEY",
            "model_path": "VARCHAR(4096) NOT NULL",
            **dict.fromkeys(METRIC_COLUMNS, "DOUBLE PRECISION"),
            "is_production": "BOOLEAN",
            "notes": self._database.text_type,
            "created_at": "TIMESTAMP",
        }
        # Load a staging table first, since readers would treat an empty registry as having no production model.
        staging_table = f"{self._table}_{secrets.token_hex(4)}"
        self._database.create_table(staging_table, columns)
        self._database.insert(versions_df, staging_table)
        self._database.rename_table(staging_table, self._table)

    def _promote(self, column: str, value: str) -> None:
        _require_unique_match(self.read(), column, value)
        self._database.execute(
            f'UPDATE {self._table} SET "is_production" = ("{column}" = ?)', [value]
        )


def _require_new_version(versions_df: DataFrame, entry_df: DataFrame) -> None:
    version = entry_df.select("version").first().version
    if not versions_df.filter(F.col("version") == version).isEmpty():
        raise RegistryError(f"version {version} is already registered")


def _require_unique_match(versions_df: DataFrame, column: str, value: str) -> None:
    matches = versions_df.filter(F.col(column) == value).select("version").take(2)
    if len(matches) != 1:
        reason = "several versions have" if matches else "no registered row has"
        raise RegistryError(f"cannot promote {value}: {reason} that {column}")
