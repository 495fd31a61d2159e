"""Warehouse interfaces used by the loaders, and a Parquet-backed implementation."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from courtledger.layout import TableSpec
from courtledger.sources.tables import VersionedTable


class Table(Protocol):
    properties: Mapping[str, object]

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""

    def fetch(self, *columns: str) -> DataFrame:
        """Return the given columns of all rows as a DataFrame that is cheap to re-read and has size statistics."""

    def read_ids(self, min_id: int, max_id: int) -> DataFrame:
        """Return the rows with ids between ``min_id`` and ``max_id``, inclusive."""

    def extent(self) -> DataFrame:
        """Return one row with the row count (``stored``) and the maximum id (``highest_id``)."""

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""

    def column_names(self) -> list[str]:
        """Return the column names of the current schema. Required only for migrations."""

    def alter_columns(
        self,
        drop_columns: Sequence[str],
        add_fields: Sequence[StructField],
        **properties,
    ) -> None:
        """Atomically drop columns and add nullable ones. Required only for migrations."""

    def set_key(self, key_columns: Sequence[str], **properties) -> None:
        """Set the natural key, which existing rows must satisfy. Required only for migrations."""


class Warehouse(Protocol):
    """Implement this protocol and ``Table`` to support another storage backend."""

    spark: SparkSession

    def table(self, spec: TableSpec) -> Table:
        """Open the current version of one of the three warehouse tables."""


class ParquetWarehouse:
    """A warehouse that stores each versioned Parquet table in a subfolder of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{spec.name}", spec.schema)

    def side_table(self, name: str) -> VersionedTable:
        """Open an auxiliary table, such as a log. Its schema is set by the first write."""
        return VersionedTable(self.spark, f"{self.root}/{name}")
