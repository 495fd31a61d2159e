"""Fault-injection job that verifies an interrupted build can be safely rerun on the configured storage."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtledger.catalog import job
from courtledger.layout import MATCHES, TOURNAMENTS, TableSpec
from courtledger.plans.runs import run_loads
from courtledger.plans.warehouse_jobs import stacked_keys
from courtledger.sources.dataset import Dataset
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)


class Stopped(Exception):
    """Raised when an injected failure interrupts a run."""


class FailBeforeWriteTable(VersionedTable):
    """A table whose append fails before writing any data."""

    def append(self, df: DataFrame, **properties) -> None:
        raise Stopped(f"before writing to {self.path}")


class FailBeforeCommitTable(VersionedTable):
    """A table whose append fails after writing its data files but before committing them."""

    def append(self, df: DataFrame, **properties) -> None:
        self._write(df, self.partition_by)
        raise Stopped(f"while writing to {self.path}")


class FaultInjectingWarehouse(ParquetWarehouse):
    """A warehouse that replaces one table with a failing implementation."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        failing_spec: TableSpec,
        table_type: Callable,
    ):
        super().__init__(spark, root)
        self._at = failing_spec
        self._table_type = table_type

    def table(self, spec: TableSpec) -> VersionedTable:
        table = super().table(spec)
        return (
            self._table_type(self.spark, table.path, spec.schema)
            if spec == self._at
            else table
        )


@job
def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build twice, restart it each time, and return the final keys.

    The first failure is injected after the player load and the second during the match write. Each restart
    relies only on the feed and persisted state, and assigns the same ids as an uninterrupted build.
    """
    dataset = Dataset(spark, data_dir)
    root = scratch_folder(spark, "warehouse")
    for warehouse in (
        FaultInjectingWarehouse(spark, root, TOURNAMENTS, FailBeforeWriteTable),
        FaultInjectingWarehouse(spark, root, MATCHES, FailBeforeCommitTable),
        ParquetWarehouse(spark, root),
    ):
        try:
            run_loads(dataset.feed(), warehouse)
        except Stopped as exc:
            log.info("Stopped %s; starting again", exc)
    return stacked_keys(ParquetWarehouse(spark, root))
