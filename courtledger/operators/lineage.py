"""Materialize intermediate results on shared storage, so they are computed once and survive executor loss."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from courtledger.sources.storage import (
    Location,
    literal_path,
    scratch_folder,
    shared_folder,
)

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8
_TREE_PATTERN_CLASS = "org.apache.spark.sql.catalyst.trees.TreePattern"
_SHUFFLE_PATTERNS = ("AGGREGATE", "JOIN", "WINDOW", "SORT", "REPARTITION_OPERATION")
_STAGING_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STAGED_IN_SCOPE: ContextVar[list[str]] = ContextVar("staged_in_scope")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that several downstream steps read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def overlapped_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an asynchronous ``materialize``, so a loop can plan its next step while the previous one runs.

    Each call waits only for the previous checkpoint. All checkpoints are complete when the context exits.
    """

    def wait_for_pending() -> None:
        if pending:
            pending.pop().result()

    def checkpoint_async(df: DataFrame) -> DataFrame:
        wait_for_pending()
        df = df.checkpoint(eager=False)
        pending.append(pool.submit(inheritable_thread_target(spark)(df.count)))
        return df

    shared_folder(spark)
    pending = []
    with ThreadPoolExecutor(1) as pool:
        yield checkpoint_async
        wait_for_pending()


def stage(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, optionally in ``target_session``.

    This costs a little more than a checkpoint, but readers can prune columns and row groups, and joins are
    planned on the table's actual size instead of an estimate that compounds across iterations.
    """
    folder = scratch_folder(df.sparkSession, "stage")
    _STAGED_IN_SCOPE.get([]).append(folder)
    df.write.parquet(folder)
    staged = (
        (target_session or df.sparkSession)
        .read.schema(df.schema)
        .parquet(literal_path(folder))
    )
    _STAGING_FOLDERS[staged] = folder
    return staged


def restage(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Stage the next state of a loop, then delete the files behind ``previous_df`` if ``stage`` wrote them."""
    staged = stage(df)
    if folder := _STAGING_FOLDERS.pop(previous_df, None):
        Location(previous_df.sparkSession, folder).remove()
    return staged


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread staged in the context, so long-running streams do not leak storage."""
    folders = []
    token = _STAGED_IN_SCOPE.set(folders)
    try:
        yield
    finally:
        _STAGED_IN_SCOPE.reset(token)
        for folder in folders:
            Location(spark, folder).remove()


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame if recomputing it would repeat a shuffle. Otherwise return it unchanged."""
    plan = _optimized_plan(df)
    patterns = getattr(df.sparkSession._jvm, _TREE_PATTERN_CLASS)
    return (
        materialize(df)
        if any(
            plan.containsPattern(patterns.withName(name)) for name in _SHUFFLE_PATTERNS
        )
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold`` and no hint asks for another join."""
    has_hint = df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
    return not has_hint and _optimized_plan(
        df
    ).stats().sizeInBytes() <= _broadcast_threshold(df.sparkSession)


def has_small_source(df: DataFrame) -> bool:
    """Return whether the DataFrame's source table, before any joins, is within the broadcast threshold."""
    source = _optimized_plan(df).collectLeaves().head()
    return source.stats().sizeInBytes() <= _broadcast_threshold(df.sparkSession)


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
