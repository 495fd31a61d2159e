"""Context managers that temporarily override Spark session settings and behaviour in tests."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from courtledger.operators import skew
from tests.comparing import assert_scalable, physical_plan


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths: no broadcast joins, multiple partitions and salted keys.

    Also run `assert_scalable` on every intermediate DataFrame that is checkpointed or written.
    """
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df, **kwargs: assert_scalable(df) or checkpoint(df, **kwargs),
        )
        patch.setattr(
            DataFrame, "write", property(lambda df: assert_scalable(df) or write(df))
        )
        patch.setattr(skew, "_MIN_HOT_ROWS", 3)
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame that is checkpointed or written within the context."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    plans = []

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df, **kwargs: checkpoint(record_plan(df), **kwargs),
        )
        patch.setattr(DataFrame, "write", property(lambda df: write(record_plan(df))))
        yield plans


@contextmanager
def losing_shuffle_files(
    spark: SparkSession, times: int = 3, every_seconds: float = 0.9
) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.env()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
