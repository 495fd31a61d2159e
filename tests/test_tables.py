from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from courtledger.layout import LONG, schema_of
from courtledger.sources.storage import scratch_folder, shared_folder
from courtledger.sources.tables import VersionedTable
from tests.comparing import collect_sorted


def test_table_starts_empty_and_persists_rows_and_properties(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, schema_of(id=LONG))
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    table.append(spark.range(2), note="first")
    table.append(spark.range(2, 3).withColumn("extra", lit("x")))
    reopened = VersionedTable(spark, tmp_path)
    assert collect_sorted(reopened.read()) == [(0, None), (1, None), (2, "x")]
    assert reopened.properties == {"note": "first"}


def test_append_rejects_column_type_change(spark, tmp_path):
    with pytest.raises(TypeError, match="id"):
        VersionedTable(spark, tmp_path, schema_of(id=LONG)).append(
            spark.range(1).selectExpr("string(id) AS id")
        )


def test_failed_append_does_not_expose_partial_data(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.append(
            spark.range(1, 100, numPartitions=4).selectExpr(
                "if(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert collect_sorted(VersionedTable(spark, tmp_path).read()) == [(0,)]


def test_previous_snapshot_remains_readable_after_replace(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "with [brackets] and spaces")
    table.append(spark.range(2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 10 AS other"))
    assert (collect_sorted(previous_df), collect_sorted(table.read(), "other")) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = VersionedTable(spark, tmp_path)
    concurrent_writer = VersionedTable(spark, tmp_path)
    concurrent_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert VersionedTable(spark, tmp_path).read().count() == 1


def test_delete_rewrites_only_affected_folders_and_preserves_external_files(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    table = VersionedTable(spark, tmp_path / "copy", schema_of(id=LONG))
    table.adopt(str(tmp_path / "given"))
    table.append(spark.range(10, 12))
    table.append(spark.range(20, 22))
    external_folder, affected_folder, unaffected_folder = table.folders

    table.delete_and_append(spark.range(10, 11), spark.range(30, 31))
    assert (
        table.folders[:2] == [external_folder, unaffected_folder]
        and affected_folder not in table.folders
    )
    table.delete_and_append(spark.range(1), spark.range(0))
    assert collect_sorted(table.read()) == [(1,), (2,), (11,), (20,), (21,), (30,)]
    assert spark.read.parquet(str(tmp_path / "given")).count() == 3


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert Path(scratch_folder(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
