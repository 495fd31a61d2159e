"""Tests for ingesting many small files into the landing table."""

from courtledger.sources.csv_folders import CsvFolders
from courtledger.sources.dataset import LANDING_SCHEMA
from courtledger.sources.tables import VersionedTable
from courtledger.streaming.arrivals import land_new_files
from tests.comparing import collect_sorted
from tests.datasets import write_files
from tests.settings import configured


def test_no_stage_runs_one_task_per_file_with_default_config(spark, tmp_path):
    paths = [
        f"wta/{i:04}.csv" for i in range(40 + 4 * spark.sparkContext.defaultParallelism)
    ]
    folders = CsvFolders(
        spark, write_files(tmp_path / "feed", dict.fromkeys(paths, "score\n6-0\n"))
    )
    landing_table = VersionedTable(spark, tmp_path / "landing", LANDING_SCHEMA)
    with configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"}
    ):
        query = land_new_files(folders, landing_table, str(tmp_path / "progress"))
        query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < len(paths) / 2
    assert collect_sorted(landing_table.read(), "file_path", "score") == [
        (path, "6-0") for path in paths
    ]
