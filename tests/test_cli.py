from pathlib import Path

import pytest

from courtledger.catalog import get_all_jobs
from courtledger.cli import main
from courtledger.layout import MATCHES
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import ParquetWarehouse
from tests.datasets import csv_text, write_files, make_example_feed


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(get_all_jobs())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_load_then_migrate(spark, tmp_path, capsys):
    feed_dir = write_files(
        tmp_path / "feed", {"wta/a.csv": csv_text(make_example_feed())}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(["migrate", "--warehouse", warehouse_dir])
        == main(["load", feed_dir, "--database"])
        == 1
    )
    assert main(["load", feed_dir, "--warehouse", warehouse_dir, "--tours", "wta"]) == 0
    assert "matches: 9 offered, 4 inserted, 5 ignored" in capsys.readouterr().out
    assert (
        main(["migrate", "--warehouse", warehouse_dir, "--to", "without_draw_order"])
        == 0
    )
    assert (
        "winner_seed"
        in ParquetWarehouse(spark, warehouse_dir).table(MATCHES).read().columns
    )
    assert main(["migrate", "--warehouse", warehouse_dir, "--to", "original"]) == 1


@pytest.mark.parametrize(
    ("tour", "complaint"), [("wta", "188.0"), ("atp", "does not exist")]
)
def test_failed_load_prints_cause_to_stderr(spark, tmp_path, capsys, tour, complaint):
    feed_dir = write_files(
        tmp_path / "feed",
        {"wta/a.csv": csv_text(make_example_feed(7, winner_ht="188.0"))},
    )
    assert (
        main(
            [
                "load-dimensions",
                feed_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--tours",
                tour,
            ]
        )
        == 1
    )
    assert complaint in capsys.readouterr().err


def test_run_writes_parquet_to_output_directory(spark, odd_data, tmp_path):
    assert (
        main(["run", "feed_counts", odd_data, "--output", str(tmp_path / "out")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_watch_ingests_each_file_once_across_runs(spark, tmp_path):
    for path in ("wta/it's.csv", "atp/b.csv"):
        feed_dir = write_files(tmp_path / "feed", {path: csv_text(make_example_feed())})
        assert main(["watch", feed_dir, "--landing", str(tmp_path / "landing")]) == 0
    assert VersionedTable(spark, tmp_path / "landing").read().count() == 14
