"""Tests that ingestion into the landing table avoids redundant file parsing."""

from courtledger.operators import joins
from courtledger.sources.csv_folders import CsvFolders
from courtledger.sources.dataset import LANDING_SCHEMA
from courtledger.sources.tables import VersionedTable
from courtledger.streaming.arrivals import land_new_files
from tests.comparing import collect_sorted
from tests.datasets import write_files


def test_typical_files_are_not_reparsed_for_hot_key_detection(
    spark, tmp_path, as_if_large, monkeypatch
):
    calls, find_hot_keys = [], joins.hot_keys_of_each
    monkeypatch.setattr(
        joins,
        "hot_keys_of_each",
        lambda df, keys: calls.append(keys) or find_hot_keys(df, keys),
    )
    folders = CsvFolders(
        spark, write_files(tmp_path / "feed", {"wta/a.csv": "score\n6-0\n6-1\n"})
    )
    landing_table = VersionedTable(spark, tmp_path / "landing", LANDING_SCHEMA)
    land_new_files(
        folders, landing_table, str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted(landing_table.read(), "record_no", "score") == [
        (1, "6-0"),
        (2, "6-1"),
    ]
    assert calls == []
