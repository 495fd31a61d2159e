"""Test that streams produce the same tables regardless of batching, arrival order and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtledger.expected import load_expected_sql, load_partial_sql
from courtledger.layout import MATCHES, PLAYERS
from courtledger.sources.csv_folders import CsvFolders
from courtledger.sources.dataset import LANDING_SCHEMA, Dataset
from courtledger.sources.tables import VersionedTable
from courtledger.streaming import loads
from courtledger.streaming.arrivals import land_new_files
from courtledger.streaming.replay import read_feed_stream
from courtledger.streaming.standings import Standings, stream_player_standing
from courtledger.streaming.weekly_counts import (
    WEEKLY_SCHEMA,
    maintain_weekly_counts,
    stream_weekly_match_counts,
)
from tests.comparing import assert_equals_sql, collect_sorted
from tests.datasets import write_files, line, make_table, write_dataset


def delete_last_commit(checkpoint: Path) -> None:
    """Force a replay of the last batch, simulating a failure between the sink and checkpoint commits."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def stream_out_of_order_with_replays(
    spark, data_dir: str, work_dir: Path, start_query, after_batch=lambda: None
) -> None:
    """Stream the feed as three interleaved files with decreasing modification times, delivering each batch twice."""
    lines = pq.read_table(Path(data_dir, "match_feed.parquet"))
    (work_dir / "landed").mkdir()
    for batch_index in range(3):
        pq.write_table(
            lines.take(list(range(batch_index, len(lines), 3))),
            work_dir / "landed" / f"{batch_index}.parquet",
        )
        os.utime(
            work_dir / "landed" / f"{batch_index}.parquet",
            (0, 1.7e9 - 4e7 * batch_index),
        )
        for is_replay in (False, True):
            if is_replay:
                delete_last_commit(work_dir / "progress")
            start_query(
                read_feed_stream(spark, str(work_dir / "landed")),
                str(work_dir / "progress"),
            ).awaitTermination()
        after_batch()


@pytest.mark.parametrize(
    ("spec", "keep_current", "statement"),
    [
        (PLAYERS, loads.keep_players_current, load_partial_sql(loads, "added_players")),
        (MATCHES, loads.keep_matches_current, load_partial_sql(loads, "added_matches")),
    ],
    ids=["players", "matches"],
)
def test_loads_preserve_ids_and_keep_rows_with_lowest_line_id(
    spark, odd_data, tmp_path, spec, keep_current, statement
):
    dataset = Dataset(spark, odd_data)
    warehouse = dataset.warehouse_copy()
    snapshots = []
    stream_out_of_order_with_replays(
        spark,
        odd_data,
        tmp_path,
        lambda feed, checkpoint: keep_current(feed, warehouse, checkpoint),
        lambda: snapshots.append(
            collect_sorted(warehouse.table(spec).read(), "id", *spec.key)
        ),
    )
    final_df = warehouse.table(spec).read()
    stored_rows = collect_sorted(dataset.stored(spec))
    assert set(snapshots[0]) <= set(snapshots[1]) <= set(snapshots[2])
    assert len({row[0] for row in snapshots[2]}) == len(snapshots[2])
    assert collect_sorted(final_df, *spec.columns)[: len(stored_rows)] == stored_rows
    assert_equals_sql(
        final_df.filter(f"id > {stored_rows[-1][0]}").drop("id"), odd_data, statement
    )
    if spec == MATCHES:
        unresolved_df = (
            warehouse.side_table(loads.UNRESOLVED_LINES).read().select("line_id")
        )
        assert_equals_sql(
            unresolved_df, odd_data, load_partial_sql(loads, "unresolved_lines")
        )


def test_load_jobs_on_sample_data(spark, small_data):
    players = loads.stream_load_players(spark, small_data)
    assert_equals_sql(
        players.filter("added").drop("id", "added"),
        small_data,
        load_partial_sql(loads, "added_players"),
    )
    assert_equals_sql(
        players.filter("NOT added").select(*PLAYERS.columns),
        small_data,
        "FROM stored_players",
    )
    matches = loads.stream_load_matches(spark, small_data)
    assert_equals_sql(
        matches.drop("id"), small_data, load_partial_sql(loads, "added_matches")
    )


def test_weekly_counts_are_idempotent_under_replay(spark, odd_data, tmp_path):
    def open_counts_table() -> VersionedTable:
        return VersionedTable(spark, tmp_path / "counts", WEEKLY_SCHEMA)

    stream_out_of_order_with_replays(
        spark,
        odd_data,
        tmp_path,
        lambda feed, checkpoint: maintain_weekly_counts(
            feed, open_counts_table(), checkpoint
        ),
    )
    assert_equals_sql(
        open_counts_table().read(),
        odd_data,
        load_expected_sql(stream_weekly_match_counts),
    )
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()


def run_standings_stream(spark, data_dir: str, work_dir: Path):
    def open_standings() -> Standings:
        return Standings(spark, str(work_dir / "standings"))

    stream_out_of_order_with_replays(
        spark,
        data_dir,
        work_dir,
        lambda feed, checkpoint: open_standings().follow(feed, checkpoint),
    )
    return open_standings().read()


def test_standings_are_independent_of_arrival_order(spark, odd_data, tmp_path):
    assert_equals_sql(
        run_standings_stream(spark, odd_data, tmp_path),
        odd_data,
        load_expected_sql(stream_player_standing),
    )


def test_standings_retract_superseded_results(spark, tmp_path):
    lines = [
        line(5, "a", "b", match_num="1", tourney_date="20240101", winner_rank="1"),
        line(9, "c", "a", match_num="1"),
        line(7, "d", "a", match_num="1", loser_rank="2"),
    ]
    final_df = run_standings_stream(
        spark, write_dataset(tmp_path / "data", match_feed=lines), tmp_path
    )
    actual_df = final_df.selectExpr(
        "source_id", "wins", "losses", "year(last_day)", "latest_rank"
    )
    assert collect_sorted(actual_df) == [
        ("a", 0, 1, 2020, None),
        ("c", 1, 0, 2020, None),
    ]


def test_small_batch_writes_only_affected_players_and_duplicate_skips_recount(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Standings, "_recounted", None)
    first_batch = [line(line_id, f"w{line_id}", f"l{line_id}") for line_id in range(20)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("stage-*"))
    for batch_index, lines in enumerate(
        [first_batch, [{**first_batch[3], "line_id": 50}, line(51, "w3", "new")]]
    ):
        make_table(spark, "match_feed", lines).write.parquet(
            f"{tmp_path}/landed/{batch_index}"
        )
        standings = Standings(spark, str(tmp_path))
        standings.follow(
            read_feed_stream(spark, f"{tmp_path}/landed"), f"{tmp_path}/progress"
        ).awaitTermination()
    last_written_df = spark.read.parquet(
        VersionedTable(spark, tmp_path / "standings").paths()[-1]
    )
    assert collect_sorted(last_written_df, "source_id", "wins", "losses") == [
        ("l3", 0, 1),
        ("new", 0, 1),
        ("w3", 2, 0),
    ]
    assert (
        standings.read().count() == 41
        and set(checkpoint_dir.glob("stage-*")) == staged_before
    )


def test_running_stream_ingests_hidden_files_and_assigns_line_ids_by_mtime(
    spark, tmp_path
):
    def wait_for_files(count: int) -> list[str]:
        deadline = time.monotonic() + 120
        while (
            len(
                landed_rows := collect_sorted(
                    open_landing_table().read(), "line_id", "file_path"
                )
            )
            < count
        ):
            assert stream.isActive and time.monotonic() < deadline
            time.sleep(0.5)
        return [path for _, path in landed_rows]

    def open_landing_table() -> VersionedTable:
        return VersionedTable(spark, tmp_path / "landing", LANDING_SCHEMA)

    paths = ["wta/z.csv", "wta/.a.csv", "wta/_a.csv", "wta/a:b.csv"]
    root = write_files(
        tmp_path / "feed", dict.fromkeys([*paths, "wta/late.draft"], "score\n6-0\n")
    )
    for path in paths:
        os.utime(Path(root, path), (0, 1e9 + (path != paths[0])))
    stream = land_new_files(
        CsvFolders(spark, root),
        open_landing_table(),
        str(tmp_path / "progress"),
        every="1 second",
    )
    try:
        assert wait_for_files(4) == paths
        Path(root, "wta/late.draft").rename(Path(root, "wta/_late.csv"))
        assert wait_for_files(5) == [*paths, "wta/_late.csv"]
    finally:
        stream.stop()


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    def ingest_files(contents_by_path: dict[str, str]) -> list[tuple]:
        root = write_files(tmp_path / "feed", contents_by_path)
        if "atp/b.csv" in contents_by_path:
            os.utime(Path(root, "atp/b.csv"), (1e9, 1e9))
        landing_table = VersionedTable(spark, tmp_path / "landing", LANDING_SCHEMA)
        land_new_files(
            CsvFolders(spark, root), landing_table, str(tmp_path / "progress")
        ).awaitTermination()
        return collect_sorted(landing_table.read(), "file_path", "score")

    assert ingest_files({"inbox/a.csv": "score\n0-0\n"}) == []
    assert ingest_files({"wta/a.csv": "score\n6-0\n"}) == [("wta/a.csv", "6-0")]
    delete_last_commit(tmp_path / "progress")
    malformed_csv = "score\n1,2,3\n"
    expected = [("atp/b.csv", "6-1"), ("wta/a.csv", "6-0")]
    assert (
        ingest_files({"wta/a.csv": malformed_csv, "atp/b.csv": "round,score\nF,6-1\n"})
        == expected
    )
    assert ingest_files({}) == expected
