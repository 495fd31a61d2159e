"""Tests for the persisted output and idempotency of the maintenance jobs."""

import csv
import random

import pytest

from courtledger.layout import FEED_COLUMNS, MATCHES, PLAYERS, TABLES
from courtledger.maintenance.archive import archive_lines
from courtledger.maintenance.corrections import correct_scores, merge_players
from courtledger.maintenance.export import export_matches, publish_csv
from courtledger.maintenance.name_variants import merge_variants
from courtledger.plans.loader import load
from courtledger.sources.dataset import Dataset
from courtledger.sources.tables import VersionedTable
from tests.comparing import sort_rows, collect_sorted
from tests.datasets import make_feed, line


@pytest.fixture
def odd(spark, odd_data) -> Dataset:
    return Dataset(spark, odd_data)


def test_merge_players_is_idempotent(odd):
    table = odd.table_copy(PLAYERS)
    assert (
        len(
            collect_sorted(
                merge_players(odd.feed(), table).select("outcome").distinct()
            )
        )
        == 3
    )
    assert collect_sorted(
        merge_players(odd.feed(), table).select("outcome").distinct()
    ) == [("unchanged",)]
    assert table.version == 2


def test_score_changes_are_logged_once_when_interrupted_before_apply(odd):
    change_log = odd.empty_warehouse().side_table("changes")
    changes = collect_sorted(
        correct_scores(odd.feed(), odd.table_copy(MATCHES), change_log)
    )
    uncorrected_table = odd.table_copy(MATCHES)
    assert (
        changes
        and collect_sorted(correct_scores(odd.feed(), uncorrected_table, change_log))
        == changes
    )
    assert correct_scores(odd.feed(), uncorrected_table, change_log).isEmpty()
    assert collect_sorted(change_log.read()) == changes


def test_merge_variants_writes_all_three_tables_once(odd):
    warehouse = odd.warehouse_copy()
    matches_df = merge_variants(warehouse)
    removed_ids = {
        row.removed_id
        for row in warehouse.side_table("merged_player_ids").read().collect()
    }
    retained_ids = {row.id for row in warehouse.table(PLAYERS).read().collect()}
    assert removed_ids and removed_ids ^ retained_ids == {
        row.id for row in odd.stored(PLAYERS).collect()
    }
    assert collect_sorted(warehouse.table(MATCHES).read()) == collect_sorted(
        matches_df.drop("merged_rows")
    )
    assert (
        matches_df.count()
        < sum(row.merged_rows for row in matches_df.collect())
        == odd.stored(MATCHES).count()
    )

    merge_variants(warehouse)
    assert (warehouse.table(PLAYERS).version, warehouse.table(MATCHES).version) == (
        2,
        2,
    )


def test_archive_rerun_overwrites_only_selected_season(spark, tmp_path):
    archive = VersionedTable(spark, tmp_path / "archive")
    quarantine = VersionedTable(spark, tmp_path / "quarantine")
    lines = [
        line(1, "a", "b", minutes="60"),
        line(2, "a", "c", minutes="soon", w_ace="1.0"),
        line(3, "a", "b", tourney_date="20210104", tour="atp"),
        line(4, "a", "b", tourney_date=None),
    ]
    for _ in range(2):
        archive_lines(make_feed(spark, lines), archive, quarantine)
    assert set(archive.read().columns) == {"line_id", "tour", "season", *FEED_COLUMNS}
    assert [folder.split("/", 2)[2] for folder in archive.folders] == [
        "tour=atp/season=2021",
        "tour=wta/season=2020",
    ]
    assert collect_sorted(quarantine.read(), "minutes", "bad_columns") == [
        (None, "tourney_date"),
        ("soon", "minutes,w_ace"),
    ]

    corrected_lines = [lines[0], line(5, "a", "c", match_num="2", minutes="75")]
    archive_lines(
        make_feed(spark, corrected_lines), archive, quarantine, seasons=[2020]
    )
    assert collect_sorted(archive.read(), "line_id", "minutes") == [
        (1, 60),
        (3, None),
        (5, 75),
    ]
    assert collect_sorted(quarantine.read(), "line_id") == [(4,)]


def test_export_writes_plain_csv_and_overwrites_previous_export(odd, tmp_path):
    tables = [odd.stored(spec) for spec in TABLES]
    export_dir = tmp_path / "export"
    export_matches(*tables, str(export_dir))
    export_df = export_matches(*tables, str(export_dir))
    csv_rows = []
    for path in export_dir.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += [
                (int(row["id"]), row["tourney_name"])
                for row in csv.DictReader(csv_file)
            ]
    assert export_df.count() == tables[2].count()
    assert sorted(csv_rows) == sorted(
        (row.id, row.tourney_name or "") for row in export_df.collect()
    )
    assert (
        len(list(export_dir.glob("season=*")))
        == export_df.select("season").distinct().count()
    )


def test_publish_csv_round_trips_strings(spark, tmp_path):
    # The edge-case strings are synthetic.
    rng = random.Random(4)
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "é",
        "🎾",
        "\ufeff",
        "NULL",
        "\\N",
        "a" * 5000,
    ]
    values = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(400)),
    ]
    rows = [
        (row_id, value, rng.choice(values[:20]), rng.choice([None, 2020]))
        for row_id, value in enumerate(values)
    ]
    input_df = spark.createDataFrame(rows, "id long, a string, b string, season int")
    assert collect_sorted(
        publish_csv(input_df, f"{tmp_path}/export", "season")
    ) == sort_rows(rows)
    with pytest.raises(FileExistsError, match="other than an export"):
        publish_csv(input_df, str(tmp_path), "season")
