"""Tests for the load rules, using a seven-line feed with hand-computed expected results."""

from datetime import date, datetime

import pytest
from courtledger.layout import CSV_HEADERS, MATCHES, PLAYERS, TABLES, TOURNAMENTS, TOURS
from courtledger.plans.appends import (
    append_players_or_reject,
    load_players_with_quarantine,
)
from courtledger.plans.builders import player_rows, tournament_rows
from courtledger.plans.loader import load, prepare_load
from courtledger.plans.recovery import resume_after_stop
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import ParquetWarehouse
from tests.comparing import collect_sorted
from tests.datasets import csv_text, write_files, make_table, write_dataset

STORED_PLAYERS = [
    (1, "Ana", "R", None, "FRA"),
    (2, "Bo", "R", 171, "ESP"),
    (3, "Cy", "R", 165, "USA"),
    (4, "Cy", "R", 190, "AUS"),
    (5, "Ed", "R", 188, "GER"),
]
STORED_TOURNAMENTS = [
    (1, "T1", "Alpha", "Hard", 32, "A", date(2023, 1, 2), date(2023, 1, 2))
]
STORED_MATCHES = [
    (1, "T1", 1, 2, None, None, "Ana", "Bo", "6-1 6-1"),
    (2, "T1", 2, 1, None, None, "Bo", "Ana", "6-4 6-4"),
    (3, "T2", 3, 2, None, None, "Cy", "Bo", "6-0 6-0"),
    (4, "T2", 4, 2, None, None, "Cy", "Bo", "6-0 6-0"),
]
STORED = [STORED_PLAYERS, STORED_TOURNAMENTS, STORED_MATCHES]


@pytest.fixture
def warehouse(spark, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, tmp_path / "warehouse")


def read_all_tables(warehouse) -> list[list[tuple]]:
    return [collect_sorted(warehouse.table(spec).read()) for spec in TABLES]


def counts(run) -> list[tuple[int, int]]:
    return [(report.inserted, report.ignored) for report in run.loads]


def write_feed_folders(root, lines, atp_headers=CSV_HEADERS) -> str:
    headers = {"wta": CSV_HEADERS[::-1], "atp": atp_headers}
    files = {
        f"{tour}/a.csv": csv_text(
            [row for row in lines if row["tour"] == tour], headers[tour]
        )
        for tour in TOURS
    }
    return write_files(root / "feed", files)


class TestBuilders:
    @pytest.fixture
    def typed_lines(self, spark):
        schema = (
            "tourney_id string, tourney_name string, surface string, draw_size long, tourney_level string,"
            "tourney_date long, winner_name string, winner_hand string, winner_ht long, winner_ioc string,"
            "winner_age double, loser_name string, loser_hand string, loser_ht long, loser_ioc string"
        )
        rows = [
            (
                "T1",
                "Alpha",
                "Hard",
                32,
                "G",
                20230102,
                "Ana",
                "R",
                171,
                "FRA",
                24.5,
                "Bo",
                "L",
                166,
                "ESP",
            ),
            (
                "T2",
                "Beta",
                "Clay",
                64,
                "G",
                20230230,
                "Cy",
                "L",
                180,
                "USA",
                19.0,
                "Di",
                "R",
                None,
                "GBR",
            ),
        ]
        return spark.createDataFrame(rows * 2, schema)

    def test_tournament_rows_parses_integer_dates(self, typed_lines):
        tournaments_df = tournament_rows(typed_lines)
        assert collect_sorted(tournaments_df, "tourney_id", "tourney_start_date") == [
            ("T1", datetime(2023, 1, 2)),
            ("T2", None),
        ]

    def test_player_rows_keeps_numeric_heights_and_omits_age(self, typed_lines):
        players_df = player_rows(typed_lines)
        assert players_df.columns == ["name", "hand", "ht", "ioc"]
        assert collect_sorted(players_df, "name", "ht") == [
            ("Ana", 171),
            ("Bo", 166),
            ("Cy", 180),
            ("Di", None),
        ]

    def test_player_rows_casts_mixed_height_types_to_string(self, typed_lines):
        mixed_types_df = typed_lines.withColumn("loser_ht", typed_lines.loser_hand)
        assert collect_sorted(player_rows(mixed_types_df), "ht") == [
            ("171",),
            ("180",),
            ("L",),
            ("R",),
        ]

    def test_builder_output_loads_without_order_column(self, typed_lines, warehouse):
        load(
            tournament_rows(typed_lines).orderBy("surface"),
            warehouse.table(TOURNAMENTS),
            TOURNAMENTS,
        )
        stored_rows = collect_sorted(
            warehouse.table(TOURNAMENTS).read(),
            "id",
            "draw_size",
            "tourney_date",
            "tourney_start_date",
        )
        assert stored_rows == [
            (1, 64, None, None),
            (2, 32, date(2023, 1, 2), date(2023, 1, 2)),
        ]

    def test_error_lists_all_missing_columns(self, typed_lines):
        with pytest.raises(ValueError, match="draw_size, surface"):
            tournament_rows(typed_lines.drop("surface", "draw_size"))
        with pytest.raises(ValueError, match="loser_ioc, winner_ht"):
            player_rows(typed_lines.drop("winner_ht", "loser_ioc"))


class TestOfferedRows:
    @staticmethod
    def players(*rows: tuple) -> list[dict]:
        return [
            dict(zip(("row_id", "name", "ht", "ioc"), row), batch_id=1) for row in rows
        ]

    def test_accepted_batch_reports_outcome_per_row(self, spark, tmp_path):
        incoming_rows = self.players(
            (9, "Cy", " 170", "A"),
            (2, "Bo", None, "A"),
            (3, "Bo", "x", "A"),
            (4, "Ana", "x", "A"),
            (5, None, "x", "A"),
        )
        stored_rows = [{"id": 7, "name": "Ana", "ioc": "A"}]
        data_dir = write_dataset(
            tmp_path, offered_players=incoming_rows, stored_players=stored_rows
        )
        assert collect_sorted(append_players_or_reject(spark, data_dir)) == [
            (2, "inserted", 8, 3),
            (3, "repeat", None, 3),
            (4, "stored", None, 3),
            (5, "null_key", None, 3),
            (9, "inserted", 9, 3),
        ]

    def test_load_with_quarantine_is_idempotent(self, spark, warehouse):
        rows = self.players(
            (1, "Bo", "tall", "A"), (2, "Bo", "170", "A"), (3, "Bo", None, None)
        )
        table = warehouse.table(PLAYERS)
        quarantine = warehouse.side_table("quarantine")
        for _ in range(2):
            load_players_with_quarantine(
                make_table(spark, "offered_players", rows), table, quarantine
            )
            assert collect_sorted(table.read()) == [(1, "Bo", None, 170, "A")]
            assert collect_sorted(quarantine.read(), "row_id", "reason") == [
                (1, "bad_height"),
                (3, "null_key"),
            ]

    @pytest.mark.parametrize("draw_size", [float("inf"), 2.0**31, -1e300])
    def test_draw_size_outside_int32_range_rejects_batch(
        self, spark, warehouse, draw_size
    ):
        rows = [
            {"row_id": 1, "tourney_id": "T1", "tourney_name": "A", "draw_size": 8.0},
            {
                "row_id": 2,
                "tourney_id": "T2",
                "tourney_name": "B",
                "draw_size": draw_size,
            },
        ]
        table = warehouse.table(TOURNAMENTS)
        prepared_load = prepare_load(
            make_table(spark, "offered_tournaments", rows), table, TOURNAMENTS, "row_id"
        )
        assert collect_sorted(prepared_load.bad_rows(), "tourney_id", "draw_size") == [
            ("T2", draw_size)
        ]
        assert prepared_load.commit().rejected and table.read().isEmpty()

    def test_load_does_not_derive_start_date(self, spark, warehouse):
        columns = ["n", "tourney_id", "tourney_name", "tourney_date"]
        incoming_df = spark.createDataFrame([(1, "T1", "A", "20230102")], columns)
        load(incoming_df, warehouse.table(TOURNAMENTS), TOURNAMENTS, "n")
        assert read_all_tables(warehouse)[1] == [
            (1, "T1", "A", None, None, None, date(2023, 1, 2), None)
        ]

    def test_load_casts_float_ids_and_treats_nan_as_missing(self, spark, warehouse):
        rows = [(1, "T1", 3.0, float("nan")), (2, "T1", 3.0, 4.0)]
        incoming_df = spark.createDataFrame(
            rows, ["n", "tourney_id", "winner_id", "loser_id"]
        )
        assert load(incoming_df, warehouse.table(MATCHES), MATCHES, "n").ignored == 1
        assert collect_sorted(warehouse.table(MATCHES).read(), "id", *MATCHES.key) == [
            (1, "T1", 3, 4)
        ]


def test_load_deduplicates_players_and_writes_all_invalid_rows(spark, tmp_path):
    rows = [
        {"row_id": row_id, "name": f"P{row_id % 9}", "ht": "tall", "ioc": "AAA"}
        for row_id in range(20)
    ]
    table = ParquetWarehouse(spark, tmp_path).table(PLAYERS)
    report = load(make_table(spark, "offered_players", rows), table, PLAYERS, "row_id")
    assert (report.offered, report.bad_rows) == (9, 9)
    assert collect_sorted(
        VersionedTable(spark, report.rejections).read(), "row_id", "ht"
    ) == [(n, "tall") for n in range(9)]
