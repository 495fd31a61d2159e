"""Test dataset builders. All names and corrupted values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtledger.functions.cells import MISSING_MARKERS
from courtledger.layout import CSV_HEADERS, SERVE_COLUMNS, SIDES
from courtledger.sources.dataset import SCHEMAS, Dataset
from courtledger.sources.feed import as_feed

_NAMES = (
    *(
        "Ana Ré",
        "Ana Re\u0301",
        "ANA RÉ",
        "Ana  Ré ",
        "Ana Re",
        "Ana Rée",
        "Ana Ré-Lund",
    ),
    *(
        "Bo",
        "B",
        "Bob",
        "Cy O'Hare",
        'Di "Ace", Jr',
        "Ed\\",
        "Fe 🎾",
        "Fe 🏆",
        "na",
        "NAN",
    ),
    *(f"Player {index}" for index in range(12)),
)
_EVENT_NAMES = (
    "Open",
    "Cup, North",
    'The "Lantern"',
    "Two\nLines",
    "Two\r\nLines",
    "A\n\nGap",
    " x ",
    "L" * 40_000,
)
_SCORES = (
    "6-4 6-7(5) [10-7]",
    "6-1 2-0 RET",
    "W/O",
    " 6-0  6-0 ",
    "6-4, 6-4",
    "100-0 6–2 7-6(",
    "[1-0(2)] 06-07(00)",
)
_BAD_INTEGERS = ("185.0", "R", "3000000000", "1e2", "١٨٠", "1 2", "+", "7\n")
_EDGE_CASE_INTEGERS = ("0", "-3", " 12 ", "+7", "007", "-0", "2147483647")
_BAD_DATES = (
    "20230230",
    "2023-01-02",
    "2023011",
    "13000101",
    "99991231",
    " 20230102",
    "16770921",
)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset folder. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_dataset(spark: SparkSession, folder: Path, **tables: list[dict]) -> Dataset:
    return Dataset(spark, write_dataset(folder, **tables))


def make_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), SCHEMAS[name]
    )


def make_feed(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return as_feed(make_table(spark, "match_feed", lines))


def line(line_id: int, winner: str, loser: str, **overrides) -> dict:
    """Build a valid feed line, using the same string for each player's name and source id."""
    players = {
        f"{side}_{field}": player
        for side, player in zip(SIDES, (winner, loser))
        for field in ("id", "name")
    }
    defaults = {
        "tour": "wta",
        "tourney_id": "T1",
        "tourney_name": "Open",
        "tourney_date": "20200106",
        "round": "R32",
    }
    ids = {"line_id": line_id, "match_num": str(line_id)}
    return {
        **ids,
        "file_name": "a.csv",
        **defaults,
        **players,
        "winner_ioc": "AAA",
        "loser_ioc": "AAA",
        **overrides,
    }


def csv_text(lines: list[dict], headers=CSV_HEADERS, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows(
        [headers, *([row.get(name.lower()) for name in headers] for row in lines)]
    )
    return buffer.getvalue()


def make_file_row(path: str, lines: list[dict], headers=CSV_HEADERS) -> dict:
    return {
        "file_path": path,
        "modified_at": datetime(2020, 1, 1),
        "file_text": csv_text(lines, headers),
    }


def write_files(root: Path, contents_by_path: dict[str, str]) -> str:
    """Write each file's contents to its relative path under ``root``."""
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def make_example_feed(
    override_line_id: int | None = None, **overrides: str
) -> list[dict]:
    """Build seven lines covering a duplicate, a rematch, same-name players, null keys and an id used by both tours."""
    alpha = ("wta", "T1", "Alpha", "Hard", "32", "20230102")
    rows = [
        (*alpha, "Ana", None, "FRA", "Bo", "170", "ESP", "6-1 6-1"),
        (*alpha, "Ana", None, "FRA", "Bo", "170", "ESP", "6-1 6-1"),
        (*alpha, "Ana", "180", "FRA", "Bo", "170", "ESP", "7-5 7-5"),
        (*alpha, "Bo", "171", "ESP", "Ana", "180", "FRA", "6-4 6-4"),
        (
            "wta",
            "T2",
            None,
            "Clay",
            "16",
            "20230206",
            "Cy",
            "165",
            "USA",
            "Bo",
            "170",
            "ESP",
            "6-0 6-0",
        ),
        (
            "atp",
            "T1",
            "Beta",
            "Grass",
            "64",
            "20230109",
            "Cy",
            "190",
            "AUS",
            "Di",
            "185",
            None,
            "6-3 6-3",
        ),
        (
            "atp",
            None,
            "Gamma",
            "Hard",
            "32",
            "20230306",
            "Ed",
            "188",
            "GER",
            "Cy",
            "190",
            "AUS",
            "6-2 6-2",
        ),
    ]
    player_columns = [
        f"{side}_{field}" for side in SIDES for field in ("name", "ht", "ioc")
    ]
    columns = (
        "tour",
        "tourney_id",
        "tourney_name",
        "surface",
        "draw_size",
        "tourney_date",
        *player_columns,
        "score",
    )
    defaults = {
        "file_name": "a.csv",
        "tourney_level": "A",
        "winner_hand": "R",
        "loser_hand": "R",
    }
    return [
        {
            "line_id": line_id,
            **defaults,
            **dict(zip(columns, row)),
            **(overrides if line_id == override_line_id else {}),
        }
        for line_id, row in enumerate(rows, 1)
    ]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small versions of all tables, as dirty as possible without causing a feed load to be rejected.

    The feed is skewed: one player and one tournament each account for a third of it. Rows are in arbitrary order.
    """
    rng = random.Random(seed)
    people = [
        (str(100 + index), rng.choice(_NAMES), rng.choice(("AAA", "BBB", "aaa")))
        for index in range(45)
    ]
    feed = _generate_dirty_lines(rng, people, 600)
    player_keys = rng.sample(sorted({(name, ioc) for _, name, ioc in people}), 24) + [
        ("", "AAA"),
        ("NA", "NA"),
        ("x", "AAA"),
    ]
    players = [
        {
            "id": 3 * index + 2,
            "name": name,
            "hand": rng.choice(("R", "", None)),
            "ht": rng.choice((170, 9, None)),
            "ioc": ioc,
        }
        for index, (name, ioc) in enumerate(player_keys)
    ]
    tournaments = [
        {
            "id": 5 * index - 5,
            "tourney_id": tourney_id,
            "tourney_name": (*_EVENT_NAMES, "", 'a\\"\r')[index],
            "surface": rng.choice(("Clay", "clay", "", None)),
            "tourney_level": rng.choice(("A", None)),
            "tourney_date": rng.choice(
                (date(2020, 1, 6), date(1677, 9, 22), date(2021, 3, 1), None)
            ),
        }
        for index, tourney_id in enumerate(
            ["LADDER", *(f"T{index}" for index in range(9))]
        )
    ]
    tables = {
        "match_feed": feed,
        "feed_files": _generate_dirty_files(rng, people),
        "stored_players": players,
        "stored_tournaments": tournaments,
        "stored_matches": _generate_dirty_matches(rng, players, feed),
        "legacy_matches": [
            {
                **row,
                "winner_seed": 1,
                "player1_id": row["loser_id"],
                "player2_id": row["winner_id"],
            }
            for row in _generate_dirty_matches(rng, players, feed)
        ],
        **_generate_dirty_load_inputs(rng, players),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    reviews = [
        {
            "review_id": index,
            "left_id": rng.randrange(12),
            "right_id": rng.randrange(12),
            "same_person": label,
        }
        for index, label in enumerate(rng.choices((True, False, None), k=150))
    ]
    edge_case_files = [
        {
            **make_file_row(path, _generate_dirty_lines(rng, people, 10)),
            "modified_at": datetime(2019 + index % 3, 6, 1),
        }
        for index, path in enumerate(
            ["wta/_a.csv", "wta/.a.csv", "atp/a:b.csv", "atp/old/_a.csv"]
        )
    ]
    files = tables["feed_files"] + edge_case_files
    return {
        **tables,
        "feed_files": files,
        "match_odds": _generate_dirty_quotes(rng, feed),
        "player_reviews": reviews,
    }


def _generate_dirty_quotes(rng: random.Random, feed: list[dict]) -> list[dict]:
    """Generate odds quotes with ties, corrections and invalid prices.

    One match is a hot key, with a third of the quotes from many bookmakers.
    """
    quotes = []
    for quote_id in rng.sample(range(10_000), 1500):
        is_hot = rng.random() < 0.33
        match = line(1, "100", "101") if is_hot else rng.choice(feed[:120])
        win_probability = rng.uniform(0.45, 0.55)
        midnight = datetime(2023, 1, 2)
        prices = [
            round(0.95 / win_probability, 1),
            round(0.95 / (1 - win_probability), 1),
        ]
        prices[0] = (
            rng.choice((float("nan"), float("inf"), 1.0, -2.0))
            if rng.random() < 0.05
            else prices[0]
        )
        quote = {
            **{name: match[name] for name in ("tour", "tourney_id", "match_num")},
            "bookmaker": (
                f"b{rng.randrange(12)}" if is_hot else rng.choice(("b0", "B0", "b1"))
            ),
            "quoted_at": midnight
            + timedelta(
                minutes=rng.randrange(900) if is_hot else 60 * rng.randrange(12)
            ),
            "starts_at": midnight + timedelta(hours=rng.choice((3, 8, 14, 14))),
            **dict(
                zip(
                    ("player_a", "player_b"),
                    rng.sample([match["winner_id"], match["loser_id"]], 2),
                )
            ),
            **dict(zip(("price_a", "price_b"), prices)),
        }
        quotes.append(
            {
                "quote_id": quote_id,
                **{name: value for name, value in quote.items() if rng.random() > 0.01},
            }
        )
    return quotes


def _generate_dirty_lines(
    rng: random.Random, people: list[tuple], count: int
) -> list[dict]:
    lines = []
    for index in range(count):
        if lines and rng.random() < 0.15:
            row = {
                **rng.choice(lines),
                **rng.choice(
                    ({}, {"score": rng.choice(_SCORES)}, {"tourney_date": None})
                ),
            }
            if rng.random() < 0.3:
                row["winner_id"], row["winner_name"], row["winner_ioc"] = rng.choice(
                    people
                )
        else:
            row = _generate_dirty_line(rng, people)
        lines.append(
            {**row, "line_id": index * 3_000_000_007 - 10, "file_name": "a.csv"}
        )
    return lines


def _generate_dirty_line(rng: random.Random, people: list[tuple]) -> dict:
    def random_int_string(max_value: int, dirty_rate: float = 0.08) -> str:
        return (
            rng.choice(_BAD_INTEGERS + _EDGE_CASE_INTEGERS)
            if rng.random() < dirty_rate
            else str(rng.randint(1, max_value))
        )

    day = date(2021, 12, 27) + timedelta(
        days=rng.choice((0, 1, 7, 35, 364, 365, 371, 399, 730))
    )
    row = {
        "tourney_id": "LADDER" if rng.random() < 0.33 else f"T{rng.randrange(14)}",
        "tourney_name": rng.choices(_EVENT_NAMES, [20] * 7 + [1])[0],
        "surface": rng.choice(("Hard", "Hard", "Clay", "clay")),
        "draw_size": rng.choice(("32", " 16", "064")),
        "tourney_level": "A",
        "tourney_date": (
            rng.choice((*_BAD_DATES, "16770922", "22620411"))
            if rng.random() < 0.06
            else f"{day:%Y%m%d}"
        ),
        "match_num": random_int_string(300),
        "score": rng.choice(_SCORES),
        "best_of": rng.choice("335"),
        "round": rng.choice(("R32", "QF", "SF", "F", "f", "RR")),
        "minutes": random_int_string(200),
        **{name: random_int_string(60, dirty_rate=0.02) for name in SERVE_COLUMNS},
    }
    for side in SIDES:
        source_id, name, ioc = people[0] if rng.random() < 0.18 else rng.choice(people)
        player_fields = {
            "id": source_id,
            "name": rng.choice(_NAMES) if rng.random() < 0.01 else name,
            "ioc": "CCC" if rng.random() < 0.05 else ioc,
            "seed": rng.choice((None, None, random_int_string(8, dirty_rate=0.3))),
            "entry": rng.choice((None, None, "Q", "ALT", "Alt")),
            "hand": rng.choice("RRRL"),
            "ht": rng.choice(("180", "180", " 180", "+175", "0183")),
            "age": rng.choices(
                ("21.5", "30", "2.", ".5", "-1", "1e1"), (30, 30, 1, 1, 1, 1)
            )[0],
            "rank": random_int_string(64),
            "rank_points": random_int_string(5000, dirty_rate=0.02),
        }
        row.update({f"{side}_{name}": value for name, value in player_fields.items()})
    row = {
        name: rng.choice((None, *MISSING_MARKERS)) if rng.random() < 0.03 else value
        for name, value in row.items()
    }
    return {**row, "tour": rng.choices(("wta", "atp", "itf", "WTA"), (20, 20, 1, 1))[0]}


def _generate_dirty_files(rng: random.Random, people: list[tuple]) -> list[dict]:
    def make_csv(headers=CSV_HEADERS, **dialect) -> str:
        return csv_text(
            [
                {**row, "remarks": "rain"}
                for row in _generate_dirty_lines(rng, people, 25)
            ],
            headers,
            **dialect,
        )

    contents_by_path = {
        "wta/b.csv": make_csv(),
        "wta/a 1+1%20é.csv": "\ufeff"
        + make_csv(CSV_HEADERS[::-1], quoting=csv.QUOTE_ALL, lineterminator="\r\n"),
        "wta/Z[1].csv": "\n\r\n"
        + make_csv(CSV_HEADERS[:27])
        + '\nT3,6\'1" Open\n \n,,\n""\nT99,Last',
        "wta/empty.csv": "",
        "atp/a.csv": make_csv(
            ("remarks", *CSV_HEADERS, "unknown"), lineterminator="\r\n"
        ),
        "atp/b.csv": make_csv(
            [name.lower() for name in CSV_HEADERS if name != "surface"]
        ),
        "atp/header.csv": ",".join(CSV_HEADERS),
        "atp/blank.csv": "\ufeff\n\n",
        "atp/c.CSV": make_csv(),
        "atp/old/a.csv": make_csv(),
        "atp/year=2020/a.csv": make_csv(),
        "old/wta/a.csv": make_csv(),
        "wta/a.csv.gz": "not compressed",
        "inbox/long.csv": 'a,b\n1,2,\n1\n"x,y",2\n',
        "inbox/semicolons.csv": "a;b\n1;2\n1,5;2\n",
    }
    return [
        {
            "file_path": path,
            "modified_at": datetime(2020, rng.randint(1, 12), 1),
            "file_text": content,
        }
        for path, content in contents_by_path.items()
    ]


def _generate_dirty_matches(
    rng: random.Random, players: list[dict], feed: list[dict]
) -> list[dict]:
    def get_player_ids(name: str) -> list[int]:
        return [player["id"] for player in players if player["name"] == name] or [
            1000 + rng.randrange(3)
        ]

    copied_columns = (
        "winner_entry",
        "loser_entry",
        "winner_name",
        "loser_name",
        "score",
    )
    matches = {
        (row["tourney_id"] or "", winner_id, loser_id): {
            name: row[name] for name in copied_columns
        }
        for row in rng.sample(feed, 250)
        for winner_id in get_player_ids(row["winner_name"])
        for loser_id in get_player_ids(row["loser_name"])
        if rng.random() < 0.85
    }
    return [
        {
            "id": 2 * index + 1,
            **dict(zip(("tourney_id", "winner_id", "loser_id"), key)),
            **attributes,
        }
        for index, (key, attributes) in enumerate(matches.items())
    ]


def _generate_dirty_load_inputs(
    rng: random.Random, players: list[dict]
) -> dict[str, list[dict]]:
    player_ids = [None, *(player["id"] for player in players[:8])]
    choices = {
        "offered_players": {
            "batch_id": range(30),
            "name": (None, "", "NA", *_NAMES),
            "hand": (None, "R"),
            "ht": (None, "", *_BAD_INTEGERS, *_EDGE_CASE_INTEGERS * 5),
            "ioc": (None, "AAA", "AAA", "BBB"),
        },
        "offered_tournaments": {
            "tourney_id": (None, "", *(f"T{index}" for index in range(80))),
            "tourney_name": (None, *_EVENT_NAMES[:4]),
            "draw_size": (None, float("nan"), 31.9, -0.9, 2147483647.5, 16.0),
            "tourney_date": (
                None,
                20230102,
                20230230,
                2023011,
                -2023010,
                22620412,
                16770922,
            ),
            "tourney_start_date": (
                *(
                    None,
                    "soon",
                    "01/02/2023",
                    "2023-01-02x",
                    "2023-1-2",
                    "2023-01-02 noon",
                    "20230102 10:30:00",
                ),
                *(
                    " 2023-01-02 ",
                    "2023-01-02 10:30:00",
                    "2023-01-02T23:59:59.5Z",
                    "2023-01-02T10:30",
                    *_BAD_DATES,
                ),
            ),
        },
        "offered_matches": {
            "tourney_id": (None, "LADDER", "LADDER", "T1", "t1"),
            "winner_id": player_ids,
            "loser_id": player_ids,
            "winner_seed": (None, 1),
            "score": (None, *_SCORES),
        },
    }
    return {
        table: [
            {
                "row_id": 7 * index - 20,
                **{name: rng.choice(values) for name, values in columns.items()},
            }
            for index in range(200)
        ]
        for table, columns in choices.items()
    }
