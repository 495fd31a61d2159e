from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from courtledger.functions import cells, scores
from courtledger.functions.names import plain_form
from tests.settings import configured

NEW_YEAR = date(2023, 1, 1)
NOT_INTEGERS = dict.fromkeys(
    [
        None,
        "",
        " ",
        "185.0",
        "R",
        "1e3",
        "1 2",
        "--1",
        "+",
        "2147483648",
        "١٨٠",
        "7\n",
        "\t7",
    ]
)

CASES = {
    cells.integer: {
        "185": 185,
        " 185 ": 185,
        "+0183": 183,
        "-2147483648": -(2**31),
        **NOT_INTEGERS,
    },
    cells.whole_number: {
        "0": 0,
        "-0": 0,
        " +7": 7,
        "-1": None,
        "2147483647": 2**31 - 1,
        **NOT_INTEGERS,
    },
    cells.positive_integer: {
        "010": 10,
        "0": None,
        "00": None,
        "-1": None,
        **NOT_INTEGERS,
    },
    cells.decimal_number: {
        "21.5": 21.5,
        "30": 30.0,
        **dict.fromkeys(["2.", ".5", "-1", " 2", "1e1", "NaN", None]),
    },
    cells.compact_date: {
        "20230101": NEW_YEAR,
        "20240229": date(2024, 2, 29),
        "16770922": date(1677, 9, 22),
        "22620411": date(2262, 4, 11),
        **dict.fromkeys(
            [
                "20230229",
                "20231301",
                "2023-01-01",
                "2023011",
                "16770921",
                "22620412",
                " 20230101",
                None,
            ]
        ),
    },
    cells.written_date: {
        **dict.fromkeys(
            [
                "20230101",
                " 2023-01-01 ",
                "2023-01-01 10:00:00",
                "2023-01-01T23:59-08:00",
            ],
            NEW_YEAR,
        ),
        **dict.fromkeys(
            [
                "soon",
                "01/02/2023",
                "2023011",
                "2023-02-30",
                "2023-01-01 25:00",
                "1300-01-01",
                None,
            ]
        ),
    },
    scores.set_texts: {
        " 6-4  7-6(10) [10-7] ": ["6-4", "7-6(10)", "[10-7]"],
        "6-4, 100-1 [1-0(2)]": [],
        None: None,
    },
    scores.ending: {
        "6-4 2-0 RET x": "RET",
        "6-4, 6-4": "6-4,",
        " 6-4 ": None,
        "6-4\n": "6-4\n",
        "": None,
    },
    plain_form: {
        " ŽOFIA\u00a0 Ré\t": "zofia re",
        "Re\u0301": "re",
        "Øst": "øst",
        "": "",
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_expected_values(spark, read, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame([(text,) for text in CASES[read]], "text string")
        assert dict(df.select("text", read("text")).collect()) == CASES[read]


def test_written_date_ignores_common_time_suffixes(spark):
    time_suffixes = (
        " 10:30:00 +01:00",
        " 23:30:00 UTC",
        "T103000",
        "T1030Z",
        " 10:30 PM",
        "T10",
    )
    df = spark.createDataFrame(
        [(f"2023-01-01{suffix}",) for suffix in time_suffixes], "text string"
    )
    assert df.select(cells.written_date("text")).collect() == [(NEW_YEAR,)] * len(
        time_suffixes
    )


def test_parses_dates_from_long_and_timestamp_columns(spark):
    df = spark.createDataFrame(
        [(20230101, datetime(2023, 1, 1, 23, 59, 59, 5))],
        "number long, at timestamp_ntz",
    )
    assert df.select(
        cells.compact_date("number"), cells.written_date("at")
    ).first() == (NEW_YEAR, NEW_YEAR)


def test_only_exact_missing_markers_become_null(spark):
    non_markers = ["na", "NAN", "Null", "NAM", " ", "NA "]
    df = spark.createDataFrame(
        [(text,) for text in (*cells.MISSING_MARKERS, *non_markers)], "text string"
    )
    non_null_df = df.select(
        expr(cells.null_if_marker_sql("text")).alias("text")
    ).dropna()
    assert len(set(cells.MISSING_MARKERS)) == 19
    assert sorted(row.text for row in non_null_df.collect()) == sorted(non_markers)
