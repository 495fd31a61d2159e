"""Tests for CsvFolders, using Python's CSV reader as the reference. The malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from courtledger.functions.cells import MISSING_MARKERS
from courtledger.sources import csv_splits
from courtledger.sources.csv_folders import CsvFolders, unpack_files
from tests.comparing import sort_rows, collect_sorted
from tests.datasets import write_files
from tests.settings import configured

WHOLE_OR_SPLIT = pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 0], ids=["whole", "split"]
)


def reference_csv_rows(files: dict[str, str], headers: str) -> list[tuple]:
    rows = []
    for path, text in files.items():
        records = [
            cells
            for cells in csv.reader(
                io.StringIO(text.removeprefix("\ufeff"), newline="")
            )
            if cells
        ]
        for record_no, cells in enumerate(records[1:], 1):
            cells_by_header = {
                name: cell
                for name, cell in zip(records[0], cells)
                if cell not in MISSING_MARKERS
            }
            rows.append(
                (
                    path.split("/")[0],
                    path,
                    record_no,
                    *map(cells_by_header.get, headers),
                )
            )
    return sort_rows(rows)


def random_file(rng: random.Random) -> str:
    def random_cell() -> str:
        if rng.random() < 0.5:
            return rng.choice(
                [
                    "",
                    "007",
                    " x ",
                    "NA",
                    "na",
                    "é🎾",
                    "6'1\"",
                    'a""b',
                    "\\",
                    ' "x"',
                    "#",
                ]
            )
        return (
            '"'
            + "".join(
                rng.choices(
                    ["a", ",", '""', "\n", "\r\n", "\\", " "], k=rng.randrange(9)
                )
            )
            + '"'
        )

    header = rng.sample("xyzq", rng.randint(1, 4))
    lines = [
        ",".join(random_cell() for _ in range(rng.randint(0, len(header))))
        for _ in range(rng.randrange(60))
    ]
    text = "".join(
        line + rng.choice(["\n", "\r\n"])
        for line in [*[""] * rng.randrange(2), ",".join(header), *lines]
    )
    return rng.choice(["", "\ufeff"]) + rng.choice([text, text.rstrip("\r\n")])


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 300, 0], ids=["whole", "mixed", "split"]
)
def test_read_matches_python_csv_reader_on_random_files(
    spark, tmp_path, whole_file_bytes
):
    rng = random.Random(whole_file_bytes)
    files = {
        f"{tour}/{i}.csv": random_file(rng)
        for tour in ("wta", "atp")
        for i in range(12)
    }
    files["wta/long.csv"] = 'x,y\n"' + 'a,""\n' * 300 + '",1\n2,3'
    folders = CsvFolders(
        spark, write_files(tmp_path, files), whole_file_bytes=whole_file_bytes
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        assert collect_sorted(folders.read(list("xyz"))) == reference_csv_rows(
            files, "xyz"
        )


@WHOLE_OR_SPLIT
def test_reads_very_long_cells(spark, tmp_path, whole_file_bytes):
    root = write_files(
        tmp_path, {"wta/a.csv": 'x,y\n"' + 'a""' * 100_000 + '",' + "b" * 100_000}
    )
    df = CsvFolders(spark, root, ["wta"], whole_file_bytes).read(["x", "y"])
    assert collect_sorted(df, "x", "y") == [('a"' * 100_000, "b" * 100_000)]


def test_reads_only_top_level_csv_files_in_tour_directory(spark, tmp_path):
    ignored_paths = [
        "wta/b.CSV",
        "wta/c.csv.bak",
        "wta/old/d.csv",
        "wta/e.csv/f.csv",
        "wta/wta/g.csv",
        "atp/h.csv",
    ]
    paths = ["wta/a.csv", *ignored_paths]
    root = write_files(tmp_path / "feed [1] é", dict.fromkeys(paths, "x\n1\n"))
    assert collect_sorted(CsvFolders(spark, root, ["wta"]).read(["x"])) == [
        ("wta", "wta/a.csv", 1, "1")
    ]


@WHOLE_OR_SPLIT
def test_reads_files_with_hidden_or_special_names(spark, tmp_path, whole_file_bytes):
    names = [
        "a.csv",
        "_a.csv",
        ".a.csv",
        ".csv",
        "a:b.csv",
        "_a:b.csv",
        "_a=b.csv",
        "_metadata.csv",
    ]
    names.append(f"_{'é' * 125}.csv")
    files = {f"wta/{name}": f"x\n{i}\n" for i, name in enumerate(names)} | {
        "atp/_only.csv": "x\n9\n"
    }
    root = write_files(
        tmp_path, files | {"wta/_old.csv/a.csv": "x\n1\n", "wta/_b.CSV": "x\n1\n"}
    )
    paths_before = sorted(tmp_path.rglob("*"))
    assert collect_sorted(
        CsvFolders(spark, root, whole_file_bytes=whole_file_bytes).read(["x"])
    ) == reference_csv_rows(files, "x")
    assert sorted(tmp_path.rglob("*")) == paths_before


@WHOLE_OR_SPLIT
def test_unclosed_quote_raises_with_file_path(spark, tmp_path, whole_file_bytes):
    root = write_files(tmp_path, {"wta/bad.csv": 'x,y\n"a\nb",2\n3,"4\n5,6\n'})
    with pytest.raises(
        Exception, match="Record 2 of wta/bad.csv opens a quote that is never closed"
    ):
        CsvFolders(spark, root, ["wta"], whole_file_bytes).read(["x"]).count()


def test_quoted_record_exceeding_size_limit_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 100)
    root = write_files(tmp_path, {"wta/bad.csv": 'x\n"1\n' + "2\n" * 60 + '3"\n'})
    with pytest.raises(ValueError, match="Record 1 of wta/bad.csv .* within 100 bytes"):
        CsvFolders(spark, root, ["wta"], 0).read(["x"])


def test_discovers_columns_from_headers(spark, tmp_path):
    files = {
        "wta/a.csv": "x,y\n1,2\n",
        "wta/b.csv": "y,x\n3,4\n",
        "wta/c.csv": 'x,"z.`, z"\n5,6\n',
    }
    folders = CsvFolders(spark, write_files(tmp_path, files), ["wta"])
    assert folders.headers() == ["x", "y", "z.`, z"]
    all_columns_df = folders.read(folders.headers())
    assert [row[3:] for row in collect_sorted(all_columns_df)] == [
        ("1", "2", None),
        ("4", "3", None),
        ("5", None, "6"),
    ]
    with pytest.raises(ValueError, match="named x"):
        folders.read(["x", "X"])


def test_header_matching_is_case_and_whitespace_sensitive(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"wta/a.csv": "w_SvGms, x,X\n1,2,3\n", "wta/b.csv": "w_svgms,x,x\n4,5,6\n"},
    )
    df = CsvFolders(spark, root, ["wta"]).read(["w_SvGms", "x"])
    assert collect_sorted(df, "w_svgms", "x") == [(None, "5"), ("1", None)]


@pytest.mark.parametrize(
    "texts",
    [
        {"wta/a.csv": "x\n"},
        {"wta/a.csv": "x\n", "atp/a.txt": "", "atp/old/a.csv": "x\n"},
    ],
)
def test_tour_without_csv_files_raises(spark, tmp_path, texts):
    with pytest.raises(FileNotFoundError, match="atp"):
        CsvFolders(spark, write_files(tmp_path, texts)).read()


@WHOLE_OR_SPLIT
def test_extra_empty_cell_raises_with_file_path(spark, tmp_path, whole_file_bytes):
    root = write_files(
        tmp_path, {"wta/good.csv": "x,y,z\n1,2,3\n", "wta/bad.csv": "x,y\n1,2\n1,2,\n"}
    )
    with pytest.raises(
        Exception, match="Record 2 of wta/bad.csv is longer than its header"
    ):
        CsvFolders(spark, root, ["wta"], whole_file_bytes).read(["x"]).select(
            "x"
        ).count()


def test_unpack_files_preserves_exact_bytes(spark, tmp_path):
    files = {"a/b c/é.csv": "\ufeffx\r\n", "empty.csv": "", "a/plain.gz": "text"}
    root = tmp_path / "new folder"
    unpack_files(
        spark.createDataFrame(
            list(files.items()), "file_path string, file_text string"
        ),
        str(root),
    )
    written = {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in root.rglob("*")
        if path.is_file()
    }
    assert written == files


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside.csv", "x")], "file_path string, file_text string"
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        unpack_files(files_df, str(tmp_path / "root"))
    assert not (tmp_path / "outside.csv").exists()
