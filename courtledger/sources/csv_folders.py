"""Read ``<root>/<tour>/*.csv`` into one DataFrame of string columns, parsing each file by its own header.

A typical file is split into records by the task that reads it, without a shuffle. A file too large for a
single task is read in splits by multiple tasks; see ``csv_splits``.
"""

import hashlib
import json
import re
import shutil
import textwrap
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyarrow import NativeFile, RecordBatch, StringScalar
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    format_string,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    unhex,
    unix_millis,
    url_decode,
    when,
)

from courtledger.functions import csv_text
from courtledger.layout import CSV_HEADERS, LONG, TEXT, TOURS, schema_of
from courtledger.operators.columns import nullify_missing_markers, quoted, union_all
from courtledger.operators.joins import lookup
from courtledger.operators.lineage import stage
from courtledger.session import clone_session
from courtledger.shipping import ship_package
from courtledger.sources.csv_splits import UNCLOSED_QUOTE_MESSAGE, assemble_records
from courtledger.sources.storage import (
    Location,
    literal_path,
    resolve_worker_filesystem,
    scratch_folder,
)
from courtledger.sources.tables import literal_table

WHOLE_FILE_BYTES = 32 << 20
# Spark ignores files a week older than the newest one seen, but a late-arriving file may keep its old timestamp.
MAX_FILE_AGE = "36500d"

# Recursive listing disables partition discovery, which a subfolder named like "year=2020" would trigger.
_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
# Spark does not list hidden files, and cannot open them or files with a colon in their name.
_HIDDEN = "{[_.]*.csv,.csv}"
_WITH_COLON = "*:*.csv"
_HIDDEN_REGEX, _AWKWARD_REGEX = "^[_.]", "^[_.]|:"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MANY_FILES_SETTINGS = {
    # At the default of 4 MB, each task reads only a few dozen small files and writes a tiny output file.
    "spark.sql.files.openCostInBytes": "64k",
    # The JVM does not JIT-compile longer methods, which a projection of all 49 feed columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class CsvFile(NamedTuple):
    """Source file metadata: path relative to the feed root, size in bytes and modification time in milliseconds."""

    file_path: str
    size: int
    modified_at: int


FILE_SCHEMA = schema_of(file_path=TEXT, size=LONG, modified_at=LONG)


class CsvFolders:
    """Reader for every file directly under a tour's folder whose name ends in lowercase ``.csv``.

    Files with names that Spark cannot open are read from copies that the executors write to the shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tours: Sequence[str] = TOURS,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ):
        if isinstance(tours, str) or not tours:
            raise ValueError("Pass a list of at least one tour")
        self.spark = spark
        self.root = Location(spark, root).url
        self.tours = tuple(dict.fromkeys(tours))
        self._whole_file_bytes = whole_file_bytes
        self._folders = {
            tour: Location(spark, f"{self.root}/{tour}") for tour in self.tours
        }

    def for_many_files(self) -> "CsvFolders":
        """Return a reader for the same folders in a cloned session tuned to list and read many small files per task.

        Given an explicit file list, as in a micro-batch, Spark would otherwise launch one listing task per file.
        """
        settings = {
            **_MANY_FILES_SETTINGS,
            _LISTING_PARALLELISM_SETTING: self.spark.sparkContext.defaultParallelism,
        }
        return CsvFolders(
            clone_session(self.spark, settings),
            self.root,
            self.tours,
            self._whole_file_bytes,
        )

    def any_large(self, files: Sequence[CsvFile]) -> bool:
        """Return whether any of the files is too large for a single task."""
        return any(file.size > self._whole_file_bytes for file in files)

    def require_files(self) -> None:
        """Raise ``FileNotFoundError`` if a tour's folder is missing or contains no CSV files."""
        for folder in self._folders.values():
            if not folder.is_folder():
                raise FileNotFoundError(f"The folder {folder.url} does not exist")
            if not any(name.endswith(".csv") for name in folder.file_names()):
                raise FileNotFoundError(f"The folder {folder.url} holds no CSV file")

    def arrivals(self, notification_dir: str) -> DataFrame:
        """Return a streaming DataFrame with one ``CsvFile`` row per new file. A tour's folder need not exist yet.

        A hidden file appears only after ``announce_hidden`` writes a notification for it to ``notification_dir``.
        """

        def watch(path: str, **options: str) -> DataFrame:
            schema = (
                "path string, modificationTime timestamp, length long, content binary"
            )
            return self.spark.readStream.load(
                path, "binaryFile", schema, maxFileAge=MAX_FILE_AGE, **options
            )

        self.announce_hidden(notification_dir)
        visible_files_df = (
            watch(
                f"{literal_path(self.root)}/{{{','.join(map(literal_path, self.tours))}}}",
                **_LISTING_OPTIONS,
            )
            .filter(
                self._is_direct_child()
                & ~col("_metadata.file_name").rlike(_HIDDEN_REGEX)
            )
            .select(_relative_path(), "length", unix_millis("modificationTime"))
        )
        notification = from_json(col("content").cast("string"), FILE_SCHEMA).alias(
            "notice"
        )
        return (
            watch(literal_path(notification_dir), pathGlobFilter="*.json")
            .select(notification)
            .select("notice.*")
            .union(visible_files_df)
        )

    def announce_hidden(self, notification_dir: str) -> None:
        """Write a JSON notification for each hidden file that does not have one yet."""
        Location(self.spark, notification_dir).make_folder()
        for file in self._files_like(_HIDDEN):
            notification = Location(
                self.spark,
                f"{notification_dir}/{hashlib.sha256(file.file_path.encode()).hexdigest()}.json",
            )
            if not notification.exists():
                notification.publish(json.dumps(file._asdict()).encode())

    def headers(self) -> list[str]:
        """Return all distinct header names in first-seen order. Pass them to ``read`` to load every column."""
        self.require_files()
        headers_df = self._records([], None).filter(col("record_no") == 0)
        names_df = headers_df.select(
            "file_path",
            posexplode(csv_text.cells(col("record"))).alias("place", "name"),
        )
        first_seen_df = names_df.groupBy("name").agg(
            F.min(struct("file_path", "place")).alias("first_use")
        )
        return [
            row.name
            for row in sorted(first_seen_df.collect(), key=lambda row: row.first_use)
        ]

    def read(self, headers: Sequence[str] = CSV_HEADERS) -> DataFrame:
        """Return one row per record with ``tour``, ``file_path``, ``record_no`` and a lowercase column per header."""
        self.require_files()
        return self.read_with_headers(headers).filter(col("record_no") > 0)

    def read_with_headers(
        self, headers: Sequence[str], files: Sequence[CsvFile] | None = None
    ) -> DataFrame:
        """Like ``read``, but include each file's header row as record 0 to show which columns the file has.

        Absent columns, a short record's trailing fields and missing-value markers are null. A record longer than its
        header, or an unclosed quote, fails the job. Passing ``files`` from ``arrivals`` skips the folder listing.
        """
        return _parse_records(self._records(headers, files), headers)

    def _records(
        self, headers: Sequence[str], files: Sequence[CsvFile] | None
    ) -> DataFrame:
        """Return each raw ``record`` with its record number and the column positions of ``headers`` in its file."""
        if files is None:
            files_to_copy = sorted(
                {*self._files_like(_HIDDEN), *self._files_like(_WITH_COLON)}
            )
            paths = [folder.url for folder in self._folders.values() if folder.exists()]
        else:
            files_to_copy = [
                file
                for file in files
                if re.search(_AWKWARD_REGEX, file.file_path.rpartition("/")[2])
            ]
            paths = [
                f"{self.root}/{file.file_path}"
                for file in set(files).difference(files_to_copy)
            ]
        is_readable = self._is_direct_child() & ~col("_metadata.file_name").rlike(
            _AWKWARD_REGEX
        )
        sources = [(paths, is_readable, _relative_path())] if paths else []
        if files_to_copy:
            sources.append(([self._copies(files_to_copy)], lit(True), _copied_path()))
        may_be_large = files is None or self.any_large(files)
        return union_all(
            self._scan(*source, headers, may_be_large) for source in sources
        )

    def _scan(
        self,
        paths: Sequence[str],
        file_filter: Column,
        file_path: Column,
        headers: Sequence[str],
        may_be_large: bool,
    ) -> DataFrame:
        def texts(condition: Column, **options) -> DataFrame:
            text_df = self.spark.read.text(
                list(map(literal_path, paths)), **_LISTING_OPTIONS, **options
            )
            return text_df.filter(file_filter & condition)

        is_large = col("_metadata.file_size") > self._whole_file_bytes
        records_df = _whole_file_records(
            texts(~is_large, wholetext=True).select(file_path, "value"), headers
        )
        if not may_be_large:
            return records_df
        lines_df = texts(is_large, lineSep="\n").select(
            file_path,
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )
        return (
            records_df
            if lines_df.isEmpty()
            else records_df.unionByName(_split_file_records(lines_df, headers))
        )

    def _is_direct_child(self) -> Column:
        """Return a file scan predicate that prunes subfolders before any file is opened."""
        path = col("_metadata.file_path")
        name = col("_metadata.file_name")
        folders = (lit(f"{folder.encoded_path}/") for folder in self._folders.values())
        return reduce(or_, (path.endswith(concat(folder, name)) for folder in folders))

    def _files_like(self, pattern: str) -> list[CsvFile]:
        return [
            CsvFile(f"{tour}/{name}", size, modified_at)
            for tour, folder in self._folders.items()
            if folder.exists()
            for name, size, modified_at in folder.files_like(pattern)
        ]

    def _copies(self, files: Sequence[CsvFile]) -> str:
        """Copy files to a new scratch folder under their hex-encoded paths, split to fit file name length limits."""
        scratch_dir = scratch_folder(self.spark, "copies")
        root = self.root
        path_pairs = [
            ("/".join(textwrap.wrap(path.encode().hex(), 200)) + ".csv", path)
            for path, _, _ in files
        ]

        def copy_file(file_path: StringScalar, target: NativeFile) -> None:
            fs, base_path = resolve_worker_filesystem(root)
            with fs.open_input_stream(
                f"{base_path}/{file_path.as_py()}", compression=None
            ) as source:
                shutil.copyfileobj(source, target)

        _write_files(
            literal_table(self.spark, path_pairs, schema_of(copy=TEXT, file_path=TEXT)),
            scratch_dir,
            copy_file,
        )
        return scratch_dir


def _copied_path() -> Column:
    hex_path = regexp_extract("_metadata.file_path", r"/([0-9a-f/]+)\.csv$", 1)
    return unhex(replace(hex_path, lit("/"))).cast("string").alias("file_path")


def _relative_path() -> Column:
    encoded_path = substring_index("_metadata.file_path", "/", -2)
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_path")


def _with_column_positions(
    files_df: DataFrame, header: Column, headers: Sequence[str]
) -> DataFrame:
    """Add the header's column count (``width``) and each requested column's index (``place_<n>``, -1 if absent)."""
    requested_headers = from_json(lit(json.dumps(list(headers))), "array<string>")
    positions = transform(
        requested_headers, lambda name: array_position("header", name).cast("int") - 1
    )
    position_exprs = [
        f"get(places, {index}) AS place_{index}" for index in range(len(headers))
    ]
    return (
        files_df.withColumn("header", csv_text.cells(header))
        .withColumns({"width": F.size("header"), "places": positions})
        .selectExpr(*files_df.columns, "width", *position_exprs)
    )


def _parse_records(records_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Split each record into fields once and map them to columns using its file's header positions."""
    error_message = format_string(
        "Record %d of %s is longer than its header", "record_no", "file_path"
    )
    validated_record_no = when(
        F.size("cells") > col("width"), raise_error(error_message)
    ).otherwise(col("record_no"))
    names = [header.lower() for header in headers]
    if duplicates := [
        name
        for name, count in Counter(["tour", "file_path", "record_no", *names]).items()
        if count > 1
    ]:
        raise ValueError(
            f"Several columns would be named {', '.join(duplicates)}; leave one of each out"
        )
    parsed_df = (
        records_df.withColumn("cells", csv_text.cells(col("record")))
        # Wrap the check in a generator so that it runs regardless of which columns the caller selects.
        .withColumn(
            "record_no", explode(array(validated_record_no.cast("long")))
        ).selectExpr(
            "substring_index(file_path, '/', 1) AS tour",
            "file_path",
            "record_no",
            *(
                f"get(cells, place_{index}) AS {quoted(name)}"
                for index, name in enumerate(names)
            ),
        )
    )
    return nullify_missing_markers(parsed_df, names)


def _whole_file_records(files_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    file_records_df = files_df.select(
        "file_path", csv_text.records(col("value")).alias("records")
    )
    last_index = F.size("records") - 1
    quote_error = raise_error(
        format_string(UNCLOSED_QUOTE_MESSAGE, last_index, "file_path")
    )
    validated_records = when(
        csv_text.leaves_quote_open(get("records", last_index), False), quote_error
    ).otherwise(col("records"))
    return (
        _with_column_positions(file_records_df, get("records", 0), headers)
        .select("*", posexplode_outer(validated_records).alias("record_no", "record"))
        .drop("records")
        .filter(col("record").isNotNull())
    )


def _split_file_records(lines_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    records_df = assemble_records(lines_df)
    positions_df = _with_column_positions(
        records_df.filter(col("record_no") == 0), col("record"), headers
    )
    return lookup(
        records_df,
        stage(positions_df.drop("record_no", "record")),
        "file_path",
        "inner",
    )


def unpack_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` to its relative ``file_path`` under ``root``."""
    _write_files(
        files_df.select("file_path", "file_text"),
        root,
        lambda text, target: target.write(text.as_buffer()),
    )


def _write_files(
    df: DataFrame,
    root: str,
    write_content: Callable[[StringScalar, NativeFile], object],
) -> None:
    """Write one file per row on the executors. The first column is its path; the second goes to ``write_content``.

    Each file is moved to its final path only once complete, so task retries and streaming readers are safe.
    """
    location = Location(df.sparkSession, root)
    location.make_folder()
    url = location.url

    def write_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        fs, base_path = resolve_worker_filesystem(url)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a plain relative path")
                parent_dir = f"{base_path}/{path}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    write_content(content, stream)
                fs.move(temp_path, f"{base_path}/{path}")
            yield batch.select([0])

    ship_package(df.sparkSession)
    df.mapInArrow(write_partition, df.schema[:1]).write.format("noop").mode(
        "append"
    ).save()
