"""Read and write WARC archives as a table of chunks, with one row per record ID and chunk number.

The writer and reader stream payloads one chunk at a time, so worker memory usage does not depend on record size.
Executors open the archives through PyArrow, which reads credentials from the executor environment.
"""

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.llm import warc_format
from courtledger.llm.batches import SLICE_SIZE, prepare_workers, text_of
from courtledger.llm.corpus import read_table
from courtledger.operators.joins import lookup
from courtledger.operators.lineage import stage
from courtledger.sources.storage import (
    Location,
    literal_path,
    resolve_worker_filesystem,
    scratch_folder,
)

CHUNK_BYTES = 1 << 16
MIN_REVISIT_BYTES = 100
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, last boolean, data binary, bytes_so_far long, sha256_so_far string, "
    "headers map<string, string>, http_headers map<string, string>, archive string"
)

_GZIP_FORMAT = 31
_BATCH_ROWS = 2048


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build a WARC record (``record_id``, ``head``, ``payload``) from each row's ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the rest become revisit records that refer to it. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and line breaks in URLs are escaped. A page with a null ID is always a response, and duplicate
    rows produce identical records. Other columns are ignored.
    """
    payload = text_of("html").cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    rows = rows.withColumn(
        "record_id",
        _record_id(to_json(struct("page_id", "url", "digest")), captured_at),
    )
    originals = (
        rows.where(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = coalesce(col("page_id") > col("original.page_id"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _format_headers("HTTP/1.1 200 OK", http_fields)
    revisit_fields = {
        "WARC-Profile": lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_uri("original.url"),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": col("original.page_id"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri("url"),
        "WARC-Payload-Digest": concat(lit(warc_format.DIGEST_LABEL), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("long") + length(stored_payload),
    }
    header = concat(_format_headers("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    return lookup(rows, stage(originals), "digest").select(
        "record_id", header.alias("head"), stored_payload.alias("payload")
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
    compression_level: int = 1,
) -> int:
    """Write one ``.warc.gz`` per partition to a new directory, one gzip member per record, and return the record count.

    Each file is written to a temporary path and renamed when complete, so a retried task replaces the whole file.
    Empty input produces an empty directory.
    """
    target = Location(records.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(target.url)
    target.make_folder()
    url = target.url

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["head"], batch["data"], batch["last"].to_pylist())
        )
        first_chunk = next(chunks, None)
        task_context = TaskContext.get()
        record_count = 0
        if first_chunk is None:
            return
        filesystem, path = resolve_worker_filesystem(url)
        temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            for header, data, is_last in chain([first_chunk], chunks):
                if header.is_valid:
                    compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
                    archive.write(compressor.compress(header.as_buffer()))
                archive.write(compressor.compress(data.as_buffer()))
                if is_last:
                    archive.write(
                        compressor.compress(warc_format.RECORD_END) + compressor.flush()
                    )
                    record_count += 1
        filesystem.move(
            temp_path, f"{path}/part-{task_context.partitionId():05d}.warc.gz"
        )
        yield pa.record_batch({"records": [record_count]})

    last_chunk_expr = f"greatest(length(payload) - 1, 0) div {chunk_bytes}"
    chunk_rows = records.selectExpr(
        "*", f"explode(sequence(0L, {last_chunk_expr})) AS chunk_no"
    ).selectExpr(
        "if(chunk_no = 0, head, NULL) AS head",
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data",
        f"chunk_no = {last_chunk_expr} AS last",
    )
    prepare_workers(records.sparkSession)
    return (
        chunk_rows.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as record chunks, each with its source ``archive``.

    The remaining columns are the fields of ``warc_format.Chunk``. A truncated or corrupted record fails the job.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for url in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for chunk in _read_archive_chunks(url, chunk_bytes):
                rows.append((*chunk, url))
                buffered_bytes += len(chunk.data)
                if buffered_bytes >= SLICE_SIZE or len(rows) == _BATCH_ROWS:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    prepare_workers(spark)
    archives = spark.read.load(
        literal_path(input_dir), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return archives.select("path").mapInArrow(read_partition, schema)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per page record, taking size and digest from chunks for responses and headers for revisits."""
    record_type = col("headers")["warc-type"]
    is_revisit = record_type == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(col("headers")["warc-payload-digest"], ":", -1)
    return chunks.where("last").select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("sha256_so_far"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _read_archive_chunks(url: str, chunk_bytes: int) -> Iterator[warc_format.Chunk]:
    filesystem, path = resolve_worker_filesystem(url)
    try:
        with filesystem.open_input_stream(path) as archive:
            yield from warc_format.read_chunks(
                io.BufferedReader(archive, 1 << 18), chunk_bytes
            )
    except (OSError, ValueError) as error:
        error.add_note(f"in {url}")
        raise


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _escape_uri(url_col: str) -> Column:
    escaped = replace(replace(url_col, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    return coalesce(escaped, lit("about:blank"))


def _record_id(name: Column, captured_at: datetime) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks produce the same record IDs."""
    hex_digest = md5(concat(lit(captured_at.isoformat()), name))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and summarize the records."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(
        build_page_records(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    return summarize_archived_pages(read_archives(spark, archive_dir))
