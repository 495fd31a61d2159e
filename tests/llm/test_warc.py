import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from courtledger.expected import load_expected_sql
from courtledger.llm import warc
from courtledger.llm.warc_format import read_chunks
from tests.comparing import assert_equals_sql, collect_sorted
from tests.llm.samples import make_df, with_conflicting_columns

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(payload: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\n{extra_headers}content-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("tables", ["corpus", "empty_corpus"])
def test_archive_round_trip_preserves_pages(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    assert_equals_sql(
        warc.archive_pages(spark, corpus_dir),
        corpus_dir,
        load_expected_sql(warc.archive_pages),
    )


def test_chunks_reconstruct_payload_with_running_digests(spark, tmp_path):
    payload = "añb🎾\r\n\r\n".encode() * 10
    output_dir = tmp_path / "an [odd] folder"
    records_df = warc.build_page_records(
        make_df(spark, PAGES_SCHEMA, [(5, "http://a.test/", payload.decode())]),
        CAPTURED_AT,
    )
    assert warc.write_archives(records_df, str(output_dir), chunk_bytes=7) == 1
    chunks = sorted(
        warc.read_archives(spark, str(output_dir), chunk_bytes=40).collect(),
        key=lambda row: row.chunk_no,
    )
    assert [chunk[1:6] for chunk in chunks] == [
        (
            end // 40 - 1,
            end == 120,
            payload[end - 40 : end],
            end,
            hashlib.sha256(payload[:end]).hexdigest(),
        )
        for end in (40, 80, 120)
    ]
    (archive,) = output_dir.glob("*.warc.gz")
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2024-05-06T07:08:09Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        payload + b"\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(records_df, str(output_dir))


def test_payload_deduplication_handles_skew_edge_case_ids_and_task_retries(
    spark, tmp_path, as_if_large
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose")

    rows = [(page_id, None, "x" * 100) for page_id in (None, 1, 1, 2, *range(2, 60))]
    records_df = warc.build_page_records(
        with_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, rows), "digest", "payload", "original"
        ),
        CAPTURED_AT,
    )
    warc.write_archives(
        records_df.coalesce(2).mapInArrow(fail_once, records_df.schema),
        f"{tmp_path}/out",
    )
    pages_df = warc.summarize_archived_pages(
        warc.read_archives(spark, f"{tmp_path}/out")
    )
    expected = [
        (page_id, 100, 1 if page_id and page_id > 1 else None) for page_id, _, _ in rows
    ]
    assert collect_sorted(pages_df, "page_id", "payload_bytes", "refers_to") == expected


def test_large_record_is_streamed_with_bounded_memory():
    stream = io.BytesIO(
        make_resource_record(bytes(30_000_000), "Folded: one\r\n\ttwo\r\n")
    )
    tracemalloc.start()
    (last_chunk,) = (chunk for chunk in read_chunks(stream, 1 << 16) if chunk.last)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        peak_bytes < 1_000_000
        and last_chunk.bytes_so_far == 30_000_000
        and last_chunk.headers["folded"] == "one two"
    )


# These records are corrupted on purpose.
@pytest.mark.parametrize(
    "content, complaint",
    [
        (make_resource_record(b"payload")[:-6], "not as long"),
        (
            make_resource_record(
                b"payload", f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n"
            ),
            "digest",
        ),
        (make_resource_record(b"") + b"<html>", "starts with"),
        (b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n", "lacks"),
    ],
)
def test_rejects_corrupted_archive(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_chunks(io.BytesIO(content), 4))
