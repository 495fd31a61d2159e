import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, read_document_texts, write_corpus

_LICENSE_LINES = [
    "CC BY-NC cc_by_nc, cc by ncx. Under the\nMIT license; under the mit licenseé",
    "under the apache LICENSE (version 2.0) apache license version 20 ÉCC BY NC",
]
_EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTPS://WWW.Example.ORG/ES/1",
    "https://example.org/en/1",
    "https://example.org/en/199#a?b",
    "https://notexample.org/es/",
    "https://example.org:8080/es/",
    "https://É.example.com/fr/\r\nWARC-Type: evil",
    "ftp://org/",
    "https://a.net/?to=https://b.com/de/",
    "https://casino.example.com/fr/",
    "https://occasinos.net/wp-admin/",
    "https://my-casino.net:80",
    "https://x.com/de/" + "long/" * 20_000,
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "",
    *["x" * 99] * 2,
    *["é" * 50] * 3,
    "\r\n\r\nWARC/1.1\r\n\x00",
    "🎾" * 99_999,
]


@pytest.fixture(scope="session")
def corpus(spark, small_data, tmp_path_factory) -> str:
    """The sample corpus plus edge-case texts, URLs and payloads, with non-contiguous ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        *_LICENSE_LINES,
        *read_document_texts(small_data).values(),
    ]
    pages = [
        (page["url"], page["html"])
        for page in pq.read_table(f"{small_data}/pages.parquet").to_pylist()
    ]
    pages += zip(_EDGE_CASE_URLS, _EDGE_CASE_PAYLOADS * 2)
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(7 * index - 20, text) for index, text in enumerate(texts)],
        pages=[(50 - 3 * index, *page) for index, page in enumerate(pages)],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
