import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtledger.llm import packing
from courtledger.llm.bin_packing import best_fit, pack_histogram, reduce_by_dominance
from courtledger.llm.corpus import get_tokenizer_path
from tests.comparing import collect_sorted
from tests.llm.samples import (
    documents,
    make_df,
    read_document_texts,
    with_conflicting_columns,
)

SMALL_CAPACITY = 30
small_instances = st.lists(st.integers(1, SMALL_CAPACITY), max_size=9) | st.lists(
    st.integers(6, 16), max_size=9
)


def optimal_bin_count(items: list[int], loads: tuple[int, ...] = ()) -> int:
    if not items:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + items[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(items[1:], candidate)
        for candidate in candidates
        if candidate[-1] <= SMALL_CAPACITY
    )


def size_histogram(items: list[int], capacity: int = SMALL_CAPACITY) -> np.ndarray:
    return np.bincount(np.array(items, int), minlength=capacity + 1)


def bin_loads(patterns) -> list[int]:
    return sorted(
        sum(size * count for size, count in contents)
        for contents, num_bins in patterns
        for _ in range(num_bins)
    )


def assert_gapless(rows, capacity: int) -> int:
    """Assert that sequences have consecutive IDs, contiguous offsets and no overflow; return the sequence count."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(chunks) for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for sequence_id, chunks in enumerate(sequences):
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert (
            [chunk.offset for chunk in chunks] == offsets
            and total <= capacity
            and chunks[0].sequence_id == sequence_id
        )
    return len(sequences)


@given(small_instances)
@settings(deadline=None, max_examples=300, database=None)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining_counts = reduce_by_dominance(size_histogram(items))
    remainder = np.repeat(np.arange(len(remaining_counts)), remaining_counts).tolist()
    assert (
        sum(bin_loads(fixed)) + sum(remainder) == sum(items)
        and max(bin_loads(fixed), default=0) <= SMALL_CAPACITY
    )
    assert len(bin_loads(fixed)) + optimal_bin_count(
        remainder[::-1]
    ) == optimal_bin_count(sorted(items, reverse=True))


@given(st.lists(st.integers(1, SMALL_CAPACITY), max_size=80))
@settings(deadline=None, database=None)
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max(
            (load for load in loads if load + item <= SMALL_CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert bin_loads(best_fit(size_histogram(items))) == sorted(loads)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, remaining_counts = reduce_by_dominance(
        size_histogram([99, 70, 70, 30, 30, 40, 33, 26], 100)
    )
    assert (
        fixed
        == [(((99, 1),), 1), (((70, 1), (30, 1)), 2), (((40, 1), (33, 1), (26, 1)), 1)]
        and not remaining_counts.any()
    )


def test_pattern_count_stays_bounded_for_trillions_of_items():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = pack_histogram(histogram, 512)
    packed_counts = Counter()
    for contents, num_bins in patterns:
        for length, count in contents:
            packed_counts[length] += count * num_bins
    assert packed_counts == histogram and len(patterns) <= 3 * 512


def test_chunks_match_reference_tokenizer_and_pack_near_optimally(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in read_document_texts(corpus).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start:][:4096]),
                    zlib.crc32(ids[start:][:4096]),
                )
            )
    rows = packing.pack_documents(spark, corpus).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_gapless(rows, 4096) <= -(-sum(row.length for row in rows) // 4096) + 1


def test_assembles_sequences_with_null_ids_and_duplicate_rows(spark):
    edge_case_df = documents(
        spark, [(None, "a a a a a"), (1, "b"), (1, "b"), (2, None)]
    )
    input_df = with_conflicting_columns(edge_case_df, "ids", "piece", "length")
    placed_df = packing.place(
        packing.tokenize_and_chunk(
            input_df, get_tokenizer_path("word_bpe_49k.json"), capacity=4
        ),
        capacity=4,
    )
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(placed_df).collect()
    ]
    assert sorted(map(len, sequences)) == [3, 4, 4]
    assert Counter(token for ids in sequences for token in ids) == {
        320: 5,
        321: 2,
        1: 4,
    }


def test_packing_handles_skewed_chunk_lengths(spark, as_if_large):
    rows = [(i % 50, 0, 3 if i % 4 else 1 + i % 10) for i in range(400)]
    chunks_df = with_conflicting_columns(
        make_df(spark, "doc_id long, piece int, length int", rows),
        "rank",
        "copies",
        "offset",
    )
    placed_df = packing.place(chunks_df, 10)
    assert collect_sorted(placed_df, "doc_id", "piece", "length") == sorted(rows)
    assert assert_gapless(placed_df.collect(), 10) <= 150 and placed_df.first()[
        "rank"
    ] == {"extra": "rank"}


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_histogram({11: 1}, 10)


def test_empty_corpus_returns_no_chunks(spark, empty_corpus):
    assert packing.pack_documents(spark, empty_corpus).collect() == []
