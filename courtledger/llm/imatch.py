"""I-Match fingerprints: hashes of a text's sorted distinct terms with mid-range inverse document frequency (IDF).

The first signature uses the full lexicon, so it ignores word order, stop words and typos. Each additional signature
uses a random subset of the lexicon and is unaffected by edits to terms outside that subset. The subsets shrink
progressively, so that both short and long texts get some discriminative signatures.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    expr,
    log,
    shiftright,
    size,
    transform,
    zip_with,
)
from xxhash import xxh64_intdigest

from courtledger.llm.batches import (
    SLICE_SIZE,
    row_indices_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    map_slices,
    offsets_to_row_indices,
    prepare_workers,
    iter_slices,
    text_of,
)
from courtledger.llm.words import count_terms, hash_words, tokenize_unicode

# Keep terms with a document frequency between 0.01% and 10%.
IDF_BAND = (math.log(10), math.log(10_000))
SIGNATURES = 48
# Number of hash bits in a term id. This fixes the lexicon bitmap at 8 MB regardless of corpus size.
TERM_BITS = 26

_SUBSETS_PER_HALVING = 5
_MIN_TERMS = 5


@dataclass(frozen=True)
class Lexicon:
    """A bitmap of the corpus terms within the IDF band, with the number of random ``subsets`` and their ``seed``."""

    bitmap: Broadcast
    subsets: int = SIGNATURES
    seed: int = 0

    def signatures(self, text: Column | str) -> Column:
        """Return an array with one hash of the text's terms per subset.

        Subsets with no matching terms yield null, except for the first. A text with fewer than five lexicon terms
        falls back to all its terms, so that unrelated short texts do not collide. Null, empty and wordless texts
        all get the same signatures.
        """
        return map_slices(self._sign, text_of(text), "array<long>")

    def signatures_of_each(self, *texts: Column | str) -> Column:
        """Return an array of ``signatures``, one per text column. Duplicate texts in a batch are hashed once."""

        def compute_batch_signatures(batch: pa.Array) -> pa.Array:
            encoded = batch.flatten().dictionary_encode()
            flat_signatures = pa.concat_arrays(
                map(self._sign, iter_slices(encoded.dictionary))
            ).take(encoded.indices)
            return unflatten_lists(
                flat_signatures, np.arange(len(batch) + 1) * n_columns
            )

        n_columns = len(texts)
        return map_slices(
            compute_batch_signatures, array(*map(text_of, texts)), "array<array<long>>"
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        """Compute signatures. A subset includes the terms whose multiplicative hash is at most its threshold."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.subsets, np.uint32
            )
            | 1
        )
        thresholds = (
            0xFFFFFFFF * 0.5 ** (np.arange(self.subsets) / _SUBSETS_PER_HALVING)
        ).astype(np.uint32)
        row_indices, terms = _extract_distinct_terms(texts)
        in_lexicon = (self.bitmap.value[terms >> 6] >> (terms & 63) & 1).astype(bool)
        term_mask = (
            in_lexicon
            | (np.bincount(row_indices[in_lexicon], minlength=len(texts)) < _MIN_TERMS)[
                row_indices
            ]
        )
        offsets = row_indices_to_offsets(row_indices[term_mask], len(texts))
        terms = terms[term_mask].astype("<u4")

        hashes = np.zeros((len(texts), self.subsets), np.uint64)
        null_mask = np.zeros(hashes.shape, bool)
        for subset, (multiplier, threshold) in enumerate(zip(multipliers, thresholds)):
            subset_indices = np.flatnonzero(terms * multiplier <= threshold)
            subset_offsets = np.searchsorted(subset_indices, offsets)
            sorted_terms = unflatten_bytes(
                terms[subset_indices], subset_offsets * terms.itemsize
            ).to_numpy(zero_copy_only=False)
            hashes[:, subset] = np.fromiter(
                map(xxh64_intdigest, sorted_terms), np.uint64, len(texts)
            )
            null_mask[:, subset] = (np.diff(subset_offsets) == 0) & (subset > 0)
        values = pa.array(hashes.view(np.int64).ravel(), mask=null_mask.ravel())
        return unflatten_lists(values, np.arange(len(texts) + 1) * self.subsets)


def build_lexicon(
    documents_df: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> Lexicon:
    """Build a lexicon of the ``text`` terms whose IDF, ln(row count / document frequency), is within ``idf_band``.

    All rows are counted, including duplicates and rows with null text. Empty input yields an empty lexicon.
    """
    prepare_workers(documents_df.sparkSession)
    idf = log(documents_df.count() / F.sum("texts"))
    bitmap_blocks = (
        documents_df.select(text_of("text"))
        .mapInArrow(_count_document_frequencies, "term int, texts long")
        .groupBy("term")
        .agg(idf.alias("idf"))
        .filter(col("idf").between(*idf_band))
        .groupBy(shiftright("term", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, term & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << TERM_BITS - 6, np.int64)
    bitmap[bitmap_blocks["cell"].to_numpy()] = bitmap_blocks["bits"].to_numpy()
    return Lexicon(documents_df.sparkSession.sparkContext.broadcast(bitmap))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null. Identical texts score 1."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return size(matches) / size(
        array_compact(zip_with(left, right, lambda a, b: coalesce(a, b)))
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as a colon-separated string of hexadecimal values."""
    return array_join(
        transform(signatures, lambda signature: F.hex(signature)), ":", ""
    )


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term id) pairs as two arrays, sorted by row and then term."""
    words = tokenize_unicode(texts)
    return count_terms(
        offsets_to_row_indices(words.bounds),
        (hash_words(words.vocabulary) >> 32 - TERM_BITS)[words.codes],
    )[:2]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies before the shuffle, a few million (text, term) pairs at a time."""

    def aggregate_counts(buffered_terms: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffered_terms), return_counts=True)),
            ["term", "texts"],
        )

    buffered_terms = []
    for texts in (
        text_slice for batch in batches for text_slice in iter_slices(batch.column(0))
    ):
        buffered_terms.append(_extract_distinct_terms(texts)[1].astype(np.int32))
        if sum(map(len, buffered_terms)) >= 2 * SLICE_SIZE:
            yield aggregate_counts(buffered_terms)
            buffered_terms = []
    if buffered_terms:
        yield aggregate_counts(buffered_terms)
