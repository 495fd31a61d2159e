"""Vectorized word tokenization for text batches, without allocating a Python object per token."""

import string
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from courtledger.llm.batches import unflatten_bytes, flatten_text_bytes

# Lowercases ASCII letters and maps non-alphanumeric ASCII bytes to zero. All other bytes are unchanged.
_CASE_FOLD_TABLE = np.array([0] * 128 + list(range(128, 256)), np.uint8)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_CASE_FOLD_TABLE[list(_ALPHANUMERIC)] = list(_ALPHANUMERIC.lower())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def tokenize_ascii(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    data, byte_offsets = flatten_text_bytes(texts)
    case_folded = _CASE_FOLD_TABLE[data]
    in_token = case_folded != 0
    prev_in_token = np.concatenate([[False], in_token])
    prev_in_token[byte_offsets] = False
    is_start = in_token & ~prev_in_token[:-1]
    token_bytes = case_folded[in_token]
    tokens = unflatten_bytes(
        token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    ).dictionary_encode()
    token_offsets = np.searchsorted(np.flatnonzero(is_start), byte_offsets)
    return TokenizedTexts(
        tokens.dictionary.view(pa.string()), tokens.indices.to_numpy(), token_offsets
    )


def tokenize_unicode(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits. The vocabulary may have duplicates."""
    tokenized = tokenize_ascii(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return tokenized._replace(vocabulary=pc.utf8_lower(tokenized.vocabulary))


def hash_words(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 32-bit hash of each word as a non-negative 64-bit integer."""
    encoded = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh32_intdigest, encoded, repeat(seed)), np.int64, len(encoded)
    )


def count_terms(
    row_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, 32-bit term id and count of each distinct (row, term) pair, in sorted order."""
    packed_keys, counts = np.unique(row_indices << 32 | term_ids, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
