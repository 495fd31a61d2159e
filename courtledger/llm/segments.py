"""Text tokenization with segment-level deduplication and caching.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across word boundaries. Text can therefore
be split at any guaranteed boundary, and each distinct segment needs to be encoded only once per worker.
"""

import hashlib
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courtledger.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_lists,
    flatten_text_bytes,
)

MAX_FILE_BYTES = 64 << 20
REMEMBERED_SEGMENTS = 600_000

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PROBE_TEXT = f"It's  a\n\nprobe, with 12 signs!\t(See: b.)   é x{_LATIN_LETTERS} {_LATIN_LETTERS}"


def _build_byte_class_table(class_1_bytes: bytes, class_2_bytes: bytes) -> np.ndarray:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(class_1_bytes)] |= 1
    byte_classes[list(class_2_bytes)] |= 2
    return byte_classes


# UTF-8 lead bytes of visible characters. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Adjacent bytes share class 1 if whitespace precedes a word, and class 2 if punctuation follows a letter.
_LEFT_BYTE_CLASSES = _build_byte_class_table(
    string.whitespace.encode(), string.ascii_letters.encode()
)
_RIGHT_BYTE_CLASSES = _build_byte_class_table(_VISIBLE_BYTES, b'!"#$%&)*,.:;?')


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of segments, and return it with each text's offsets into it."""
    data, offsets = flatten_text_bytes(texts)
    pair_classes = _LEFT_BYTE_CLASSES[data[:-1]] & _RIGHT_BYTE_CLASSES[data[1:]]
    pair_classes[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(pair_classes)] = pair_classes == 1
    is_boundary[1 : len(pair_classes) + 1] |= pair_classes == 2
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class SegmentEncoder:
    """Caching encoder that exactly matches a ``tokenizers`` file with no padding, truncation or special tokens added.

    Words come from the file's normalizer and pre-tokenizer. The file's model encodes them, unless a subclass
    overrides ``encode_words``.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_padding()
        self._library.no_truncation()
        self._normalizer, self._pre_tokenizer = (
            self._library.normalizer,
            self._library.pre_tokenizer,
        )
        added_tokens = self._library.get_added_tokens_decoder()
        if any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        if self._pre_tokenizer is None:
            raise ValueError("The tokenizer does not split texts into words")
        self.added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._latin_spelling = {
            ord(letter): "".join(self._split(letter)) for letter in f" {_LATIN_LETTERS}"
        }
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

        probe = "\n\n".join([_PROBE_TEXT, *self.added])
        if (
            self.encode(pa.array([probe]))[0].as_py()
            != self._library.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "The tokenizer does not split texts into words at white space and punctuation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        token_ids, token_offsets = flatten_lists(
            self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        )
        # Cap the cache by keeping the earliest entries, which tend to be the most common segments.
        self._segments, self._ids = (
            self._segments[:REMEMBERED_SEGMENTS],
            self._ids[:REMEMBERED_SEGMENTS],
        )
        return unflatten_lists(token_ids, token_offsets[offsets])

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Map each word to its token IDs. Words must already use the vocabulary's alphabet."""
        tokenize = self._library.model.tokenize
        return {word: [token.id for token in tokenize(word)] for word in words}

    def _remember(self, distinct_segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, and return the cache index of every input segment."""
        positions = pc.index_in(self._segments, value_set=distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))

        uncached = distinct_segments.take(cache_misses)
        segment_parts = [
            self._parts(segment) for segment in uncached.to_numpy(zero_copy_only=False)
        ]
        ids = self.encode_words(
            {part for parts in segment_parts for part in parts}.difference(
                self.added.values()
            )
        )
        ids |= {token_id: [token_id] for token_id in self.added.values()}
        encoded = pa.array(
            [
                [token for part in parts for token in ids[part]]
                for parts in segment_parts
            ],
            self._ids.type,
        )
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, uncached]
        ), pa.concat_arrays([self._ids, encoded])
        return cache_indices

    def _parts(self, segment: str) -> list[str | int]:
        """Split a segment into words and added-token IDs, preserving their order."""
        if _LATIN_WORD.fullmatch(segment) and not self._added_token.search(segment):
            return [segment.translate(self._latin_spelling)]
        parts = []
        for index, piece in enumerate(self._added_token.split(segment)):
            parts += [self.added[piece]] if index % 2 else self._split(piece)
        return parts

    def _split(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors, where each worker builds its encoder once and caches it."""

    _built: dict[type, tuple[bytes, SegmentEncoder]] = {}

    def __init__(
        self, path: str, kind: Callable[[str], SegmentEncoder] = SegmentEncoder
    ):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        tokenizer_json = Path(path).read_bytes()
        self._kind = kind
        self._digest = hashlib.sha256(tokenizer_json).digest()
        self._definition = SparkSession.active().sparkContext.broadcast(
            tokenizer_json.decode()
        )

    def get(self) -> SegmentEncoder:
        digest, encoder = self._built.get(self._kind, (None, None))
        if digest != self._digest:
            encoder = self._kind(self._definition.value)
            self._built[self._kind] = self._digest, encoder
        return encoder
