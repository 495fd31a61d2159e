"""Byte-level BPE encoding and decoding. The encoder uses a trie of distinct words.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Each prefix therefore only needs
to store its last token: the unique token that ends there and would not merge with the preceding token.
"""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, btrim, coalesce, lit, sha2, size, to_json
from tokenizers.models import BPE

from courtledger.llm.batches import (
    unflatten_bytes,
    flatten_lists,
    map_slices,
    flatten_text_bytes,
    text_of,
)
from courtledger.llm.corpus import read_table, get_tokenizer_path
from courtledger.llm.segments import SegmentEncoder, SharedEncoder

# Path-compressed trie node: its full prefix and its children, keyed by next character.
_Node = tuple[str, dict[str, "_Node"]]


class TrieEncoder(SegmentEncoder):
    """Byte-level BPE encoder that uses a trie to encode each shared word prefix only once.

    Internally, tokens are numbered in merge order: single characters first, then one token per merge.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model.get("type") != "BPE"
            or any(map(model.get, unsupported))
            or not model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
        ):
            raise ValueError("Only plain byte-level BPE is supported")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pieces = [*_CHAR_TO_BYTE, *map("".join, merges)]
        ranks = {piece: token for token, piece in enumerate(pieces)}
        if len(ranks) < len(pieces):
            raise ValueError("Several merges make the same token")

        self._halves = [None] * len(_CHAR_TO_BYTE) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {pair: token for token, pair in enumerate(self._halves) if pair}
        self._lengths = list(map(len, pieces))
        self._token_ids = [model["vocab"][piece] for piece in pieces]
        self._reachable = {}
        for token, pair in enumerate(self._halves):
            if (
                not pair
                or all(pieces[part] in self._reachable for part in pair)
                and self._apart(*pair, token)
            ):
                self._reachable[pieces[token]] = token
        super().__init__(tokenizer_json)
        # Only the library's pre-tokenization is needed from here on.
        self._library.model = BPE()

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Encode words by traversing their trie depth-first, tracking the last token of each prefix on the path."""
        get_token = self._reachable.get
        is_valid_pair = self._apart
        num_tokens = len(self._halves)
        encoded, last_tokens = {}, []
        stack = [(0, _build_trie(words))]
        while stack:
            depth, (prefix, children) = stack.pop()
            del last_tokens[depth:]
            for end in range(depth + 1, len(prefix) + 1):
                for start in range(end - 1, -1, -1):
                    token = get_token(prefix[start:end])
                    if token is not None and (
                        not start
                        or is_valid_pair(last_tokens[start - 1], token, num_tokens)
                    ):
                        last_tokens.append(token)
                        break
            if prefix in words:
                encoded[prefix] = self._read_back(last_tokens)
            for child in children.values():
                stack.append((len(prefix), child))
        return encoded

    def _apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge earlier than ``rank_limit`` would cross the boundary between two tokens.

        Undoes their merges in reverse order, checking that each pair at the boundary would not have merged earlier.
        """
        get_merge_rank = self._merged.get
        merge_pairs = self._halves
        while get_merge_rank((left, right), rank_limit) >= rank_limit:
            if left > right:
                if not merge_pairs[left]:
                    return True
                rank_limit, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._token_ids[token])
            end -= self._lengths[token]
        ids.reverse()
        return ids


def _build_trie(words: set[str]) -> _Node:
    root = ("", {})
    for word in words:
        prefix, children = root
        while (depth := len(prefix)) < len(word):
            char = word[depth]
            child = children.get(char)
            if child is None:
                children[char] = (word, {})
                break
            if not word.startswith(child_prefix := child[0]):
                while depth < len(word) and word[depth] == child_prefix[depth]:
                    depth += 1
                child = children[char] = (word[:depth], {child_prefix[depth]: child})
            prefix, children = child
    return root


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte map. Visible Latin-1 bytes represent themselves; the rest use U+0100 onward."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }


_CHAR_TO_BYTE = _build_byte_alphabet()


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as an array of integer token ids using a byte-level BPE tokenizer file.

    Null or empty text gives an empty array. Special tokens in the text are mapped to their ids, but none are added.
    Texts and words may be of any length.
    """
    encoder = SharedEncoder(tokenizer_path, TrieEncoder)
    return map_slices(
        lambda texts: encoder.get().encode(texts), text_of(text), "array<int>"
    )


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return map_slices(
        _make_decoder(tokenizer_path),
        coalesce(ids, array()).cast("array<int>"),
        "string",
    )


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and decode text into a struct of ``ids`` and ``decoded``, using one worker per task instead of two."""
    encoder = SharedEncoder(tokenizer_path, TrieEncoder)
    decode_batch = _make_decoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.get().encode(texts)
        return pa.StructArray.from_arrays([ids, decode_batch(ids)], ["ids", "decoded"])

    return map_slices(
        encode_and_decode, text_of(text), "ids array<int>, decoded string"
    )


def _make_decoder(tokenizer_path: str) -> Callable[[pa.Array], pa.Array]:
    vocabulary = _build_token_bytes(json.loads(Path(tokenizer_path).read_bytes()))
    unknown_id = len(vocabulary) - 1

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_ids, offsets = flatten_lists(id_lists, null=unknown_id)
        data, token_offsets = flatten_text_bytes(
            vocabulary.take(token_ids.view("uint32").clip(max=unknown_id))
        )
        byte_strings = unflatten_bytes(data, token_offsets[offsets]).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    return decode_batch


def _build_token_bytes(tokenizer_config: dict) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for unknown ids."""
    pieces = {
        token_id: piece
        for piece, token_id in tokenizer_config["model"]["vocab"].items()
    }
    pieces |= {
        token["id"]: token["content"] for token in tokenizer_config["added_tokens"]
    }

    def to_bytes(piece: str) -> bytes:
        return (
            bytes(map(_CHAR_TO_BYTE.get, piece))
            if _CHAR_TO_BYTE.keys() >= set(piece)
            else piece.encode()
        )

    return pa.array(
        [to_bytes(pieces.get(token_id, "")) for token_id in range(max(pieces) + 2)],
        pa.binary(),
    )


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 hashes of the ids and decoded text."""
    round_trip_col = round_trip("text", get_tokenizer_path("byte_bpe_50k.json")).alias(
        "trip"
    )
    results = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip_col)
        .select("doc_id", "trip.*")
    )
    return results.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
