import hashlib
import json
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtledger.llm import bpe, segments
from courtledger.llm.batches import iter_slices
from courtledger.llm.corpus import get_tokenizer_path
from tests.comparing import collect_sorted
from tests.llm.samples import make_df, generate_prose, read_document_texts

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\u00a0\u2003.,!'<é\u0301ß1",
    "  ",
    "a",
    "A",
    "s",
    "the",
    "'ll",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def read_tokenizer_definition(name: str) -> str:
    return Path(get_tokenizer_path(name)).read_text("utf-8")


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(
    scope="module",
    params=[
        (bpe.TrieEncoder, BYTE_LEVEL_TOKENIZER),
        (segments.SegmentEncoder, "word_bpe_49k.json"),
    ],
)
def encoders(request) -> tuple[segments.SegmentEncoder, Tokenizer]:
    encoder_cls, name = request.param
    return encoder_cls(read_tokenizer_definition(name)), Tokenizer.from_str(
        read_tokenizer_definition(name)
    )


@given(st.lists(tricky_texts, min_size=1, max_size=6))
@settings(deadline=None, max_examples=200, database=None)
def test_batch_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == reference_token_ids(tokenizer, texts)


def test_full_segment_cache_does_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_SEGMENTS", 20)
    encoder, tokenizer = encoders
    texts = [generate_prose(seed, 5 * seed) for seed in range(30)]
    encoded = [
        ids
        for batch in iter_slices(pa.array(texts), 600)
        for ids in encoder.encode(batch).to_pylist()
    ]
    assert encoded == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize("seed", range(5))
def test_trie_encoder_respects_arbitrary_merge_order(seed):
    rng = random.Random(seed)
    config = json.loads(read_tokenizer_definition(BYTE_LEVEL_TOKENIZER))
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices([token for token in tokens if len(token) < 4], k=2)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = [token for token in config["model"]["vocab"] if len(token) == 1] + tokens[
        2:
    ]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(reversed(vocab))},
        "merges": merges,
    }
    definition = json.dumps(config | {"added_tokens": []})
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    assert bpe.TrieEncoder(definition).encode(
        pa.array(words)
    ).to_pylist() == reference_token_ids(Tokenizer.from_str(definition), words)


def test_round_trip_digests_match_reference_tokenizer(spark, corpus):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_document_texts(corpus)
    encoded = reference_token_ids(
        Tokenizer.from_str(read_tokenizer_definition(BYTE_LEVEL_TOKENIZER)),
        list(texts.values()),
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in zip(texts, encoded)
    ]
    assert collect_sorted(bpe.round_trip_documents(spark, corpus)) == sorted(expected)


def test_decoding_invalid_sequences_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_LEVEL_TOKENIZER))
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=8) for _ in range(200)
    ] + [[]]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "!"]
    df = make_df(
        spark,
        "place int, ids array<long>",
        enumerate([*sequences, None, [None, -5, 0]]),
    )
    assert collect_sorted(
        df.select("place", bpe.decode("ids", get_tokenizer_path(BYTE_LEVEL_TOKENIZER)))
    ) == list(enumerate(expected))


def test_encoding_and_decoding_work_on_any_column(spark):
    df = make_df(
        spark, "ids int, body string", [(None, "Hello 🎾"), (1, None), (1, None)]
    )
    path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    assert collect_sorted(df.select(bpe.decode(bpe.encode("body", path), path))) == [
        ("",),
        ("",),
        ("Hello 🎾",),
    ]


def test_trie_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.TrieEncoder(read_tokenizer_definition("word_bpe_49k.json"))


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert bpe.round_trip_documents(spark, empty_corpus).collect() == []
