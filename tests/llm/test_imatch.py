import math
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from courtledger.llm import imatch
from courtledger.llm.corpus import read_table
from tests.llm.samples import (
    documents,
    make_df,
    read_document_texts,
    with_conflicting_columns,
)


def hash_terms(text: str) -> set[int]:
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text)
    )
    return {
        xxhash.xxh32_intdigest(word.encode()) >> 32 - imatch.TERM_BITS for word in words
    }


@pytest.fixture(scope="module")
def lexicon(spark, corpus) -> imatch.Lexicon:
    return imatch.build_lexicon(
        read_table(spark, corpus, "documents"), (math.log(10), math.log(150))
    )


def compute_similarities(spark, lexicon: imatch.Lexicon, pairs) -> list[float]:
    pairs_df = make_df(spark, "one string, other string", pairs)
    signatures_df = pairs_df.select(
        lexicon.signatures_of_each("one", "other").alias("s")
    )
    return [
        similarity
        for (similarity,) in signatures_df.select(
            imatch.signature_similarity(col("s")[0], col("s")[1])
        ).collect()
    ]


def test_first_signature_hashes_sorted_terms_within_idf_range(spark, corpus, lexicon):
    terms_by_doc = {
        doc_id: hash_terms(text) for doc_id, text in read_document_texts(corpus).items()
    }
    doc_freqs = Counter(term for terms in terms_by_doc.values() for term in terms)
    lexicon_terms = {
        term
        for term, doc_freq in doc_freqs.items()
        if 10 <= len(terms_by_doc) / doc_freq <= 150
    }
    selected_terms = {
        doc_id: sorted(
            terms & lexicon_terms if len(terms & lexicon_terms) >= 5 else terms
        )
        for doc_id, terms in terms_by_doc.items()
    }
    signatures_df = read_table(spark, corpus, "documents").select(
        "doc_id", lexicon.signatures("text")[0]
    )
    assert dict(signatures_df.collect()) == {
        doc_id: int.from_bytes(
            xxhash.xxh64_digest(np.array(terms, "<u4").tobytes()), signed=True
        )
        for doc_id, terms in selected_terms.items()
    }


def test_signatures_ignore_word_order_case_repeats_stop_words_and_typos(
    spark, small_data, lexicon
):
    text = max(
        read_document_texts(small_data).values(),
        key=lambda text: len(set(text.split())),
    )
    variants = [
        " ".join(reversed(text.split())),
        text.lower(),
        f"{text}, {text}",
        f"The “{text}” of qzxqzx",
    ]
    assert (
        compute_similarities(
            spark,
            lexicon,
            [*((text, variant) for variant in variants), (None, ""), ("", "?")],
        )
        == [1] * 6
    )


def test_similarity_decreases_as_more_text_is_replaced(spark, small_data, lexicon):
    texts = [
        text
        for text in dict.fromkeys(read_document_texts(small_data).values())
        if len(text) > 600
    ]
    fractions = (0.05, 0.33, 1)
    pairs = [
        (text, text[int(fraction * len(text)) :] + other[: int(fraction * len(text))])
        for fraction in fractions
        for text, other in zip(texts, texts[1:])
    ]
    small_edit, large_edit, unrelated = np.reshape(
        compute_similarities(spark, lexicon, pairs), (len(fractions), -1)
    )
    assert (
        small_edit.mean() > 2 * large_edit.mean() > 20 * unrelated.mean()
        and (large_edit > unrelated).mean() > 0.9
    )


def test_empty_lexicon_falls_back_to_all_terms(spark):
    lexicon = imatch.build_lexicon(
        with_conflicting_columns(documents(spark, []), "term", "texts")
    )
    df = documents(spark, [(None, "a b"), (1, "b a"), (1, "b a"), (2, "c"), (3, None)])
    signatures = [
        signature
        for (signature,) in df.select(
            imatch.format_signatures(lexicon.signatures("text"))
        ).collect()
    ]
    assert [signatures.index(signature) for signature in signatures] == [0, 0, 0, 3, 4]
