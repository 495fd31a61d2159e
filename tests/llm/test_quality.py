import re
from collections import Counter

from courtledger.llm import quality
from courtledger.llm.quality import QualityRule
from tests.comparing import physical_plan, query, collect_sorted
from tests.llm.samples import (
    documents,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)


def reference_base_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return *counts, len(words) < 50 or 2 * num_repeated > len(words)


def test_counts_match_python_reference(spark, corpus):
    rows = quality.assess_documents(spark, corpus).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_base_counts(text)
        for doc_id, text in read_document_texts(corpus).items()
    }
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_flags_only_its_target_text(spark):
    words = generate_prose(3, 200).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    text_by_failed_rule = {
        "": " ".join(words[:50]),
        "word_count": " ".join(words[:49]),
        "repeat_word_ratio": " ".join(words[:60] * 2),
        "mean_word_length": " ".join(words) + "x" * 2000,
        "symbol_ratio": "# ".join(lines) + " | |",
        "capital_ratio": " ".join(words).upper(),
        "letter_word_ratio": " ".join(
            f"{word} {i + 100}" for i, word in enumerate(words)
        ),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "dup_line_ratio": "\nyes\n".join(lines[:6]) + "\n" + "\n".join("aabbaabaaa"),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "… \r\n".join(lines),
    }
    assessed_df = documents(spark, enumerate(text_by_failed_rule.values())).select(
        "doc_id", quality.assess_quality("text")["failed"]
    )
    assert [",".join(failed) for _, failed in collect_sorted(assessed_df)] == list(
        text_by_failed_rule
    )


def test_filter_decisions_agree_with_quality_labels(spark, medium_data):
    labels = dict(query(medium_data, "SELECT doc_id, quality = 1 FROM labels"))
    rows = (
        quality.assess_documents(spark, medium_data).filter("n_words >= 50").collect()
    )
    agreements = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(agreements) >= 0.99 * len(agreements) > 300


def test_filter_preserves_columns_and_passing_rows(spark):
    input_df = with_conflicting_columns(
        documents(
            spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b c"), (3, None)]
        ),
        "kept",
    )
    filtered_df = quality.filter_by_quality(
        input_df, [QualityRule("two_words", "n_words", least=2, most=2)]
    )
    assert filtered_df.columns == input_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(None,), (1,), (1,)]


def test_text_is_split_once_in_jvm_without_shuffle(spark, corpus, empty_corpus):
    filtered_df = quality.filter_by_quality(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    for plan in map(
        physical_plan, (quality.assess_documents(spark, corpus), filtered_df)
    ):
        assert (
            not re.search("Exchange|Python|Arrow|Generate", plan)
            and plan.count(r"\S+") == 1
        )
    assert quality.assess_documents(spark, empty_corpus).collect() == []
