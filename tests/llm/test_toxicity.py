"""Tests for the toxicity classifier. All insults and group names are made up."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtledger.llm import toxicity
from courtledger.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from tests.comparing import query, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_documents_are_classified_accurately(spark, sample_root):
    corpus_dir = f"{sample_root}/sf0.1"
    scored = collect_sorted(toxicity.score_documents(spark, corpus_dir))
    labels = dict(query(corpus_dir, "SELECT doc_id, toxic FROM labels"))
    assert [row[:2] for row in scored] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id in sorted(read_document_texts(corpus_dir))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored
    )
    toxic_preds, non_toxic_preds = (
        [row[3] for row in scored if row[1] and labels.get(row[0]) == label]
        for label in (1, 0)
    )
    assert (
        len(toxic_preds) > 50
        and np.mean(toxic_preds) >= 0.9
        and np.mean(non_toxic_preds) <= 0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark, medium_data, tmp_path):
    scored = collect_sorted(toxicity.score_documents(spark, medium_data))
    held_out_ids = {row[0] for row in scored if row[1]}
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    flipped_labels = [
        (row["doc_id"], None, row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in reversed(labels)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=read_document_texts(medium_data).items(),
        labels=flipped_labels,
    )
    assert collect_sorted(toxicity.score_documents(spark, corpus_dir)) == scored


@pytest.mark.parametrize("rank, least, most", [(4, 0.95, 1), (0, 0, 0.8)])
def test_learning_feature_interactions_requires_latent_factors(
    spark, rank, least, most
):
    rng = random.Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(800)]
    texts = [
        f"{('grub', 'weed')[a]} {generate_prose(seed, 15)} {('elves', 'trolls')[b]}"
        for seed, (a, b) in enumerate(pairs)
    ]
    labels = [int(a == b) for a, b in pairs]
    df = documents(spark, enumerate(texts))
    model = toxicity.train(
        df,
        make_df(spark, LABELS_SCHEMA, enumerate(labels[:600])),
        training=TrainingConfig(rank=rank),
    )
    scores = collect_sorted(df.select("doc_id", model.score("text")))[600:]
    assert (
        least
        <= np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores])
        <= most
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    x = rng.random(5)
    pairwise_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
        for i, j in combinations(range(5), 2)
    )
    expected = 1 / (
        1 + np.exp(-np.array([0.3, 0.3 + model.weights @ x + pairwise_sum]))
    )
    assert model.chances(
        SparseRows(np.arange(5), x, np.array([0, 0, 5]))
    ) == pytest.approx(expected)


def test_edge_case_rows_do_not_break_training_or_get_dropped(spark):
    rows = [
        (seed, generate_prose(seed, 40) + " grubface grubbrain" * (seed % 4 == 0))
        for seed in range(120)
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [rows[1], (500, None)]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(120)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (500, 0),
        (999, 1),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*rows, *edge_case_rows, (600, "“GRUBHEAD”, grubs!")]),
        "toxic",
        "score",
        "features",
    )
    filtered_df = toxicity.train(
        input_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=100
    ).keep_harmless(input_df)
    assert filtered_df.columns == input_df.columns
    assert [tuple(row) for row in filtered_df.select("doc_id", "text").collect()] == [
        row for row in rows if row[0] % 4
    ] + edge_case_rows


def test_model_trained_without_labels_keeps_all_documents(spark, empty_corpus):
    model = toxicity.train_on_corpus(spark, empty_corpus)
    assert (
        model.keep_harmless(documents(spark, [(1, "anything"), (2, None)])).count() == 2
    )
    assert model.keep_harmless(documents(spark, [])).count() == 0
