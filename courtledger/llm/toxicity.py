"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their stems, so the model generalises to word forms absent from the training data. Each term has
a linear weight and latent factors; the factors capture pairs of terms that are toxic only in combination.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    crc32,
    desc,
    explode_outer,
    log,
    when,
    xxhash64,
)

from courtledger.llm.batches import (
    row_indices_to_offsets,
    unflatten_lists,
    flatten_lists,
    map_slices,
    offsets_to_row_indices,
    text_of,
)
from courtledger.llm.corpus import read_table
from courtledger.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from courtledger.llm.words import count_terms, hash_words, tokenize_unicode
from courtledger.operators.lineage import stage

MAX_EXAMPLES = 20_000
NUM_DISCRIMINATIVE_TERMS = 8192
NUM_COMMON_TERMS = 256
THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6)
# Weight penalties for words and each stem length. Shorter stems are favoured because they cover more unseen forms.
_PENALTIES = np.array([2, 0.25, 1, 2])
_FOLDS = 5
# Critical value of the G-test for independence between a term and the label at p = 0.005.
_SIGNIFICANCE_THRESHOLD = 7.88
# Added to every text's word count so that a single word cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with the hashed ``terms`` as features. The ``train`` parameters bound its size."""

    terms: pa.Array
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores as having no known terms."""
        return map_slices(
            lambda texts: pa.array(
                self.machine.chances(_extract_features(texts, self.terms))
            ),
            text_of(text),
            "double",
        )

    def keep_harmless(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores below the threshold, keeping all columns. Rows are scored independently."""
        return documents.filter(self.score("text") < threshold)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_discriminative_terms: int = NUM_DISCRIMINATIVE_TERMS,
    num_common_terms: int = NUM_COMMON_TERMS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``text``, sampling up to ``max_examples`` by ``doc_id`` hash.

    Features are the ``num_discriminative_terms`` terms most associated with the label and the ``num_common_terms``
    most frequent, which may matter only in interactions. Null IDs and labels are ignored; duplicate IDs are reduced to
    their maximum label and maximum text. With no examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sample.limit(max_examples)), "doc_id"
    )
    examples = stage(
        labelled.groupBy("doc_id", "toxic").agg(F.max(text_of("text")).alias("text"))
    )
    terms, log_ratios = _select_terms(
        examples, num_discriminative_terms, num_common_terms
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        columns, values, offsets = _extract_features(texts, terms)
        arrays = [
            unflatten_lists(columns.astype(np.int32), offsets),
            unflatten_lists(values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    features = map_slices(
        vectorize, col("text"), "columns array<int>, values array<float>"
    ).alias("features")
    table = (
        examples.select("doc_id", "toxic", features)
        .select("doc_id", "toxic", "features.*")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    columns, offsets = flatten_lists(table["columns"].combine_chunks())
    feature_matrix = SparseRows(
        columns, flatten_lists(table["values"].combine_chunks())[0], offsets
    )
    # Regularize a term's linear weight more strongly the weaker its class association. Its factors are unaffected.
    penalties = _PENALTIES[terms.to_numpy() % len(_PENALTIES)] / (0.01 + log_ratios**2)
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            feature_matrix, table["toxic"].to_numpy(), penalties, training
        ),
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the model."""
    return crc32(col(id_col).cast("string")) % _FOLDS == 0


def train_on_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on a corpus directory's labels, excluding the holdout set."""
    return train(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def _select_terms(
    examples: DataFrame, num_discriminative_terms: int, num_common_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted feature terms and the smoothed log ratios of their toxic to non-toxic document frequencies."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        words = tokenize_unicode(texts)
        rows, terms, _ = count_terms(
            offsets_to_row_indices(words.bounds),
            _hash_terms(words.vocabulary)[:, words.codes],
        )
        return unflatten_lists(terms, row_indices_to_offsets(rows, len(texts)))

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    total_docs, total_toxic = examples.agg(count("*"), count_if("toxic")).first()
    toxic_rate = (total_toxic + 1) / (total_docs + 2)
    term_counts = stage(
        examples.select(
            "toxic",
            map_slices(extract_distinct_terms, col("text"), "array<long>").alias(
                "terms"
            ),
        )
        # With a plain explode, Spark would compute the terms a second time just to check for empty arrays.
        .select("toxic", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), count_if("toxic").alias("toxic"))
        .filter("term IS NOT NULL AND texts > 1")
    )
    contingency = (
        (col("texts"), col("toxic")),
        (total_docs - col("texts"), total_toxic - col("toxic")),
    )
    g_stat = sum(
        g_contribution(n_toxic, n * toxic_rate)
        + g_contribution(n - n_toxic, n * (1 - toxic_rate))
        for n, n_toxic in contingency
    )
    discriminative = (
        term_counts.filter(g_stat > _SIGNIFICANCE_THRESHOLD)
        .orderBy(g_stat.desc(), "term")
        .take(num_discriminative_terms)
    )
    common = term_counts.orderBy(desc("texts"), "term").take(num_common_terms)
    terms, doc_counts, toxic_counts = (
        np.array(sorted(set(discriminative + common)), np.int64).reshape(-1, 3).T
    )
    return pa.array(terms), np.log(
        (toxic_counts / toxic_rate + 1)
        / ((doc_counts - toxic_counts) / (1 - toxic_rate) + 1)
    )


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of word hashes and one row per stem length. Each hash modulo the row count is its row index."""
    rows = [hash_words(vocabulary)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        rows.append(
            hash_words(stems.dictionary, seed=stem_length)[stems.indices.to_numpy()]
        )
    return np.stack(
        [row - row % len(rows) + row_index for row_index, row in enumerate(rows)]
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Compute length-normalized term frequencies for each text, saturated to limit the effect of repeated terms."""
    words = tokenize_unicode(texts)
    term_hashes = _hash_terms(words.vocabulary)
    feature_indices = (
        pc.index_in(term_hashes.ravel(), terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(term_hashes.shape)
    )
    columns = feature_indices[:, words.codes]
    is_known = columns >= 0
    rows, columns, counts = count_terms(
        np.broadcast_to(offsets_to_row_indices(words.bounds), is_known.shape)[is_known],
        columns[is_known],
    )
    length_norms = 1 + np.diff(words.bounds) / _SMOOTHING_WORDS
    return SparseRows(
        columns,
        2 * np.tanh(counts / length_norms[rows] / 2),
        row_indices_to_offsets(rows, len(texts)),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, and return every document's score and predicted label."""
    score = train_on_corpus(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
