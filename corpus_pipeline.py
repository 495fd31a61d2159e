"""Pipeline that filters out toxic, low-quality and duplicate documents and packs the rest into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.llm import packing, quality, simhash, toxicity
from courtledger.llm.corpus import read_table
from courtledger.operators.lineage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return toxicity.train_on_corpus(spark, sf_dir).keep_harmless(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts fail the minimum word count."""
    return quality.filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Identical rows are kept once."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a sequence. Null text yields only the end token."""
    return packing.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes Parquet to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
