"""Sample corpus data for tests. All texts, pages and chat turns here and in the tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.llm.corpus import SCHEMAS
from courtledger.sources.tables import literal_table

_SYLLABLES = "ba ko ri mu sen tal vo ne pi dor ä ção".split()
_STOP_WORDS = "the of and to a in is".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text that mixes pseudo-words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return word + rng.choice([" "] * 20 + [", ", ". ", ".\n"])

    return "".join(generate_word() for _ in range(num_words)).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "a b a b a b a",
    "É é İstanbul ΣΟΦΟΣ e\u0301 \u0301x 漢字 かな 🎾👩\u200d👩\u200d👧 \ufeff\ufffd\U0010ffff",
    "no\u00a0break \u00a0 x\u2003 y\u3000\u3000z \u0085w \x1c\x1f v\u2028u\x00nul",
    "it's  they'll\n\n\nI'M 'd 3.14 1,000 x!!! (y) ...\r\n\r\nend  ",
    "a\n\n<|endoftext|>b <|endoftext|> <|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "same line\nsame line\nsame line\r\n \n \n- bullet\nwait...\n",
    "z" * 3000 + " " + "=" * 700 + " " * 300,
    generate_prose(1),
    generate_prose(1),
    generate_prose(2, 70_000),
]


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns, which Spark can neither hash nor sort, to test for column name collisions."""
    return df.withColumns(
        {name: create_map(lit("extra"), lit(name)) for name in (*names, "dotted.name")}
    )


def write_corpus(corpus_dir: Path, **tables) -> str:
    """Write a Parquet corpus and return its path. Rows may omit trailing columns; unspecified tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_document_texts(corpus_dir: str) -> dict[int, str]:
    """Return document texts keyed by doc_id, replacing null texts with empty strings."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
