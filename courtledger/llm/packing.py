"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

The whole corpus is treated as one bin packing problem, solved on the driver using only the histogram of chunk
lengths. Each chunk is then assigned a slot from its global rank by length. Ranks are computed over evenly sized
ranges, so a very common length does not cause skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
    when,
)

from courtledger.llm.batches import unflatten_bytes, flatten_lists, map_slices, text_of
from courtledger.llm.bin_packing import BinPattern, pack_histogram
from courtledger.llm.corpus import read_table, get_tokenizer_path
from courtledger.llm.segments import SharedEncoder
from courtledger.operators.lineage import stage
from courtledger.operators.ordering import with_global_row_number

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1

_ID_TYPE = np.dtype("<u4")
# The slot table scales with the capacity rather than the corpus size: about 1 MB for 4096 tokens.
_BROADCAST_BYTES = 32 << 20
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Null or
    empty text yields only the EOS token. Every row is a separate document, even with a null or duplicate ``doc_id``.
    """
    encoder = SharedEncoder(tokenizer_path)

    def encode_with_eos(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(encoder.get().encode(texts))
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(_ID_TYPE)
        return unflatten_bytes(
            ids_with_eos, (offsets + np.arange(len(offsets))) * _ID_TYPE.itemsize
        )

    bytes_per_id = _ID_TYPE.itemsize
    return (
        documents_df.select(
            "doc_id",
            map_slices(encode_with_eos, text_of("text"), "binary").alias("ids"),
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(0L, length(ids) div {bytes_per_id} - 1, {capacity})) AS (piece, start)",
        )
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start * {bytes_per_id} + 1), {capacity * bytes_per_id})"
            ),
        )
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"length(ids) div {bytes_per_id} AS length",
            "ids",
        )
    )


def place(chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Chunks of equal length are assigned slots in ``doc_id`` and ``piece`` order; ties still get distinct slots.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Empty input yields
    no rows.
    """
    passthrough = struct(chunks_df.drop("sequence_id", "offset")["*"]).alias("carried")
    staged_df = stage(
        chunks_df.select(col("length").cast("long"), "doc_id", "piece", passthrough)
    )
    histogram_df = staged_df.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    slot_table = _build_slot_table(
        pack_histogram(dict(histogram_df.collect()), capacity)
    )
    slots_df = chunks_df.sparkSession.createDataFrame(slot_table)
    ranked_df = with_global_row_number(staged_df, ["length", "doc_id", "piece"], "rank")
    return (
        ranked_df.join(
            broadcast(slots_df) if slot_table.nbytes <= _BROADCAST_BYTES else slots_df,
            "length",
        )
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate placed chunks into one row per sequence, with its ``ids``, ``doc_ids`` and chunk ``offsets``."""
    return (
        placed_df.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(patterns: list[BinPattern]) -> pa.Table:
    """Build one row per pattern and chunk length, with its rank range and its first sequence id and offset."""
    slots, sequence_id = [], 0
    for contents, n_bins in patterns:
        offset = 0
        for length, copies in contents:
            slots.append((length, copies, n_bins, sequence_id, offset))
            offset += length * copies
        sequence_id += n_bins
    lengths, copies, n_bins, first_sequences, first_offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    last_ranks = np.cumsum(copies * n_bins)
    first_ranks = last_ranks - copies * n_bins + 1
    return pa.table(
        [lengths, first_ranks, last_ranks, copies, first_sequences, first_offsets],
        _SLOT_FIELDS,
    )


def build_packing_manifest(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of every document chunk, with a CRC32 checksum in place of its token ids."""
    chunks_df = tokenize_and_chunk(
        documents_df, tokenizer_path or get_tokenizer_path("word_bpe_49k.json")
    )
    return place(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the packing manifest."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))
