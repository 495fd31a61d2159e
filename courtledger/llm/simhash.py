"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first. Two fingerprints within the Hamming radius must agree on whole blocks of bits, so
those blocks serve as bucket keys. Skewed buckets are split again on the bits that vary among their members.
Each bucket is divided into a few shards of bounded size, each shard is indexed as a BK-tree, and every tree is probed
with the fingerprints in its bucket. No match is missed, regardless of the size of a near-duplicate cluster.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from courtledger.llm import bk_trees
from courtledger.llm.batches import map_slices, text_of
from courtledger.llm.corpus import read_table
from courtledger.operators.columns import union_all
from courtledger.operators.components import connected_components, find_component_roots
from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import stage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SHARD_SIZE = 1024
SHARDS_PER_BUCKET = 8

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_TARGET_BUCKET_SIZE = 64
_MAX_KEY_BLOCKS = 4


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Text shorter than a shingle forms a single shingle.
    Null text or text without words yields zero.
    """

    def hash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxh64_digest, shingles, repeat(_SEED))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, _BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.to_numpy(zero_copy_only=False)))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_slices(hash_texts, text_of(text).cast("binary"), "long")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Fingerprints are connected if at most ``radius`` bits differ. Duplicate rows are preserved. A row with a null ID
    belongs to its text's component, but ``component_id`` is null only if every ID in the component is null.
    """
    components = stage(
        _assign_components(documents, shingle_words, radius).select(
            "row.doc_id", "fingerprint", "root"
        )
    )
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(components, disable_broadcast(component_ids), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the lowest ``doc_id`` (nulls last) and all columns.

    Ties between rows with the same ID and text are broken arbitrarily. The texts are shuffled once.
    """
    key_counts = stage(
        _assign_components(documents, shingle_words, radius)
        .groupBy("root", "row")
        .count()
    )
    sort_key = struct(isnull("row.doc_id"), "row")
    canonical_keys = key_counts.groupBy("root").agg(F.min(sort_key)["row"].alias("row"))
    duplicate_keys = key_counts.join(
        disable_broadcast(canonical_keys), "row", "left_anti"
    ).select("row", lit(True).alias("leaves"))
    rows = documents.select(_row_key(), struct("*").alias("document"))
    if not key_counts.filter("count > 1").isEmpty():
        rows = rows.dropDuplicates(["row"])
    # Avoid an anti join: Spark would push it below the key projection and hash two texts for every sort comparison.
    return (
        rows.join(disable_broadcast(duplicate_keys), "row", "left")
        .filter("leaves IS NULL")
        .select("document.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) that form the same components as all ``fingerprint`` pairs within the radius.

    The trees are broadcast if their staged size is within Spark's threshold; otherwise a shuffle join is used.
    """

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in bk_trees.search(
                batch["nodes"], batch["edges"], batch["probes"], radius
            ):
                nodes, endpoint_indices = np.unique(
                    np.concatenate(pairs), return_inverse=True
                )
                roots = nodes[
                    find_component_roots(len(nodes), *np.split(endpoint_indices, 2))
                ]
                yield pa.record_batch({"one": roots, "other": nodes}).filter(
                    roots != nodes
                )

    sharded = shards(
        stage(fingerprints.select("fingerprint").distinct()), radius, shard_size
    )
    trees = stage(
        sharded.withColumn(
            "edges", map_slices(bk_trees.grow, col("nodes"), "array<int>")
        )
    )
    probes = trees.selectExpr(
        "bucket", "explode(sequence(0L, shard)) AS shard", "nodes AS probes"
    )
    searches = lookup(probes, trees, ["bucket", "shard"], "inner").select(
        "nodes", "edges", "probes"
    )
    return searches.mapInArrow(find_spanning_edges, "one long, other long")


def build_bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return bitmasks, as longs, such that any two fingerprints within the radius agree under at least one mask.

    With ``radius + k`` blocks, at least k are identical. The number of blocks per key grows with the number of
    fingerprints to keep the typical bucket small.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"The radius must be from 0 to {_BITS - 1}")
    target_bits = math.log2(max(num_fingerprints / _TARGET_BUCKET_SIZE, 1))
    key_blocks = next(
        (
            k
            for k in range(1, _MAX_KEY_BLOCKS)
            if _BITS * k / (radius + k) >= target_bits
        ),
        _MAX_KEY_BLOCKS,
    )
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, radius + key_blocks))
        for start in range(radius + key_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def shards(
    distinct_fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group fingerprints by ``bucket`` and ``shard`` into ``nodes`` arrays of up to roughly ``shard_size`` entries.

    Singleton buckets are dropped. Any two distinct fingerprints within the radius share a bucket. Each pass fixes a
    fraction of the varying bits in a skewed bucket, so the default settings need at most six passes for any corpus.
    """
    masks = lit(build_bucket_masks(radius, distinct_fingerprints.count())).cast(
        "array<long>"
    )
    bucketed = distinct_fingerprints.withColumns({"bucket": lit(0), "masks": masks})
    levels = []
    while True:
        exploded = bucketed.select(
            "fingerprint", "bucket", explode("masks").alias("mask")
        )
        members = exploded.selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        oversized_buckets = stage(_find_oversized_buckets(members, radius, shard_size))
        bucketed = lookup(members, oversized_buckets, "bucket")
        if oversized_buckets.filter("masks IS NOT NULL").isEmpty():
            break
        bucketed = stage(bucketed)
        levels.append(bucketed.filter("masks IS NULL"))
    shard = pmod(xxhash64("fingerprint"), coalesce("shards", lit(1))).alias("shard")
    return (
        union_all([*levels, bucketed])
        .groupBy("bucket", "shards", shard)
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .filter("size(nodes) > 1 OR shards > 1")
        .drop("shards")
    )


def _find_oversized_buckets(
    members: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return each ``bucket`` that needs multiple ``shards``, with the ``masks`` to split it by if it is skewed.

    The varying bits are assigned round-robin to ``radius + 1`` masks, so any matching pair agrees under at least one.
    A bucket with too few varying bits to halve its search cost is not split; those few bits already bound its size.
    """
    num_blocks = radius + 1
    min_varying_bits = num_blocks * math.ceil(math.log2(2 * num_blocks))
    bits_expr = f"filter(transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place)), bit -> varying & bit <> 0)"
    mask_expr = f"aggregate(filter({bits_expr}, (bit, place) -> place % {num_blocks} = block), 0L, (mask, bit) -> mask | bit)"
    masks_expr = f"transform(sequence(0, {radius}), block -> {mask_expr})"
    is_skewed = (
        f"shards > {SHARDS_PER_BUCKET} AND bit_count(varying) >= {min_varying_bits}"
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    return (
        members.groupBy("bucket")
        .agg(
            ceil(count("*") / shard_size).alias("shards"), varying_bits.alias("varying")
        )
        .filter("shards > 1")
        .selectExpr("bucket", "shards", f"if({is_skewed}, {masks_expr}, NULL) AS masks")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``root`` (the minimum fingerprint in its component)."""
    fingerprints = stage(
        documents.select(
            _row_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    # Materialize the edges first; otherwise the search and the first merge would need two Python workers per task.
    roots = connected_components(
        stage(find_near_duplicate_edges(fingerprints, radius))
    ).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes documents even when their IDs are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID among its exact and near duplicates."""
    components = near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
