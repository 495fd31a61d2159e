import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from courtledger.llm import bk_trees, simhash
from tests.comparing import collect_sorted
from tests.llm.samples import (
    documents,
    make_df,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by random walks of 1-4 bit flips, producing long chains, hot buckets and near misses."""
    rng = random.Random(seed)
    values = [0, ALL_BITS, rng.getrandbits(64)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64).tolist()


def test_connected_components_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_document_texts(corpus).items()
    }
    component_ids = reference_components(
        fingerprints,
        (
            ids
            for ids in combinations(fingerprints, 2)
            if distance(*map(fingerprints.get, ids)) <= 3
        ),
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted(simhash.group_near_duplicates(spark, corpus)) == expected


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    trees = [
        clustered_fingerprints(seed, size) for seed, size in enumerate((3, 150, 40))
    ] + [[7]]
    nodes = pa.array(trees)
    batches = bk_trees.search(nodes, bk_trees.grow(nodes), nodes, radius)
    actual = [
        pair
        for probes, matches in batches
        for pair in zip(probes.tolist(), matches.tolist())
    ]
    assert sorted(actual) == sorted(
        (a, b)
        for tree in trees
        for a in tree
        for b in tree
        if 0 < distance(a, b) <= radius
    )


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_any_three_bit_flips_preserve_at_least_one_bucket_key(count):
    masks = simhash.build_bucket_masks(3, count)
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << b for b in range(64)], 3)
    )
    assert count >> min(distance(mask, 0) for mask in masks) <= 100


def test_sharding_large_buckets_preserves_connected_components(spark, as_if_large):
    fingerprints = clustered_fingerprints(5, 400)
    edges = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint long", zip(fingerprints * 2)), shard_size=8
    ).collect()
    expected_edges = (
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_splitting_hot_bucket_limits_candidate_pairs(spark):
    rng = random.Random(3)
    shared_mask = simhash.build_bucket_masks(3, 0)[0]
    fingerprints = {rng.getrandbits(63) | shared_mask for _ in range(1200)}
    fingerprints |= {value | shared_mask for value in clustered_fingerprints(6, 400)}
    buckets = defaultdict(set)
    for bucket, shard, nodes in simhash.shards(
        make_df(spark, "fingerprint long", zip(fingerprints)), shard_size=8
    ).collect():
        assert shard < simhash.SHARDS_PER_BUCKET
        buckets[bucket].update(nodes)
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= {
        pair for pair in combinations(sorted(fingerprints), 2) if distance(*pair) <= 3
    }
    assert len(candidate_pairs) < 20 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_prose(7, 5000)
    rows = [
        (9, long_text + " appended"),
        (4, long_text.upper()[:1] + long_text[1:]),
        (None, long_text),
        (4, generate_prose(8)),
        (4, generate_prose(8)),
    ]
    rows += [
        (None, generate_prose(9)),
        (None, generate_prose(9)),
        (None, generate_prose(10)),
        (3, None),
        (2, ""),
        (6, " "),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "row", "document", "fingerprint", "root"
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(
        collect_sorted(deduplicated_df, "doc_id", "text"), key=rows.index
    ) == [rows[i] for i in (1, 3, 5, 7, 9)]


def test_empty_corpus_returns_no_groups(spark, empty_corpus):
    assert simhash.group_near_duplicates(spark, empty_corpus).collect() == []
