"""Test the generic operators against equivalent plain Spark or Python implementations."""

import random
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, row_number, spark_partition_id

from courtledger.layout import INT, TEXT, schema_of
from courtledger.operators import bloom
from courtledger.operators.columns import (
    MissingColumnsError,
    nullify_nans,
    add_missing_columns,
    select_columns,
    union_all,
)
from courtledger.operators.dedup import first_per_key, last_per_key
from courtledger.operators.components import connected_components
from courtledger.operators.graph import find_roots, find_triangles
from courtledger.operators.intervals import max_over_covering_intervals
from courtledger.operators.joins import lookup, lookup_all
from courtledger.operators.ordering import (
    with_global_row_number,
    with_row_number_per_key,
    find_consecutive_runs,
    with_lead,
)
from courtledger.operators.similarity import find_pairs_one_edit_apart
from courtledger.operators.skew import find_hot_keys
from tests.comparing import sort_rows, collect_sorted
from tests.settings import configured


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return (key, place, value) rows; about half share a hot key whose value is constant, then changes often."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", f"k{rng.randrange(40)}"]),
            5 * index,
            rng.choice("a" if index < 700 else ["a", "b", None]),
        )
        for index in range(1200)
    ]
    return rng.sample(rows, len(rows))


@pytest.fixture
def skewed(spark, skewed_rows, as_if_large):
    return spark.createDataFrame(skewed_rows, "key string, place long, value string")


def test_select_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="a, b"):
        select_columns(spark.range(1), ["b", "id", "a"])


def test_add_missing_columns_preserves_existing_and_extra_columns(spark):
    padded_df = add_missing_columns(
        spark.createDataFrame([("x", 1.5)], "a string, extra double"),
        schema_of(a=TEXT, b=INT),
    )
    assert padded_df.dtypes == [("a", "string"), ("extra", "double"), ("b", "int")]
    assert collect_sorted(padded_df) == [("x", 1.5, None)]


def test_union_aligns_by_name(spark):
    dfs = [spark.createDataFrame([(1, 2)], list(names)) for names in ("xy", "yx", "xz")]
    assert collect_sorted(union_all(dfs), *"xyz") == [
        (1, None, 2),
        (1, 2, None),
        (2, 1, None),
    ]


def test_nullifies_numeric_nan_but_not_nan_string(spark):
    assert collect_sorted(
        nullify_nans(spark.createDataFrame([(float("nan"), "NaN")], ["a.b", "c"]))
    ) == [(None, "NaN")]


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = spark.createDataFrame(
        [("k", 2, "x", None), ("k", 1, None, "y")],
        "key string, n int, a string, b string",
    )
    assert collect_sorted(first_per_key(df, ["key"], "n")) == [("k", 1, None, "y")]
    assert collect_sorted(last_per_key(df, ["key"], "n")) == [("k", 2, "x", None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("z", 4)], "value string, found int"
    )
    assert collect_sorted(lookup(skewed, lookup_df, "value", how)) == collect_sorted(
        skewed.join(lookup_df, "value", how)
    )


def test_salted_lookup_across_integer_widths(spark, as_if_large):
    df = spark.range(100).select("id", lit(7).alias("key"))
    assert lookup(df, spark.range(10).toDF("key"), "key", "inner").count() == 100


def test_lookup_distributes_hot_key_across_partitions(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 1
    joined_df = lookup(skewed, skewed.groupBy("key").count(), "key", "inner")
    max_partition_size = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < skewed.count() / 4


def test_lookup_all_finds_hot_keys_in_single_scan(spark, as_if_large):
    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rows_scanned = spark.sparkContext.accumulator(0)
    df = spark.range(600).selectExpr("id % 2 AS a", "id % 3 AS b", "id AS c")
    lookups = [(spark.range(600).toDF(name), name) for name in df.columns]
    joined_df = lookup_all(df.mapInArrow(count_rows, df.schema), *lookups, how="inner")
    assert rows_scanned.value == 600 == joined_df.count()


def test_single_row_fan_out_is_distributed_across_partitions(spark, as_if_large):
    lookups = [
        (spark.range(100).selectExpr(f"id div 100 AS {key}", f"id AS {key}_id"), key)
        for key in "ab"
    ]
    joined_df = lookup_all(
        spark.range(1).selectExpr("id AS a", "id AS b"), *lookups, fans_out=True
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4000


def test_max_over_covering_intervals_matches_brute_force(spark):
    rng = random.Random(6)
    intervals = [
        (*sorted(rng.sample(range(1, 300), 2)), rng.random()) for _ in range(25)
    ] + [(400, 401, 0.5)]
    intervals_df = spark.createDataFrame(
        intervals, "start long, end long, value double"
    )
    values_by_position = {
        pos: [value for start, end, value in intervals if start <= pos < end]
        for pos in range(500)
    }
    maxima = max_over_covering_intervals(
        intervals_df, spark.range(500).toDF("position"), ["value"]
    )
    assert collect_sorted(maxima) == [
        (pos, max(values)) for pos, values in values_by_position.items() if values
    ]


@pytest.mark.parametrize("partitions", ["1", "3", "50"])
def test_global_row_numbers_are_consecutive_for_any_partition_count(
    spark, skewed, partitions
):
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = collect_sorted(
            with_global_row_number(skewed, ["place"], "id", after=2**40), "place", "id"
        )
    assert actual == [(5 * index, 2**40 + index + 1) for index in range(1200)]


def test_row_number_per_key_matches_window_row_number(skewed):
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_sorted(
        with_row_number_per_key(skewed, ["key"], ["place"], "n")
    ) == collect_sorted(expected)


@pytest.mark.parametrize("page_rows", [1, 7, 10_000])
def test_with_lead_matches_window_lead(skewed, page_rows):
    expected = skewed.withColumn(
        "next", lead("place").over(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_sorted(
        with_lead(skewed, ["key"], ["place"], "place", "next", page_rows)
    ) == collect_sorted(expected)


def test_consecutive_runs_are_merged_across_blocks(skewed, skewed_rows):
    expected = []
    for key, key_rows in groupby(sorted(skewed_rows), key=lambda row: row[0]):
        for run_no, (value, run) in enumerate(
            groupby(key_rows, key=lambda row: row[2]), 1
        ):
            positions = [row[1] for row in run]
            expected.append(
                (key, run_no, value, len(positions), positions[0], positions[-1])
            )
    runs_df = find_consecutive_runs(skewed, "key", ["place"], "value", "place")
    assert collect_sorted(
        runs_df, "key", "run_no", "value", "length", "run_from", "run_to"
    ) == sort_rows(expected)


def test_find_roots_on_long_chain(spark):
    chain = spark.range(1, 300).selectExpr("id AS node", "id - 1 AS parent")
    assert collect_sorted(find_roots(chain)) == [
        (node, 0, node) for node in range(1, 300)
    ]


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(
            spark.createDataFrame(
                [(1, 2), (2, 3), (3, 1), (4, 5)], "node long, parent long"
            )
        )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(200), 200)
    components = [nodes[:120], nodes[120:150], nodes[150:199]]
    edges = [pair for path in components[:2] for pair in zip(path, path[1:])]
    edges += [(max(components[2]), leaf) for leaf in components[2]] + [
        (nodes[199], nodes[199])
    ]
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "one long, other long")),
            "node",
            "root",
        )
        == expected
    )


def test_find_triangles_with_high_degree_node(spark):
    rng = random.Random(3)
    edges = {
        pair for pair in combinations(range(25), 2) if 12 in pair or rng.random() < 0.2
    }
    expected = [
        nodes
        for nodes in combinations(range(25), 3)
        if edges.issuperset(combinations(nodes, 2))
    ]
    assert (
        collect_sorted(
            find_triangles(spark.createDataFrame(list(edges), "one int, other int"))
        )
        == expected
    )


def test_pairs_one_edit_apart_match_brute_force(spark):
    def is_one_edit_apart(left: str, right: str) -> bool:
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        return any(
            right[:index] + right[index + 1 :] == left for index in range(len(right))
        )

    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("a🎾 ", repeat=length)
    ]
    df = spark.createDataFrame(
        [("g", word) for word in words] + [("h", "a")], "country string, text string"
    )
    actual = [
        sorted(pair)
        for pair in collect_sorted(
            find_pairs_one_edit_apart(df, "country", "text"), "text", "other"
        )
    ]
    assert sorted(actual) == sorted(
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_blocks = bloom.compute_num_blocks(50_000)
    bloom_filter = bloom.build_bloom_filter(spark.range(50_000), ["id"], num_blocks)
    positives_df = bloom.probe_bloom_filter(
        spark.range(100_000), ["id"], bloom_filter, num_blocks, "maybe"
    ).filter("maybe")
    assert positives_df.filter("id < 50000").count() == 50_000
    assert positives_df.filter("id >= 50000").count() < 250
