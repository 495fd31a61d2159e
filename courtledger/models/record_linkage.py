"""Probabilistic record linkage for stored players, tolerating typos and changes of name or country.

Pairs of records that both appear in the feed are labelled by whether their source ids match. These labels train a
model that scores pairs on name, country, hand, height and date of birth, so it can also link records that are
absent from the feed and players whose source id changed.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    regexp_replace,
    struct,
    unix_date,
)

from courtledger.catalog import job
from courtledger.functions.cells import compact_date, decimal_number
from courtledger.functions.names import plain_form
from courtledger.layout import PLAYERS
from courtledger.models.regression import feature_array
from courtledger.operators.components import connected_components
from courtledger.operators.dedup import last_per_key
from courtledger.operators.joins import lookup, lookup_all, disable_broadcast
from courtledger.operators.lineage import stage
from courtledger.operators.similarity import find_pairs_one_edit_apart
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances

# Ages are given in tenths of a year, so two estimates of the same birth date can differ by up to 37 days.
_BIRTH_TOLERANCE_DAYS = 45
_HEIGHT_TOLERANCE_CM = 2
# Standard deviation of the Gaussian prior on each weight, in log odds.
_PRIOR_STDDEV = 0.3

_PROFILE_COLUMNS = ("plain", "stem", "ioc", "hand", "ht", "born")
_BIRTH_BAND = f"floor(born / {_BIRTH_TOLERANCE_DAYS})"
_HEIGHT_BAND = f"floor(ht / {_HEIGHT_TOLERANCE_CM})"
# Within a block, each record is indexed under several bands and probes by its most selective non-null attribute.
_INDEX_BANDS_SQL = f"array('any', concat('born', {_BIRTH_BAND}), coalesce(concat('ht', {_HEIGHT_BAND}), 'no ht'))"
_PROBE_BANDS_SQL = f"""CASE
    WHEN born IS NOT NULL THEN transform(sequence(-1, 1), step -> concat('born', {_BIRTH_BAND} + step))
    WHEN ht IS NOT NULL THEN transform(sequence(-1, 1), step -> concat('ht', {_HEIGHT_BAND} + step)) || array('no ht')
    ELSE array('any') END"""
# After a surname change only the first name matches: a weak signal, so country, height and birth date must agree too.
_NAME_CHANGE_BLOCK_KEY_SQL = "if(ht IS NULL OR born IS NULL, NULL, xxhash64('first', ioc, substring_index(plain, ' ', 1), ht))"
# Each comparison feature's SQL predicate and prior weight, in log odds.
_COMPARISONS = {
    "same_name": ("one.plain = other.plain", 5.0),
    "one_typo": ("levenshtein(one.plain, other.plain, 1) = 1", 4.5),
    "name_extended": ("one.plain <> other.plain AND one.stem = other.stem", 4.5),
    "same_country": ("one.ioc = other.ioc", 2.0),
    "other_hand": (
        "one.hand <> other.hand AND 'U' NOT IN (one.hand, other.hand)",
        -2.0,
    ),
    "same_height": ("one.ht = other.ht", 1.5),
    "other_height": (f"abs(bigint(one.ht) - other.ht) > {_HEIGHT_TOLERANCE_CM}", -3.0),
    "same_birth": (
        f"knows_births AND abs(bigint(one.born) - other.born) <= {_BIRTH_TOLERANCE_DAYS}",
        2.0,
    ),
    "other_birth": (
        f"knows_births AND abs(bigint(one.born) - other.born) > {_BIRTH_TOLERANCE_DAYS}",
        -4.0,
    ),
}
_PRIOR_LOG_ODDS = -6.0


def build_player_profiles(players: DataFrame, feed: DataFrame) -> DataFrame:
    """Build a profile per stored player and feed source id, with the estimated birth date (``born``) in epoch days.

    ``source_id`` is the lowest id in the connected component of source ids that share records. ``plain`` is the
    normalized name, and ``stem`` is the normalized name without a hyphenated second surname.
    """
    birth_epoch_day = (
        unix_date(compact_date("tourney_date")) - decimal_number("age") * 365.25
    )
    side_columns = {
        "name": "{side}_name",
        "ioc": "{side}_ioc",
        "node": "{side}_id",
        "age": "{side}_age",
    }
    feed_players = (
        appearances(feed, ["tourney_date"], **side_columns)
        .filter(col("node").isNotNull())
        .groupBy(*PLAYERS.key, "node")
        .agg(F.round(avg(birth_epoch_day)).try_cast("int").alias("born"))
    )
    matched = stage(
        lookup(
            feed_players, players.select("id", *PLAYERS.key), PLAYERS.key, "inner"
        ).drop(*PLAYERS.key)
    )
    min_source_ids = matched.groupBy("id").agg(F.min("node").alias("one"))
    components = connected_components(
        lookup(matched, min_source_ids, "id").selectExpr("one", "node AS other")
    )
    feed_attributes = lookup(matched, components, "node").selectExpr(
        "id", "coalesce(root, node) AS source_id", "born"
    )
    return (
        players.join(feed_attributes, "id", "left")
        .withColumn("plain", plain_form("name"))
        .withColumn("stem", regexp_replace("plain", r"(?<= )([^ -]+)-[^ ]*\z", "$1"))
    )


def generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate profile pairs (``one``, ``other``) with blocking rules that depend only on the two records.

    Identical profiles are deduplicated to the one with the lowest id, and duplicates are paired only with it.
    Distinct profiles are paired if they share a blocking key (name stem, country and name within one edit, or the
    surname-change key) and have similar birth dates or, if the birth date is unknown, compatible heights.
    """
    records = profiles.select(
        "id", "source_id", struct(*_PROFILE_COLUMNS).alias("traits")
    )
    representatives = stage(
        records.groupBy("traits").agg(
            F.min(struct("id", "source_id", "traits.*")).alias("one")
        )
    )
    duplicate_pairs = lookup(records, representatives, "traits").selectExpr(
        "one", "struct(id, source_id, traits.*) AS other"
    )

    distinct = representatives.select("one", "one.*")
    typos = find_pairs_one_edit_apart(
        distinct.select("ioc", "plain").distinct(), "ioc", "plain"
    )
    symmetric_typos = typos.selectExpr(
        "ioc", "stack(2, plain, other, other, plain) AS (plain, typo)"
    )

    def explode_blocks(df: DataFrame, bands_sql: str, *block_keys: str) -> DataFrame:
        blocked = df.selectExpr(
            "one",
            f"{bands_sql} AS shelves",
            f"explode(array({', '.join(block_keys)})) AS block",
        )
        return blocked.selectExpr("one", "block", "explode(shelves) AS shelf").dropna()

    shared_keys = ("xxhash64('stem', stem)", _NAME_CHANGE_BLOCK_KEY_SQL)
    index = explode_blocks(
        distinct, _INDEX_BANDS_SQL, *shared_keys, "xxhash64('plain', ioc, plain)"
    ).withColumnRenamed("one", "other")
    with_typos = lookup(distinct, symmetric_typos, ["ioc", "plain"], "inner")
    probes = explode_blocks(
        with_typos, _PROBE_BANDS_SQL, "xxhash64('plain', ioc, typo)"
    ).union(explode_blocks(distinct, _PROBE_BANDS_SQL, *shared_keys))
    blocked_pairs = lookup(
        probes, disable_broadcast(index), ["block", "shelf"], "inner"
    ).select("one", "other")
    return blocked_pairs.union(duplicate_pairs).filter("one.id <> other.id")


def score_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return candidate id pairs (``one_id`` < ``other_id``) with their match probability in ``chance``."""
    features = feature_array(
        [lit(True), *(expr(predicate) for predicate, _ in _COMPARISONS.values())]
    )
    pair_features = stage(
        generate_candidate_pairs(profiles)
        .withColumn("label", expr("int(one.source_id = other.source_id)"))
        # Also train on each labelled pair with birth dates masked, since records absent from the feed have none.
        .withColumn("knows_births", expr("explode(array(true, false))"))
        .filter("knows_births OR label IS NOT NULL")
        .withColumns(
            {
                "one_id": least("one.id", "other.id"),
                "other_id": greatest("one.id", "other.id"),
            }
        )
        .select("one_id", "other_id", "label", "knows_births", features)
        .distinct()
    )
    # The features are binary, so there are few distinct patterns to collect regardless of the training set size.
    weights = _fit_weights(
        pair_features.filter("label IS NOT NULL")
        .groupBy("features", "label")
        .count()
        .collect()
    )
    log_odds = sum(col("features")[i] * weight for i, weight in enumerate(weights))
    match_probability = F.max(1 / (1 + exp(-log_odds))).alias("chance")
    return (
        pair_features.filter("knows_births")
        .groupBy("one_id", "other_id")
        .agg(match_probability)
    )


def _fit_weights(pattern_counts: list[tuple[list[float], int, int]]) -> list[float]:
    """Fit maximum a posteriori logistic regression weights under a Gaussian prior, using damped Newton steps."""
    prior = np.array(
        [_PRIOR_LOG_ODDS, *(weight for _, weight in _COMPARISONS.values())]
    )
    matrix = np.reshape(
        [
            [*features, label, count]
            for features, label, count in sorted(pattern_counts)
        ],
        (-1, len(prior) + 2),
    )
    # Halve the counts, because each example appears both with and without birth dates.
    features = matrix[:, :-2]
    labels = matrix[:, -2]
    counts = matrix[:, -1] / 2
    weights = prior.copy()
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (counts * (probs - labels))
            + (weights - prior) / _PRIOR_STDDEV**2
        )
        hessian = (
            features.T * (counts * probs * (1 - probs)) @ features
            + np.eye(len(prior)) / _PRIOR_STDDEV**2
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).sum())
    return weights.tolist()


def resolve_persons(
    players: DataFrame, feed: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Cluster stored players, adding ``person_id`` (the cluster's lowest id) and ``records`` (the cluster size).

    Records are linked if they share any source id or their match probability is at least ``threshold``.
    """
    profiles = stage(build_player_profiles(players, feed))
    predicted_edges = (
        score_candidate_pairs(profiles)
        .filter(col("chance") >= threshold)
        .select("one_id", "other_id")
    )
    source_ids = profiles.select("source_id", "id").dropna()
    source_edges = lookup(
        source_ids,
        source_ids.groupBy("source_id").agg(F.min("id").alias("first_id")),
        "source_id",
    )
    edges = predicted_edges.union(source_edges.select("first_id", "id")).toDF(
        "one", "other"
    )
    resolved = players.join(
        connected_components(edges).withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr("id", "name", "ioc", "coalesce(root, id) AS person_id")
    cluster_sizes = resolved.groupBy("person_id").agg(F.count("*").alias("records"))
    return lookup(resolved, cluster_sizes, "person_id", "inner").select(
        *resolved.columns, "records"
    )


@job
def match_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared person id to stored players that the linkage model identifies as the same person.

    A matching name is not enough: height and date of birth distinguish different people with the same name.
    """
    dataset = Dataset(spark, data_dir)
    return resolve_persons(dataset.stored(PLAYERS), dataset.feed())


def compare_with_reviews(resolved: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each reviewed pair of stored players with its latest manual ``verdict`` and whether it was ``linked``."""
    verdicts = reviews.filter(
        "same_person IS NOT NULL AND left_id <> right_id"
    ).selectExpr(
        "least(left_id, right_id) AS one_id",
        "greatest(left_id, right_id) AS other_id",
        "same_person",
        "review_id",
    )
    lookups = [
        (resolved.selectExpr(f"id AS {side}_id", f"person_id AS {side}"), f"{side}_id")
        for side in ("one", "other")
    ]
    pairs = lookup_all(
        last_per_key(verdicts, ["one_id", "other_id"], "review_id"),
        *lookups,
        how="inner",
    )
    return pairs.selectExpr(
        "one_id", "other_id", "same_person AS verdict", "one = other AS linked"
    )


@job
def review_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linked player records against manual reviews, which are not used in training.

    Pairs where the linkage and the reviewer disagree are candidates for a second review.
    """
    resolved = stage(match_player_records(spark, data_dir))
    return compare_with_reviews(
        resolved, Dataset(spark, data_dir).table("player_reviews")
    )
