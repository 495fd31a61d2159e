"""Test the models on held-out data and check for data leakage using modified inputs."""

import math
import random
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr, lit, when

from courtledger.expected import load_partial_sql
from courtledger.layout import FEED_COLUMNS, PLAYERS, SERVE_COLUMNS
from courtledger.models import estimates, record_linkage, styles, winner
from courtledger.models.betting import (
    compute_bet_returns,
    select_value_bets,
    find_value_bets,
)
from courtledger.sources.dataset import Dataset
from courtledger.sources.tables import VersionedTable
from tests.comparing import assert_equals_sql, query, collect_sorted
from tests.datasets import make_feed, line, make_table


class TestWinner:
    def test_forecasts_outperform_rank_baseline(self, spark, medium_data, tmp_path):
        features = winner.build_match_features(Dataset(spark, medium_data).feed())
        forecasts = winner.forecast_winners(features, str(tmp_path / "model"))
        rows = forecasts.withColumn(
            "p_ranks", winner.rank_baseline_probability()
        ).collect()

        def log_loss(column: str) -> float:
            return fmean(
                -math.log(row[column] if row.first_won else 1 - row[column])
                for row in rows
            )

        assert len(rows) > 1000 and log_loss("p_first") < log_loss("p_ranks") - 0.01
        assert LogisticRegressionModel.load(str(tmp_path / "model")).intercept == 0

    def test_forecasts_every_edge_case_match(self, spark, odd_data):
        forecasts = winner.predict_match_winner(spark, odd_data)
        assert all(0 < row.p_first < 1 for row in forecasts.collect())
        assert_equals_sql(
            forecasts.drop("p_first"),
            odd_data,
            load_partial_sql(winner, "forecast_matches"),
        )

    def test_features_do_not_leak_same_day_results(self, spark, odd_data):
        def opposite_column(name: str) -> str:
            side, _, suffix = name.partition("_")
            return {"winner": f"loser_{suffix}", "loser": f"winner_{suffix}"}.get(
                side, name
            )

        feed = Dataset(spark, odd_data).feed()
        masked_columns = ("score", "minutes", *SERVE_COLUMNS)
        is_target_day = col("tourney_date") == "20221227"
        swapped_feed = feed.withColumns(
            {
                name: when(
                    is_target_day,
                    None if name in masked_columns else col(opposite_column(name)),
                ).otherwise(col(name))
                for name in FEED_COLUMNS
            }
        )
        before, after = (
            collect_sorted(
                winner.build_match_features(df).filter("day = '2022-12-27'"),
                "line_id",
                "first_won",
                "features",
            )
            for df in (feed, swapped_feed)
        )
        assert before and after == [
            (line_id, not won, features) for line_id, won, features in before
        ]

    def test_empty_training_set_predicts_equal_probabilities(self, spark, tmp_path):
        feed = make_feed(
            spark,
            [
                line(
                    1,
                    "b",
                    "a",
                    tourney_date="20230101",
                    winner_rank="1",
                    loser_rank="90",
                )
            ],
        )
        forecasts = winner.forecast_winners(
            winner.build_match_features(feed), str(tmp_path / "model")
        )
        assert collect_sorted(forecasts, "first_id", "first_won", "p_first") == [
            ("a", False, 0.5)
        ]

    def test_trains_on_single_match(self, spark, tmp_path):
        feed = make_feed(
            spark, [line(1, "a", "b"), line(2, "a", "b", tourney_date="20230101")]
        )
        assert (
            0
            < winner.forecast_winners(
                winner.build_match_features(feed), str(tmp_path / "model")
            )
            .first()
            .p_first
            < 1
        )

    @pytest.mark.parametrize("data", ["medium_data", "odd_data"])
    def test_backtest_metrics_match_saved_forecasts(
        self, spark, tmp_path, request, data
    ):
        data_dir = request.getfixturevalue(data)
        forecast_table = VersionedTable(spark, tmp_path)
        metrics = winner.backtest(
            winner.build_match_features(Dataset(spark, data_dir).feed()), forecast_table
        )
        exact_metrics = metrics.drop("accuracy", "log_loss", "brier")
        assert_equals_sql(
            exact_metrics, data_dir, load_partial_sql(winner, "backtest_seasons")
        )
        forecasts = forecast_table.read().collect()
        for row in metrics.collect():
            season_forecasts = [
                forecast for forecast in forecasts if forecast.season == row.season
            ]
            winner_probs = [
                forecast.p_first if forecast.first_won else 1 - forecast.p_first
                for forecast in season_forecasts
            ]
            assert row.log_loss == pytest.approx(
                fmean(-math.log(p) for p in winner_probs)
            )
            assert row.brier == pytest.approx(fmean((1 - p) ** 2 for p in winner_probs))
            assert row.accuracy == pytest.approx(
                fmean(0.5 if p == 0.5 else p > 0.5 for p in winner_probs)
            )
            if min(row.train_matches, row.test_matches) >= 1000:
                assert row.log_loss < 0.66 and row.accuracy >= row.rank_accuracy - 0.03


class TestBetting:
    def test_places_only_value_bets_at_best_odds(self, spark):
        day = date(2023, 1, 2)
        forecasts = spark.createDataFrame(
            [
                (line_id, day, "a", "b", True, prob)
                for line_id, prob in enumerate([0.6, 0.2, 0.5, 0.9, 0.9])
            ],
            ["line_id", "day", "first_id", "second_id", "first_won", "p_first"],
        )
        odds_rows = [
            (0, 1.8, 2.0),
            (0, 2.0, 1.8),
            (0, math.nan, None),
            (1, 3.0, 1.5),
            (2, 2.05, 1.8),
            (3, None, 0.5),
        ]
        odds = spark.createDataFrame(
            odds_rows, ["line_id", "first_odds", "second_odds"]
        )
        bets = find_value_bets(forecasts, odds.withColumn("bookmaker", lit("made up")))
        actual = collect_sorted(bets, "line_id", "odds", "edge", "stake", "profit")
        assert actual == [
            pytest.approx((0, 2.0, 0.2, 0.05, 0.05)),
            pytest.approx((1, 1.5, 0.2, 0.1, -0.1)),
        ]
        assert compute_bet_returns(bets).first()[:6] == pytest.approx(
            (2, 1, 0.15, -0.05, 0.2, -1 / 3)
        )

    def test_fair_odds_yield_no_value_bets(self, spark):
        forecasts = spark.range(1, 100).selectExpr(
            *(
                "id AS line_id",
                "current_date() AS day",
                "'a' AS first_id",
                "'b' AS second_id",
            ),
            *("id / 100 AS p_first", "id % 2 = 0 AS first_won"),
        )
        fair_odds = ("1 / p_first AS first_odds", "1 / (1 - p_first) AS second_odds")
        assert find_value_bets(
            forecasts,
            forecasts.selectExpr("line_id", "'made up' AS bookmaker", *fair_odds),
        ).isEmpty()

    def test_bets_use_closing_odds_and_settle_on_match_result(self, spark, small_data):
        closing_odds_sql = """
            WITH {{results}}, {{quotes}}
            SELECT line_id, bookmaker, unnest([player_a, player_b]) AS player, unnest([price_a, price_b]),
                   player = winner_id
            FROM (SELECT DISTINCT ON (market, bookmaker) * FROM quotes ORDER BY quoted_at DESC, quote_id DESC)
            JOIN results USING (tour, tourney_id, match_num)
        """
        bets = collect_sorted(
            select_value_bets(spark, small_data),
            "line_id",
            "odds_source",
            "backed_id",
            "odds",
            "won",
        )
        assert len({bet[0] for bet in bets}) == len(bets) > 20 and set(bets) <= set(
            query(small_data, closing_odds_sql)
        )


@pytest.mark.parametrize(
    ("job", "statement", "bounds", "error_share"),
    [
        (
            estimates.estimate_match_minutes,
            load_partial_sql(estimates, "known_minutes"),
            estimates.PLAUSIBLE_MINUTES,
            0.6,
        ),
        (
            estimates.estimate_player_heights,
            load_partial_sql(estimates, "known_heights"),
            estimates.PLAUSIBLE_HEIGHTS,
            0.85,
        ),
    ],
    ids=["minutes", "heights"],
)
class TestEstimates:
    def test_held_out_mae_outperforms_mean_baseline(
        self, spark, medium_data, job, statement, bounds, error_share
    ):
        rows = job(spark, medium_data).collect()
        train_mean = fmean(label for _, split, label, _ in rows if split == "train")
        held_out = [
            (label, estimate) for _, split, label, estimate in rows if split == "test"
        ]
        mae = fmean(abs(label - estimate) for label, estimate in held_out)
        assert len(held_out) >= 100 and mae <= error_share * fmean(
            abs(label - train_mean) for label, _ in held_out
        )

    def test_edge_case_estimates_are_within_bounds(
        self, spark, odd_data, job, statement, bounds, error_share
    ):
        estimates_df = job(spark, odd_data)
        assert all(bounds[0] <= row[3] <= bounds[1] for row in estimates_df.collect())
        assert_equals_sql(
            estimates_df.drop(estimates_df.columns[3]), odd_data, statement
        )


def test_estimates_with_zero_or_one_training_row(spark):
    held_out_line = line(2, "a", "b", tourney_date="20230102", minutes="90")
    assert collect_sorted(
        estimates.match_minutes(make_feed(spark, [held_out_line]))
    ) == [(2, "test", 90, None)]
    estimates_df = estimates.match_minutes(
        make_feed(spark, [line(1, "a", "b", minutes="70"), held_out_line])
    )
    assert collect_sorted(estimates_df, "estimated_minutes") == [(70.0,), (70.0,)]


def test_height_estimates_have_no_target_leakage(spark, small_data):
    dataset = Dataset(spark, small_data)
    players = dataset.stored(PLAYERS)
    feed = dataset.feed()
    masked_players = players.withColumn("ht", expr("if(id % 5 = 0, 200, ht)"))
    expected = dict(
        collect_sorted(estimates.player_heights(players, feed), "id", "estimated_ht")
    )
    actual = dict(
        collect_sorted(
            estimates.player_heights(
                masked_players, feed.drop("winner_ht", "loser_ht")
            ),
            "id",
            "estimated_ht",
        )
    )
    assert actual == pytest.approx(expected)


class TestStyles:
    @staticmethod
    def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    @pytest.mark.parametrize("data", ["small_data", "medium_data", "odd_data"])
    def test_clustering_cost_is_close_to_best_kmeans_restart(
        self, spark, request, data
    ):
        data_dir = request.getfixturevalue(data)
        clustered_df = styles.cluster_playing_styles(spark, data_dir)
        assert_equals_sql(
            clustered_df.drop("style"),
            data_dir,
            load_partial_sql(styles, "career_serve_rates"),
        )
        rows = np.array([row[1:] for row in clustered_df.collect()])
        points = rows[:, :4] / rows[:, :4].std(axis=0)
        labels = rows[:, 4].astype(int)

        rng = np.random.default_rng(0)
        best_cost = math.inf
        for _ in range(100):
            distances = (
                (points[:, None] - rng.choice(points, 4, replace=False)) ** 2
            ).sum(axis=2)
            for _ in range(30):
                distances = self.squared_distances(points, distances.argmin(axis=1))
            best_cost = min(best_cost, distances.min(axis=1).sum())
        distances = self.squared_distances(points, labels)
        assert set(labels) == {0, 1, 2, 3}
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert distances[np.arange(len(points)), labels].sum() <= 1.3 * best_cost

    @pytest.mark.parametrize("aces", [[5], [5, 5, 5], [5, 50], [5, 20, 20, 50]])
    def test_fewer_distinct_points_than_clusters(self, spark, aces):
        def make_serve_stats(ace_count: int) -> dict[str, str]:
            stats = {
                "w_ace": ace_count,
                "w_df": ace_count // 2,
                "w_svpt": 700,
                "w_1stin": 300 + ace_count,
                "w_1stwon": 200,
            }
            return {name: str(count) for name, count in stats.items()}

        lines = [
            line(line_id, f"p{line_id}", "x", **make_serve_stats(ace_count))
            for line_id, ace_count in enumerate(aces)
        ]
        centroids = styles.style_centres(
            styles.with_styles(styles.career_serve_rates(make_feed(spark, lines)))
        )
        assert [
            700 * rate for (rate,) in collect_sorted(centroids, "ace_rate")
        ] == pytest.approx(sorted(set(aces)))


class TestRecordLinkage:
    def test_finds_duplicates_without_source_ids(self, spark, medium_data):
        dataset = Dataset(spark, medium_data)
        profiles = record_linkage.build_player_profiles(
            dataset.stored(PLAYERS), dataset.feed()
        )
        ground_truth = dict(
            collect_sorted(profiles.filter("source_id IS NOT NULL"), "id", "source_id")
        )
        held_out = set(
            random.Random(5).sample(
                sorted(set(ground_truth.values())), len(set(ground_truth.values())) // 2
            )
        )
        masked_profiles = profiles.withColumn(
            "source_id", when(~col("source_id").isin(held_out), col("source_id"))
        )

        linked_pairs = set(
            collect_sorted(
                record_linkage.score_candidate_pairs(masked_profiles).filter(
                    "chance >= 0.5"
                ),
                "one_id",
                "other_id",
            )
        )
        test_ids = [
            player_id
            for player_id, source_id in ground_truth.items()
            if source_id in held_out
        ]
        true_pairs = {
            (left, right)
            for left in test_ids
            for right in test_ids
            if left < right and ground_truth[left] == ground_truth[right]
        }
        predicted_pairs = {pair for pair in linked_pairs if set(pair) <= set(test_ids)}
        assert len(true_pairs) >= 10
        assert len(predicted_pairs & true_pairs) >= 0.85 * len(true_pairs) and len(
            predicted_pairs & true_pairs
        ) >= 0.85 * len(predicted_pairs)

    def test_links_record_variants_but_not_distinct_players_with_same_name(self, spark):
        records = [
            (1, "Ana Lund", 170, "AAA", "s1", "20.0"),
            (2, "ANA  LÜND", None, "AAA", None, None),
            (3, "Ana Lundd", 170, "AAA", None, None),
            (4, "Ana Lund-Berg", 170, "AAA", "s2", "20.0"),
            (5, "Ana Lund", 170, "BBB", "s3", "20.1"),
            (6, "Ana Lund", 185, "CCC", "s4", "31.0"),
            (7, "Ana Other", 170, "AAA", "s5", "20.0"),
            (8, "Quite Different", None, "DDD", "s5", None),
        ]
        players = [dict(zip(("id", "name", "ht", "ioc"), record)) for record in records]
        lines = [
            line(
                line_id,
                source_id,
                "x",
                winner_name=name,
                winner_ioc=ioc,
                winner_age=age,
            )
            for line_id, name, _, ioc, source_id, age in records
        ]
        resolved_df = record_linkage.resolve_persons(
            make_table(spark, "stored_players", players), make_feed(spark, lines)
        )
        expected = [(1, 5)] * 5 + [(6, 1)] + [(7, 2)] * 2
        assert [
            row[1:] for row in collect_sorted(resolved_df, "id", "person_id", "records")
        ] == expected

    def test_links_despite_name_collisions_and_on_any_shared_source_id(self, spark):
        records = [
            (1, "Ana Lund", "L", 185, "CCC"),
            (2, "Ana Lund", "R", 170, "AAA"),
            (3, "ana lund", "L", 171, "AAA"),
            (4, "ANA LUND", "R", 172, "AAA"),
            (5, "Bo Berg", "L", 190, "AAA"),
            (6, "BO BERG", "R", 160, "AAA"),
            (7, "Bo Bergg", "R", 160, "AAA"),
            (8, "Cy One", None, None, "AAA"),
            (9, "Di Two", None, None, "AAA"),
        ]
        players = [dict(zip(PLAYERS.columns, record)) for record in records]
        source_names = [
            ("s1", "Cy One"),
            ("s1", "Cy One"),
            ("s2", "Cy One"),
            ("s2", "Di Two"),
        ]
        lines = [
            line(line_id, source_id, "x", winner_name=name)
            for line_id, (source_id, name) in enumerate(source_names)
        ]
        resolved_df = record_linkage.resolve_persons(
            make_table(spark, "stored_players", players), make_feed(spark, lines)
        )
        assert [
            person_id for _, person_id in collect_sorted(resolved_df, "id", "person_id")
        ] == [1, 2, 3, 2, 5, 6, 6, 8, 8]

    def test_links_agree_with_manual_review(self, spark, medium_data):
        pairs = record_linkage.review_player_matches(spark, medium_data)
        assert_equals_sql(
            pairs.drop("linked"),
            medium_data,
            load_partial_sql(record_linkage, "reviewed_pairs"),
        )
        assert fmean(pair.verdict == pair.linked for pair in pairs.collect()) >= 0.85

    def test_every_edge_case_player_resolves_to_one_person(
        self, spark, odd_data, as_if_large
    ):
        rows = record_linkage.match_player_records(spark, odd_data).collect()
        assert sorted((row.id,) for row in rows) == query(
            odd_data, "SELECT id FROM stored_players ORDER BY id"
        )
        for row in rows:
            member_ids = [
                other.id for other in rows if other.person_id == row.person_id
            ]
            assert (row.person_id, row.records) == (min(member_ids), len(member_ids))
