"""Elo ratings with monthly rating periods.

Each month depends on the previous month's ratings, so months run sequentially, while the players within a month
are processed in parallel. Each batch of months runs as one job over only its active players, whose ratings are
merged back into the full ratings once at the end. The next batch is planned while the current one runs.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtledger.catalog import job
from courtledger.layout import DOUBLE, LONG, TEXT, schema_of
from courtledger.operators.columns import union_all
from courtledger.operators.lineage import materialize, overlapped_checkpoints
from courtledger.operators.loops import MessagePassingLoop
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, match_results, wins_and_losses
from courtledger.sources.tables import empty_table

_RATING_PERIOD_SCHEMA = schema_of(
    source_id=TEXT,
    month=TEXT,
    match_count=LONG,
    rating_before=DOUBLE,
    rating_after=DOUBLE,
)
# Each task sends the driver metrics for all earlier months in its job, and shuffles the matchups of all later ones.
_MONTHS_PER_JOB = 4


def compute_monthly_ratings(
    feed: DataFrame, start: float = 1500.0, k_factor: float = 32.0
) -> DataFrame:
    """Compute each player's rating before and after every month in which they have a result.

    The monthly change is ``k_factor`` times (actual wins - expected wins), based on start-of-month ratings.
    """
    matchups = materialize(
        appearances(
            match_results(feed), ["day"], receiver="{side}_id", sender="{other}_id"
        )
        .groupBy(
            col("day").cast("string").substr(1, len("YYYY-MM")).alias("month"),
            "sender",
            "receiver",
        )
        .agg(*wins_and_losses())
    )
    # Safe to collect: one row per calendar month, and compact dates cover only about 7,000 months.
    rows_per_month = dict(matchups.groupBy("month").count().collect())
    month_batches = [
        list(months) for months in batched(sorted(rows_per_month), _MONTHS_PER_JOB)
    ]
    # A batch's matchup count also bounds its player count, and therefore the state size of each of its months.
    max_batch_rows = max(
        (sum(map(rows_per_month.get, months)) for months in month_batches), default=0
    )
    loop = MessagePassingLoop(matchups.sortWithinPartitions("month"), max_batch_rows)

    history = [empty_table(feed.sparkSession, _RATING_PERIOD_SCHEMA)]
    ratings = empty_table(loop.session, schema_of(node=TEXT, rating=DOUBLE))
    with overlapped_checkpoints(loop.session) as checkpoint:
        for months in month_batches:
            ratings = checkpoint(
                _update_ratings_for_months(loop, ratings, months, start, k_factor)
            )
            history.append(ratings.selectExpr("node AS source_id", "inline(periods)"))
    periods = union_all(history).withColumnRenamed("month", "month_start")
    return periods.withColumn("month_start", col("month_start").cast("date"))


def _update_ratings_for_months(
    loop: MessagePassingLoop,
    prev_ratings: DataFrame,
    months: list[str],
    start: float,
    k_factor: float,
) -> DataFrame:
    """Return every player's ``rating`` after the given consecutive months, with ``periods`` for active players."""
    batch_filter = f"month BETWEEN '{months[0]}' AND '{months[-1]}'"
    ratings = prev_ratings.select("node", "rating")
    state = loop.agenda(batch_filter, ratings, "rating", float(start))
    state = state.selectExpr("*", "if(receiver IS NULL, array(), NULL) AS periods")
    for month in months:
        state = loop.relay(
            state,
            f"month = '{month}'",
            "rating",
            *_build_month_update_exprs(month, k_factor),
        )
    return union_all(
        [
            loop.without_copies(state).select("node", "rating", "periods"),
            loop.idle(batch_filter, ratings),
        ]
    )


def _build_month_update_exprs(
    month: str, k_factor: float
) -> tuple[dict[str, str], list[str]]:
    """Build one month's SQL expressions: terms to sum over opponents' rating messages, and the state update."""
    win_probability = "1 / (1 + pow(10, (heard - rating) / 400))"
    sum_exprs = {
        "played": "wins + losses",
        "surplus": f"wins - (wins + losses) * {win_probability}",
    }
    new_rating = f"rating + {float(k_factor)}D * surplus"
    period = f"'{month}' AS month, played AS match_count, rating AS rating_before, {new_rating} AS rating_after"
    periods = f"if(played > 0, concat(periods, array(struct({period}))), periods)"
    return sum_exprs, [f"{new_rating} AS rating", f"{periods} AS periods"]


@job
def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for every player, starting from 1500."""
    return compute_monthly_ratings(Dataset(spark, data_dir).feed())
