"""Linear regression imputation for a numeric column, with evaluation on held-out rows."""

import logging
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from courtledger.operators.lineage import materialize

log = logging.getLogger(__name__)

# Just enough L2 regularization to keep the normal equations solvable when features are constant or collinear.
_RIDGE = 1e-3
_ROWS_PER_PARTITION = 25_000


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean columns into a ``features`` array of doubles, replacing nulls with 0."""
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("features")


def with_feature_vectors(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to MLlib vectors."""
    return df.withColumn("features", array_to_vector(col("features")))


def prepare_training_data(df: DataFrame, row_count: int) -> DataFrame:
    """Vectorize ``features`` and coalesce partitions based on ``row_count``, since solvers make many passes."""
    return with_feature_vectors(df).coalesce(max(2, row_count // _ROWS_PER_PARTITION))


def row_use(label_column: str, is_held_out: Column) -> Column:
    """Assign each row to a split: ``fill`` if its label is null, ``test`` if held out, otherwise ``train``."""
    return (
        when(col(label_column).isNull(), "fill")
        .when(is_held_out, "test")
        .otherwise("train")
        .alias("row_use")
    )


def with_estimates(
    df: DataFrame, label_column: str, prediction_column: str, bounds: tuple[int, int]
) -> DataFrame:
    """Regress ``label_column`` on ``features`` in the ``train`` rows, and replace ``features`` with predictions.

    Predictions are clipped to ``bounds``, and are null if there are no training rows. The mean absolute error on
    the ``test`` rows is logged alongside that of a baseline that always predicts the training mean.
    """
    df = materialize(df)
    train = df.filter(col("row_use") == "train")
    train_count, label_mean = train.agg(count("*"), avg(label_column)).first()
    if not train_count:
        return df.drop("features").withColumn(
            prediction_column, lit(None).cast("double")
        )

    estimator = LinearRegression(
        labelCol=label_column, predictionCol=prediction_column, regParam=_RIDGE
    )
    predictions = estimator.fit(prepare_training_data(train, train_count)).transform(
        with_feature_vectors(df)
    )
    lower, upper = (lit(float(bound)) for bound in bounds)
    clipped = predictions.withColumn(
        prediction_column, least(greatest(prediction_column, lower), upper)
    )
    test_count, mae, baseline_mae = (
        clipped.filter(col("row_use") == "test")
        .agg(
            count("*"),
            avg(F.abs(col(prediction_column) - col(label_column))),
            avg(F.abs(label_mean - col(label_column))),
        )
        .first()
    )
    if test_count:
        log.info(
            "%s: mean absolute error %.2f on %d test rows; the mean gives %.2f",
            prediction_column,
            mae,
            test_count,
            baseline_mae,
        )
    return clipped.drop("features")
