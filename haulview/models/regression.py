"""Regularised linear models over categorical and numeric features, fitted with Spark ML.

Categorical features are hashed into a fixed-size vector, so model size does not grow with the data.
Regularisation shrinks the coefficients of rare categories, and unseen categories have no effect.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

HASHED_FEATURES = 2**15
_SOLVER_PARAMS = {"standardization": False, "maxIter": 50, "tol": 1e-4}


@dataclass(frozen=True)
class Predictors:
    """Model features: categorical columns and numeric expressions, both of which may be null.

    ``penalty`` is the ridge penalty in units of training rows. Larger values shrink coefficients
    supported by few rows more strongly.
    """

    categories: Sequence[str]
    numbers: Mapping[str, Column]
    penalty: float


def predict_amount(
    training: DataFrame, amount: Column, scoring: DataFrame, predictors: Predictors
) -> DataFrame:
    """Fit a linear regression for a positive amount and add ``prediction`` to ``scoring``.

    The label is log-transformed, so effects are multiplicative and outliers have little influence.
    Predictions are clipped to the training range, and are null only if there are no training labels.
    """

    def fit_predict(
        train_df: DataFrame, scoring_df: DataFrame, label_stats: Row
    ) -> DataFrame:
        reg_param = predictors.penalty / label_stats.rows
        model = LinearRegression(
            solver="l-bfgs", regParam=reg_param, **_SOLVER_PARAMS
        ).fit(train_df)
        clipped = _clip_to_training_range(F.col("prediction"), label_stats)
        return model.transform(scoring_df).withColumn("prediction", clipped)

    predictions_df = _fit_predict(
        training, F.log(amount), scoring, predictors, fit_predict
    )
    return predictions_df.withColumn("prediction", F.exp("prediction"))


def predict_chance(
    training: DataFrame, happened: Column, scoring: DataFrame, predictors: Predictors
) -> DataFrame:
    """Add the predicted probability to ``scoring`` as ``prediction`` (null without training rows)."""

    def fit_predict(
        train_df: DataFrame, scoring_df: DataFrame, label_stats: Row
    ) -> DataFrame:
        reg_param = predictors.penalty / label_stats.rows
        model = LogisticRegression(regParam=reg_param, **_SOLVER_PARAMS).fit(train_df)
        return model.transform(scoring_df).withColumn(
            "prediction", vector_to_array("probability")[1]
        )

    return _fit_predict(
        training, happened.cast("double"), scoring, predictors, fit_predict
    )


def _fit_predict(
    training: DataFrame,
    label: Column,
    scoring: DataFrame,
    predictors: Predictors,
    fit_predict: Callable[[DataFrame, DataFrame, Row], DataFrame],
) -> DataFrame:
    stats = training.agg(
        *map(_summary_stats, [label, *predictors.numbers.values()])
    ).first()
    label_stats, *feature_stats = stats
    if label_stats.low == label_stats.high:
        # Skip fitting if the training set is empty or the label is constant.
        return scoring.withColumn("prediction", F.lit(label_stats.low).cast("double"))

    features = _build_features(predictors, feature_stats)
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=[*features], outputCol="features"
    )
    train_df, scoring_df = (
        hasher.transform(df.withColumns(features)) for df in (training, scoring)
    )
    predictions_df = fit_predict(
        train_df.select("features", label.alias("label")), scoring_df, label_stats
    )
    return predictions_df.select(*scoring.columns, "prediction")


def _build_features(
    predictors: Predictors, feature_stats: Sequence[Row]
) -> dict[str, Column]:
    """Build non-null features: categories as strings, numbers standardised with training stats."""
    features = {
        f"_{name}": F.coalesce(F.col(name).cast("string"), F.lit("none"))
        for name in predictors.categories
    }
    for (name, number), stats in zip(
        predictors.numbers.items(), feature_stats, strict=True
    ):
        if stats.deviation:
            standardised = (
                _clip_to_training_range(number, stats) - stats.mean
            ) / stats.deviation
            features[f"_{name}"] = F.when(number.isNull(), 0.0).otherwise(standardised)
            features[f"_{name}_missing"] = number.isNull().cast("double")
    return features


def _summary_stats(number: Column) -> Column:
    return F.struct(
        F.count(number).alias("rows"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
        F.avg(number).alias("mean"),
        F.stddev_pop(number).alias("deviation"),
    )


def _clip_to_training_range(number: Column, stats: Row) -> Column:
    return F.least(F.greatest(number, F.lit(stats.low)), F.lit(stats.high))
