"""House-price regression: feature assembly, a regression tree and its error.

Training uses MLlib's distributed decision tree; predictions and the error are
plain DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUSE_FEATURES = ["house_age", "distance_to_station", "convenience_stores"]
HOUSE_LABEL = "price_per_area"


def assemble_features(df: DataFrame, key: str, features: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined): rows with every feature and the label present, and the rest.

    ``features`` becomes an ``array<double>`` in the given order.
    """
    complete = F.lit(True)
    for c in [*features, label]:
        complete = complete & F.col(c).isNotNull()
    usable = df.filter(complete).select(
        key, F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"))
    quarantined = df.filter(~complete)
    return usable, quarantined


def fit_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 0) -> DecisionTreeRegressionModel:
    """A regression tree on ``features`` (array or vector) and ``label``; variance impurity."""
    data = train.select(array_to_vector("features").alias("features"), "label")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                 maxBins=max_bins, impurity="variance", seed=seed)
    # Training makes one pass per tree level; keep the rows instead of rescanning.
    data.persist()
    try:
        return tree.fit(data)
    finally:
        data.unpersist()


def predict(model: DecisionTreeRegressionModel, rows: DataFrame, key: str) -> DataFrame:
    """``(key, label, prediction)`` for each row."""
    data = rows.select(key, array_to_vector("features").alias("features"), "label")
    return model.transform(data).select(key, "label", "prediction")


def rmse(predictions: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Root mean squared error as a one-row DataFrame."""
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))


def rmse_against_mean(train: DataFrame, predictions: DataFrame) -> DataFrame:
    """RMSE of the predictions and of predicting the training label mean, in one row."""
    mean = train.agg(F.avg("label").alias("_mean"))
    # ``mean`` is a single aggregate row.
    scored = predictions.crossJoin(F.broadcast(mean))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - F.col("label"), 2))).alias("baseline_rmse"),
    )
