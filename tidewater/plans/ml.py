"""House-price regression jobs over ``house_sales``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import ml
from tidewater.operators.nearby import nearest_points
from tidewater.operators.splits import random_split as split_rows
from tidewater.session import work_path
from tidewater.sources import load_table

SEED = 0
WEIGHTS = (0.9, 0.1)


def _features(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return ml.assemble_features(load_table(spark, base, "house_sales"), "sale_no", ml.HOUSE_FEATURES,
                                ml.HOUSE_LABEL)


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature array and label per complete sale; incomplete sales are written to quarantine."""
    usable, quarantined = _features(spark, base)
    quarantined.write.parquet(os.path.join(work_path(spark, "house_features"), "quarantine"))
    return usable


ASSEMBLE_FEATURES_SQL = """
SELECT sale_no, [house_age, distance_to_station, convenience_stores::DOUBLE] AS features, price_per_area AS label
FROM house_sales
WHERE house_age IS NOT NULL AND distance_to_station IS NOT NULL AND convenience_stores IS NOT NULL
  AND price_per_area IS NOT NULL
"""


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 90/10 train/test split of sales, independent of partitioning."""
    sales = load_table(spark, base, "house_sales").select("sale_no")
    return split_rows(sales, "sale_no", WEIGHTS, SEED)


def _train_test(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    usable, _ = _features(spark, base)
    labelled = split_rows(usable, "sale_no", WEIGHTS, SEED)
    return labelled.filter("split = 'train'").drop("split"), labelled.filter("split = 'test'").drop("split")


def house_price_tree(spark: SparkSession, base: str, show: bool = True) -> DataFrame:
    """Regression tree (depth 5, 32 bins, variance) trained on the training sales;
    predictions for the test sales.  With ``show``, prints the test RMSE and ten
    prediction and label pairs."""
    train, test = _train_test(spark, base)
    model = ml.fit_tree(train)
    predictions = ml.predict(model, test, "sale_no")
    if show:
        print("test RMSE:", ml.rmse(predictions).first()[0])
        predictions.select("prediction", "label").show(10)
    return predictions


def house_price_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Held-out RMSE of the tree and of predicting the training mean."""
    train, test = _train_test(spark, base)
    model = ml.fit_tree(train)
    return ml.rmse_against_mean(train, ml.predict(model, test, "sale_no"))


def comparable_sales(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other sales of every house sale, with both prices."""
    sales = load_table(spark, base, "house_sales")
    near = nearest_points(sales.selectExpr("sale_no AS id", "latitude AS lat", "longitude AS lon"), k)
    prices = sales.select("sale_no", "price_per_area")
    return (near.toDF("sale_no", "rank", "other_sale_no", "distance").join(prices, "sale_no")
                .join(prices.toDF("other_sale_no", "other_price"), "other_sale_no")
                .select("sale_no", "rank", "other_sale_no", "distance", "price_per_area", "other_price"))


COMPARABLE_SALES_SQL = """
WITH s AS (SELECT *, radians(latitude) AS lat, radians(longitude) AS lon FROM house_sales
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.sale_no, b.sale_no AS other_sale_no, a.price_per_area, b.price_per_area AS other_price,
             round(2 * 6371008.8 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                   + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 1) AS distance
      FROM s a JOIN s b ON a.sale_no <> b.sale_no)
SELECT sale_no, (row_number() OVER (PARTITION BY sale_no ORDER BY distance, other_sale_no))::INTEGER AS rank,
       other_sale_no, distance, price_per_area, other_price
FROM d QUALIFY rank <= 5
"""
