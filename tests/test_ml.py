"""The regression tree beats predicting the mean, and RMSE agrees with MLlib's evaluator."""

from pyspark.ml.evaluation import RegressionEvaluator

from tidewater.operators import ml as mlops
from tidewater.plans import ml


def test_tree_beats_mean(spark, sf001):
    row = ml.house_price_rmse(spark, sf001).first()
    assert row["rmse"] < row["baseline_rmse"]


def test_rmse_matches_evaluator(spark, sf001):
    predictions = ml.house_price_tree(spark, sf001)
    ours = mlops.rmse(predictions).first()["rmse"]
    theirs = RegressionEvaluator(metricName="rmse").evaluate(predictions)
    assert abs(ours - theirs) < 1e-9


def test_features_skip_incomplete_rows(spark, odd):
    usable = ml.assemble_features(spark, odd)
    total = spark.read.parquet(f"{odd}/house_sales.parquet")
    complete = total.dropna(subset=["house_age", "distance_to_station", "convenience_stores", "price_per_area"])
    assert usable.count() == complete.count()
