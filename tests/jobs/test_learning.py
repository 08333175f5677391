"""Evaluate the ML models on held-out data."""

import shutil
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.learning import demand, return_risk, segments, sql
from starwright.session import run_concurrently
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts
from tests.support import assert_matches_sql, frame, run_sql


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_forecast_beats_twelve_month_average_baseline(spark, folder, warehouse):
    result = demand.demand_forecast(spark, folder, target=warehouse.root.path)
    forecast = result.toArrow().to_pandas()
    actuals = run_sql(sql.HELD_OUT_DEMAND_SQL, folder).to_pandas()
    joined = actuals.merge(forecast, on=["product_number", "month_start"])
    assert len(joined) == len(actuals) == len(forecast)
    assert joined.forecast_quantity.between(0, 1e9).all()

    model_error = (joined.forecast_quantity - joined.demand).abs().sum()
    baseline_error = (joined.average - joined.demand).abs().sum()
    assert model_error < 0.9 * baseline_error
    metrics = warehouse.read(demand.FORECAST_ERROR_TABLE).first()
    assert metrics == pytest.approx((len(joined), model_error, baseline_error))


def test_demand_older_than_three_years_affects_forecast(spark):
    rows = [
        (product, month, early_quantity if month < -36 else 10, 1, 1)
        for product, early_quantity in ((1, 10), (2, 100))
        for month in range(-60, 0)
    ]
    schema = "product_number int, month int, quantity int, line_count int, product_line_code int"
    forecast = demand.forecast_demand(frame(spark, schema, rows), 1).drop("month")
    steady, declining = (quantity for _, quantity in sorted(forecast.collect()))
    assert 5 < steady < 20 and declining != pytest.approx(steady, rel=0.01)


def test_each_category_code_gets_separate_weight(spark, scratch):
    train_df = spark.range(400).selectExpr(
        "string(1 + id % 2 * 63) AS product_line",
        "'1' AS order_method",
        *(f"0D AS {name}" for name in return_risk.NUMERIC_FEATURES),
        "id % 2 = 1 AS was_returned",
    )
    unseen_df = train_df.limit(1).withColumn("order_method", F.lit("999"))
    scored_df = return_risk.train_model(train_df, scratch).transform(
        train_df.union(unseen_df)
    )
    assert scored_df.where("prediction != double(was_returned)").isEmpty()


def test_return_risk_meets_auc_and_calibration_thresholds(spark, folder, warehouse):
    result = return_risk.return_risk(spark, folder, target=warehouse.root.path)
    assert_matches_sql(
        result.drop("return_probability"), sql.HELD_OUT_RETURNS_SQL, folder
    )

    scores = result.toArrow().to_pandas()
    positives = scores.was_returned.sum()
    negatives = (~scores.was_returned).sum()
    rank_sum = scores.return_probability.rank()[scores.was_returned].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.65
    assert scores.return_probability.mean() == pytest.approx(
        scores.was_returned.mean(), rel=0.25
    )
    metrics = warehouse.read(return_risk.METRICS_TABLE).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_future_data_does_not_leak_into_models(spark, data_dir, tmp_path):
    source_dir = str(data_dir / "sf0.001")
    extracts = Extracts(spark, source_dir)
    for name in ("order_header", "product", "code_list"):
        shutil.copy(f"{source_dir}/{name}.parquet", tmp_path)
    future_df = views.dated_lines(extracts).where("order_day >= '2024-07-01'")
    is_future = F.col("order_detail_code").isin(
        [row.order_detail_code for row in future_df.collect()]
    )
    extracts["returned_item"].where(~is_future).write.parquet(
        f"{tmp_path}/returned_item.parquet"
    )
    extracts["order_details"].write.parquet(f"{tmp_path}/order_details.parquet")

    def assert_same_predictions(job, *ignored_columns):
        results = run_concurrently(spark, partial(job, spark), [source_dir, tmp_path])
        full, truncated = (
            sorted(result.drop(*ignored_columns).collect()) for result in results
        )
        assert [row[:-1] for row in full] == [row[:-1] for row in truncated]
        assert [row[-1] for row in full] == pytest.approx(
            [row[-1] for row in truncated], rel=1e-4
        )

    assert_same_predictions(return_risk.return_risk, "was_returned")
    past_df = extracts["order_details"].where(~is_future)
    past_df.write.parquet(f"{tmp_path}/order_details.parquet", mode="overwrite")
    assert_same_predictions(demand.demand_forecast)


def test_segments_are_compact_and_match_nearest_centroid(spark, folder):
    result = segments.retailer_segments(spark, folder)
    assert_matches_sql(result.drop("segment"), sql.RETAILER_RFM_SQL, folder)

    rfm = result.toArrow().to_pandas()
    revenue = rfm.revenue.astype(float).clip(lower=0)
    features = np.log(
        np.column_stack([rfm.order_count, 1 + revenue, 1 + rfm.recency_days])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rfm.segment) == set(range(5))
    centroids = np.stack(
        [features[rfm.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(rfm)), rfm.segment].sum() <= 0.4 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == rfm.segment).mean() >= 0.9


def test_predictions_stay_in_range_for_extreme_inputs(spark, rough_dir):
    range_checks = {
        demand.demand_forecast: "forecast_quantity BETWEEN 0 AND 1e300",
        return_risk.return_risk: "return_probability BETWEEN 0 AND 1",
        segments.retailer_segments: "segment BETWEEN 0 AND 4",
    }
    results = run_concurrently(spark, lambda job: job(spark, rough_dir), range_checks)
    for result, predicate in zip(results, range_checks.values()):
        assert result.selectExpr(f"every(({predicate}) IS TRUE)").first()[0]
