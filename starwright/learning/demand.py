"""Monthly demand forecasting per product.

Most products sell too rarely to estimate their own seasonality, so the model has three components:

1. A trend and yearly seasonality curve per product line, fitted to the line's monthly totals.
2. A level per product: its demand since its first sale, relative to the curve.
3. A mean-to-median correction, estimated per bucket of expected demand. The median minimizes
   absolute error and is well below the mean for products with intermittent demand.

Each component is fitted on the full history, with older months weighted less.
"""

import logging
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.joins import lookup, null_safe_left_join
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts

log = logging.getLogger(__name__)

FORECAST_TABLE = "Demand_Forecast"
FORECAST_ERROR_TABLE = "Demand_Forecast_Error"

FORECAST_START = date(2024, 7, 1)
HARMONICS = 2

# Age at which a month has half the weight of the current month.
HALF_LIFE_MONTHS = 36

# The trend saturates at this time scale, so an outlier date far in the past cannot dominate it.
TREND_YEARS = 5

# Ridge penalty that shrinks trend and seasonality towards zero, in equivalent order lines.
CURVE_PRIOR_LINES = 20.0

_PRODUCT_MONTH_KEYS = ["product_number", "month"]


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    start: date = FORECAST_START,
    months: int = 6,
) -> DataFrame:
    """Forecast demand for `months` months from the month of `start`, training on earlier data.

    Writes the forecast and, for months with actuals, its total absolute error alongside that of a
    trailing twelve-month average baseline.
    """
    extracts = Extracts(spark, source_dir)
    start_index = start.year * 12 + start.month - 1
    with Scratch(spark) as scratch, Warehouse(spark, target).transaction() as txn:
        demand = scratch.stage(
            lookup(
                views.compute_monthly_demand(extracts),
                views.products(extracts),
                "product_number",
            )
            .withColumn("month", (F.col("month_no") - start_index).cast("int"))
            .drop("month_no", "product_name")
        )
        forecast = scratch.stage(forecast_demand(demand.where("month < 0"), months))
        month_start = F.add_months(F.lit(start.replace(day=1)), F.col("month")).alias(
            "month_start"
        )
        dated_forecast = forecast.select(
            "product_number", month_start, "forecast_quantity"
        )
        txn.replace(FORECAST_TABLE, dated_forecast)
        txn.replace(FORECAST_ERROR_TABLE, compute_forecast_error(forecast, demand))
    log.info("demand forecast: %s", txn.read(FORECAST_ERROR_TABLE).first().asDict())
    return txn.read(FORECAST_TABLE)


def forecast_demand(
    history: DataFrame, months: int, half_life_months: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Predict `forecast_quantity` for each product in `history` for `month` 0 to `months` - 1.

    `history` contains `quantity`, `line_count` and `product_line_code` per `product_number` and
    `month`, where -1 is the last observed month.
    """
    weight = 1 / (1 + F.pow(F.col("month") / half_life_months, 2))
    grid = (
        history.groupBy("product_number", "product_line_code")
        .agg(F.explode(F.sequence(F.min("month"), F.lit(months - 1))).alias("month"))
        .join(
            history.select(*_PRODUCT_MONTH_KEYS, "quantity"),
            _PRODUCT_MONTH_KEYS,
            "left",
        )
    )
    curves = _fit_product_line_curves(history, months, weight)
    grid = null_safe_left_join(grid, curves, ["product_line_code", "month"])

    # Exclude each past month from its own prediction, since future months are also unobserved.
    def leave_one_out_sum(value: Column) -> Column:
        return (
            F.sum(weight * value).over(Window.partitionBy("product_number"))
            - weight * value
        )

    curve = F.coalesce("curve", F.lit(1.0))
    sold = F.zeroifnull("quantity")
    exposure = F.when(F.col("month") < 0, curve).otherwise(0.0)
    level = F.try_divide(leave_one_out_sum(sold), leave_one_out_sum(exposure))
    expected = grid.select(
        "product_number", "month", sold.alias("sold"), (level * curve).alias("mean")
    ).withColumn("size", F.expr("floor(2 * log2(mean))"))

    # Round ratios to steps of about 0.1% to limit the distinct values the weighted median buffers.
    ratio = F.expr("expm1(round(log1p(greatest(sold / mean, 0)), 3))")
    corrections = (
        expected.where("month < 0 AND mean > 0")
        .groupBy("size")
        .agg(F.percentile(ratio, 0.5, F.ceil(weight * 10**6)).alias("correction"))
    )
    return lookup(expected.where("month >= 0"), corrections, "size").selectExpr(
        *_PRODUCT_MONTH_KEYS,
        "greatest(mean * coalesce(correction, 1), 0) AS forecast_quantity",
    )


def compute_forecast_error(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and the 12-month baseline."""
    last_month = demand.agg(F.max("month")).first()[0]
    baseline = (
        demand.where("month BETWEEN -12 AND -1")
        .groupBy("product_number")
        .agg(F.expr("sum(quantity) / 12 AS average"))
    )
    return (
        forecast.where(F.col("month") <= last_month)
        .join(demand, _PRODUCT_MONTH_KEYS, "left")
        .join(baseline, "product_number", "left")
        .selectExpr(
            "count(*) AS forecasts",
            "sum(abs(forecast_quantity - zeroifnull(quantity))) AS model_error",
            "sum(abs(zeroifnull(average) - zeroifnull(quantity))) AS twelve_month_average_error",
        )
    )


def _fit_product_line_curves(
    history: DataFrame, months: int, weight: Column
) -> DataFrame:
    """Fit a relative monthly `curve` per product line using ridge regression on log demand.

    Each product line's group has one row per month, weighted by recency and order line count.
    """

    @F.pandas_udf("array<double>")
    def fit_curve(
        offsets: pd.Series, quantities: pd.Series, weights: pd.Series
    ) -> list:
        years = np.arange(offsets.min(), months) / 12
        angles = [2 * np.pi * harmonic * years for harmonic in range(1, HARMONICS + 1)]
        fourier_terms = [*np.sin(angles), *np.cos(angles)]
        trend = TREND_YEARS * np.tanh(years / TREND_YEARS)
        design = np.column_stack([np.ones_like(years), trend, *fourier_terms])
        penalty = np.diag([0.0] + [CURVE_PRIOR_LINES] * (design.shape[1] - 1))
        x = design[offsets.to_numpy() - offsets.min()]
        log_demand = np.log(quantities.to_numpy())
        weighted_xt = x.T * weights.to_numpy()
        coefficients = np.linalg.solve(
            weighted_xt @ x + penalty, weighted_xt @ log_demand
        )
        return np.exp(design[:, 1:] @ coefficients[1:]).tolist()

    return (
        history.groupBy("product_line_code", "month")
        .agg(
            F.sum("quantity").alias("quantity"),
            (F.sum("line_count") * weight).alias("weight"),
        )
        .where("quantity > 0")
        .groupBy("product_line_code")
        .agg(fit_curve("month", "quantity", "weight").alias("curves"))
        .selectExpr("*", "size(curves) AS span", "posexplode(curves) AS (place, curve)")
        .selectExpr("product_line_code", f"{months} - span + place AS month", "curve")
    )
