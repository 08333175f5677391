"""Retailer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.storage.scratch import Scratch
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts

# Log-transform the features so a few very large customers do not form their own clusters.
RFM_FEATURES_SQL = (
    "array(ln(order_count), log1p(greatest(revenue, 0)), log1p(recency_days))"
)


def retailer_segments(
    spark: SparkSession, source_dir: str, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each retailer's order count, revenue, days since last order and k-means `segment`."""
    extracts = Extracts(spark, source_dir)
    totals, metrics = Scratch(spark).stage_measured(
        views.order_lines(extracts["order_details"])
        .groupBy("order_number")
        .agg(F.sum("revenue").alias("revenue"))
        .join(views.get_orders_with_location(extracts), "order_number")
        .filter("order_day IS NOT NULL AND retailer_code IS NOT NULL")
        .groupBy("retailer_code")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.unix_date(F.max("order_day")).alias("last_day"),
        ),
        last_day=F.max("last_day"),
    )
    recency = F.lit(metrics["last_day"]) - F.col("last_day")
    retailers = totals.withColumn("recency_days", recency).drop("last_day")
    if metrics["last_day"] is None:
        return retailers.withColumn("segment", F.lit(0))

    features_df = retailers.withColumn(
        "habits", array_to_vector(F.expr(RFM_FEATURES_SQL))
    )
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="habits", outputCol="features", withMean=True),
            KMeans(
                k=segments, seed=seed, predictionCol="segment", maxIter=50, tol=1e-2
            ),
        ]
    )
    return (
        pipeline.fit(features_df)
        .transform(features_df)
        .select(*retailers.columns, "segment")
    )
