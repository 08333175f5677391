"""Predict the probability that an order line is returned."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts

log = logging.getLogger(__name__)

SCORES_TABLE = "Return_Risk"
METRICS_TABLE = "Return_Risk_Quality"

SCORING_START = date(2024, 7, 1)

_HAS_PRICE_SQL = "unit_price > 0 AND unit_sale_price > 0"
_DISCOUNT_SQL = "greatest(1 - double(unit_sale_price) / double(unit_price), -1)"

# Features available at order time. Numeric features are rounded so similar lines group together.
CATEGORICAL_FEATURES = {
    "product_line": "coalesce(string(product_line_code), 'none')",
    "order_method": "coalesce(string(order_method_code), 'none')",
}
NUMERIC_FEATURES = {
    "unpriced": f"IF({_HAS_PRICE_SQL}, 0D, 1D)",
    "discount": f"IF({_HAS_PRICE_SQL}, rint(100 * {_DISCOUNT_SQL}) / 100, 0D)",
    "size": "rint(2 * ln(greatest(quantity, 1))) / 2",
}


def return_risk(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    start: date = SCORING_START,
) -> DataFrame:
    """Train on lines ordered before `start` and score those ordered on or after it.

    Writes the scores and their evaluation metrics: ROC AUC, mean predicted probability and
    observed return rate.
    """
    with Scratch(spark) as scratch, Warehouse(spark, target).transaction() as txn:
        lines = scratch.stage(_build_labelled_lines(Extracts(spark, source_dir)))
        model = train_model(lines.filter(F.col("order_day") < start), scratch)
        probability = vector_to_array("probability")[1].alias("return_probability")
        scores = model.transform(lines.filter(F.col("order_day") >= start)).select(
            "order_detail_code", "was_returned", probability
        )
        txn.replace(SCORES_TABLE, scores)
        txn.replace(METRICS_TABLE, evaluate_scores(txn.read(SCORES_TABLE)))
    log.info("return risk: %s", txn.read(METRICS_TABLE).first().asDict())
    return txn.read(SCORES_TABLE)


def train_model(lines: DataFrame, scratch: Scratch) -> PipelineModel:
    """Fit a logistic regression on `was_returned`, with a coefficient for each observed category.

    Lines with identical features and label are pre-aggregated, so the solver iterates over a small
    weighted table. A pseudo-count of 0.5 per class keeps the model defined when the training data
    is empty or has only one class. Categories unseen in training contribute nothing to the score.
    """
    counts = lines.groupBy(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        F.expr("double(was_returned) AS label"),
    ).agg(F.expr("double(count(*)) AS weight"))
    prior = lines.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    train_df = (
        counts.unionByName(prior, allowMissingColumns=True).fillna(0).fillna("none")
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="features"
        ),
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(scratch.stage(train_df))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for `return_probability`."""
    labelled = scores.selectExpr("return_probability", "double(was_returned) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("lines"),
        F.lit(auc).alias("area_under_roc"),
        F.avg("return_probability").alias("mean_probability"),
        F.avg("label").alias("returned_share"),
    )


def _build_labelled_lines(extracts: Extracts) -> DataFrame:
    returned = (
        extracts.validate("returned_item")
        .accepted()
        .select("order_detail_code")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    details = extracts["order_details"]
    lines = views.order_lines(details).join(returned, "order_detail_code", "left")
    lines = lookup(lines, views.orders(extracts), "order_number", keys_like=details)
    lines = lookup(lines, views.products(extracts), "product_number", keys_like=details)
    return lines.filter("order_day IS NOT NULL").selectExpr(
        "order_detail_code",
        "order_day",
        "returned IS NOT NULL AS was_returned",
        *(
            f"{expression} AS {name}"
            for name, expression in (CATEGORICAL_FEATURES | NUMERIC_FEATURES).items()
        ),
    )
