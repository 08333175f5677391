"""Staff hierarchy, team revenue and training reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import safe_divide
from starwright.operators.hierarchy import (
    build_closure_table,
    find_roots,
    compute_subtree_totals,
)
from starwright.operators.joins import inner_join, lookup
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts


def staff_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staff member's root manager and depth, flagging broken chains and cycles."""
    roots = find_roots(_get_staff_nodes(Extracts(spark, source_dir)), Scratch(spark))
    return roots.toDF("sales_staff_code", "root_code", "depth", "status")


def staff_hierarchy_bridge(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the Staff_Bridge closure table, linking staff to themselves and all their ancestors."""
    with Scratch(spark) as scratch:
        closure = build_closure_table(
            _get_staff_nodes(Extracts(spark, source_dir)), scratch
        )
        bridge = closure.toDF("sales_staff_code", "ancestor_code", "distance")
        return Warehouse(spark, target).store("Staff_Bridge", bridge)


def manager_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staff member's own revenue, and the size and revenue of their whole team."""
    extracts = Extracts(spark, source_dir)
    scratch = Scratch(spark)
    revenue_by_staff = (
        views.order_lines(extracts["order_details"])
        .groupBy("order_number")
        .agg(F.sum("revenue").alias("revenue"))
        .join(views.orders(extracts), "order_number")
        .groupBy(F.col("sales_staff_code").alias("node"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    nodes = scratch.stage(
        _get_staff_nodes(extracts)
        .join(revenue_by_staff, "node", "left")
        .selectExpr(
            "node", "parent", "1L AS team_size", "zeroifnull(revenue) AS team_revenue"
        )
    )
    return (
        nodes.selectExpr("node", "team_revenue AS own_revenue")
        .join(
            compute_subtree_totals(nodes, ["team_size", "team_revenue"], scratch),
            "node",
        )
        .withColumnRenamed("node", "sales_staff_code")
    )


def training_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of survey answers by year and number of courses taken that year."""
    extracts = Extracts(spark, source_dir)
    staff_year_keys = ["year", "sales_staff_code"]
    course_counts = (
        extracts.source("staff.training")
        .groupBy(*staff_year_keys)
        .agg(F.count_distinct("course_code").cast("int").alias("courses"))
    )
    answers = extracts.source("staff.satisfaction").dropna().distinct()
    group_keys = ["survey_year", "courses_taken"]
    answer_counts = (
        lookup(answers, course_counts, staff_year_keys)
        .selectExpr("*", "year AS survey_year", "zeroifnull(courses) AS courses_taken")
        .groupBy(*group_keys, "satisfaction_type_code")
        .agg(F.count("*").alias("answer_count"))
    )
    totals = answer_counts.groupBy(*group_keys).agg(
        F.sum("answer_count").alias("answers")
    )
    return inner_join(answer_counts, totals, group_keys).select(
        *answer_counts.columns,
        safe_divide("answer_count", "answers").alias("answer_share")
    )


def _get_staff_nodes(extracts: Extracts) -> DataFrame:
    staff = views.get_latest_records(extracts, "sales_staff")
    return staff.selectExpr("sales_staff_code AS node", "manager_code AS parent")
