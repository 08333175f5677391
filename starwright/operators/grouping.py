"""Group records that are transitively linked by shared match keys.

The groups are connected components, found by alternating the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and each step is a per-node minimum and a lookup, so a large component does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.columns import union_all
from starwright.operators.joins import inner_join, lookup
from starwright.storage.scratch import Scratch


def group_linked_records(
    df: DataFrame, key: str, match_keys: Sequence[Column], scratch: Scratch
) -> DataFrame:
    """Return each record's unique `key`, its group's minimum key (`group_code`) and `group_size`.

    Two records are linked if they have the same non-null value for any of the `match_keys`.
    """
    match_columns = [f"tie_{i}" for i in range(len(match_keys))]
    nodes_df = scratch.stage(df.select(key, *match_keys).toDF("high", *match_columns))
    components_df = connected_components(
        union_all(_build_edges(nodes_df, name) for name in match_columns), scratch
    )
    sizes_df = components_df.groupBy("low").agg((F.count("*") + 1).alias("size"))
    grouped_df = lookup(nodes_df.select("high"), components_df, "high").withColumn(
        "low", F.coalesce("low", "high")
    )
    return lookup(grouped_df, sizes_df, "low", keys_like=components_df).selectExpr(
        f"high AS {key}", "low AS group_code", "coalesce(size, 1) AS group_size"
    )


def _build_edges(nodes_df: DataFrame, match_column: str) -> DataFrame:
    """Connect each node to the minimum node with the same value, avoiding all-pairs edges."""
    non_null_df = nodes_df.filter(F.isnotnull(match_column)).select(
        "high", match_column
    )
    value_stats_df = non_null_df.groupBy(match_column).agg(
        F.min("high").alias("low"), F.count("*").alias("holders")
    )
    edges_df = inner_join(
        non_null_df, value_stats_df.filter("holders > 1"), match_column
    )
    return edges_df.filter("high != low").select("high", "low")


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Iteratively update `high` -> `low` edges until each points to its component's minimum."""
    edges_df = scratch.stage(edges_df)
    while True:
        large_star_df = lookup(
            edges_df, _min_neighbours(edges_df, "low"), "low", keys_like=edges_df
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star_df = lookup(
            large_star_df, _min_neighbours(large_star_df, "high"), "high"
        ).selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        edges_df, metrics = scratch.stage_measured(
            small_star_df.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        edges_df = edges_df.drop("moved")
        if not metrics["moved"]:
            return edges_df


def _min_neighbours(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_alias, "lowest")
