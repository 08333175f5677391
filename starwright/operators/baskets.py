"""Exact frequent pair mining: find item pairs that co-occur in a minimum number of baskets.

A basket of n items yields about n^2/2 pairs, so one very large basket can dominate the job. Two
techniques limit this skew:

* Prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). A pair that
  shares `s` baskets still shares one after each item's `s - 1` largest baskets are pruned. Pruned
  baskets generate no candidate pairs; they are only probed for candidates found elsewhere.
* Tiling. The remaining items of a basket are split into tiles of bounded size, which are
  distributed across the cluster. Pair counts are aggregated map-side before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import inner_join, lookup
from starwright.operators.sizing import fits_broadcast, target_parallelism
from starwright.storage.scratch import Scratch

# Baskets with more items than this are pruned by prefix filtering if possible, and tiled otherwise.
LARGE_BASKET_THRESHOLD = 512


def find_frequent_pairs(
    items_df: DataFrame,
    min_support: int,
    scratch: Scratch,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support` baskets, with their lift.

    `items_df` has the columns `basket` and `item`; duplicates and nulls are ignored. The result has
    `item_a` < `item_b`, `baskets_both`, `baskets_a`, `baskets_b` and `lift`.
    """
    items_df = scratch.stage(items_df.select("basket", "item").dropna().distinct())
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    basket_count, max_basket_size = sizes_df.agg(F.count("*"), F.max("size")).first()
    item_support_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))

    if basket_count and max_basket_size > large_basket_threshold:
        large_baskets_df = scratch.stage(
            sizes_df.filter(F.col("size") > large_basket_threshold)
        )
        large_basket_items_df = scratch.stage(
            inner_join(items_df, large_baskets_df, "basket", keys_like=items_df)
        )
        pairs_df = _count_pairs_with_large_baskets(
            items_df,
            large_basket_items_df,
            min_support,
            large_basket_threshold,
            scratch,
        )
    else:
        pairs_df = _count_pairs_in_tiles(
            items_df.selectExpr("*", "0 AS tile", "0 AS half", "0 AS set_aside")
        )

    frequent_df = pairs_df.filter(F.col("baskets_both") >= min_support)
    return _join_item_values(frequent_df, item_support_df, scratch).selectExpr(
        "item_a",
        "item_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        f"double(baskets_both) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def _count_pairs_with_large_baskets(
    items_df: DataFrame,
    large_basket_items_df: DataFrame,
    min_support: int,
    tile_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Count candidate pairs after prefix filtering, then probe pruned baskets for exact counts."""
    size_desc_window = Window.partitionBy("item").orderBy(
        F.desc("size"), F.desc("basket")
    )
    pruned_df = scratch.stage(
        large_basket_items_df.withColumn("rank", F.row_number().over(size_desc_window))
        .filter(F.col("rank") < min_support)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("aside"))
    )

    def apply_prefix_filter(df: DataFrame) -> DataFrame:
        return (
            lookup(df, pruned_df, "item", keys_like=df)
            .filter("aside IS NULL OR NOT array_contains(aside, basket)")
            .selectExpr("basket", "item", "zeroifnull(array_size(aside)) AS set_aside")
        )

    bucket_count = F.ceil(F.count("*") / tile_size).alias("groups")
    bucket_counts_df = scratch.stage(
        apply_prefix_filter(large_basket_items_df).groupBy("basket").agg(bucket_count)
    )
    candidates_df = _count_pairs_in_tiles(
        _split_into_tiles(apply_prefix_filter(items_df), bucket_counts_df, items_df)
    ).filter(f"baskets_both + set_aside >= {min_support}")
    candidates_df = _join_item_values(candidates_df, pruned_df, scratch).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("aside_a", "aside_b")}
    )

    # A basket pruned for both items is known to contain both. A basket pruned for only one item
    # must be probed for the other.
    probes_df = candidates_df.selectExpr(
        "*",
        "baskets_both + array_size(array_intersect(aside_a, aside_b)) AS certain",
        "explode_outer(array_except(aside_a, aside_b) || array_except(aside_b, aside_a)) AS basket",
    ).withColumn("item", F.expr("IF(array_contains(aside_a, basket), item_b, item_a)"))
    return (
        lookup(probes_df, large_basket_items_df, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("certain") + F.count("size")).alias("baskets_both"))
    )


def _join_item_values(
    pairs_df: DataFrame, item_values_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join `item_values_df` to both items of each pair, adding `<value>_a` and `<value>_b`."""
    # Hot key detection rescans the pairs, so materialize them to avoid an expensive recomputation.
    joined_df = pairs_df = (
        pairs_df if fits_broadcast(item_values_df) else scratch.stage(pairs_df)
    )
    for side in "ab":
        suffixed_df = item_values_df.toDF(
            *(f"{name}_{side}" for name in item_values_df.columns)
        )
        joined_df = lookup(joined_df, suffixed_df, f"item_{side}", keys_like=pairs_df)
    return joined_df


def _split_into_tiles(
    items_df: DataFrame, bucket_counts_df: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Hash each basket's items into `groups` buckets (default 1) and form a tile per bucket pair.

    `half` is 0 in a tile that pairs a bucket with itself, otherwise -1 or 1 by the item's bucket.
    """
    return (
        lookup(items_df, bucket_counts_df, "basket", keys_like=keys_like)
        .fillna(1, "groups")
        .selectExpr("*", "pmod(xxhash64(item), groups) AS own")
        .selectExpr("*", "explode(sequence(0, groups - 1)) AS other")
        .selectExpr(
            *items_df.columns,
            "least(own, other) * groups + greatest(own, other) AS tile",
            "int(sign(own - other)) AS half",
        )
    )


def _count_pairs_in_tiles(tiles_df: DataFrame) -> DataFrame:
    """Count item co-occurrences across tiles. Each pair is counted once per basket."""
    return (
        tiles_df.repartition(target_parallelism(tiles_df), "basket", "tile")
        .groupBy("basket", "tile")
        .agg(F.collect_list(F.struct("item", "half", "set_aside")).alias("members"))
        .selectExpr("members", "explode(members) AS a")
        .selectExpr("a", "explode(members) AS b")
        .filter("a.item < b.item AND a.half + b.half = 0")
        .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
        .agg(
            F.count("*").alias("baskets_both"),
            F.max(F.greatest("a.set_aside", "b.set_aside")).alias("set_aside"),
        )
    )
