"""Validity periods (SCD Type 2) and as-of joins over timestamps without time zone.

A window partitioned by key puts the key's entire history in one task. To avoid that skew, time is
bucketed into slices with roughly equal row counts. One window runs within each key and slice, and a
second, over one summary row per slice, carries values over from preceding and following slices.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.columns import union_all
from starwright.operators.joins import (
    inner_join,
    lacking,
    lookup,
    matching,
    null_safe_left_join,
)
from starwright.operators.sizing import target_parallelism
from starwright.storage.scratch import Scratch

# Keys with more versions than this are matched by a sweep-line pass instead of a range join.
FEW_VERSIONS_THRESHOLD = 32

# Slices are hash-partitioned, so keep them small enough for a few to share a task.
SLICES_PER_TASK = 4
MAX_SLICES = 10_000

_SLICE = "_slice"
_EVENT_TIME = "_moment"


def build_validity_periods(
    versions_df: DataFrame, key: str, time: str, tracked: Sequence[str]
) -> DataFrame:
    """Build one row per period in which a key's `tracked` values were unchanged.

    Returns the key, `period_no`, the tracked columns, `valid_from`, `valid_to` (exclusive, null
    for the last period) and `is_current`. Rows with the same key and time must be duplicates.
    """
    within_slice_window = Window.partitionBy(key, _SLICE).orderBy(time)
    cross_slice_window = Window.partitionBy(key).orderBy(_SLICE)

    states_df = (
        _assign_time_slices(versions_df.select(key, time, *tracked), time)
        .distinct()
        .select(key, time, _SLICE, F.struct(*tracked).alias("_state"))
    )
    prev_slice_state = F.lag(F.max_by("_state", time)).over(cross_slice_window)
    changes_df = (
        _add_slice_windows(states_df, key, _state_before=prev_slice_state)
        .withColumn(
            "_previous",
            F.coalesce(F.lag("_state").over(within_slice_window), "_state_before"),
        )
        .filter("NOT _state <=> _previous")
    )

    prior_slices_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    periods_df = _add_slice_windows(
        changes_df,
        key,
        _opened_before=F.sum(F.count("*")).over(prior_slices_window),
        _next_opening=F.lead(F.min(time)).over(cross_slice_window),
    )
    period_no = F.zeroifnull("_opened_before") + F.row_number().over(
        within_slice_window
    )
    return periods_df.select(
        key,
        period_no.cast("int").alias("period_no"),
        "_state.*",
        F.col(time).alias("valid_from"),
        F.coalesce(F.lead(time).over(within_slice_window), "_next_opening").alias(
            "valid_to"
        ),
    ).withColumn("is_current", F.isnull("valid_to"))


def as_of_lookup(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    valid_from: str,
    scratch: Scratch,
    *,
    few_versions: int = FEW_VERSIONS_THRESHOLD,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join each event to the version of its key that was valid at its `time`.

    `versions_df` has one row per key and `valid_from`. Each event is compared with at most
    `few_versions` intervals, in a single range join. Hot keys, which have more versions, get the
    same result from a sweep-line pass whose cost does not depend on the product of the two sides.
    For `keys_like`, see `joins`.
    """
    versions_df = scratch.stage(versions_df.dropna(subset=key))
    range_condition = f"{valid_from} <= {time} AND (_until IS NULL OR {time} < _until)"
    is_hot = (F.count("*") > few_versions).alias("_crowded")
    hot_keys_df = versions_df.groupBy(key).agg(is_hot).filter("_crowded")
    if hot_keys_df.isEmpty():
        intervals_df = _add_interval_end(versions_df, key, valid_from)
        return lookup(
            events_df, intervals_df, key, range_condition, keys_like=keys_like
        ).drop("_until")

    # Events with hot keys also join on event time, so each matches at most one row of the sweep.
    hot_keys_df = scratch.stage(hot_keys_df)
    tagged_events_df = scratch.stage(
        lookup(events_df, hot_keys_df, key, keys_like=keys_like)
        .withColumn(_EVENT_TIME, F.when(F.col("_crowded"), F.col(time)))
        .drop("_crowded")
    )
    lookup_dfs = [
        _add_interval_end(lacking(versions_df, hot_keys_df, key), key, valid_from),
        _sweep_versions(
            tagged_events_df.select(key, _EVENT_TIME),
            matching(versions_df, hot_keys_df, key),
            key,
            valid_from,
        ),
    ]
    joined_df = null_safe_left_join(
        tagged_events_df,
        union_all(lookup_dfs, pad=True),
        [key, _EVENT_TIME],
        range_condition,
    )
    return joined_df.drop("_until", _EVENT_TIME)


def _add_interval_end(versions_df: DataFrame, key: str, valid_from: str) -> DataFrame:
    interval_end = F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    return versions_df.withColumn("_until", interval_end)


def _sweep_versions(
    event_times_df: DataFrame, versions_df: DataFrame, key: str, valid_from: str
) -> DataFrame:
    """Find the version valid at each distinct key and event time by forward-filling start times."""
    starts_df = versions_df.select(
        key, F.col(valid_from).alias(_EVENT_TIME), valid_from
    )
    timeline_df = (
        _assign_time_slices(
            union_all([starts_df, event_times_df.dropna()], pad=True), _EVENT_TIME
        )
        .groupBy(key, _SLICE, _EVENT_TIME)
        .agg(F.max(valid_from).alias("_start"))
    )
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_in_slice = F.max("_start").over(
        Window.partitionBy(key, _SLICE).orderBy(_EVENT_TIME)
    )
    latest_starts_df = _add_slice_windows(
        timeline_df, key, _start_before=F.max(F.max("_start")).over(prior_slices_window)
    ).select(
        key, _EVENT_TIME, F.coalesce(start_in_slice, "_start_before").alias(valid_from)
    )
    return inner_join(latest_starts_df, versions_df, [key, valid_from])


def _assign_time_slices(df: DataFrame, time: str) -> DataFrame:
    """Add a slice ID that is non-decreasing in `time`. Slice boundaries do not affect results."""
    micros = F.expr(
        f"double(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '2000-01-01', {time}))"
    )
    with_micros_df = df.withColumn("_ticks", micros)
    num_slices = min(SLICES_PER_TASK * target_parallelism(df), MAX_SLICES)
    quantiles = with_micros_df.approxQuantile(
        "_ticks", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_ticks", outputCol=_SLICE, handleInvalid="keep"
    )
    return (
        bucketizer.transform(with_micros_df)
        .withColumn(_SLICE, F.col(_SLICE).cast("int"))
        .drop("_ticks")
    )


def _add_slice_windows(df: DataFrame, key: str, **window_exprs: Column) -> DataFrame:
    """Evaluate window expressions over each key's per-slice aggregates and join them onto `df`."""
    slice_aggs_df = df.groupBy(key, _SLICE).agg(
        *(expr.alias(name) for name, expr in window_exprs.items())
    )
    return inner_join(df, slice_aggs_df, [key, _SLICE])
