"""The default warehouse load schedule. Every job accepts arguments that override these times."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import wall_clock
from starwright.plans.model import Sources

FIRST_LOAD = datetime(2024, 1, 1)
LOAD_TIME = datetime(2025, 7, 1)
LOAD_TIMES = (FIRST_LOAD, LOAD_TIME)
YEARLY_LOAD_TIMES = (datetime(2023, 1, 1), *LOAD_TIMES)
REPLAY_TIME = datetime(2025, 7, 2)


def filter_by_extract_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with `extracted_at` in [`start`, `end`). None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col("extracted_at") >= wall_clock(start))
    if end is not None:
        df = df.filter(F.col("extracted_at") < wall_clock(end))
    return df


def split_into_loads(
    sources: Sources, load_times: Sequence[datetime]
) -> Iterator[tuple[datetime, Sources]]:
    """Yield each load time with the sources filtered to rows extracted since the previous load.

    The final load has no upper bound. Sources without an `extracted_at` column, such as lookup
    tables, are included in full in every load.
    """

    def read_increment(
        start: datetime | None, end: datetime | None, name: str
    ) -> DataFrame:
        df = sources(name)
        return (
            filter_by_extract_time(df, start, end)
            if "extracted_at" in df.columns
            else df
        )

    boundaries = [None, *load_times[:-1], None]
    for load_time, start, end in zip(load_times, boundaries, boundaries[1:]):
        yield load_time, partial(read_increment, start, end)
