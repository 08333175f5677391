"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from starwright.session import is_local
from starwright.storage.location import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, which compresses sorted keys very well.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Dictionary encoding is not worth the write overhead for most short-lived files.
_FAST_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results that all cluster nodes share."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


class Scratch:
    """A private temporary directory under the shared directory.

    When used as a context manager, it is deleted on exit. Otherwise it persists until the
    application ends, so lazily evaluated DataFrames that depend on it remain readable.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ManagedFolder(spark, get_shared_folder(spark), "starwright-")
        self._folder.remove_at_exit()
        self._numbers = count(1)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder.path}/{next(self._numbers)}"

    def stage(self, df: DataFrame, *, compact: bool = False) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage.

        `compact` trades write time for smaller files, which is worthwhile for full table copies.
        """
        path = self.new_path()
        df.write.options(
            **(COMPACT_PARQUET_OPTIONS if compact else _FAST_PARQUET_OPTIONS)
        ).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def stage_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage `df` and also return `aggregates`, computed by scanning only the columns needed."""
        staged_df = self.stage(df)
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return staged_df, staged_df.agg(*agg_exprs).first().asDict()
