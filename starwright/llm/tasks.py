"""Helpers for running NumPy and Arrow code over a DataFrame's texts in size-bounded blocks."""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.operators.columns import select_columns, require_columns
from starwright.operators.sizing import TASK_BYTES, estimate_input_bytes

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BLOCK_BYTES = 2**20

Block = pa.RecordBatch


def get_texts(block: Block) -> list[str]:
    """Decode a block's text column. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    encoded = block["text"].cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[Block]], Iterable[Block]],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow`, working around its mishandling of column names that contain a dot."""
    column_names = df.columns

    def apply_with_original_names(batches: Iterator[Block]) -> Iterator[Block]:
        yield from func(batch.rename_columns(column_names) for batch in batches)
        # Spark reuses the Python worker, so release memory or Arrow will retain its peak allocation.
        gc.collect()
        pa.default_memory_pool().release_unused()

    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(column_names))))
    return renamed_df.mapInArrow(apply_with_original_names, schema)


def map_partition_blocks(
    docs: DataFrame,
    func: Callable[[Iterator[Block]], Iterable[Block]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition, passed as blocks of about `BLOCK_BYTES` of text.

    Texts are never split, so memory usage depends on the block size and the longest single text.
    """
    require_columns(docs, ["text"], "the documents")
    return map_in_arrow(
        _repartition_if_small(docs), lambda batches: func(_iter_blocks(batches)), schema
    )


def map_blocks(
    docs: DataFrame, func: Callable[[Block], Block], schema: StructType | str
) -> DataFrame:
    """Like `map_partition_blocks`, but apply `func` to one block at a time."""
    return map_partition_blocks(docs, lambda blocks: map(func, blocks), schema)


def annotate_documents(
    docs: DataFrame,
    annotate: Callable[[list[str]], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per document: the `keep` columns, then those `annotate` computes from text."""
    annotation_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(annotation_schema).types
    passthrough_cols = carried(keep, annotation_schema.names)
    output_cols = [*passthrough_cols, *annotation_schema.names]

    def annotate_block(block: Block) -> Block:
        annotations = map(pa.array, annotate(get_texts(block)), arrow_types)
        return pa.record_batch(
            [*block.select(passthrough_cols).columns, *annotations], output_cols
        )

    input_df = select_with_text(docs, passthrough_cols)
    return map_blocks(
        input_df,
        annotate_block,
        StructType(
            [*(input_df.schema[name] for name in passthrough_cols), *annotation_schema]
        ),
    )


def carried(keep: Sequence[str], result_cols: Sequence[str]) -> list[str]:
    """Return the `keep` columns not in `result_cols`. Spark column names are case-insensitive."""
    return [name for name in keep if name.lower() not in result_cols]


def select_with_text(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select only `keep` and `text`, since Spark cannot prune columns that are passed to Python."""
    column_names = list(dict.fromkeys([*keep, "text"]))
    return select_columns(
        require_columns(docs, column_names, "the documents"), column_names
    )


def row_identity_key() -> Column:
    """Build a non-null key that is shared only by rows with the same id and the same text."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def compute_partial_counts(
    docs: DataFrame, extract_values: Callable[[list[str]], pa.Array], value_type: str
) -> DataFrame:
    """Return partial counts (`value`, `count`) of values extracted from texts, for Spark to sum.

    Blocks are pre-aggregated several at a time, so a task emits only a few rows per frequent value.
    """

    def count_values(arrays: list[pa.Array]) -> Block:
        return pa.record_batch(
            pa.chunked_array(arrays).value_counts().flatten(), ["value", "count"]
        )

    def count_partition(blocks: Iterator[Block]) -> Iterator[Block]:
        buffer = []
        for block in blocks:
            buffer.append(extract_values(get_texts(block)))
            if sum(values.nbytes for values in buffer) > 32 * BLOCK_BYTES:
                yield count_values(buffer)
                buffer = []
        if buffer:
            yield count_values(buffer)

    return map_partition_blocks(
        select_with_text(docs, []), count_partition, f"value {value_type}, count long"
    )


def split_into_blocks(batch: Block, row_sizes: pa.Array) -> Iterator[Block]:
    """Split a batch into consecutive slices whose row sizes each sum to about `BLOCK_BYTES`."""
    sizes = row_sizes.fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def _iter_blocks(batches: Iterable[Block]) -> Iterator[Block]:
    for batch in batches:
        yield from split_into_blocks(
            batch, pc.binary_length(batch["text"].cast(pa.large_binary()))
        )


def _repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small input with few files across the cores. Large inputs are not shuffled."""
    input_bytes = estimate_input_bytes(docs)
    if input_bytes is None or input_bytes > TASK_BYTES:
        return docs
    num_partitions = min(
        input_bytes // (BLOCK_BYTES // 2),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        docs.repartition(num_partitions)
        if 0 < 2 * len(docs.inputFiles()) <= num_partitions
        else docs
    )
