"""Byte-level BPE encoding and decoding, with a memory-mapped lexicon to speed up encoding.

A small number of distinct words make up most of a corpus. Spark counts word frequencies, and the
frequent words are encoded once and compiled into a finite-state transducer, so tasks only run BPE
merges on lexicon misses. The lexicon affects performance only: token ids always match those of the
`tokenizers` library.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starwright.llm.byte_pairs import SHORT_WORD_BYTES, BytePairRules
from starwright.llm.tasks import (
    Block,
    annotate_documents,
    carried,
    split_into_blocks,
    map_in_arrow,
    compute_partial_counts,
)
from starwright.llm.tokenizer_files import read_tokenizer_definition
from starwright.llm.transducer import (
    TransducerOutput,
    Transducer,
    Words,
    compile_transducer,
)
from starwright.operators.columns import select_columns
from starwright.storage.location import StoragePath
from starwright.storage.scratch import Scratch

MAX_LEXICON_WORDS = 100_000


class BpeCodec:
    """A BPE codec backed by a tokenizer definition and a lexicon file distributed to executors."""

    def __init__(self, definition: str, lexicon_name: str | None = None) -> None:
        self._definition = definition
        self._lexicon_name = lexicon_name

    def __reduce__(self) -> tuple:
        """Pickle without cached state; tasks parse the definition and memory-map the lexicon."""
        return type(self), (self._definition, self._lexicon_name)

    @cached_property
    def rules(self) -> BytePairRules:
        """The parsed tokenizer definition."""
        return BytePairRules(self._definition)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token ids, looking up (or merging) each distinct word only once."""
        all_words, text_offsets = self.rules.split(texts)
        dict_encoded = all_words.dictionary_encode()
        words = Words.of(dict_encoded.dictionary)
        is_hit, hits = self._lexicon.translate(words)
        merged = self.rules.merge(words, np.flatnonzero(~is_hit))
        ids_per_word = _build_token_id_lists([hits, *merged], len(is_hit)).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer(SparkFiles.get(self._lexicon_name))


def compile_codec(
    docs: DataFrame, tokenizer_file: str, *, lexicon_words: int = MAX_LEXICON_WORDS
) -> BpeCodec:
    """Build a codec whose lexicon holds up to `lexicon_words` of the most frequent words in `docs`.

    The lexicon is written to shared storage so that executors added later can also fetch it. The
    codec can encode any text, but only within this Spark application. If `docs` is empty, every
    word falls back to BPE merging.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(spark, tokenizer_file)
    base_codec = BpeCodec(definition)
    added_entries = {
        word: [token_id] for word, token_id in base_codec.rules.added_ids.items()
    }
    top_words = pa.array(
        _collect_frequent_words(docs, base_codec, lexicon_words), pa.large_binary()
    )
    merged = base_codec.rules.merge(Words.of(top_words), np.arange(len(top_words)))
    entries = dict(
        zip(
            top_words.to_pylist(),
            _build_token_id_lists(merged, len(top_words)).to_pylist(),
        )
    )

    lexicon_name = f"lexicon-{uuid4().hex}.fst"
    lexicon_dir = StoragePath(spark, Scratch(spark).new_path())
    spark.sparkContext.addFile(
        lexicon_dir.create_file(
            lexicon_name, compile_transducer(entries | added_entries)
        ).uri
    )
    return BpeCodec(definition, lexicon_name)


def encode_texts(
    docs: DataFrame, codec: BpeCodec, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per document, including duplicates, with the token `ids` of its full text.

    Null and empty texts produce no ids. Special tokens are not added, but one that appears
    literally in a text is encoded as that token.
    """
    return annotate_documents(
        docs, lambda texts: [codec.encode(texts)], "ids array<int>", keep
    )


def decode_ids(
    df: DataFrame, codec: BpeCodec, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, preserving special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    keep_cols = carried(keep, ["decoded"])
    input_df = select_columns(df, dict.fromkeys([*keep_cols, "ids"]))

    def decode_batches(batches: Iterator[Block]) -> Iterator[Block]:
        for batch in batches:
            for block in split_into_blocks(batch, pc.list_value_length(batch["ids"])):
                decoded = pa.array(codec.rules.spell(block["ids"]), pa.string())
                yield pa.record_batch(
                    [*block.select(keep_cols).columns, decoded], [*keep_cols, "decoded"]
                )

    fields = [
        *(input_df.schema[name] for name in keep_cols),
        StructField("decoded", StringType()),
    ]
    return map_in_arrow(input_df, decode_batches, StructType(fields))


def round_trip(
    docs: DataFrame, codec: BpeCodec, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like `encode_texts` then `decode_ids`, but with one Python worker per task instead of two."""

    def encode_and_decode(texts: list[str]) -> tuple:
        ids = codec.encode(texts)
        return ids, codec.rules.spell(ids)

    return annotate_documents(
        docs, encode_and_decode, "ids array<int>, decoded string", keep
    )


def _collect_frequent_words(
    docs: DataFrame, codec: BpeCodec, limit: int
) -> list[bytes]:
    """Collect repeated short words, using the lowest frequency cutoff that yields at most `limit`.

    The cutoff comes from a histogram, because a top-k sort would send `limit` words from every
    partition to a single task.
    """

    def extract_short_words(texts: list[str]) -> pa.Array:
        words, _ = codec.rules.split(texts)
        return words.filter(Words.of(words).lengths <= SHORT_WORD_BYTES).cast(
            pa.binary()
        )

    with Scratch(docs.sparkSession) as scratch:
        word_counts = (
            compute_partial_counts(docs, extract_short_words, "binary")
            .groupBy("value")
            .agg(F.sum("count").alias("uses"))
        )
        repeated_words = scratch.stage(word_counts.filter("uses > 1"))
        histogram = (
            repeated_words.groupBy("uses").count().orderBy(F.desc("uses")).take(limit)
        )
        num_bins = bisect_right(
            list(accumulate(num_words for _, num_words in histogram)), limit
        )
        if not num_bins:
            return []
        frequent_words = repeated_words.filter(
            F.col("uses") >= histogram[num_bins - 1].uses
        )
        return frequent_words.toArrow()["value"].to_pylist()


def _build_token_id_lists(
    outputs: Iterable[TransducerOutput], num_words: int
) -> pa.ListArray:
    empty_output = TransducerOutput(np.empty(0, np.intp), np.empty(0, np.intp))
    word_indices, ids = map(np.concatenate, zip(empty_output, *outputs))
    offsets = np.cumulative_sum(
        np.bincount(word_indices, minlength=num_words), include_initial=True
    )
    return pa.ListArray.from_arrays(
        offsets, ids[np.argsort(word_indices, stable=True)].astype(np.int32)
    )
