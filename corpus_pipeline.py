"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes the output of the previous stage and the directory containing the `labels`,
`benchmark` and raw `documents` tables. Every stage except the last preserves the input columns,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import quoted
from starwright.llm.bpe import compile_codec, round_trip
from starwright.llm.decontamination import drop_contaminated
from starwright.llm.near_duplicates import drop_near_duplicates
from starwright.llm.personal_data import sanitise
from starwright.llm.quality import drop_low_quality
from starwright.llm.queries import ENCODING_TOKENIZER, quality_model
from starwright.llm.tokenizer_files import resolve_tokenizer_path
from starwright.operators.columns import select_columns
from starwright.sources.parquet import read_table
from starwright.storage.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on `labels`."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII from `text` and recompute `n_chars` for changed rows. No rows are dropped."""
    passthrough = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    redacted = sanitise(
        docs.select(passthrough.alias("others"), "text"), keep=["others"]
    )
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
            redacted.others.n_chars
        )
        redacted = redacted.withColumn(
            "others", redacted.others.withField("n_chars", length)
        )
    return select_columns(
        redacted.selectExpr("others.*", "sanitised AS text"), docs.columns
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `ids` (empty for null text) and check the decode round trip."""
    codec = compile_codec(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))
    digest = F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    encoded = round_trip(
        docs.select("doc_id", "text", digest), codec, keep=["doc_id", "digest"]
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch storage."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs
