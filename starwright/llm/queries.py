"""Queries that run each operator over a full table in a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Rows marked `held_out` in a result
are excluded from training, so they can be used to evaluate model accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bpe import compile_codec, round_trip
from starwright.llm.crf import CrfModel
from starwright.llm.decontamination import find_contamination
from starwright.llm.identifiers import IDENTIFIER_KINDS
from starwright.llm.language import fit_language_model, identify_languages
from starwright.llm.near_duplicates import find_near_duplicate_groups
from starwright.llm.personal_data import sanitise
from starwright.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from starwright.llm.token_counts import count_tokens
from starwright.llm.tokenizer_files import resolve_tokenizer_path
from starwright.llm.top_k import quantise_vector, top_k_inner_products
from starwright.llm.toxicity import (
    fit_toxicity_model,
    label_toxic_spans,
    score_toxicity,
)
from starwright.llm.training import in_fold, sample_labelled_docs
from starwright.sources.parquet import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048

# (number of folds, index of the held-out fold)
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)

MAX_TRAINING_DOCS = 20_000
TOXICITY_THRESHOLD = 0.3

VECTOR_SCALE = 64
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id and size of its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence score and language spans."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    docs = read_table(spark, sf_dir, "documents")
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents containing a benchmark item, with the item, similarity and position."""
    docs = read_table(spark, sf_dir, "documents")
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def quality_model(
    spark: SparkSession, sf_dir: str, max_docs: int = MAX_TRAINING_DOCS
) -> CrfModel:
    """Fit the line quality classifier on at most `max_docs` labelled documents."""
    return fit_quality_model(
        _load_training_examples(spark, sf_dir, "quality", QUALITY_FOLD, max_docs)
    )


def quality_scores(
    spark: SparkSession, sf_dir: str, max_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Return each document's quality score and predicted label (1: good)."""
    model = quality_model(spark, sf_dir, max_docs)
    scored_df = score_quality(read_table(spark, sf_dir, "documents"), model)
    return scored_df.select(*_prediction_columns(QUALITY_FOLD, MIN_SCORE))


def toxicity_scores(
    spark: SparkSession, sf_dir: str, max_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Return each document's toxicity score, predicted label (1: toxic) and toxic spans.

    The tagger is fitted on at most `max_docs` labelled documents.
    """
    examples = _load_training_examples(spark, sf_dir, "toxic", TOXICITY_FOLD, max_docs)
    model = fit_toxicity_model(label_toxic_spans(examples))
    scored_df = score_toxicity(read_table(spark, sf_dir, "documents"), model)
    return scored_df.select(
        *_prediction_columns(TOXICITY_FOLD, TOXICITY_THRESHOLD), "spans"
    )


def encoding_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    codec = compile_codec(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    return round_trip(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span digest and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return sanitise(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantised inner product for each id divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_k_inner_products(queries, vectors, NUM_NEIGHBOURS)


def _load_training_examples(
    spark: SparkSession,
    sf_dir: str,
    label_col: str,
    fold: tuple[int, int],
    max_docs: int,
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*fold))
    docs = read_table(spark, sf_dir, "documents")
    return sample_labelled_docs(
        docs, labels.select("doc_id", F.col(label_col).alias("label")), max_docs
    )


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
