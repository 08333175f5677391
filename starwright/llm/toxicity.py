"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on texts labelled with toxic spans. When only document-level labels exist,
`label_toxic_spans` derives span labels from the words that distinguish toxic documents.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.crf import CrfModel, fit_crf, get_neighbour_features
from starwright.llm.tasks import (
    Block,
    annotate_documents,
    compute_partial_counts,
    get_texts,
    select_with_text,
)
from starwright.llm.text import JoinedTexts, is_run_end, is_duplicate_in_group
from starwright.llm.training import LabelledSequences, sample_sequences
from starwright.operators.columns import union_all

WORDS_PER_SEQUENCE = 12
MAX_SEQUENCES = 16_000
L2_PENALTY = 0.1

# Corresponds to a prior of about one toxic word in a thousand.
PRIOR_LOG_ODDS = -7.0

STEM_LENGTH = 5
AFFIX_LENGTH = 4

# A cue must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 10.0
MAX_CUES = 50_000

# Score only the most toxic words, so that low probabilities do not accumulate over a long text.
TOP_K_WORDS = 3
MIN_WORD_PROBABILITY = 0.3

SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
RESULT_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


class _TokenizedTexts:
    """A batch of texts split into words."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = JoinedTexts(texts)
        self.starts, self.ends = self.texts.words()
        self.owners = self.texts.owners(self.starts)

    def cues(self) -> np.ndarray:
        """Return hashes of each word and of its stem, which is shared by inflected forms."""
        return np.array(
            [self.texts.hashes(self.starts, self.ends), ~self._prefixes(STEM_LENGTH)]
        )

    def features(self) -> np.ndarray:
        """Return the cue hashes plus hashes of each word's prefix and suffix."""
        suffixes = self.texts.hashes(
            np.maximum(self.starts, self.ends - AFFIX_LENGTH), self.ends
        )
        return np.vstack([self.cues(), self._prefixes(AFFIX_LENGTH), suffixes])

    def _prefixes(self, length: int) -> np.ndarray:
        return self.texts.hashes(
            self.starts, np.minimum(self.starts + length, self.ends)
        )


def label_toxic_spans(examples: DataFrame, *, max_cues: int = MAX_CUES) -> DataFrame:
    """Derive `text` and `spans` from a materialised table of `text` and `label` (true if toxic).

    A cue is a word or stem that is much more frequent in toxic documents than in clean ones, by a
    statistically significant margin. A second pass over the toxic documents with no cue counts a
    stem once per distinct word form, which finds rarer insults. Each pass selects at most
    `max_cues`. Cues are labelled in toxic documents only. Rows with a null label are ignored.
    """
    labelled_df = select_with_text(examples, ["label"])
    toxic_df = labelled_df.where("label")
    clean_df = labelled_df.where("NOT label").select("text")
    cues = _select_toxic_cues(toxic_df, clean_df, max_cues, count_forms=False)
    unmatched_df = _label_cue_spans(toxic_df, cues).where("size(spans) = 0")
    cues = np.append(
        cues, _select_toxic_cues(unmatched_df, clean_df, max_cues, count_forms=True)
    )
    return _label_cue_spans(toxic_df, cues).unionByName(
        clean_df, allowMissingColumns=True
    )


def fit_toxicity_model(
    examples: DataFrame, *, max_sequences: int = MAX_SEQUENCES
) -> CrfModel:
    """Fit a CRF on `text` and toxic `spans` (`start`, `end`), using up to `max_sequences` sequences.

    A word is toxic if any span overlaps it. Null spans are ignored, and spans are clipped to the
    bounds of their text. With no examples, the model predicts nothing as toxic.
    """

    def featurise(block: Block) -> LabelledSequences:
        words = _TokenizedTexts(get_texts(block))
        toxic_mask = np.zeros(len(words.texts.codes), bool)
        for text_mask, spans in zip(
            np.split(toxic_mask, words.texts.starts[1:]), block["spans"].to_pylist()
        ):
            for span in spans or ():
                if span and None not in (span["start"], span["end"]):
                    text_mask[max(span["start"], 0) : max(span["end"], 0)] = True
        prefix_sums = np.cumulative_sum(toxic_mask, include_initial=True)
        return LabelledSequences(
            words.features(),
            prefix_sums[words.ends] > prefix_sums[words.starts],
            words.owners,
        )

    sequences, sample_weights = sample_sequences(
        select_with_text(examples, ["spans"]),
        featurise,
        WORDS_PER_SEQUENCE,
        max_sequences,
    )
    is_last = is_run_end(sequences.owners)
    return fit_crf(
        _add_context_features(sequences.features, is_last),
        sequences.labels,
        is_last,
        importance=sample_weights,
        shrinkage=L2_PENALTY,
        prior_bias=PRIOR_LOG_ODDS,
    )


def score_toxicity(
    docs: DataFrame,
    model: CrfModel,
    *,
    min_probability: float = MIN_WORD_PROBABILITY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the toxicity `score` and toxic `spans` of each document, including duplicates.

    A span is a run of words whose toxicity probabilities are all at least `min_probability`. Its
    offsets are in code points, end-exclusive, and its probability is that of its most toxic word.
    `score` is the probability that at least one of the text's `TOP_K_WORDS` most toxic words is
    toxic, regardless of their position. Null texts and texts without words score 0.
    """

    def score_texts(texts: list[str]) -> tuple:
        words = _TokenizedTexts(texts)
        is_last = is_run_end(words.owners)
        word_probs = model.marginals(
            _add_context_features(words.features(), is_last), is_last
        )
        is_flagged = word_probs >= min_probability
        span_continues = is_flagged & np.roll(is_flagged, -1) & ~is_last
        span_start_indices = np.flatnonzero(is_flagged & ~np.roll(span_continues, 1))
        spans = words.texts.spans(
            words.starts[span_start_indices],
            words.ends[is_flagged & ~span_continues],
            probability=np.maximum.reduceat(word_probs, span_start_indices),
        )
        return _compute_text_scores(word_probs, words.owners, len(texts)), spans

    return annotate_documents(docs, score_texts, RESULT_SCHEMA, keep)


def _add_context_features(features: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    return np.vstack([features, get_neighbour_features(features[:1], is_last)])


def _compute_text_scores(
    word_probs: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> list[float]:
    clean_probs_by_text = np.split(
        1 - word_probs, np.searchsorted(text_indices, np.arange(1, num_texts))
    )
    return [
        1 - np.sort(clean_probs)[:TOP_K_WORDS].prod()
        for clean_probs in clean_probs_by_text
    ]


def _label_cue_spans(docs: DataFrame, cues: np.ndarray) -> DataFrame:
    def find_cue_spans(texts: list[str]) -> list:
        words = _TokenizedTexts(texts)
        is_cue = np.any(
            [pd.Index(hashes).isin(cues) for hashes in words.cues()], axis=0
        )
        return [words.texts.spans(words.starts[is_cue], words.ends[is_cue])]

    return annotate_documents(docs, find_cue_spans, SPANS_SCHEMA, ["text"])


def _select_toxic_cues(
    toxic_df: DataFrame, clean_df: DataFrame, max_cues: int, *, count_forms: bool
) -> np.ndarray:
    """Return the cues that pass a likelihood-ratio test whose threshold grows with sample size."""
    class_sizes = {"toxic": toxic_df.count(), "clean": clean_df.count()}
    if not all(class_sizes.values()):
        return np.empty(0, np.uint64)
    num_docs = sum(class_sizes.values())

    def extract_deduplicated_cues(texts: list[str]) -> pa.Array:
        words = _TokenizedTexts(texts)
        cues = words.cues()
        is_duplicate = is_duplicate_in_group(words.owners, cues)
        deduplicated = cues[:, ~is_duplicate[0]] if count_forms else cues[~is_duplicate]
        return pa.array(deduplicated.ravel().view(np.int64))

    def log_likelihood_term(label: str) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * class_sizes[label] / num_docs
        return F.col(label) * F.log(F.greatest(label, F.lit(1)) / expected)

    classes = zip((toxic_df, clean_df), class_sizes)
    partial_counts = (
        compute_partial_counts(docs, extract_deduplicated_cues, "long").toDF(
            "cue", label
        )
        for docs, label in classes
    )
    cues_df = (
        union_all(partial_counts, pad=True)
        .groupBy("cue")
        .agg(*(F.zeroifnull(F.sum(label)).alias(label) for label in class_sizes))
        .where(
            F.col("toxic")
            > F.col("clean")
            * max(MIN_LIFT * class_sizes["toxic"] / class_sizes["clean"], 1)
        )
        .withColumn(
            "evidence", log_likelihood_term("toxic") + log_likelihood_term("clean")
        )
        .where(F.col("evidence") >= math.log(num_docs) + 2)
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_cues)
    )
    return cues_df.toArrow()["cue"].to_numpy().view(np.uint64)
