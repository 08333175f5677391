"""Span-level language identification for mixed-language text.

A word's candidate languages are those written in its script. Each candidate is scored from the
word's character n-grams, and Viterbi decoding over the words, with a penalty for each language
switch, produces the spans. Neither training nor inference shuffles any text.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.chains import viterbi
from starwright.llm.scripts import NO_SCRIPT, SCRIPT_COUNT, script_of
from starwright.llm.tasks import (
    Block,
    annotate_documents,
    map_partition_blocks,
    get_texts,
    select_with_text,
)
from starwright.llm.text import JoinedTexts, is_run_end, lower_code

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1

# Minimum fraction of a language's words in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.01

# Interpolation weight of the all-language background distribution in the n-gram probabilities.
SMOOTHING = 0.01

# In nats. Per-word evidence is capped below the switch penalty, so a single name or loanword does
# not start a new span.
SWITCH_PENALTY = 10.0
MAX_WORD_EVIDENCE = 6.0

# Scores are quantised to multiples of 1/16 nat so that ties do not depend on rounding errors.
_LOG_PROB_SCALE = 16
_IMPOSSIBLE_SCORE = -(2**24)

RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class _WordNgrams:
    """Words (runs of letters in one script) and the hashed n-grams ending at each position.

    A combining mark inherits the script of the preceding letter. A word's positions include the one
    just after it, so n-grams capture both word boundaries.
    """

    def __init__(self, texts: JoinedTexts) -> None:
        scripts = texts.per_char(script_of, np.uint8)
        is_mark = texts.per_char(
            lambda char: unicodedata.category(char)[0] == "M", bool
        )
        if is_mark.any():
            scripts = scripts[np.maximum.accumulate(np.arange(len(is_mark)) * ~is_mark)]
        is_letter = scripts != NO_SCRIPT
        is_word_start = is_letter & (scripts != np.roll(scripts, 1))
        self.starts = np.flatnonzero(is_word_start)
        self.ends = np.flatnonzero(is_letter & (scripts != np.roll(scripts, -1))) + 1
        self.scripts = scripts[self.starts]

        ngram_mask = is_letter | np.roll(is_letter, 1)
        self.first_places = np.flatnonzero(is_word_start[ngram_mask])
        chars = (texts.per_char(lower_code, np.uint32) * is_letter)[ngram_mask]
        follows_letter = np.roll(is_letter, 1)[ngram_mask]
        self.grams, hashes = [], np.zeros_like(chars)
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (
                np.roll(hashes, 1) * follows_letter + chars + (size << 24)
            ) * _NGRAM_HASH_MULTIPLIER
            self.grams.append((hashes >> (32 - NGRAM_HASH_BITS)).astype(np.intp))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log probabilities and allowed scripts."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def identify(
        self, texts: list[str], switch_penalty: float = SWITCH_PENALTY
    ) -> tuple:
        """Return the `RESULT_SCHEMA` columns for a batch of texts."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
        joined = JoinedTexts(texts)
        words = _WordNgrams(joined)
        text_indices = joined.owners(words.starts)
        scores = self._word_scores(words)
        labels = viterbi(
            scores, is_run_end(text_indices), round(switch_penalty * _LOG_PROB_SCALE)
        )

        flat_indices = text_indices * len(self.languages) + labels
        shape = (len(texts), len(self.languages))
        letter_counts = np.bincount(
            flat_indices, words.ends - words.starts, np.prod(shape)
        ).reshape(shape)
        main_lang = letter_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)
        is_main_lang = labels == main_lang[text_indices]
        evidence = np.array(
            [
                np.bincount(text_indices, row * is_main_lang, len(texts))
                for row in scores.T
            ]
        )
        odds = np.exp((evidence - evidence.max(axis=0)) / _LOG_PROB_SCALE)
        confidence = odds[main_lang, np.arange(len(texts))] / odds.sum(axis=0)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        is_span_end = is_run_end(flat_indices)
        return (
            lang_names.take(
                np.where(total_letters > 0, main_lang, len(self.languages))
            ),
            confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
            joined.spans(
                words.starts[np.roll(is_span_end, 1)],
                words.ends[is_span_end],
                lang=lang_names.take(labels[is_span_end]),
            ),
        )

    def _word_scores(self, words: _WordNgrams) -> np.ndarray:
        """Return a word-by-language matrix of scores relative to each word's best candidate."""
        scores = np.empty((len(self.languages), len(words.starts)), np.int64)
        for row, log_probs in zip(scores, self.gram_scores):
            position_scores = sum(log_probs[buckets] for buckets in words.grams)
            row[:] = (
                np.add.reduceat(position_scores, words.first_places, dtype=np.int64)
                // MAX_NGRAM_LENGTH
            )
        is_candidate = self.uses_script[:, words.scripts]
        scores -= scores.max(axis=0, where=is_candidate, initial=-(2**62))
        scores = np.maximum(scores, -round(MAX_WORD_EVIDENCE * _LOG_PROB_SCALE))
        return np.where(is_candidate, scores, _IMPOSSIBLE_SCORE).T.astype(
            np.int32, order="C"
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of all texts with a non-null `lang`.

    Duplicate rows are counted each time. The model has a fixed size per language. Languages whose
    texts contain no letters are omitted.
    """
    num_features = NGRAM_BUCKETS + SCRIPT_COUNT

    def count_features(blocks: Iterator[Block]) -> Iterator[Block]:
        totals = defaultdict(lambda: np.zeros(num_features, np.int64))
        for block in blocks:
            texts_by_language = defaultdict(list)
            for language, text in zip(block["lang"].to_pylist(), get_texts(block)):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                words = _WordNgrams(JoinedTexts(texts))
                for feature_ids in (
                    *words.grams,
                    words.scripts.astype(np.intp) + NGRAM_BUCKETS,
                ):
                    totals[language] += np.bincount(feature_ids, minlength=num_features)
        for language, counts in totals.items():
            nonzero_ids = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(nonzero_ids)),
                nonzero_ids,
                counts[nonzero_ids],
            ]
            yield pa.record_batch(columns, ["lang", "feature", "count"])

    labelled_df = select_with_text(docs, ["lang"]).filter("lang IS NOT NULL")
    labelled_df = labelled_df.withColumn("lang", F.col("lang").cast("string"))
    partial_counts = map_partition_blocks(
        labelled_df, count_features, "lang string, feature long, count long"
    )
    table = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    table = table.sort_by("lang")
    languages = table["lang"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(languages.dictionary), num_features))
    counts[languages.indices.to_numpy(), table["feature"].to_numpy()] = table[
        "count"
    ].to_numpy()
    return _estimate_model(
        languages.dictionary.to_pylist(), *np.hsplit(counts, [NGRAM_BUCKETS])
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = SWITCH_PENALTY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document, including duplicates, with `lang_pred`, `score` and `spans`.

    `spans` gives the language of each segment, with end-exclusive code point offsets. `lang_pred`
    is the language with the most letters, with ties broken by name. `score` is that language's
    fraction of the letters multiplied by its probability over the words assigned to it.

    The result is `und` with score 0 and no spans if the text is null or has no letters, or if the
    model has no languages. For a script that no language uses, every language is a candidate.
    """
    return annotate_documents(
        docs, lambda texts: model.identify(texts, switch_penalty), RESULT_SCHEMA, keep
    )


def _estimate_model(
    languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = (ngram_probs.sum(axis=0) + 1 / NGRAM_BUCKETS) / (len(languages) + 1)
    log_probs = np.log((1 - SMOOTHING) * ngram_probs + SMOOTHING * background)
    uses_script = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        tuple(languages),
        np.round(log_probs * _LOG_PROB_SCALE).astype(np.int16),
        uses_script | ~uses_script.any(axis=0),
    )
