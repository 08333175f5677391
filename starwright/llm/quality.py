"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Line features are structural rather than lexical, so a model generalises to other topics and
languages. Each line's label also depends on the features and labels of the adjacent lines.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from starwright.llm.crf import CrfModel, fit_crf, get_neighbour_features
from starwright.llm.tasks import (
    Block,
    annotate_documents,
    map_blocks,
    get_texts,
    select_with_text,
)
from starwright.llm.text import (
    JoinedTexts,
    is_run_end,
    hash_pairs,
    is_duplicate_in_group,
)
from starwright.llm.training import LabelledSequences, sample_sequences

MIN_SCORE = 0.3
LINES_PER_SEQUENCE = 6
MAX_SEQUENCES = 8_000

SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = KINDS = range(7)
SENTENCE_TERMINATORS = ".!?…。！？؟।"
INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»，、；："

# Bin edges for discretising numeric features.
RATIO_BIN_EDGES = (0.001, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8)
COUNT_BIN_EDGES = (2, 4, 8, 12, 20, 32, 64, 128, 256)
WORD_LENGTH_BIN_EDGES = (2, 3, 4, 5, 6, 7, 8, 10, 14)
BINS_PER_BAND = 4
SHORT_WORD_LENGTH = 3

RESULT_SCHEMA = (
    "score double, lines array<struct<start: long, end: long, good: double>>"
)


class _LineFeatures:
    """The non-blank lines in a batch of texts and their discrete features, one row per feature."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = joined = JoinedTexts(texts)
        ends = np.flatnonzero(joined.codes == ord("\n"))
        lengths = np.diff(ends, prepend=-1)
        starts = ends - lengths + 1
        text_indices = joined.owners(starts)
        char_to_line = np.repeat(np.arange(len(ends)), lengths)
        char_classes = joined.per_char(_classify_char, np.uint8)
        class_counts = np.bincount(
            char_to_line * len(KINDS) + char_classes, minlength=len(ends) * len(KINDS)
        )
        class_counts = class_counts.reshape(-1, len(KINDS)).T
        # Skip one trailing carriage return or space before the line feed.
        last_char_classes = char_classes.take(
            ends - 1 - (char_classes[ends - 1] == SPACE), mode="clip"
        )
        features = [
            *np.digitize(class_counts / lengths, RATIO_BIN_EDGES),
            char_classes[starts],
            last_char_classes,
            is_duplicate_in_group(text_indices, joined.hashes(starts, ends)),
            *_extract_word_features(joined, char_to_line, text_indices),
        ]
        non_blank = class_counts[SPACE] < lengths
        self.starts = starts[non_blank]
        self.ends = ends[non_blank]
        self.owners = text_indices[non_blank]
        self.features = np.array(features, np.uint64)[:, non_blank]


def fit_quality_model(
    examples: DataFrame, *, max_sequences: int = MAX_SEQUENCES
) -> CrfModel:
    """Fit a CRF on at most `max_sequences` line sequences from `text` and `label` (true or 1: good).

    Lines inherit their document's label, so no single document contains a label transition. To
    provide transitions, two of every three sequences are concatenated, pairing good and bad
    segments at random.

    Rows with null labels are ignored. With no examples, the model gives every line probability 0.5.
    """

    def featurise_block(block: Block) -> LabelledSequences:
        lines = _LineFeatures(get_texts(block))
        labels = block["label"].to_numpy(zero_copy_only=False).astype(bool)
        return LabelledSequences(lines.features, labels[lines.owners], lines.owners)

    labelled_df = select_with_text(examples, ["label"]).filter("label IS NOT NULL")
    sequences, _ = sample_sequences(
        labelled_df, featurise_block, LINES_PER_SEQUENCE, max_sequences
    )
    is_sequence_end = is_run_end(sequences.owners * 2 // 3)
    return fit_crf(
        _add_context_features(sequences.features, is_sequence_end),
        sequences.labels,
        is_sequence_end,
    )


def score_quality(
    docs: DataFrame, model: CrfModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per document, including duplicates, with its `score` and `lines`.

    `lines` holds the code point offsets of each non-blank line and the probability that it is good.
    `score` is the length-weighted mean of these probabilities, i.e. the expected fraction of good
    text. Null, empty and blank texts have no lines and score 0.
    """

    def score_texts(texts: list[str]) -> tuple:
        lines = _LineFeatures(texts)
        line_probs, scores = _score_lines_and_texts(lines, model)
        return scores, lines.texts.spans(lines.starts, lines.ends, good=line_probs)

    return annotate_documents(docs, score_texts, RESULT_SCHEMA, keep)


def drop_low_quality(
    docs: DataFrame, model: CrfModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least `min_score`, preserving all columns. Does not shuffle."""

    def filter_by_score(block: Block) -> Block:
        _, scores = _score_lines_and_texts(_LineFeatures(get_texts(block)), model)
        return block.filter(scores >= min_score)

    return map_blocks(docs, filter_by_score, docs.schema)


def _score_lines_and_texts(
    lines: _LineFeatures, model: CrfModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(good) for each line and the score for each text."""
    is_sequence_end = is_run_end(lines.owners)
    line_probs = model.marginals(
        _add_context_features(lines.features, is_sequence_end), is_sequence_end
    )
    lengths = lines.ends - lines.starts
    total_lengths = np.bincount(lines.owners, lengths, lines.texts.count)
    return line_probs, np.bincount(
        lines.owners, line_probs * lengths, len(total_lengths)
    ) / np.maximum(total_lengths, 1)


def _add_context_features(
    features: np.ndarray, is_sequence_end: np.ndarray
) -> np.ndarray:
    """Group each line's feature bins into overlapping bands and append its neighbours' features.

    The overlap lets a bin that was not seen in training share weights with nearby bins.
    """
    bands = ((features + shift) // BINS_PER_BAND for shift in range(BINS_PER_BAND))
    return np.vstack([*bands, get_neighbour_features(features, is_sequence_end)])


def _extract_word_features(
    joined: JoinedTexts, char_to_line: np.ndarray, text_indices: np.ndarray
) -> list:
    """Return binned per-line features: line and text word counts, word length and repetition."""
    starts, ends = joined.words()
    line_indices = char_to_line[starts]
    word_hashes = joined.hashes(starts, ends)
    word_counts = np.bincount(line_indices, minlength=len(text_indices))
    prev_hashes = np.where(
        np.roll(is_run_end(line_indices), 1), 0, np.roll(word_hashes, 1)
    )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(text_indices)) / np.maximum(
            word_counts, 1
        )

    word_flags = (
        ends - starts <= SHORT_WORD_LENGTH,
        word_hashes == prev_hashes,
        is_duplicate_in_group(line_indices, word_hashes),
        is_duplicate_in_group(
            text_indices[line_indices], hash_pairs(prev_hashes, word_hashes)
        ),
    )
    return [
        np.digitize(word_counts, COUNT_BIN_EDGES),
        np.digitize(
            np.bincount(text_indices, word_counts)[text_indices], COUNT_BIN_EDGES
        ),
        np.digitize(mean_per_line(ends - starts), WORD_LENGTH_BIN_EDGES),
        *(np.digitize(mean_per_line(flag), RATIO_BIN_EDGES) for flag in word_flags),
    ]


def _classify_char(char: str) -> int:
    if char.isspace():
        return SPACE
    if char in SENTENCE_TERMINATORS:
        return STOP
    if char in INNER_PUNCTUATION:
        return PAUSE
    if char.isupper():
        return UPPER
    return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(
        unicodedata.category(char)[0], SYMBOL
    )
