"""Test the quality and toxicity classifiers on synthetic texts and held-out documents.

The toxic words in the synthetic texts are made up.
"""

from zlib import crc32

import numpy as np
import pytest

from starwright.llm import queries
from starwright.llm.quality import drop_low_quality, fit_quality_model, score_quality
from starwright.llm.tasks import get_texts
from starwright.llm.toxicity import (
    SPANS_SCHEMA,
    fit_toxicity_model,
    label_toxic_spans,
    score_toxicity,
)
from starwright.llm.training import (
    LabelledSequences,
    sample_labelled_docs,
    sample_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    generate_text,
    stored,
)
from tests.support import assert_rows, frame

LABELLED_SCHEMA = "text string, label boolean"
TOXIC_WORDS = ("grawlix", "blorf", "zounderkite")


def make_high_quality_lines(seed, count):
    return [
        f"{generate_text(f'{seed}/{n}', 25 + n % 9).capitalize()}."
        for n in range(count)
    ]


def make_low_quality_lines(seed, count):
    return [
        line.upper().replace(" ", "!!! ### ")
        for line in make_high_quality_lines(seed, count)
    ]


@pytest.fixture(scope="module")
def quality(spark):
    rows = [("\n".join(make_high_quality_lines(n, 1 + n % 7)), True) for n in range(60)]
    rows += [
        ("\n".join(make_low_quality_lines(n, 1 + n % 7)), False) for n in range(30)
    ]
    return fit_quality_model(
        frame(spark, LABELLED_SCHEMA, [*rows, (None, True), ("", False), ("x", None)])
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [(generate_text(n, 60), False) for n in range(150)]
    rows += [
        (f"{generate_text(2 * n, 9)} {TOXIC_WORDS[n % 3]} {generate_text(n, 30)}", True)
        for n in range(200, 245)
    ]
    examples = frame(
        spark, LABELLED_SCHEMA, [*rows, (None, True), ("", False), ("x", None)]
    )
    return fit_toxicity_model(label_toxic_spans(examples))


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality):
    lines = [
        *make_high_quality_lines("a", 4),
        "",
        *make_low_quality_lines("b", 3),
        *make_high_quality_lines("c", 3),
    ]
    text = "\n".join(lines)
    (row,) = score_quality(make_docs_from_texts(spark, [text]), quality).collect()
    assert [text[line.start : line.end] for line in row.lines] == list(
        filter(None, lines)
    )
    assert [line.good > 0.5 for line in row.lines] == [True] * 4 + [False] * 3 + [
        True
    ] * 3
    lengths = [line.end - line.start for line in row.lines]
    expected = np.average([line.good for line in row.lines], weights=lengths)
    assert row.score == pytest.approx(expected)


def test_quality_scores_and_filter_agree_on_edge_case_rows(spark, quality):
    docs = make_edge_case_docs(spark)
    rows = score_quality(docs, quality, keep=["doc_id", "text", "score"]).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.score, row.lines) == (0, []) for row in rows if row.doc_id in (1, 2, 3)
    )
    filtered_df = drop_low_quality(docs, quality)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in rows if row.score >= 0.3],
    )


def test_detects_toxic_spans_at_any_position(spark, toxicity):
    long_text = generate_text("long", 30_000)
    texts = [
        f"\U0001f600 {generate_text('x', 9)} GRAWLIX, blorf {generate_text('y', 9)}",
        f"{long_text} blorf",
        long_text,
    ]
    results = collect_by_doc_id(
        score_toxicity(make_docs_from_texts(spark, texts), toxicity)
    )
    span_texts = [
        [text[s.start : s.end] for s in results[n].spans]
        for n, text in enumerate(texts)
    ]
    assert span_texts == [["GRAWLIX, blorf"], ["blorf"], []]
    assert results[0].score > results[1].score > 0.7 and results[2].score < 0.1


def test_toxicity_model_trains_directly_on_span_annotations(spark):
    rows = [
        (f"you utter {generate_text(n, 10)}", [{"start": 4, "end": 9}])
        for n in range(20)
    ]
    rows += [(generate_text(n, 30), None) for n in range(20)] + [
        ("", [None, {"start": -4, "end": 99}])
    ]
    model = fit_toxicity_model(frame(spark, f"text string, {SPANS_SCHEMA}", rows))
    (row,) = score_toxicity(
        make_docs_from_texts(spark, ["tane you utter romi"]), model
    ).collect()
    assert [span[:2] for span in row.spans] == [(9, 14)]


def test_edge_case_rows_are_not_toxic(spark, toxicity):
    rows = score_toxicity(
        make_edge_case_docs(spark), toxicity, keep=["doc_id", "Spans"]
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.score < 0.3 and not row.spans for row in rows
    )
    assert all(row.score == 0 for row in rows if row.doc_id in (1, 2, 3))


def test_models_trained_on_empty_data_reject_nothing(spark):
    empty_df = frame(spark, LABELLED_SCHEMA, [])
    docs = make_docs_from_texts(spark, ["Some words."])
    quality_model = fit_quality_model(empty_df)
    toxicity_model = fit_toxicity_model(label_toxic_spans(empty_df))
    assert score_quality(docs, quality_model).first().score == 0.5
    assert score_toxicity(docs, toxicity_model).first().score < 0.01
    assert score_quality(make_docs(spark, []), quality_model).isEmpty()
    assert score_toxicity(make_docs(spark, []), toxicity_model).isEmpty()


def test_training_sample_is_bounded_and_drops_near_duplicates(spark):
    texts = [generate_text(n, 50) for n in range(10)] + [
        f"{generate_text('hot', 400)} {n}" for n in range(40)
    ]
    docs = make_docs_from_texts(spark, texts)
    labels = [(n, 1) for n in range(1, 50)] + [(0, None), (1, 0), (2, 1), (None, 1)]
    labels = frame(spark, "doc_id long, label int", labels)
    assert sample_labelled_docs(docs, labels, 100).count() == 9
    assert sample_labelled_docs(docs, labels.filter("doc_id < 10"), 5).count() == 5


def test_sequence_sample_is_bounded_and_independent_of_partitioning(spark):
    def featurize(batch):
        numbers = np.array(list(map(int, get_texts(batch))), np.uint64)
        return LabelledSequences(numbers[None], numbers < 10, np.arange(len(numbers)))

    docs = make_docs_from_texts(spark, map(str, range(2010)))
    sample, weights = sample_sequences(docs.coalesce(1), featurize, 4, 200)
    repartitioned_sample, _ = sample_sequences(docs.repartition(5), featurize, 4, 200)
    assert np.array_equal(sample.features, repartitioned_sample.features)
    assert sample.labels.sum() == 10 and 70 < len(sample.labels) <= 200
    assert set(zip(sample.labels, weights)) == {(True, 1), (False, 20)}


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, data_dir, query, label, folds, fold
):
    input_dir = str(data_dir / "sf0.1")
    true_labels = stored(input_dir, "labels", "doc_id", label)
    rows = query(spark, input_dir).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for value in (0, 1):
        predictions = [
            r.predicted
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == value
        ]
        assert predictions.count(value) / len(predictions) > 0.93
