"""Tests for language identification on synthetic languages and held-out documents."""

from zlib import crc32

import pytest

from starwright.llm import queries
from starwright.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    generate_text,
    stored,
)
from tests.support import frame

SYLLABLES = {
    "soft": ("la", "mi", "no", "su", "ve"),
    "hard": ("kr", "tz", "ok", "gd", "ur"),
    "east": ("да", "не", "ро", "жи"),
    "south": ("कि", "मा", "रे"),
}


def generate_language_text(language, num_words, seed=0):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 4)
    ]
    rows += [(None, "soft"), ("12 34", "mute"), ("xyz xyz", None)]
    return fit_language_model(frame(spark, "text string, lang string", rows))


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [("soft", 12), ("hard", 300), ("east", 1), ("south", 5), ("soft", 8)]
    text, expected = "\U0001f600 ", []
    for language, num_words in segments:
        expected.append(
            (
                len(text),
                len(text := text + generate_language_text(language, num_words)),
                language,
            )
        )
        text += ". "
    (row,) = identify_languages(make_docs_from_texts(spark, [text]), model).collect()
    assert list(map(tuple, row.spans)) == expected
    assert row.lang_pred == "hard" and 0.85 < row.score < 0.97


def test_switch_penalty_keeps_loanword_in_surrounding_span(model):
    text = f"{generate_language_text('soft', 10)} krtzok {generate_language_text('soft', 10)}"
    assert [len(model.identify([text], penalty)[2][0]) for penalty in (10.0, 0.5)] == [
        1,
        3,
    ]


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("east", "hard", "soft", "south")
    result_df = identify_languages(
        make_edge_case_docs(spark), model, keep=["doc_id", "score", "Spans"]
    )
    rows_by_id = collect_by_doc_id(result_df)
    assert result_df.columns == ["doc_id", "lang_pred", "score", "spans"]
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert all(
        tuple(rows_by_id[doc_id])[1:] == ("und", 0.0, []) for doc_id in (1, 2, 3, 4)
    )
    assert all(
        rows_by_id[doc_id].lang_pred in SYLLABLES and 0 < rows_by_id[doc_id].score <= 1
        for doc_id in (5, 6, 7, None)
    )
    assert rows_by_id[7].spans[-1].end == len(EDGE_CASE_ROWS[-1][1])


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(frame(spark, "text string, lang string", []))
    assert (
        identify_languages(make_docs_from_texts(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_docs(spark, []), empty_model).isEmpty()


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = stored(corpus_dir, "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) / len(is_correct) > 0.98
