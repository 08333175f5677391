"""End-to-end pipeline tests on the stored corpus with synthetic cases added."""

import pytest

import corpus_pipeline
from starwright.llm.identifiers import find_identifiers
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, stored, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_takes_effect_and_retains_clean_documents(
    spark, scratch, corpus_dir
):
    texts = stored(corpus_dir, "documents", "doc_id", "text")
    labels = stored(corpus_dir, "labels", "doc_id", "quality")
    benchmark_texts = stored(corpus_dir, "benchmark", "item_id", "text").values()
    high_quality_texts = [
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(texts[doc_id]) > 3000
    ]
    # Reversing the word order produces a distinct document of the same quality.
    reversed_texts = [
        " ".join(reversed(text.split(" "))) for text in high_quality_texts[:2]
    ]
    rejected_by_stage = {
        "quality": (10**6, "BUY!! NOW!! " * 200),
        "near_duplicates": (10**6 + 1, high_quality_texts[0].replace(" ", "  ", 1)),
        "decontamination": (10**6 + 2, f"{reversed_texts[0]} {max(benchmark_texts)}"),
    }
    pii_row = (10**6 + 3, f"{reversed_texts[1]} someone@mail.example")
    docs_df = make_docs(
        spark, [*texts.items(), *rejected_by_stage.values(), pii_row, *EDGE_CASE_ROWS]
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df = scratch.stage(with_conflicting_columns(docs_df))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, scratch.stage(stage(spark, docs_df, corpus_dir))
        input_ids, output_ids = (
            {doc_id for (doc_id,) in df.select("doc_id").collect()}
            for df in (input_df, docs_df)
        )
        assert docs_df.dtypes == input_df.dtypes and len(output_ids) > 0.8 * len(
            input_ids
        )
        assert (
            rejected_by_stage[name][0] in input_ids - output_ids
            if name in rejected_by_stage
            else input_ids == output_ids
        )

    rows = docs_df.select("doc_id", "text", "n_chars").collect()
    assert all(
        row.n_chars == len(row.text) and not find_identifiers(row.text) for row in rows
    )
    assert dict(row[:2] for row in rows)[pii_row[0]].endswith(" [EMAIL]")
    encoded_rows = STAGES["bpe"](spark, docs_df, corpus_dir).collect()
    assert len(encoded_rows) == len(rows)
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0 for row in encoded_rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name):
    dataset_dir = str(data_dir / "sf0.001")
    edge_case_df = make_docs(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "string(NULL) lang", "bigint(NULL) n_chars"
    )
    rows = STAGES[name](
        spark, with_conflicting_columns(edge_case_df), dataset_dir
    ).collect()
    assert (
        len(rows) <= 7
        if name in ("quality", "near_duplicates")
        else len(rows) == len(EDGE_CASE_ROWS)
    )
    assert not STAGES[name](spark, edge_case_df.limit(0), dataset_dir).collect()


def test_run_returns_token_ids_of_deduplicated_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    rows = corpus_pipeline.run(spark, dataset_dir).collect()
    num_docs = len(stored(dataset_dir, "documents", "doc_id", "text"))
    assert (
        0.6 * num_docs < len({tuple(row.ids) for row in rows}) == len(rows) < num_docs
    )
