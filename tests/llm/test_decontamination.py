"""Test benchmark contamination detection against naive bit counts and brute-force window scans."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starwright.llm import queries
from starwright.llm.decontamination import (
    WINDOW_SIZES,
    join_similar_windows,
    drop_contaminated,
    find_contamination,
    add_window_fingerprints,
)
from starwright.storage.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    generate_text,
    stored,
)
from tests.support import assert_rows, configured, frame

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT_BYTES = 8000


def make_benchmark_items(spark, texts):
    return frame(spark, "item_id long, text string", enumerate(texts))


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles_of(text):
    words = split_words(text)
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def brute_force_window_matches(texts, items):
    item_counts = Counter(
        shingle for item in items for shingle in set(shingles_of(item))
    )
    for item_id, item in enumerate(map(shingles_of, items)):
        weights = {
            shingle: math.log1p(len(items) / item_counts[shingle]) for shingle in item
        }
        window_size = len(item) + 2 * math.ceil(len(item) * 0.1 - 1e-9)
        for doc_id, doc in enumerate(map(shingles_of, texts)):
            starts = (i for i, shingle in enumerate(doc) if shingle in weights)
            overlaps = (
                sum(weights.get(s, 0) for s in set(doc[i : i + window_size]))
                for i in starts
            )
            if (
                containment := round(
                    max(overlaps, default=0) / sum(weights.values()), 9
                )
            ) >= 0.8:
                yield doc_id, item_id, containment


def test_window_fingerprint_is_bitwise_majority_of_hashes(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 300).tolist()
    windows = [
        (hashes, offset, *size) for size in WINDOW_SIZES[:14] for offset in (0, 9)
    ]
    schema = "shingles array<long>, place int, width int, stride int, step int"
    for row in add_window_fingerprints(frame(spark, schema, windows)).collect():
        window_hashes = hashes[row.place : row.place + row.width : row.step]
        bits = (
            b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in window_hashes) > len(window_hashes)
        )
        assert row.fingerprint % 2**64 == sum(1 << b for b in bits)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_similarity_join_finds_all_pairs_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = {
        sum(1 << b for b in rng.sample(range(64), n % 9)) - 2**63 for n in range(400)
    }
    windows = frame(
        spark, "width int, fingerprint long", [(7, fp) for fp in fingerprints]
    )
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    matches = (
        join_similar_windows(windows, windows, radius)
        .select("fingerprint", "indexed")
        .distinct()
    )
    assert_rows(matches, expected)


def test_finds_copies_of_any_length_at_any_offset(spark):
    items = [generate_text(size, size) for size in (*range(5, 50), 700)]
    texts = [
        f"{generate_text('lead', n % 11)} «{items[n // 11].upper()}», {generate_text('tail', n % 3)}"
        for n in range(506)
    ]
    matches = find_contamination(
        make_docs_from_texts(spark, texts),
        make_benchmark_items(spark, items),
        max_broadcast_shingles=600,
    )
    assert_rows(matches, [(n, n // 11, 1.0, n % 11) for n in range(506)])


def test_scores_match_brute_force_for_substituted_words(spark, many_tasks):
    rng = random.Random(0)
    template = generate_text("template", 20)
    items = [generate_text(n, 15 + 4 * n) for n in range(20)]
    items += [f"{template} {generate_text(-0.5 - n, 12)}" for n in range(5)]
    texts = [f"{template} {generate_text('other', 40)}"]
    for i in range(200):
        words = rng.choice(items).split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            f"{generate_text(f'a{i}', i % 17)} {' '.join(words)} {generate_text('z', 9)}"
        )

    expected = list(brute_force_window_matches(texts, items))
    assert 20 < sum(containment < 1 for *_, containment in expected) < 140
    matches = find_contamination(
        make_docs_from_texts(spark, texts), make_benchmark_items(spark, items)
    )
    assert_rows(matches.drop("first_word"), expected)


def test_scores_match_brute_force_for_inserted_deleted_and_repeated_words(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(1)
    template = generate_text("template", 30)
    items = [generate_text(size, size) for size in (15, 24, 25, 26, 27, 40, 45, 59)]
    items += [f"{template} {generate_text(-0.5 - n, 14)}" for n in range(6)]
    items += [" ".join(rng.choices("abcd", k=40))]
    copies = []
    for words in map(str.split, items):
        for i in range(1, len(words)):
            head, tail = words[:i], words[i:]
            copies += [head + ["added"] * size + tail for size in (1, 9)]
            copies += [head + tail[1:], head + head[-1 - i % 4 :] + tail, tail + head]
            with_repeats = list(words)
            for position in rng.sample(range(len(words)), 3):
                with_repeats.insert(position, with_repeats[position])
            copies.append(with_repeats)
    texts = [
        f"{generate_text('a', n % 11)} {' '.join(w)} {generate_text('z', 9)}"
        for n, w in enumerate(copies)
    ]

    expected = list(brute_force_window_matches(texts, items))
    assert len(texts) / 2 < len(expected) < len(texts)
    matches = find_contamination(
        make_docs_from_texts(spark, texts), make_benchmark_items(spark, items)
    )
    assert_rows(matches.drop("first_word"), expected)


def test_finds_short_items_and_reports_every_matching_item_id(spark):
    items = ["red kite", "Red, kite!", "over the old mill"]
    texts = [
        "we saw a red kite over the old mill",
        "the kite is red over the mill",
        "red",
    ]
    matches = find_contamination(
        make_docs_from_texts(spark, texts), make_benchmark_items(spark, items)
    )
    assert_rows(matches, [(0, 0, 1.0, 3), (0, 1, 1.0, 3), (0, 2, 1.0, 5)])


def test_edge_case_rows_are_filtered_by_text_not_doc_id(spark):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-30:])
    items = [
        None,
        "",
        "?",
        "Repeated row!",
        "repeated row",
        "row",
        "A row without an id",
        suffix,
    ]
    docs = make_edge_case_docs(spark)
    benchmark = make_benchmark_items(spark, items)
    matches = find_contamination(docs, benchmark)
    short_item_matches = [
        (5, 3, 1.0, 0),
        (5, 4, 1.0, 0),
        (5, 5, 1.0, 1),
        (None, 5, 1.0, 1),
    ]
    assert_rows(matches, [*short_item_matches, (None, 6, 1.0, 0), (7, 7, 1.0, 49_970)])

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[8]],
    )


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(
        make_docs(spark, []), make_benchmark_items(spark, [generate_text(0, 20)])
    ).isEmpty()
    assert find_contamination(
        make_docs_from_texts(spark, [generate_text(0, 50)]),
        make_benchmark_items(spark, []),
    ).isEmpty()


def test_search_runs_as_jit_compilable_jvm_code(spark, monkeypatch):
    original_stage = Scratch.stage
    plans = []
    method_sizes = []

    def inspect_and_stage(scratch, df):
        explain = spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "simple"))
        generated_code = explain(df._jdf.queryExecution(), "codegen")
        method_sizes.extend(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
        )
        return original_stage(scratch, df)

    monkeypatch.setattr(Scratch, "stage", inspect_and_stage)
    docs = spark.range(9).selectExpr("id AS doc_id", "repeat(id || ' ', 50) AS text")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        find_contamination(docs, make_benchmark_items(spark, [generate_text(0, 50)]))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
    assert plans[-1].count("split(") == 1 and max(method_sizes) < JIT_METHOD_LIMIT_BYTES


def test_benchmark_leaks_match_substring_search_on_corpus(spark, corpus_dir):
    def read_normalized_texts(table, key):
        texts = stored(corpus_dir, table, key, "text")
        return {
            row_id: f" {' '.join(split_words(text))} " for row_id, text in texts.items()
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (d, i) for d, doc in docs.items() for i, item in items.items() if item in doc
    ]
    assert expected
    assert_rows(
        queries.benchmark_leaks(spark, corpus_dir).select("doc_id", "item_id"), expected
    )
