"""Tests for PII detection and redaction. All names, addresses and numbers are fictional."""

import hashlib
import math
import random
import re
from collections import Counter

from starwright.llm import queries
from starwright.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from starwright.llm.near_duplicates import drop_near_duplicates
from starwright.llm.personal_data import RedactionPolicy, sanitise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_docs,
    make_docs_from_texts,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_identifiers(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


def test_identifiers_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@...--+ (é_a0017",
        "x.y",
        "255",
        "256",
        "1.2",
        "4111 1111 ",
        "1111",
        "+1 555",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    expected = list(map(plain_identifiers, texts))
    assert (
        min(
            Counter(span[0] for spans in expected for span in spans)[k]
            for k in IDENTIFIER_KINDS
        )
        > 20
    )
    assert list(map(find_identifiers, texts)) == expected


def test_scans_long_repetitive_input_in_linear_time():
    for fragment in ("a", "1", "1 ", "1.", "a@", "@a.b", "+1("):
        assert find_identifiers(fragment * 300_000 + "\nx@y.z")[-1].kind == "email"
    assert find_identifiers("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    texts = [
        f"Ask Zoltan of Qxford {n} at Z@mail.example, or zoltan's desk"
        for n in range(3)
    ]
    texts += [f"Ask the desk of zoo {n % 3} at noon, or it's closed" for n in range(60)]
    texts += ["Once only: Wilhelmina, 10.0.0.1"]
    rows_by_id = collect_by_doc_id(sanitise(make_docs_from_texts(spark, texts)))
    assert rows_by_id[0].sanitised == "Ask Zo* of [REMOVED] 0 at [EMAIL], or zo*'s desk"
    assert [s.kind for s in rows_by_id[0].spans] == [
        "generalised",
        "removed",
        "email",
        "generalised",
    ]
    assert rows_by_id[63].sanitised == "[REMOVED] [REMOVED]: [REMOVED], [IP]"
    assert all(
        (rows_by_id[doc_id].sanitised, rows_by_id[doc_id].spans) == (texts[doc_id], [])
        for doc_id in range(3, 63)
    )


def test_unique_name_near_unique_email_is_redacted_after_deduplication(spark):
    # The name and email address are fictional.
    texts = ["Write to Wilhelmina Qxford at wq@mail.example"] * 2
    texts += [f"Write to Wim at {generate_text(seed, 30)}" for seed in range(20)]
    rows_by_id = collect_by_doc_id(
        sanitise(drop_near_duplicates(make_docs_from_texts(spark, texts)))
    )
    assert 1 not in rows_by_id
    assert rows_by_id[0].sanitised == "Write to Wi* [REMOVED] at [EMAIL]"
    assert all(rows_by_id[doc_id].sanitised == texts[doc_id] for doc_id in range(2, 22))


def test_redacted_terms_match_reference_pmi_calculation(spark, many_tasks):
    rng = random.Random(0)
    entities = ["flu", "gout", "mumps"]
    docs = [generate_text(seed, 12).split() for seed in range(300)]
    for words in docs[::3]:
        words.insert(rng.randrange(13), rng.choice(entities))
    doc_freq = Counter(word for words in docs for word in set(words))
    pairs_per_doc = [
        {
            (word, context_word)
            for i, word in enumerate(words)
            for context_word in words[max(i - 4, 0) : i + 5]
            if word in entities and context_word != word
        }
        for words in docs
    ]
    cooccurrences = Counter(pair for pairs in pairs_per_doc for pair in pairs)

    def discloses_entity(entity, term):
        pmi = math.log(
            cooccurrences[entity, term] * len(docs) / doc_freq[entity] / doc_freq[term]
        )
        information_content = math.log(len(docs) / doc_freq[entity])
        return pmi >= 0.45 * information_content

    texts = list(map(" ".join, docs))
    policy = RedactionPolicy(
        max_disclosure=0.45, context_words=4, protected_terms=["FLU", "gout", "mumps"]
    )
    rows_by_id = collect_by_doc_id(sanitise(make_docs_from_texts(spark, texts), policy))
    redacted_terms = [
        {
            text[s.start : s.end]
            for s in rows_by_id[doc_id].spans
            if s.kind != "protected"
        }
        for doc_id, text in enumerate(texts)
    ]
    assert any(redacted_terms)
    assert redacted_terms == [
        {term for entity, term in pairs if discloses_entity(entity, term)}
        for pairs in pairs_per_doc
    ]


def test_preserves_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    pii_rows = [
        (8, "+1 (222) 4000.1.2.3"),
        (None, "a@b.c"),
        (None, "a@b.c"),
        (9, f"{long_text} 1.1.1.1"),
    ]
    masked_rows = [
        (8, "[PHONE]"),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        (9, f"{long_text} [IP]"),
    ]
    docs_df = with_conflicting_columns(make_docs(spark, EDGE_CASE_ROWS + pii_rows))
    result_df = sanitise(docs_df, keep=docs_df.columns)
    assert result_df.columns == [*docs_df.drop("Spans").columns, "sanitised", "spans"]
    assert_rows(result_df.select("doc_id", "sanitised"), EDGE_CASE_ROWS + masked_rows)
    assert sanitise(make_docs(spark, [])).isEmpty()


def test_entity_in_every_document_is_masked_without_redacting_context(spark):
    result_df = sanitise(make_docs_from_texts(spark, ["write to 1.2.3.4@b.c"] * 2))
    assert_rows(result_df.select("sanitised"), [("write to [EMAIL]",)] * 2)


def test_stored_corpus_spans_include_all_identifiers(spark, corpus_dir):
    rows_by_id = collect_by_doc_id(queries.personal_data_spans(spark, corpus_dir))
    num_docs_with_extra_spans = 0
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text").items():
        row, spans = rows_by_id[doc_id], plain_identifiers(text)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(IDENTIFIER_KINDS)
        ] == serialised_spans
        assert serialised_spans or not row.spans
        num_docs_with_extra_spans += row.spans != ",".join(serialised_spans)
    assert num_docs_with_extra_spans
