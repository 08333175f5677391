"""Redaction of personal data (PII) and of the context terms that could disclose it.

Masking an address is not enough if a rare name next to it identifies the same person. Following
Sánchez and Batet ("C-sanitized", 2016), an entity c has information content IC(c) = -log P(c),
of which a term t discloses PMI(c; t) = log P(c, t) / (P(c) P(t)). Probabilities are fractions of
all documents, and c and t co-occur when t is in the context window of c. Every such pair is scored,
even if it occurs only once: a unique name next to a unique address discloses it fully.

A term that reaches the disclosure threshold is generalised to a prefix. The prefix is scored in the
same way, and if it also reaches the threshold the term is removed. Only documents containing an
entity are materialised or shuffled; the rest contribute only partial counts of hashed terms.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from starwright.functions.text import quoted
from starwright.llm.identifiers import Span, canonicalize_identifier, find_identifiers
from starwright.llm.tasks import (
    Block,
    carried,
    map_blocks,
    compute_partial_counts,
    get_texts,
    select_with_text,
)
from starwright.llm.text import JoinedTexts, is_duplicate_in_group
from starwright.operators.joins import inner_join, lookup
from starwright.storage.scratch import Scratch

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

FILTER_BITS = 2**25

MENTIONS_SCHEMA = "mentions array<struct<entity: long, terms: array<long>>>"
RESULT_SCHEMA = (
    "sanitised string, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to redact and how much a context term may disclose."""

    #: Fraction of an entity's information content at or above which a term counts as revealing.
    max_disclosure: float = 0.9
    #: Context window size, in words on each side of an entity.
    context_words: int = 10
    #: Length of the prefix kept when a term is generalised.
    general_letters: int = 2
    #: Words or phrases, such as diagnoses, to redact like identifiers (case-insensitive).
    protected_terms: Collection[str] = ()

    def entities(self, text: str) -> list[Span]:
        """Return the spans of the identifiers and protected terms in a text."""
        spans = find_identifiers(text)
        if self.protected_terms:
            spans += (
                Span(PROTECTED, *match.span())
                for match in self._protected.finditer(text)
            )
        return spans

    @cached_property
    def _protected(self) -> re.Pattern:
        terms = "|".join(
            map(re.escape, sorted(self.protected_terms, key=len, reverse=True))
        )
        return re.compile(rf"(?<!\w)(?:{terms})(?!\w)", re.IGNORECASE)


class _Terms:
    """Full-word and prefix hashes for the words in a batch of texts, excluding the given spans."""

    def __init__(
        self,
        texts: list[str],
        policy: RedactionPolicy,
        spans: Sequence[list[Span]] = (),
    ) -> None:
        self.texts = joined = JoinedTexts(texts)
        self.starts, self.ends = joined.words()
        if spans:
            in_span = np.zeros(len(joined.codes), bool)
            for offset, text_spans in zip(joined.starts, spans):
                for span in text_spans:
                    in_span[offset + span.start : offset + span.end] = True
            outside_spans = ~(in_span[self.starts] | in_span[self.ends - 1])
            self.starts, self.ends = (
                self.starts[outside_spans],
                self.ends[outside_spans],
            )
        prefix_ends = np.minimum(self.starts + policy.general_letters, self.ends - 1)
        term_hashes = [
            joined.hashes(self.starts, self.ends),
            ~joined.hashes(self.starts, prefix_ends),
        ]
        self.hashes = np.array(term_hashes).view(np.int64)
        self.bounds = np.searchsorted(self.starts, joined.starts)

    def near(self, text_index: int, span: Span, window_size: int) -> list[int]:
        """Return the word and prefix hashes of up to `window_size` words on each side of a span."""
        position = np.searchsorted(
            self.starts, self.texts.starts[text_index] + span.start
        )
        low, high = np.clip(
            [position - window_size, position + window_size],
            *self.bounds[text_index : text_index + 2],
        )
        return self.hashes[:, low:high].ravel().tolist()

    def treated(self, text_index: int, revealing_hashes: list[int]) -> list[Span]:
        """Return a redaction span for every occurrence of a revealing word in one text."""
        word_slice = slice(*self.bounds[text_index : text_index + 2])
        word_matches, prefix_matches = np.isin(
            self.hashes[:, word_slice], revealing_hashes
        )
        offsets = (
            np.array([self.starts[word_slice], self.ends[word_slice]])[:, word_matches]
            - self.texts.starts[text_index]
        )
        kinds = np.where(prefix_matches[word_matches], REMOVED, GENERALISED)
        return list(map(Span, kinds.tolist(), *offsets.tolist()))


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with its `sanitised` text and the redacted `spans`.

    Spans refer to the original text and are sorted by start offset. A span's kind is an identifier
    kind, `protected`, `generalised` or `removed`. An entity is replaced by its kind, e.g. `[EMAIL]`.
    If a term appears in the context window of an entity that it reveals, every occurrence in that
    document is replaced by a prefix such as `Zo*` or by `[REMOVED]`.

    Documents without entities are returned unchanged, and null texts stay null. Duplicate rows
    count as separate documents and are all returned. An entity present in every document has zero
    information content, so it is masked but has no revealing terms. `docs` is scanned three times.
    """
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough_cols = carried(keep, result_schema.names)
    # Nest passthrough columns in a struct to avoid name collisions with intermediate columns.
    # Parquet does not support empty structs, hence the placeholder literal.
    passthrough_struct = (
        F.struct(*map(quoted, passthrough_cols)) if passthrough_cols else F.lit(False)
    )
    input_df = select_with_text(docs, passthrough_cols).select(
        passthrough_struct.alias("kept"), "text"
    )
    scratch = Scratch(docs.sparkSession)
    entity_docs = scratch.stage(
        _extract_entity_mentions(input_df, policy).withColumn("key", F.xxhash64("text"))
    )
    revealing_terms = _find_revealing_terms(entity_docs, input_df, policy, scratch)
    annotated_df = lookup(
        entity_docs.drop("mentions"), revealing_terms, "key", keys_like=entity_docs
    )
    arrow_types = to_arrow_schema(result_schema).types

    def redact_block(block: Block) -> Block:
        texts = get_texts(block)
        spans_by_text = [policy.entities(text) for text in texts]
        terms = _Terms(texts, policy, spans_by_text)
        for text_index, revealing_hashes in enumerate(block["revealing"].to_pylist()):
            spans_by_text[text_index] += (
                terms.treated(text_index, revealing_hashes) if revealing_hashes else []
            )
            spans_by_text[text_index].sort(key=lambda span: span.start)
        redacted_texts = [
            _redact_spans(text, spans, policy)
            for text, spans in zip(texts, spans_by_text)
        ]
        columns = map(pa.array, (redacted_texts, spans_by_text), arrow_types)
        return pa.record_batch(
            [block["kept"], *columns], ["kept", *result_schema.names]
        )

    def drop_rows_with_entities(block: Block) -> Block:
        return block.filter([not policy.entities(text) for text in get_texts(block)])

    redacted_df = map_blocks(
        annotated_df,
        redact_block,
        StructType([input_df.schema["kept"], *result_schema]),
    )
    unchanged_df = map_blocks(
        input_df, drop_rows_with_entities, input_df.schema
    ).select("*", F.array())
    unpacked_cols = (F.col("kept")[name].alias(name) for name in passthrough_cols)
    return redacted_df.union(unchanged_df).select(*unpacked_cols, *result_schema.names)


def _extract_entity_mentions(df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the rows containing entities, with the distinct context terms per distinct entity."""
    mentions_schema = StructType.fromDDL(MENTIONS_SCHEMA)
    (mentions_type,) = to_arrow_schema(mentions_schema).types

    def extract_mentions(block: Block) -> Block:
        spans_by_text = [policy.entities(text) for text in get_texts(block)]
        block, spans_by_text = block.filter(list(map(bool, spans_by_text))), list(
            filter(None, spans_by_text)
        )
        texts = get_texts(block)
        terms = _Terms(texts, policy, spans_by_text)
        mentions = []
        for text_index, (text, spans) in enumerate(zip(texts, spans_by_text)):
            context_terms = defaultdict(set)
            for span in spans:
                entity = (
                    xxh64_intdigest(
                        f"{span.kind}:{canonicalize_identifier(text, span)}".encode()
                    )
                    - 2**63
                )
                context_terms[entity].update(
                    terms.near(text_index, span, policy.context_words)
                )
            mentions.append(
                [(entity, sorted(hashes)) for entity, hashes in context_terms.items()]
            )
        return block.append_column("mentions", pa.array(mentions, mentions_type))

    return map_blocks(df, extract_mentions, StructType([*df.schema, *mentions_schema]))


def _find_revealing_terms(
    entity_docs: DataFrame, docs: DataFrame, policy: RedactionPolicy, scratch: Scratch
) -> DataFrame:
    """Return the context terms that reach the disclosure threshold, per distinct text (`key`)."""
    mentions = scratch.stage(
        entity_docs.groupBy("key", "mentions")
        .count()
        .select("key", "count", F.inline("mentions"))
    )
    cooccurrences = mentions.select(
        "key", "count", "entity", F.explode("terms").alias("term")
    )
    pairs = scratch.stage(
        cooccurrences.groupBy("entity", "term").agg(F.sum("count").alias("together"))
    )

    entity_counts = mentions.groupBy("entity").agg(F.sum("count").alias("with_entity"))
    pair_stats = inner_join(pairs, entity_counts, "entity", keys_like=pairs)
    pair_stats = inner_join(
        pair_stats,
        _count_document_frequencies(docs, pairs, policy),
        "term",
        keys_like=pairs,
    )
    information_content = F.log(docs.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    risky_pairs = pair_stats.where(
        (information_content > 0) & (pmi >= policy.max_disclosure * information_content)
    )

    risky_pairs = scratch.stage(risky_pairs.select("entity", "term"))
    matched_df = inner_join(
        cooccurrences, risky_pairs, ["entity", "term"], keys_like=mentions
    )
    return matched_df.groupBy("key").agg(F.collect_set("term").alias("revealing"))


def _count_document_frequencies(
    docs: DataFrame, pairs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Count the documents that contain each term in `pairs`.

    A fixed-size bitmap filter lets tasks skip most other terms. False positives are harmless: they
    only produce unused counts.
    """
    bit_index = F.col("term").bitwiseAND(FILTER_BITS - 1)
    bitmap_df = pairs.groupBy(F.shiftright(bit_index, 6).alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, int(term & 63))) AS bits")
    )
    bitmap_indices, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[bitmap_indices] = bits

    def extract_distinct_terms(texts: list[str]) -> pa.Array:
        terms = _Terms(texts, policy)
        in_bitmap = (
            bitmap[(terms.hashes & (FILTER_BITS - 1)) >> 6] >> (terms.hashes & 63) & 1
            == 1
        )
        text_indices = np.broadcast_to(
            terms.texts.owners(terms.starts), in_bitmap.shape
        )[in_bitmap]
        hashes = terms.hashes[in_bitmap]
        return pa.array(hashes[~is_duplicate_in_group(text_indices, hashes)])

    partial_counts = compute_partial_counts(docs, extract_distinct_terms, "long").toDF(
        "term", "count"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))


def _redact_spans(text: str, spans: list[Span], policy: RedactionPolicy) -> str:
    """Replace spans with placeholders, merging overlapping spans into the first one."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            prefix = text[start : min(start + policy.general_letters, end - 1)]
            replacement = f"{prefix}*" if kind == GENERALISED else f"[{kind.upper()}]"
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
