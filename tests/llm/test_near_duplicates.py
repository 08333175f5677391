"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starwright.llm import queries
from starwright.llm.near_duplicates import (
    drop_near_duplicates,
    assign_fingerprint_groups,
    find_near_duplicate_groups,
    simhash,
)
from starwright.llm.vantage_trees import ShardTree
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_docs,
    make_edge_case_docs,
    stored,
)
from tests.support import assert_rows, frame


def plain_simhash(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_component_roots(fingerprints, radius):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    roots = np.arange(len(fingerprints))
    while (
        roots
        != (min_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1))
    ).any():
        roots = min_roots[min_roots]
    return roots


def make_edge_case_fingerprints(radius):
    """Return random fingerprints, neighbours at and just past the radius, a chain and two clusters."""
    rng = np.random.default_rng(radius)

    def make_bit_masks(count, num_bits):
        bit_positions = (rng.permutation(64)[:num_bits].tolist() for _ in range(count))
        return np.array(
            [sum(1 << bit for bit in positions) for positions in bit_positions],
            np.uint64,
        )

    base_fingerprints = rng.integers(0, 2**64, 800, np.uint64)
    return np.concatenate(
        [
            base_fingerprints,
            base_fingerprints[:400] ^ make_bit_masks(400, radius),
            base_fingerprints[400:] ^ make_bit_masks(400, radius + 1),
            np.bitwise_xor.accumulate(make_bit_masks(40, radius)),
            base_fingerprints[0]
            ^ (base_fingerprints[:600] & np.uint64(0x0303_0101_0303_0101)),
            base_fingerprints[:600] >> 32,
        ]
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a  B",
        "a b c d",
        "É é\xa0x\x1cy\x0bz\x85 w",
        "a b c " * 25_000,
    ],
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_pairs_within_radius_share_a_shard(radius):
    fingerprints = np.unique(make_edge_case_fingerprints(radius))
    same_shard = np.zeros((len(fingerprints), len(fingerprints)), bool)
    shards, routed = map(
        np.concatenate,
        zip(*ShardTree(fingerprints[::3], radius, 40).route(fingerprints)),
    )
    for shard in np.unique(shards):
        members = np.searchsorted(fingerprints, routed[shards == shard])
        same_shard[np.ix_(members, members)] = True
    # At radius 6 most pairs in the dense cluster are neighbours, so no tree could partition it.
    assert np.bincount(shards).max() < len(fingerprints) / (10 if radius <= 3 else 2)
    assert same_shard[
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ].all()


@pytest.mark.parametrize("shard_size", [None, 400])
def test_groups_match_brute_force(spark, scratch, many_tasks, shard_size):
    fingerprints = make_edge_case_fingerprints(3)
    fingerprints_df = frame(
        spark,
        "doc_id long, fingerprint long",
        enumerate(fingerprints.view(np.int64).tolist()),
    )
    roots = brute_force_component_roots(fingerprints, 3)
    result_df = assign_fingerprint_groups(fingerprints_df, 3, scratch, shard_size)
    expected = zip(
        range(len(fingerprints)), roots.tolist(), np.bincount(roots)[roots].tolist()
    )
    assert_rows(result_df.select("doc_id", "component_id", "group_size"), expected)


def test_stored_corpus_groups_match_brute_force(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    ids, texts = zip(
        *sorted(stored(dataset_dir, "documents", "doc_id", "text").items())
    )
    fingerprints = np.array(list(map(plain_simhash, texts)), np.uint64)
    roots = brute_force_component_roots(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert len(set(roots)) < len(ids)
    assert_rows(
        queries.duplicate_groups(spark, dataset_dir).drop("group_size"), expected
    )


def test_null_and_blank_texts_form_one_group(spark):
    result_df = find_near_duplicate_groups(
        make_edge_case_docs(spark), keep=["fingerprint", "root", "a.b"]
    )
    rows_by_id = collect_by_doc_id(result_df)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert {
        (rows_by_id[doc_id].fingerprint, rows_by_id[doc_id].component_id)
        for doc_id in (1, 2, 3)
    } == {(0, 1)}
    assert (
        rows_by_id[None].component_id,
        rows_by_id[3].group_size,
        rows_by_id[7]["a.b"],
    ) == (None, 3, "a.b")


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_edge_case_docs(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        set(EDGE_CASE_ROWS) - set(EDGE_CASE_ROWS[1:3]),
    )


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_docs(spark, [])).isEmpty()
