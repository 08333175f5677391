"""Tests for fuzzy joins and frequent pair mining against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starwright.operators.baskets import find_frequent_pairs
from starwright.operators.similarity import fuzzy_join
from tests.support import assert_rows, frame

ALPHABET = "ab é\U0001f600"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits, small_block", [(2, 0), (2, 10), (1, 0), (3, 0)])
def test_fuzzy_join_matches_brute_force(spark, max_edits, small_block):
    rng = random.Random(10)
    left_rows = [
        (
            row_id,
            rng.choice([1] * 20 + [2, None]),
            "".join(rng.choices(ALPHABET, k=row_id % 25)),
        )
        for row_id in range(100)
    ]
    right_rows = [
        (row_id, block, apply_random_edits(text, row_id % 5, rng))
        for row_id, (_, block, text) in enumerate(left_rows * 3)
    ]
    matches_df = fuzzy_join(
        frame(spark, "a int, block int, text string", [*left_rows, (-1, 1, None)]),
        frame(spark, "b int, block int, text string", [*right_rows, (-1, 1, None)]),
        ["block"],
        "text",
        max_edits,
        small_block,
    )
    expected = [
        (a, b, distance)
        for a, left_block, left_text in left_rows
        for b, right_block, right_text in right_rows
        if left_block == right_block
        and left_block is not None
        and abs(len(left_text) - len(right_text)) <= max_edits
        if (distance := edit_distance(left_text, right_text)) <= max_edits
    ]
    assert_rows(matches_df.select("a", "b", "edit_distance"), expected)


@pytest.mark.parametrize(
    "min_baskets, large_basket", [(3, 1000), (3, 4), (1, 4), (5, 10)]
)
def test_frequent_pairs_match_brute_force(spark, scratch, min_baskets, large_basket):
    rng = random.Random(11)
    sizes = [40, 35, 35, 20, 12, 9] + [rng.randint(1, 6) for _ in range(60)]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items_df = frame(
        spark, "basket int, item int", rows + rows[:50] + [(None, 1), (999, None)]
    )
    assert_rows(
        find_frequent_pairs(basket_items_df, min_baskets, scratch, large_basket),
        [
            (
                a,
                b,
                count,
                item_counts[a],
                item_counts[b],
                count * len(baskets) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark, scratch):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = frame(
        spark, "basket bigint, item bigint", [(2, 5), (2, 6), (2, -1)]
    )
    pairs_df = find_frequent_pairs(large_baskets_df.union(small_basket_df), 3, scratch)
    assert_rows(pairs_df, [(5, 6, 3, 3, 3, 1.0)])
