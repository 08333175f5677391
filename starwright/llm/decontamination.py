"""Benchmark contamination detection using only built-in DataFrame functions.

Sliding windows, sized to suit the benchmark items, are fingerprinted with the SimHash of their word
shingles. The 64 bits are split into `radius + 1` blocks, so two fingerprints within that Hamming
distance share at least one block and an equi-join on blocks finds every such pair (Manku et al.,
2007). Each candidate locates an item in a document and is verified by computing the exact
similarity of the surrounding spans.

Any sufficiently similar copy shares a run of consecutive shingles with the item, and that run has
a known minimum length. The length is rounded down to one of a fixed set of window widths, and
document windows advance by a stride. Items are indexed at every offset, so a copy still contains a
window with an indexed fingerprint.

The corpus is scanned once per size-bounded benchmark shard, and only matching regions are shuffled.
"""

from collections.abc import Collection
from itertools import batched, count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.tasks import row_identity_key, select_with_text
from starwright.operators.columns import select_columns, union_all, unique_column_name
from starwright.operators.joins import inner_join
from starwright.storage.scratch import Scratch

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_HAMMING_DISTANCE = 3

# Maximum number of benchmark shingles per broadcast, not counting the shard's longest item.
MAX_BROADCAST_SHINGLES = 500_000

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

MAX_SIMHASH_SHINGLES = 31


class WindowSize(NamedTuple):
    """A window of `width` shingles that advances by `stride`; SimHash samples every `step`-th."""

    width: int
    stride: int
    step: int = 1


# Every size samples an odd number of shingles, so the per-bit majority vote cannot tie. Larger
# sizes are generated by repeatedly doubling the last two.
WINDOW_SIZES = [
    WindowSize(*size) for size in ((1, 1), (3, 2), (5, 4), (7, 5), (11, 6), (15, 7))
]
WINDOW_SIZES += [
    WindowSize((num_samples - 1) * 2**power + 1, stride * 2**power, 2**power)
    for power in range(16)
    for num_samples, stride in ((23, 8), (MAX_SIMHASH_SHINGLES, 10))
]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = MAX_HAMMING_DISTANCE,
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the document contains the benchmark item.

    `benchmark` must have `item_id` and `text` columns. `similarity` is the weighted fraction of the
    item's distinct shingles that occur in an item-sized span of the document. Shingles have the IDF
    weight ln(1 + total items / items containing the shingle), so a template shared by many items
    contributes little. `first_word` is the zero-based word offset at which the best span starts to
    match; ties go to the earliest. Words are lowercased runs of letters and digits.

    Every copy that reaches `min_similarity` is found, whether words were replaced, inserted,
    deleted or moved. A span is longer than its item by a fraction of `1 - min_similarity`.

    Null texts and texts without words are ignored. An item shorter than a shingle is treated as a
    single shingle and matches wherever its words appear consecutively. Items with identical words
    count once in the weights, but each of their ids is reported. Results are deduplicated across
    rows that share a `doc_id`, including a null one.
    """
    if not 0 < min_similarity <= 1 or not 0 <= radius < 64:
        raise ValueError("the similarity must lie in (0, 1] and the radius in 0..63")
    scratch = Scratch(docs.sparkSession)
    tokenized_items = scratch.stage(
        _tokenize_words(benchmark, "item_id").withColumn("item", F.xxhash64("words"))
    )
    items = _build_weighted_items(
        tokenized_items, shingle_words, min_similarity, scratch
    )
    shard_matches = []
    for shard, shingle_size, widths in _split_for_broadcast(
        items, max_broadcast_shingles
    ):
        shingled_docs = _tokenize_words(docs, "doc_id").select(
            "doc_id", _hash_shingles(shingle_size).alias("shingles")
        )
        candidates = join_similar_windows(
            _fingerprint_document_windows(shingled_docs, widths),
            _fingerprint_item_windows(shard),
            radius,
        )
        verified = _verify_candidates(candidates, shard, min_similarity)
        best_match = F.max(
            F.struct("similarity", (-F.col("first_word")).alias("lead"))
        ).alias("best")
        matches = verified.groupBy("doc_id", "item").agg(best_match)
        # Materialise now, so this shard's broadcast is no longer needed when the next is built.
        shard_matches.append(scratch.stage(matches))
    all_matches = union_all(shard_matches).join(
        tokenized_items.select("item", "item_id").distinct(), "item"
    )
    return (
        all_matches.groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .selectExpr("doc_id", "item_id", "best.similarity", "-best.lead AS first_word")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns; see `find_contamination`.

    Each row is evaluated on its own text, even if ids are duplicated or null. Uncontaminated
    duplicate rows are all preserved.
    """
    row_key = unique_column_name("identity", docs)
    keyed_docs = docs.withColumn(row_key, row_identity_key())
    texts = keyed_docs.selectExpr(f"{row_key} AS doc_id", "text")
    contaminated = find_contamination(texts, benchmark, **options).selectExpr(
        f"doc_id AS {row_key}"
    )
    return select_columns(keyed_docs.join(contaminated, row_key, "anti"), docs.columns)


def add_window_fingerprints(windows: DataFrame) -> DataFrame:
    """Add a SimHash `fingerprint` of every `step`-th of the `width` `shingles` starting at `place`.

    All 64 bit positions are counted in parallel by a tree of bitwise full adders. Narrow windows
    are padded with equal numbers of all-ones and all-zeros values, so the majority vote is always
    the most significant bit of the count.
    """
    input_cols = windows.columns
    aliases = (f"bits_{i}" for i in count())
    df = windows.withColumn("window", F.expr("slice(shingles, place + 1, width)"))
    terms = [
        f"coalesce(get(window, {i} * step), {-(i % 2)}L)"
        for i in range(MAX_SIMHASH_SHINGLES)
    ]
    planes = [terms]  # Each term in planes[k] has weight 2**k.
    while any(len(plane) > 1 for plane in planes):
        # Use a separate projection per layer so that adder inputs are not computed twice.
        aliased_planes = [{next(aliases): term for term in plane} for plane in planes]
        exprs = (
            f"{term} AS {alias}"
            for plane in aliased_planes
            for alias, term in plane.items()
        )
        df = df.selectExpr(*input_cols, *exprs)
        planes = _carry_save_add([list(plane) for plane in aliased_planes])
    return df.selectExpr(*input_cols, f"{planes[-1][0]} AS fingerprint")


def join_similar_windows(
    windows: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Join windows to indexed windows of the same `width` within Hamming distance `radius`.

    Both sides need a `fingerprint` column, and a pair may be returned more than once. The index is
    broadcast, so the caller must bound its size.
    """
    boundaries = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [
        (2**high - 2**low + 2**63) % 2**64 - 2**63 for low, high in pairwise(boundaries)
    ]
    block_hashes = (
        F.xxhash64("width", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(masks)
    )
    join_key = F.explode(F.array(*block_hashes))
    keyed_index = index.withColumn("block", join_key).withColumnRenamed(
        "fingerprint", "indexed"
    )
    pairs = windows.withColumn("block", join_key).join(
        F.broadcast(keyed_index.drop("width")), "block"
    )
    return pairs.filter(f"bit_count(fingerprint ^ indexed) <= {radius}").drop("block")


def _carry_save_add(planes: list[list[str]]) -> list[list[str]]:
    """Reduce every three terms of a bit plane to a sum in that plane and a carry in the next."""
    reduced = [[] for _ in range(len(planes) + 1)]
    for level, plane in enumerate(planes):
        for group in batched(plane, 3):
            if len(group) < 3:
                reduced[level] += group
                continue
            a, b, c = group
            reduced[level].append(f"{a} ^ {b} ^ {c}")
            reduced[level + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
    return reduced if reduced[-1] else reduced[:-1]


def _tokenize_words(df: DataFrame, key: str) -> DataFrame:
    words = F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), WORD_SEPARATOR_PATTERN), ""
    )
    return select_with_text(df, [key]).select(key, words.alias("words"))


def _hash_shingles(size: int) -> Column:
    starts = f"sequence(0, greatest(size(words) - {size}, 0))"
    word_exprs = ", ".join(f"get(words, first + {offset})" for offset in range(size))
    hashes = f"transform({starts}, first -> xxhash64({word_exprs}))"
    return F.expr(f"IF(size(words) = 0, array(), {hashes})")


def _build_weighted_items(
    tokenized_items: DataFrame,
    shingle_words: int,
    min_similarity: float,
    scratch: Scratch,
) -> DataFrame:
    """Deduplicate items, then add their window widths and their shingles grouped by IDF weight."""
    distinct_items = tokenized_items.select("item", "words").distinct()
    shingle_size = F.least(F.size("words"), F.lit(shingle_words))
    items, metrics = scratch.stage_measured(
        distinct_items.withColumns(
            {"shingle_words": shingle_size, "shingles": _hash_shingles(shingle_words)}
        ),
        items=F.count_if(F.size("shingles") > 0),
    )
    item_shingles = items.select(
        "item", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    weight_groups = (
        inner_join(
            item_shingles,
            item_shingles.groupBy("shingle").count(),
            "shingle",
            keys_like=item_shingles,
        )
        .groupBy("item", F.log1p(metrics["items"] / F.col("count")).alias("weight"))
        .agg(F.collect_list("shingle").alias("members"))
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "members"))).alias("groups")
        )
    )
    length = F.size("shingles")
    # Pad the span on both sides to allow for inserted words.
    margin = F.ceil(length * (1 - min_similarity) / 2).cast("int")
    weighted_items = items.join(weight_groups, "item").withColumns(
        {"length": length, "span": length + 2 * margin}
    )
    weighted_items = weighted_items.withColumn(
        "run", _min_shared_run_length(shingle_words, min_similarity)
    ).drop("words")
    return scratch.stage(
        weighted_items.withColumn("width", _max_window_width(F.col("run")))
    )


def _min_shared_run_length(shingle_words: int, min_similarity: float) -> Column:
    """Return a lower bound on the longest run of shingles a matching span shares with the item.

    The span must contain at least as many shingles as are needed to reach the threshold when the
    highest weights are taken first. Two runs can overlap only on words that the item repeats, so
    they are separated by one non-matching shingle for each n < `shingle_words` at which the item
    has no repeated n-gram. The span length limits how many such gaps can fit.
    """
    weights_desc = "reverse(flatten(transform(groups, g -> array_repeat(g.weight, size(g.members)))))"
    required_weight = _sum_shingle_weights("g.members") * (min_similarity - 1e-9)

    def consume_weight(acc: Column, weight: Column) -> Column:
        num_taken = acc.taken + (acc.missing > 0).cast("int")
        return F.struct(
            (acc.missing - weight).alias("missing"), num_taken.alias("taken")
        )

    initial = F.struct(required_weight.alias("missing"), F.lit(0).alias("taken"))
    min_shingles = F.greatest(
        F.aggregate(F.expr(weights_desc), initial, consume_weight).taken, F.lit(1)
    )
    min_gap_size = F.lit(0)
    for ngrams in map(_hash_shingles, range(1, shingle_words)):
        min_gap_size += (F.size(F.array_distinct(ngrams)) == F.size(ngrams)).cast("int")
    max_gaps = F.floor((F.col("span") - min_shingles) / min_gap_size)
    return F.when(min_gap_size > 0, F.ceil(min_shingles / (max_gaps + 1))).otherwise(1)


def _sum_shingle_weights(members_expr: str) -> Column:
    return F.expr(
        f"aggregate(groups, 0D, (sum, g) -> sum + g.weight * size({members_expr}))"
    )


def _max_window_width(run_length: Column) -> Column:
    """Return the largest width that fits a full window in `run_length` shingles at any offset."""
    sizes = F.expr(_window_sizes_to_sql(WINDOW_SIZES))
    return F.array_max(
        F.filter(sizes, lambda size: size.width + size.stride - 1 <= run_length)
    ).width


def _window_sizes_to_sql(sizes: Collection[WindowSize]) -> str:
    structs = (
        "struct({} AS width, {} AS stride, {} AS step)".format(*size) for size in sizes
    )
    return f"array({', '.join(structs)})"


def _split_for_broadcast(
    items: DataFrame, max_shingles: int
) -> list[tuple[DataFrame, int, list[int]]]:
    """Hash-partition items to fit `max_shingles`, returning (shard, shingle size, widths) tuples."""
    num_shards = 1
    shingle_size = F.col("shingle_words")
    while True:
        shard_key = F.pmod("item", F.lit(num_shards))
        stats_df = items.groupBy(shard_key.alias("number"), shingle_size).agg(
            (F.sum("length") - F.max("length")).alias("shingles"),
            F.collect_set("width").alias("widths"),
        )
        shard_stats = stats_df.collect()
        max_shard_size = max((row.shingles for row in shard_stats), default=0)
        if max_shard_size <= max_shingles:
            shards = [
                (
                    items.filter((shard_key == shard_id) & (shingle_size == num_words)),
                    num_words,
                    sorted(widths),
                )
                for shard_id, num_words, _, widths in shard_stats
            ]
            return shards or [(items, SHINGLE_WORDS, [MAX_SIMHASH_SHINGLES])]
        num_shards = num_shards * max_shard_size // max_shingles + 1


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Return each item's distinct window fingerprints, computed at every offset."""
    sizes = f"filter({_window_sizes_to_sql(WINDOW_SIZES)}, size -> size.width = width)"
    with_sizes = items.selectExpr(
        "item", "length", "span", "shingles", f"inline({sizes})"
    )
    windows = with_sizes.selectExpr(
        "*", "explode(sequence(0, length - width)) AS place"
    )
    return (
        add_window_fingerprints(windows)
        .select("item", "span", "width", "fingerprint")
        .distinct()
    )


def _fingerprint_document_windows(
    shingled_docs: DataFrame, widths: Collection[int]
) -> DataFrame:
    sizes = _window_sizes_to_sql(
        [size for size in WINDOW_SIZES if size.width in widths]
    )
    offsets = (
        "IF(size(shingles) < width, NULL, sequence(0, size(shingles) - width, stride))"
    )
    with_sizes = shingled_docs.selectExpr("*", f"inline({sizes})")
    return add_window_fingerprints(
        with_sizes.selectExpr("*", f"explode({offsets}) AS place")
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the spans around candidate windows whose exact similarity reaches `min_similarity`.

    Nearby windows are bucketed into one region that covers all their spans. Each region is searched
    once, and only if the region as a whole reaches the threshold.
    """
    bucket_start = F.expr("place - place % span")
    region_start = F.greatest(bucket_start - F.col("span"), F.lit(0))
    region = F.slice(
        "shingles", region_start + 1, bucket_start + 2 * F.col("span") - region_start
    )
    regions = candidates.select(
        "doc_id", "item", "span", region_start.alias("low"), region.alias("region")
    )
    item_weights = F.broadcast(items.select("item", "groups"))

    def compute_similarity(shingles_col: str) -> Column:
        matched_weight = _sum_shingle_weights(
            f"array_intersect(g.members, {shingles_col})"
        )
        return F.round(matched_weight / _sum_shingle_weights("g.members"), 9)

    matching_regions = regions.join(item_weights, "item").filter(
        compute_similarity("region") >= min_similarity
    )
    distinct_regions = (
        matching_regions.select(regions.columns).distinct().join(item_weights, "item")
    )
    span_starts = "filter(sequence(0, size(region) - 1), at -> array_contains(shared, region[at]))"
    spans = (
        distinct_regions.withColumn("shared", F.expr("flatten(groups.members)"))
        .selectExpr("*", f"explode({span_starts}) AS first")
        .selectExpr(
            "*",
            "slice(region, first + 1, span) AS stretch",
            "low + first AS first_word",
        )
    )
    scored = spans.withColumn("similarity", compute_similarity("stretch"))
    return scored.filter(F.col("similarity") >= min_similarity)
