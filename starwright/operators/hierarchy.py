"""Traverse parent-child hierarchies of any depth, tolerating cycles and missing parents.

Every function takes `nodes_df` with one row per `node` and its `parent`. They use pointer
doubling: each iteration self-joins the table and doubles the distance covered, so a chain of a
million edges takes about twenty iterations. Each iteration is staged in the shared scratch space.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.columns import union_all
from starwright.operators.joins import inner_join, lookup
from starwright.storage.scratch import Scratch


def find_roots(nodes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` with its `root`, its `depth` below that root, and a `status`.

    A node is a root if its parent is null, itself, or missing from `nodes_df`. A missing parent
    gives the whole tree the status 'broken'; other trees are 'rooted'. Nodes that never reach a
    root are 'in_cycle' or 'under_cycle', with null root and depth.
    """
    pointers_df = scratch.stage(_init_pointers(nodes_df))
    traversed_df = _traverse_to_roots(pointers_df, [], scratch)
    dangling_df = pointers_df.filter("dangling").selectExpr("node AS top", "dangling")
    return lookup(traversed_df, dangling_df, "top", keys_like=traversed_df).selectExpr(
        "node",
        "IF(endless, NULL, top) AS root",
        "CAST(IF(endless, NULL, steps) AS INT) AS depth",
        """CASE WHEN in_cycle THEN 'in_cycle' WHEN endless THEN 'under_cycle'
                WHEN dangling THEN 'broken' ELSE 'rooted' END AS status""",
    )


def compute_subtree_totals(
    nodes_df: DataFrame, measures: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return each `node` with every non-null measure summed over itself and its descendants.

    Node-ancestor pairs are never materialized, so deep chains cost no more than wide trees.
    Every node in a cycle gets the total of the cycle and all of its descendants.
    """
    pointers_df = scratch.stage(_init_pointers(nodes_df))
    traversed_df = _traverse_to_roots(pointers_df, measures, scratch)
    cycles_df = traversed_df.filter("in_cycle").selectExpr("node", "lowest AS cycle")
    rootless_df = traversed_df.filter("endless").select("node", "top")
    cycle_totals_df = (
        lookup(
            rootless_df,
            cycles_df.withColumnRenamed("node", "top"),
            "top",
            keys_like=rootless_df,
        )
        .join(pointers_df.select("node", *measures), "node")
        .groupBy("cycle")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    non_cycle_df = traversed_df.filter("NOT in_cycle").select("node", *measures)
    in_cycle_df = lookup(cycles_df, cycle_totals_df, "cycle", keys_like=cycles_df).drop(
        "cycle"
    )
    return non_cycle_df.unionByName(in_cycle_df)


def build_closure_table(nodes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` with every `ancestor`, including itself, and the shortest `distance`.

    In each iteration, a node inherits the known ancestors of its `furthest` known ancestor.
    """
    pointers_df = scratch.stage(_init_pointers(nodes_df))
    edges_df = pointers_df.filter("top != node")
    path_dfs = [
        edges_df.selectExpr(
            "node", "top AS ancestor", "1 AS distance", "true AS furthest"
        )
    ]
    while True:
        closure_df = union_all(path_dfs)
        frontier_df = (
            path_dfs[-1].filter("furthest").drop("furthest").toDF("node", "via", "span")
        )
        new_paths_df = (
            inner_join(
                frontier_df,
                closure_df.withColumnRenamed("node", "via"),
                "via",
                keys_like=frontier_df,
            )
            .filter("ancestor != node")
            .selectExpr(
                "node",
                "ancestor",
                "span + distance AS distance",
                "distance = span AS furthest",
            )
            .join(closure_df, ["node", "ancestor"], "anti")
        )
        new_paths_df, metrics = scratch.stage_measured(
            new_paths_df, unfinished=F.count_if("furthest")
        )
        path_dfs.append(new_paths_df)
        if not metrics["unfinished"]:
            self_paths_df = pointers_df.selectExpr(
                "node", "node AS ancestor", "0 AS distance"
            )
            return self_paths_df.unionByName(union_all(path_dfs).drop("furthest"))


def _init_pointers(nodes_df: DataFrame) -> DataFrame:
    """Replace `parent` with the pointer `top` (the node itself for roots); flag missing parents."""
    known_parents_df = nodes_df.selectExpr("node AS parent", "node AS known_parent")
    return (
        lookup(nodes_df, known_parents_df, "parent", keys_like=nodes_df)
        .withColumn("top", F.coalesce("known_parent", "node"))
        .withColumn("dangling", F.expr("parent IS NOT NULL AND known_parent IS NULL"))
        .drop("parent", "known_parent")
    )


def _traverse_to_roots(
    pointers_df: DataFrame, measures: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Follow each node's pointer until it reaches a root or is known to lead into a cycle.

    The result has `top` and `steps` (the final pointer and its distance), the subtree sum of each
    measure, `endless`, `in_cycle`, and, for nodes in a cycle, that cycle's `lowest` node.

    A node is `climbing` until a root cuts its traversal short, so all such nodes have covered the
    same distance. A node is `reached` in an iteration if one of them points to it. Tree nodes stop
    being reached once that distance exceeds their height, while cycle nodes never do. So when two
    iterations reach the same number of nodes, exactly the cycles remain. Nodes that are neither
    climbing nor reached are final and are excluded from later iterations.
    """
    state_df = pointers_df.selectExpr(
        "node",
        "top",
        "top != node AS climbing",
        "bigint(top != node) AS steps",
        "node AS lowest",
        *measures,
    )
    finished_dfs, prev_reached_count = [], None
    while True:
        state_df, metrics = scratch.stage_measured(
            _jump_pointers(state_df, measures),
            reached=F.count_if("reached"),
            relabelled=F.expr("count_if(reached AND relabelled)"),
        )
        if metrics["reached"] in (0, prev_reached_count) and not metrics["relabelled"]:
            return union_all([state_df, *finished_dfs]).withColumnsRenamed(
                {"reached": "in_cycle", "climbing": "endless"}
            )
        prev_reached_count = metrics["reached"]
        finished_dfs.append(state_df.filter("NOT reached AND NOT climbing"))
        state_df = state_df.filter("reached OR climbing")


def _jump_pointers(state_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one doubling step: advance each unfinished pointer to its target's pointer."""
    next_pointers_df = state_df.selectExpr(
        "node AS top", "struct(top, climbing, steps, lowest) AS onward"
    )
    incoming_totals_df = (
        state_df.filter("climbing")
        .groupBy(F.col("top").alias("node"))
        .agg(
            F.struct(F.count("*"), *(F.sum(m).alias(m) for m in measures)).alias(
                "below"
            )
        )
    )
    with_totals_df = state_df.join(incoming_totals_df, "node", "left")
    return lookup(
        with_totals_df, next_pointers_df, "top", "climbing", keys_like=state_df
    ).selectExpr(
        "node",
        "coalesce(onward.top, top) AS top",
        "onward.climbing IS TRUE AS climbing",
        "steps + zeroifnull(onward.steps) AS steps",
        "least(lowest, onward.lowest) AS lowest",
        *(
            f"{measure} + zeroifnull(below.{measure}) AS {measure}"
            for measure in measures
        ),
        "below IS NOT NULL AS reached",
        "(onward.lowest < lowest) IS TRUE AS relabelled",
    )
