"""Reconcile a table across two source systems: keep all keys, coalesce nulls, reject conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starwright.errors import ConflictError, TypeMismatchError
from starwright.functions.text import quoted
from starwright.operators.columns import normalize_nulls, require_columns, union_all


class Reconciliation:
    """Two copies of a table, aligned by key for comparison and merging.

    `pairs` has one row per key: the key, then one struct per side that is null if the key is
    missing from that side. Build it with `reconcile`, or with `merge_sides` for batched input.
    """

    def __init__(self, pairs: DataFrame) -> None:
        self.pairs = pairs
        self.key, self.left, self.right = pairs.columns
        self._left, self._right = self._columns_of(self.left), self._columns_of(
            self.right
        )
        # Map each shared column, including the key, to a predicate that is true on a mismatch.
        self._differs = {
            name: value != self._right[name]
            for name, value in self._left.items()
            if name in self._right
        }

    def conflict_count(self) -> Column:
        """Return the number of columns with conflicting values for each key."""
        return sum(
            F.when(is_conflict, 1).otherwise(0)
            for is_conflict in self._differs.values()
        )

    def values(self) -> list[Column]:
        """Return every non-key column, coalesced across both sides and null on a conflict.

        The left side's columns come first, followed by the rest sorted by name.
        """
        columns = self._left | dict(sorted(self._right.items()))
        for name, is_conflict in self._differs.items():
            coalesced = F.coalesce(self._left[name], self._right[name])
            columns[name] = F.when(is_conflict, None).otherwise(coalesced)
        return [
            value.alias(name) for name, value in columns.items() if name != self.key
        ]

    def merged(self, *extra_cols: Column) -> DataFrame:
        """Return one row per conflict-free key: the key, its `values`, and any `extra_cols`."""
        is_conflict_free = F.lit(True)
        for is_conflict in self._differs.values():
            is_conflict_free &= ~is_conflict.eqNullSafe(True)
        return self.pairs.filter(is_conflict_free).select(
            quoted(self.key), *self.values(), *extra_cols
        )

    def conflicts(self) -> DataFrame:
        """Return the keys that `merged` excludes, each with the full row from both sides."""
        return self.pairs.filter(self.conflict_count() > 0)

    def conflict_cells(self) -> DataFrame:
        """Return one row per key and conflicting `column_name`, with `<side>_value` as a string."""
        cells = [
            F.struct(
                F.lit(name).alias("column_name"),
                self._left[name].cast("string").alias(f"{self.left}_value"),
                self._right[name].cast("string").alias(f"{self.right}_value"),
                is_conflict.alias("differs"),
            )
            for name, is_conflict in self._differs.items()
        ]
        cells_df = self.pairs.select(quoted(self.key), F.inline(F.array(*cells)))
        return cells_df.filter("differs").drop("differs")

    def agreement(self) -> DataFrame:
        """Count, per shared column, the keys that agree, conflict, or are null on a side."""
        return (
            self.pairs.agg(
                F.array(*map(self._count_outcomes, self._differs)).alias("counts")
            )
            .select(F.inline("counts"))
            .filter(F.col("column_name") != self.key)
            .withColumn("passed", F.col("conflicting") == 0)
        )

    def require_no_conflicts(self, table_name: str = "table") -> None:
        """Raise `ConflictError` naming the first column with a conflict, if there is one."""
        conflict_counts = self.pairs.agg(
            *map(F.count_if, self._differs.values())
        ).first()
        for name, key_count in zip(self._differs, conflict_counts):
            if key_count:
                raise ConflictError(
                    f"{self.left} and {self.right} disagree on {table_name}.{name} for {key_count} keys"
                )

    def _columns_of(self, side: str) -> dict[str, Column]:
        side_struct = F.col(quoted(side))
        return {
            name: side_struct[name] for name in self.pairs.schema[side].dataType.names
        }

    def _count_outcomes(self, name: str) -> Column:
        has_left = self._left[name].isNotNull()
        has_right = self._right[name].isNotNull()
        outcomes = {
            "agreeing": ~self._differs[name],
            "conflicting": self._differs[name],
            f"{self.left}_only": has_left & ~has_right,
            f"{self.right}_only": has_right & ~has_left,
            "neither": ~has_left & ~has_right,
        }
        counts = (
            F.count_if(condition).alias(outcome)
            for outcome, condition in outcomes.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *counts)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    sides: tuple[str, str] = ("left", "right"),
) -> Reconciliation:
    """Align two copies of a table by `key`. NaN is treated as null, and null keys match."""
    return Reconciliation(merge_sides(union_sides(left, right, key, sides)))


def union_sides(
    left: DataFrame, right: DataFrame, key: str, sides: tuple[str, str]
) -> DataFrame:
    """Union both copies, packing each row into a struct column named after its side."""
    for df, side in zip((left, right), sides):
        require_columns(df, [key], f"the {side} side")
    for name in (name for name in left.columns if name in right.columns):
        types = left.schema[name].dataType, right.schema[name].dataType
        if types[0] != types[1] and not all(isinstance(t, NumericType) for t in types):
            raise TypeMismatchError(
                f"{name} is {types[0].simpleString()} on the {sides[0]} side "
                f"and {types[1].simpleString()} on the {sides[1]} side"
            )
    packed_dfs = [
        normalize_nulls(df).selectExpr(quoted(key), f"struct(*) AS {quoted(side)}")
        for df, side in zip((left, right), sides)
    ]
    return union_all(packed_dfs, pad=True)


def merge_sides(unioned_df: DataFrame) -> DataFrame:
    """Aggregate the output of `union_sides` to one row per key. The result can be merged again.

    A single aggregation replaces two deduplications and a full outer join, and exact duplicates
    collapse before the shuffle. The job fails if a side has two different rows for a key. That
    check is written as a filter because Spark would prune it if it were an unused column.
    """
    key, *sides = unioned_df.columns
    side_aggs = [F.max(quoted(side)).alias(side) for side in sides]
    ambiguous_side = F.coalesce(
        *(F.when(F.min(quoted(side)) != F.max(quoted(side)), side) for side in sides)
    )
    error_message = F.format_string(
        "the %s side holds two different rows for %s %s",
        "_ambiguous_side",
        F.lit(key),
        F.col(quoted(key)).cast("string"),
    )
    return (
        unioned_df.groupBy(quoted(key))
        .agg(*side_aggs, ambiguous_side.alias("_ambiguous_side"))
        .filter(
            F.when(F.isnull("_ambiguous_side"), True).otherwise(
                F.raise_error(error_message)
            )
        )
        .drop("_ambiguous_side")
    )
