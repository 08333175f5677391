"""Row-level validation with rejection reasons, and key uniqueness checks."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.errors import DuplicateKeyError, InvalidValueError
from starwright.functions.nulls import normalize_nulls_sql
from starwright.functions.suffixes import ColumnType
from starwright.functions.text import quoted, text_literal
from starwright.operators.columns import require_columns, union_with_label

MISSING_KEY = "missing_key"

# Readers record the violated rule in this column when they fail to parse a row.
READ_ERROR = "read_fault"

# Rejected rows carry an array of (column_name, rule) in this column.
REASONS = "reasons"


class Validation:
    """Validates the rows of `df` against the column `types` and the `required` columns.

    Values are validated before casting, because a failed cast is indistinguishable from a null.
    """

    def __init__(
        self,
        df: DataFrame,
        types: Mapping[str, ColumnType],
        required: Collection[str] = (),
    ) -> None:
        self.frame = require_columns(df, [*types, *required])
        self._types = types
        self._required = required

    def fits(self) -> Column:
        """Return a non-null boolean column that is true for rows that pass every rule."""
        schema = self.frame.schema
        conditions = [f"{READ_ERROR} IS NULL"] if READ_ERROR in schema.names else []
        conditions += [
            f"{normalize_nulls_sql(schema[name])} IS NOT NULL"
            for name in self._required
        ]
        conditions += [
            column_type.fits(schema[name]) for name, column_type in self._types.items()
        ]
        return F.expr(" AND ".join(conditions) or "true")

    def reasons(self) -> Column:
        """Return an array of each row's rule violations, at most one per column, in column order."""
        violations_sql = ", ".join(
            f"named_struct('column_name', {text_literal(name)}, 'rule', {rule})"
            for name, rule in self._broken_rules().items()
        )
        violations_sql = f"CAST(array({violations_sql}) AS ARRAY<STRUCT<column_name STRING, rule STRING>>)"
        return F.expr(f"filter({violations_sql}, finding -> finding.rule IS NOT NULL)")

    def converted(self, name: str) -> Column:
        """Return the column cast to its warehouse type, or unchanged if it has none."""
        return F.expr(self._converted_sql(name))

    def without_misfits(self) -> dict[str, Column]:
        """Return an expression per typed column that keeps valid raw values and nulls the rest."""
        return {
            name: F.when(
                F.expr(column_type.fits(self.frame.schema[name])), F.col(quoted(name))
            )
            for name, column_type in self._types.items()
        }

    def accepted(self) -> DataFrame:
        """Return the valid rows with their raw values."""
        return self.frame.filter(self.fits())

    def typed(self, valid_df: DataFrame | None = None) -> DataFrame:
        """Return the valid rows cast to their warehouse types. Pass `valid_df` to skip filtering."""
        valid_df = self.accepted() if valid_df is None else valid_df
        return valid_df.selectExpr(
            *(
                f"{self._converted_sql(name)} AS {quoted(name)}"
                for name in valid_df.columns
            )
        )

    def rejected(self, invalid_df: DataFrame | None = None) -> DataFrame:
        """Return the raw invalid rows with their `reasons`. Pass `invalid_df` to skip filtering."""
        invalid_df = (
            self.frame.filter(~self.fits()) if invalid_df is None else invalid_df
        )
        return invalid_df.withColumn(REASONS, self.reasons())

    def _converted_sql(self, name: str) -> str:
        if name not in self._types:
            return quoted(name)
        return self._types[name].converted(self.frame.schema[name])

    def _broken_rules(self) -> dict[str, str]:
        rules = {}
        for field in self.frame.schema:
            if field.name == READ_ERROR:
                rules[field.name] = READ_ERROR
            if field.name in self._types:
                rules[field.name] = self._types[field.name].broken_rule(field)
            if field.name in self._required:
                fallback_sql = rules.get(field.name, "NULL")
                rules[field.name] = (
                    f"IF({normalize_nulls_sql(field)} IS NULL, '{MISSING_KEY}', {fallback_sql})"
                )
        return rules


def require_no_rejected_rows(rejected_df: DataFrame, table: str) -> None:
    """Raise `InvalidValueError` if any row was rejected, reporting the table, column and rule."""
    row = rejected_df.select(REASONS).first()
    if row is not None:
        column, rule = row[REASONS][0]
        raise InvalidValueError(f"{table}.{column} breaks the rule {rule}")


def require_unique_key(df: DataFrame, key: str, table: str = "table") -> DataFrame:
    """Return `df`, or raise `DuplicateKeyError` if the integer `key` has nulls or duplicates."""
    require_unique_keys({f"{table}.{key}": df.select(quoted(key))})
    return df


def require_unique_keys(columns: Mapping[str, DataFrame]) -> None:
    """Like `require_unique_key`, but check any number of named integer columns in one job.

    Keys are aggregated into 64-bit bitmaps, one bit per key, so the check is exact and, for dense
    keys, shuffles only a small fraction of the rows.
    """
    keys_df = union_with_label(
        "name", {name: key_df.toDF("key") for name, key_df in columns.items()}
    )
    bitmap_counts_df = keys_df.groupBy(
        "name", F.expr("shiftright(bigint(key), 6)")
    ).agg(
        F.count("*").alias("rows"),
        F.expr(
            "zeroifnull(bit_count(bit_or(shiftleft(1L, int(bigint(key) & 63))))) AS keys"
        ),
    )
    violations = (
        bitmap_counts_df.filter("rows > keys")
        .groupBy("name")
        .agg(F.expr("sum(rows - keys)"))
        .collect()
    )
    if violations:
        raise DuplicateKeyError(
            "{} is null or repeated in {} rows".format(*min(violations))
        )
