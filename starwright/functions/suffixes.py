"""Warehouse column types, inferred from the suffix after the last underscore in a column name.

Each type generates SQL to validate a source column, report the violated rule and convert the
value. Spark's built-in casts are unsuitable for validation: they truncate 48.5 to 48, reject
'48.0' and accept '1e3'. Expressions are built as SQL strings because a wide table needs hundreds
of them, and a string reaches the JVM in a single call. They behave the same with ANSI mode on or
off.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StructField

from starwright.errors import MissingSuffixError, UnknownSuffixError
from starwright.functions.nulls import supports_nan, normalize_nulls_sql

TOO_LONG = "too_long"
NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"
NOT_WHOLE = "not_whole"

NUMERIC_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *-?[0-9]+(\.0+)? *\z"


class ColumnType(ABC):
    """A warehouse column type and its validation rules. Null and NaN are always valid."""

    @property
    @abstractmethod
    def spark_type(self) -> str:
        """The Spark SQL type of stored values."""

    def fits(self, field: StructField) -> str:
        """Return a SQL predicate that checks whether the value is valid. It is never null."""
        value = normalize_nulls_sql(field)
        return f"({value} IS NULL OR {self._fits(value, field)})"

    def broken_rule(self, field: StructField) -> str:
        """Return SQL that yields the name of the violated rule, or null for a valid value."""
        return f"IF({self.fits(field)}, NULL, {self._rule(normalize_nulls_sql(field), field)})"

    def converted(self, field: StructField) -> str:
        """Return SQL that converts the value to this type. Only meaningful for valid values."""
        return self._convert(normalize_nulls_sql(field), field)

    def _fits(self, value: str, field: StructField) -> str:
        return f"{self._convert(value, field)} IS NOT NULL"

    @abstractmethod
    def _convert(self, value: str, field: StructField) -> str:
        """Return the conversion SQL. A null result means invalid, unless `_fits` is overridden."""

    @abstractmethod
    def _rule(self, value: str, field: StructField) -> str:
        """Return SQL that names the rule violated by a value known to be invalid."""


@dataclass(frozen=True)
class TextColumnType(ColumnType):
    """A string of at most `limit` code points, never trimmed or parsed."""

    limit: int | None = None

    @property
    def spark_type(self) -> str:
        return "string"

    def _fits(self, value: str, field: StructField) -> str:
        return (
            "true" if self.limit is None else f"length(string({value})) <= {self.limit}"
        )

    def _convert(self, value: str, field: StructField) -> str:
        return f"string({value})"

    def _rule(self, value: str, field: StructField) -> str:
        return f"'{TOO_LONG}'"


@dataclass(frozen=True)
class IntegerColumnType(ColumnType):
    """A signed 32-bit or 64-bit integer. Accepts 48.0 but rejects 48.5."""

    bits: int

    @property
    def spark_type(self) -> str:
        return {32: "int", 64: "bigint"}[self.bits]

    def _fits(self, value: str, field: StructField) -> str:
        if _is_integral_type(field):
            return self._within(f"bigint({value})")
        return super()._fits(value, field)

    def _convert(self, value: str, field: StructField) -> str:
        if _is_integral_type(field):
            return f"try_cast({value} AS {self.spark_type})"
        if _is_fractional_type(field):
            digits = f"try_cast({value} AS DECIMAL(20, 0))"
        else:
            digits = f"substring_index({value}, '.', 1)"
        return f"IF({_is_whole_number_sql(value, field)}, try_cast({digits} AS {self.spark_type}), NULL)"

    def _rule(self, value: str, field: StructField) -> str:
        if _is_integral_type(field):
            return f"'{OUT_OF_RANGE}'"
        in_range = self._within(f"try_cast({value} AS DECIMAL(38, 18))")
        return _guard_numeric_format_sql(
            value, field, f"IF({in_range}, '{NOT_WHOLE}', '{OUT_OF_RANGE}')"
        )

    def _within(self, number: str) -> str:
        bound = 2 ** (self.bits - 1)
        return f"({number} >= {-bound} AND {number} <= {bound - 1})"


@dataclass(frozen=True)
class DecimalColumnType(ColumnType):
    """A decimal, rounded half away from zero to `scale` places."""

    precision: int
    scale: int

    @property
    def spark_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"

    def _fits(self, value: str, field: StructField) -> str:
        if not supports_nan(field.dataType):
            return super()._fits(value, field)
        safely_in_range = f"abs({value}) < {10 ** (self.precision - self.scale) / 2}D"
        return (
            f"{safely_in_range} OR try_cast({value} AS {self.spark_type}) IS NOT NULL"
        )

    def _convert(self, value: str, field: StructField) -> str:
        rounded = f"try_cast({value} AS {self.spark_type})"
        if supports_nan(field.dataType):
            # Spark casts double to decimal via a string. For the nearest double to a decimal of at
            # most 15 digits, such as a price, arithmetic gives the same result much faster.
            unscaled = f"rint({value} * 1E{self.scale})"
            is_exact = (
                f"abs({unscaled}) < 1E15 AND {unscaled} / 1E{self.scale} = {value}"
            )
            scaled = f"CAST(bigint({unscaled}) AS DECIMAL(15, 0)) * 1E-{self.scale}BD"
            return f"IF({is_exact}, try_cast({scaled} AS {self.spark_type}), {rounded})"
        if _is_integral_type(field) or _is_fractional_type(field):
            return rounded
        return f"IF({value} RLIKE r'{NUMERIC_PATTERN}', {rounded}, NULL)"

    def _rule(self, value: str, field: StructField) -> str:
        return _guard_numeric_format_sql(value, field, f"'{OUT_OF_RANGE}'")


@dataclass(frozen=True)
class BooleanColumnType(ColumnType):
    """A boolean. Accepts whole numbers, treating 0 as false and any other as true."""

    @property
    def spark_type(self) -> str:
        return "boolean"

    def _fits(self, value: str, field: StructField) -> str:
        return _is_whole_number_sql(value, field)

    def _convert(self, value: str, field: StructField) -> str:
        if _is_integral_type(field) or _is_fractional_type(field):
            return f"boolean({value})"
        return f"({value} RLIKE '[1-9]')"

    def _rule(self, value: str, field: StructField) -> str:
        if supports_nan(field.dataType):
            return f"IF(abs({value}) = double('Infinity'), '{OUT_OF_RANGE}', '{NOT_WHOLE}')"
        return _guard_numeric_format_sql(value, field, f"'{NOT_WHOLE}'")


# Maps column name suffixes to types. Dates are stored as strings, even if they cannot be parsed.
SUFFIX_TYPES: Mapping[str, ColumnType] = MappingProxyType(
    {
        "address": TextColumnType(80),
        "bool": BooleanColumnType(),
        "char": TextColumnType(1),
        "code": TextColumnType(40),
        "date": TextColumnType(30),
        "description": TextColumnType(),
        "id": IntegerColumnType(64),
        "image": TextColumnType(60),
        "money": DecimalColumnType(19, 4),
        "name": TextColumnType(80),
        "number": IntegerColumnType(32),
        "percentage": DecimalColumnType(12, 12),
        "phone": TextColumnType(30),
    }
)


def get_suffix(name: str) -> str:
    """Return the text after the last underscore in a warehouse column name."""
    _, separator, suffix = name.rpartition("_")
    if not separator:
        raise MissingSuffixError(f"column name {name!r} has no type suffix")
    return suffix


def get_column_type(
    name: str, types: Mapping[str, ColumnType] = SUFFIX_TYPES
) -> ColumnType:
    """Look up a warehouse column's type by its name suffix. Suffixes are case-sensitive."""
    suffix = get_suffix(name)
    if suffix not in types:
        raise UnknownSuffixError(
            f"column name {name!r} has the unknown suffix {suffix!r}"
        )
    return types[suffix]


def _is_integral_type(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegralType, BooleanType))


def _is_fractional_type(field: StructField) -> bool:
    return isinstance(field.dataType, FractionalType)


def _is_whole_number_sql(value: str, field: StructField) -> str:
    if _is_integral_type(field):
        return "true"
    return (
        f"{value} % 1 = 0"
        if _is_fractional_type(field)
        else f"{value} RLIKE r'{INTEGER_PATTERN}'"
    )


def _guard_numeric_format_sql(value: str, field: StructField, rule: str) -> str:
    if _is_integral_type(field) or _is_fractional_type(field):
        return rule
    return f"IF({value} RLIKE r'{NUMERIC_PATTERN}', {rule}, '{NOT_A_NUMBER}')"
