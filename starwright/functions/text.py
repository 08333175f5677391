"""String expressions and helpers for quoting SQL identifiers and literals."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots, spaces and keywords literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
