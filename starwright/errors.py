"""Exceptions raised when validating, loading or exporting data."""


class CheckFailed(ValueError):
    """Base class for validation failures. A job that raises one has committed nothing."""


class MissingSourceError(CheckFailed):
    """A source file, directory or table does not exist."""


class UnreadableSourceError(CheckFailed):
    """A file exists, but reading it would fail or lose rows."""


class MissingColumnError(CheckFailed):
    """A required column is missing."""


class DuplicateColumnError(CheckFailed):
    """Two columns would have the same name."""


class ColumnCountError(CheckFailed):
    """A table's column count differs from the declared count."""


class MissingSuffixError(CheckFailed):
    """A warehouse column name has no type suffix."""


class UnknownSuffixError(CheckFailed):
    """A warehouse column name has an unrecognized type suffix."""


class TypeMismatchError(CheckFailed):
    """Two versions of a column have types that cannot be compared."""


class ConflictError(CheckFailed):
    """Two sources have conflicting values for the same row and column."""


class InvalidValueError(CheckFailed):
    """A value is invalid for its warehouse type, or a natural key is null."""


class DuplicateKeyError(CheckFailed):
    """A unique key is duplicated or null."""


class ModelError(CheckFailed):
    """A star schema definition is inconsistent."""


class RebuiltTableError(CheckFailed):
    """A database table uses surrogate keys that the warehouse has since regenerated."""


class ConcurrentWriteError(RuntimeError):
    """A table was modified concurrently by another writer."""


class DeliveryError(RuntimeError):
    """A database did not receive exactly the rows that were sent."""
