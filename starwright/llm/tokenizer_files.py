"""Locate and read tokenizer JSON definitions."""

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from starwright.errors import MissingSourceError
from starwright.storage.location import StoragePath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingSourceError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{name}"


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read a local file or URI. Its contents ship with the job, so executors need no copy."""
    if urlsplit(path).scheme:
        return StoragePath(spark, path).read_text()
    return Path(path).read_text(encoding="utf-8")
