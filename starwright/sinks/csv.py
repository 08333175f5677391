"""CSV table export."""

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 CSV files with headers, readable by `read_csv`.

    Spark's defaults would trim whitespace, escape quotes with a backslash and drop microseconds.
    """
    df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)
