"""Text and table outputs.

``label_text`` prefixes a value with a branch label, so several branches of one
input can share one text output and still be told apart.  Writers never
delete anything: they write to the folder they are given and fail if it
already holds data, unless the caller asks to overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_text(df: DataFrame, label: str, value: str = "value") -> DataFrame:
    """Add ``branch = label`` and prefix ``value`` with ``'<label>> '``."""
    return df.withColumn("branch", F.lit(label)).withColumn(
        value, F.concat(F.lit(label + "> "), F.col(value))).select(
        *[c for c in df.columns if c != value], "branch", value)


def write_text(df: DataFrame, path: str, value: str = "value", mode: str = "errorifexists",
               compression: str | None = None) -> None:
    """Write one line per row (the ``value`` column) as text files under ``path``.

    With ``compression``, such as ``gzip``, the files are compressed; Spark's text reader reads them as they are.
    """
    df.select(F.col(value).cast("string")).write.mode(mode).text(path, compression=compression)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table under ``path``."""
    df.write.mode(mode).parquet(path)
