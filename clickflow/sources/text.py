"""Text files as tables and as bounded or continuous streams.

A text scan yields one row per line of every file under a path, with the
line's file (from the reader's ``_metadata`` column); it is the raw input of
the word counts and of click-log parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """``path, value``: every line of the text files under ``path``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, value`` as a stream: lines of files as they appear under ``path``.

    Run it with ``trigger(availableNow=True)`` to consume the files present and
    stop (a bounded stream), or with a processing-time trigger to keep
    watching the folder.  The checkpoint records which files were consumed.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), "value")


def _log_lines(files: DataFrame, folder: str) -> DataFrame:
    # The reader gives a file's path as a URI, where only a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    context = files.sparkSession.sparkContext
    watched = context._jvm.org.apache.hadoop.fs.Path(folder)
    root = watched.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(watched).toUri().getPath().rstrip("/") + "/"
    return files.select(F.substring(full, F.instr(full, root) + len(root), F.length(full)).alias("path"),
                        F.col("_metadata.file_block_start").alias("block_start"), "value")


def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``path, block_start, value``: the lines of all files in and under ``folder``.

    ``path`` is relative to the folder.  Only a line feed ends a line, so a carriage
    return stays part of its text.
    """
    return _log_lines(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder), folder)


def log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """:func:`log_scan` as a stream: lines of files as they appear in and under ``folder``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _log_lines(reader.load(folder), folder)
