"""Streaming sources: folders of files that arrive over time.

A file stream picks up new files under a folder; its checkpoint records which
files were consumed, so a restarted query neither loses nor repeats a file.
``max_files_per_trigger`` bounds the size of a micro-batch.  Files are taken
in order of modification time, so files written in arrival order give
micro-batches in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.schemas import TABLE_SCHEMAS


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Stream the files under ``folder`` with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``.

    A table stored as one file in a shared folder is selected by a file-name
    filter; a table stored as a folder of part files streams file by file.
    """
    schema = TABLE_SCHEMAS[name]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return file_stream(spark, path.toString(), schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, folder, schema, max_files_per_trigger=max_files_per_trigger,
                       glob=f"{name}.parquet")
