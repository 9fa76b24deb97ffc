"""Batch jobs over lines of text: tokens and word counts.

Most jobs read the line table (``text_lines``); :func:`text_file_word_count`
reads a folder of raw text files with Spark's text reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import transforms, wordcount
from clickflow.session import fresh_dir
from clickflow.sources.sinks import write_table
from clickflow.sources.tables import text_lines
from clickflow.sources.text import text_scan


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its position and the weight 1."""
    return transforms.tokenize(text_lines(spark, tables_dir))


def batch_word_count(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Count every distinct token over all lines and write the counts.

    The counts are written as a Parquet table to ``output_dir`` (a new folder
    under the work folder by default) and returned from there, so the result
    is read back from storage rather than recomputed.
    """
    counts = wordcount.batch_word_count(text_lines(spark, tables_dir))
    output_dir = output_dir or fresh_dir(spark, "batch_word_count")
    write_table(counts, output_dir)
    return spark.read.parquet(output_dir)


def text_file_word_count(spark: SparkSession, text_dir: str) -> DataFrame:
    """``word, count`` over every line of the text files under ``text_dir``.

    Spark's text reader splits the files into lines (at LF, CR LF or CR) in
    parallel, file splits included, and the count is the same grouped
    aggregate as for a line table.
    """
    return wordcount.batch_word_count(text_scan(spark, text_dir))


def bounded_stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token in line order, its word's running count."""
    return wordcount.running_word_count(text_lines(spark, tables_dir))


def most_frequent_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent token; the latest last occurrence wins ties."""
    return wordcount.most_frequent_word(text_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of each file, weighed by its count there and by how few files have it."""
    return wordcount.file_keywords(text_lines(spark, tables_dir))


# Expected results in DuckDB SQL.  Tokens: split at single spaces after
# dropping trailing spaces; '' gives one empty token, a blank line none.
_TOKENS = """
WITH l AS (
  SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
t AS (SELECT line_id, i - 1 AS pos, toks[i] AS word
      FROM (SELECT line_id, toks, unnest(range(1, len(toks) + 1)) AS i FROM l))
"""
TOKENIZE_SQL = _TOKENS + "SELECT line_id, pos, word, 1::BIGINT AS one FROM t"
BATCH_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM t GROUP BY word"
BOUNDED_STREAM_WORD_COUNT_SQL = _TOKENS + """
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM t
"""
MOST_FREQUENT_WORD_SQL = _TOKENS + """
SELECT word, count(*) AS count FROM t GROUP BY word
ORDER BY count(*) DESC, max({'l': line_id, 'p': pos}) DESC LIMIT 1
"""
FILE_KEYWORDS_SQL = """
WITH t AS (SELECT path, unnest(string_split(value, ' ')) AS word FROM text_lines),
c AS (SELECT path, word, count(*) AS count FROM t WHERE word != '' GROUP BY path, word),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word)
SELECT path, word, count, files, count * ln((SELECT count(DISTINCT path) FROM text_lines)::DOUBLE / files) AS weight
FROM c JOIN f USING (word)
"""
