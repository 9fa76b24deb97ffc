"""Stateless click and text transformations.

Every operator here is a projection, a filter or a row expansion expressed
with built-in column expressions.  They work unchanged on tables and on
streams, pass the arrival key (``seq`` or ``line_id``) through, and compile into
one whole-stage-codegen span with the scan (filters reach the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.render import event_review_text, null_text
from clickflow.functions.text import tokens


def project_user(clicks: DataFrame) -> DataFrame:
    """``seq, user``: every click mapped to its user; duplicates stay."""
    return clicks.select("seq", "user")


def pair_with_one(clicks: DataFrame) -> DataFrame:
    """``seq, user, one``: the user as key with the weight 1."""
    return clicks.select("seq", "user", F.lit(1).cast("bigint").alias("one"))


def filter_user(clicks: DataFrame, name: str) -> DataFrame:
    """Clicks whose user equals ``name`` exactly (case and spaces matter)."""
    return clicks.where(F.col("user") == F.lit(name))


def exclude_user(clicks: DataFrame, name: str) -> DataFrame:
    """Clicks of every non-null user other than ``name`` (exact comparison)."""
    return clicks.where(F.col("user") != F.lit(name))


def flatten_fields(clicks: DataFrame) -> DataFrame:
    """``seq, pos, value``: three strings per click (user, url, timestamp)."""
    fields = F.array(F.col("user"), F.col("url"), F.col("timestamp").cast("string"))
    return clicks.select("seq", F.posexplode(fields).alias("pos", "value")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "value")


def tokenize(lines: DataFrame, line: str = "value", key: str = "line_id") -> DataFrame:
    """``line_id, pos, word, one``: one row per token of every line.

    Tokens are cut at single spaces (see :func:`clickflow.functions.tokens`).
    """
    return lines.select(key, F.posexplode(tokens(line)).alias("pos", "word")).select(
        key, F.col("pos").cast("int").alias("pos"), "word", F.lit(1).cast("bigint").alias("one"))


def conditional_messages(talker: str, echo: str) -> Column:
    """The messages one click produces, as an array in emission order.

    A click by ``talker`` first gives ``'<user> clicks <url>'``; a click by
    ``echo`` first gives the user name twice; every click then gives its
    EventReview text.  A null user matches neither name.
    """
    user, url = F.col("user"), F.col("url")
    record = event_review_text(user, url, F.col("timestamp"))
    said = F.concat(null_text(user), F.lit(" clicks "), null_text(url))
    return (
        F.when(user == F.lit(talker), F.array(said, record))
        .when(user == F.lit(echo), F.array(user, user, record))
        .otherwise(F.array(record))
    )


def conditional_emit(clicks: DataFrame, talker: str, echo: str) -> DataFrame:
    """``seq, pos, value``: zero to two extra messages, then the record text."""
    return clicks.select("seq", F.posexplode(conditional_messages(talker, echo))
                         .alias("pos", "value")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "value")


def connect_streams(ints: DataFrame, longs: DataFrame, *,
                    int_text: Column | None = None, long_text: Column | None = None,
                    int_label: str = "int", long_label: str = "long") -> DataFrame:
    """``source, seq, value``: two differently typed inputs merged as text.

    Each side is mapped by its own expression (decimal text by default) and
    the two are concatenated (UNION ALL): nothing is matched or removed, and
    the interleaving is free.  Works for tables and for streams.
    """
    left = ints.select(F.lit(int_label).alias("source"), "seq",
                       (int_text if int_text is not None
                        else F.col("value").cast("string")).alias("value"))
    right = longs.select(F.lit(long_label).alias("source"), "seq",
                         (long_text if long_text is not None
                          else F.col("value").cast("string")).alias("value"))
    return left.unionByName(right)
