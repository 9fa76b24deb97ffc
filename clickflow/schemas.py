"""Schemas of the records the jobs exchange.

Inputs are always read with explicit column lists; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One received click: arrival order, user, page and event time (epoch ms).
CLICK = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# One raw line of a click log file.
CLICK_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One message in the record shape of a Kafka topic.
KAFKA_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One line of a plain-text file.
TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One integer drawn by a parallel source task.
INT_DRAW = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("value", T.IntegerType()),
])

# One 64-bit reading and the wall-clock time (epoch ms) it was taken.
READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

# A URL's view count in one event-time window (bounds in epoch ms).
URL_VIEW_COUNT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
])

TABLE_SCHEMAS = {
    "click_events": CLICK,
    "click_log": CLICK_LOG,
    "click_topic": KAFKA_RECORD,
    "text_lines": TEXT_LINE,
    "int_feed": INT_DRAW,
    "readings": READING,
}
