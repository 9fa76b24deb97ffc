"""Column expressions shared by the operators: tokens, parsing, time, text forms."""

from clickflow.functions.parse import decode_utf8, parse_click_line, parse_millis
from clickflow.functions.render import (
    event_review_text,
    event_text,
    null_text,
    url_view_count_text,
)
from clickflow.functions.text import regex_literal, split_fields, tokens
from clickflow.functions.time import MIN_LONG, event_instant, ts_text, watermark_from_max

__all__ = [
    "MIN_LONG",
    "decode_utf8",
    "event_instant",
    "event_review_text",
    "event_text",
    "null_text",
    "parse_click_line",
    "parse_millis",
    "regex_literal",
    "split_fields",
    "tokens",
    "ts_text",
    "url_view_count_text",
    "watermark_from_max",
]
