"""Parsing of raw click lines and decoding of message payloads.

A click line is ``user url timestamp`` with one separator (a single space by
default).  The rules follow a plain ``split`` followed by ``Long.valueOf`` of
the trimmed third field:

* fields are cut at every occurrence of the separator, so a doubled
  separator yields an empty field;
* the line needs at least three fields; later fields are ignored;
* the third field, stripped of leading and trailing characters up to U+0020,
  must be an optional sign and ASCII digits within the signed 64-bit range;
* user and url are kept verbatim.

Everything here is a built-in expression; malformed input never raises, it
yields ``ok = false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import split_fields

# Characters removed by a Java-style trim(): every code point up to U+0020.
_TRIMMED_NUMBER = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_millis(field: Column | str) -> Column:
    """The trimmed field as a BIGINT, or null when it is not a plain integer."""
    return _to_long(F.regexp_extract(_col(field), _TRIMMED_NUMBER, 1))


def _to_long(digits: Column) -> Column:
    # try_cast returns null on overflow; the regular expression above has
    # already rejected decimals, exponents and anything but ASCII digits.
    return F.when(digits == F.lit(""), F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def parse_click_line(line: Column | str, sep: str = " ") -> Column:
    """Parse one click line into ``struct<ok, user, url, timestamp>``.

    When the line does not parse, ``ok`` is false and the three fields are
    null.  A null line does not parse.
    """
    line = _col(line)
    # Only the first three fields matter, so at most four pieces are cut.
    parts = split_fields(line, sep, 4)
    has_three = F.size(parts) >= F.lit(3)
    millis = F.when(has_three, parse_millis(F.get(parts, 2)))
    ok = F.coalesce(line.isNotNull() & has_three & millis.isNotNull(), F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.get(parts, 0)).alias("user"),
        F.when(ok, F.get(parts, 1)).alias("url"),
        F.when(ok, millis).alias("timestamp"),
    )


def decode_utf8(payload: Column | str) -> Column:
    """Decode a binary payload as UTF-8 text.

    Invalid byte sequences become U+FFFD, following the Unicode practice of one
    replacement per maximal ill-formed subpart; a null payload stays null.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))
