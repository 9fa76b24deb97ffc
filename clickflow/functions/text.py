"""Text column expressions: tokenising lines and splitting delimited records.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a regular-expression meaning, escaped when a separator is
# turned into the pattern that Spark's split() expects.
_REGEX_META = set("\\^$.|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in text)


def tokens(line: Column | str) -> Column:
    """Split a line into tokens at every single space.

    Follows the rules of a plain ``String.split(" ")``:

    * only U+0020 separates; tabs and no-break spaces are part of tokens;
    * trailing empty tokens are dropped, leading and inner ones stay
      (``"a  b"`` gives ``a, "", b`` and ``" a"`` gives ``"", a``);
    * an empty line gives one empty token, a line of only spaces none.

    ``rtrim`` strips trailing U+0020 only, which is exactly the set of trailing
    empty tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def split_fields(line: Column | str, sep: str = " ", limit: int = -1) -> Column:
    """Split ``line`` at every occurrence of the literal separator ``sep``."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, regex_literal(sep), limit)
