"""Splitting lines into fields and tokens.

The split rule is the one of ``String.split`` on the JVM: leading and inner
empty fields are kept, trailing empty fields are dropped.  Consequences:

* ``""`` gives ``[""]`` (one empty field),
* a line made only of separators gives ``[]``,
* anything else is right-trimmed of the separator and split at every
  separator, so ``" a"`` gives ``["", "a"]`` and ``"a  b"`` gives
  ``["a", "", "b"]``.

Only the given one-character separator splits; tabs, carriage returns and
other spaces stay inside fields.  Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = " "


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _separator_pattern(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError(f"separator must be exactly one character, got {sep!r}")
    # A backslash before a non-alphanumeric character quotes it in a Java regex.
    return sep if sep.isalnum() else "\\" + sep


def split_fields(col: Column | str, sep: str = WORD_SEPARATOR) -> Column:
    """Split a string column at ``sep`` with the JVM rule (null stays null)."""
    pattern = _separator_pattern(sep)
    line = _column(col)
    trimmed = F.rtrim(line, F.lit(sep))
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def tokens(col: Column | str) -> Column:
    """The space-separated tokens of a line; a null line has no tokens."""
    return split_fields(col, WORD_SEPARATOR)


def token_count(col: Column | str) -> Column:
    """Number of tokens of a line, or null for a null line."""
    line = _column(col)
    return F.when(line.isNull(), F.lit(None).cast("long")).otherwise(F.size(tokens(line)).cast("long"))
