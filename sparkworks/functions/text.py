"""Column expressions for raw text: byte-order marks, splitting and
tokenising, strict integer parsing, and first lines.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Separators of the whitespace tokeniser: space, tab, LF, CR and form feed.
WHITESPACE_SEPARATORS = "[ \t\n\r\f]+"

# A decimal integer, optionally signed, with spaces around it allowed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text) -> Column:
    """Drop one leading U+FEFF."""
    t = _col(text)
    return F.when(t.startswith(BOM), F.substring(t, 2, 1 << 30)).otherwise(t)


def whitespace_tokens(text) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF.

    Case, punctuation and other Unicode are kept; no empty tokens.
    """
    return F.array_remove(F.split(_col(text), WHITESPACE_SEPARATORS, -1), "")


def split_drop_trailing(text, sep: str) -> Column:
    """Split on each single ``sep`` (literal text); leading and
    inner empty fields stay, trailing empty fields are dropped.  Text made
    only of separators gives an empty array and empty text gives ``['']``.
    """
    t = _col(text)
    escaped = "".join("\\" + c if c in r".$|()[]{}^?*+\\" else c for c in sep)
    stripped = F.when(t.endswith(sep), F.regexp_replace(t, f"(?:{escaped})+$", "")).otherwise(t)
    return (F.when(t == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, escaped, -1)))


def one_line(text) -> Column:
    """Text without line breaks: LF, CR and backslash written as ``\\n``,
    ``\\r`` and ``\\\\``."""
    t = F.replace(_col(text), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(t, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def strict_long(text) -> Column:
    """Parse a decimal integer (sign and surrounding spaces allowed) into a
    BIGINT; anything else, including values outside BIGINT, gives null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("bigint"))


def is_blank(text) -> Column:
    """True for empty or whitespace-only text, Unicode spaces included."""
    return ~_col(text).rlike(r"\P{javaWhitespace}")


def null_if_empty(text) -> Column:
    t = _col(text)
    return F.when(t != F.lit(""), t)


def first_line(text) -> Column:
    """Text up to, not including, the first LF or CR."""
    return F.regexp_extract(_col(text), r"^[^\r\n]*", 0)


def utf8_bytes(text) -> Column:
    """Text encoded as UTF-8 bytes (cell values travel as bytes)."""
    return F.encode(_col(text), "UTF-8")


def utf8_text(data) -> Column:
    """UTF-8 bytes decoded back to text."""
    return F.decode(_col(data), "UTF-8")
