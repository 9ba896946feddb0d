"""Column expressions that turn raw source text into warehouse values.

Every function here returns a ``Column`` that Spark evaluates inside
whole-stage codegen on the executors; no Python runs per row. Each function
also has a ``*_sql`` form giving the same expression as Spark SQL text.
Applied to a column name, the functions build their expression from that
text with one ``F.expr`` call, which keeps plan construction cheap when a
job cleans many columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source text that stands for a missing value: the dump's own marker, the
# marker written by the star's CSV files, and the empty string.
MISSING_MARKERS = ("\\N", "NULL", "")

# Numeric text accepted for integer columns: an optional sign, digits and an
# optional decimal fraction ("1994", "1994.0", "-3.5"). Group 1 is the
# integer part, so extracting it truncates toward zero. \z anchors at the
# very end, where $ would also accept a trailing line break.
NUMERIC_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Longest text the warehouse columns hold (VARCHAR(255)).
MAX_TEXT_LENGTH = 255


def _literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_MARKERS_SQL = ", ".join(_literal(m) for m in MISSING_MARKERS)


def is_missing_sql(name: str) -> str:
    c = _ident(name)
    return f"({c} IS NULL OR {c} IN ({_MARKERS_SQL}))"


def clean_text_sql(name: str) -> str:
    c = _ident(name)
    return f"CASE WHEN {c} IN ({_MARKERS_SQL}) THEN NULL ELSE {c} END"


def parse_int_sql(name: str) -> str:
    return f"try_cast(regexp_extract({_ident(name)}, {_literal(NUMERIC_TEXT)}, 1) AS INT)"


def parse_flag_sql(name: str) -> str:
    c = _ident(name)
    return f"CASE WHEN {c} = '1' THEN true WHEN {c} = '0' THEN false END"


def is_bad_int_sql(name: str) -> str:
    return f"(NOT {is_missing_sql(name)} AND {parse_int_sql(name)} IS NULL)"


def is_bad_flag_sql(name: str) -> str:
    return f"(NOT {is_missing_sql(name)} AND {_ident(name)} NOT IN ('0', '1'))"


def is_too_long_sql(name: str, limit: int = MAX_TEXT_LENGTH) -> str:
    return f"coalesce(char_length({_ident(name)}) > {limit}, false)"


def is_missing(name: str) -> Column:
    """True when the value is null or one of the missing-value markers."""
    return F.expr(is_missing_sql(name))


def clean_text(name: str) -> Column:
    """The text unchanged, or null when it is a missing-value marker.

    Case, spaces and Unicode form are kept exactly.
    """
    return F.expr(clean_text_sql(name))


def parse_int(name: str) -> Column:
    """Integer value of year or minute text, truncated toward zero.

    ``"1994"`` and ``"1994.0"`` give 1994, ``"-2.5"`` gives -2. Missing
    markers, other text (``"90 min"``) and values beyond the integer range
    give null.
    """
    return F.expr(parse_int_sql(name))


def parse_flag(name: str) -> Column:
    """Boolean of a ``0``/``1`` flag; anything else, missing or junk, is null."""
    return F.expr(parse_flag_sql(name))


def is_bad_int(name: str) -> Column:
    """True for a present value that does not convert to an integer."""
    return F.expr(is_bad_int_sql(name))


def is_bad_flag(name: str) -> Column:
    """True for a present value that is neither ``0`` nor ``1``."""
    return F.expr(is_bad_flag_sql(name))


def is_too_long(name: str, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True for text longer than ``limit`` characters (not bytes)."""
    return F.expr(is_too_long_sql(name, limit))
