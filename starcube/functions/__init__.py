"""Scalar column functions: missing values, number and flag parsing, labels."""

from starcube.functions.cleaning import (
    MAX_TEXT_LENGTH,
    MISSING_MARKERS,
    clean_text,
    is_bad_flag,
    is_bad_int,
    is_missing,
    is_too_long,
    parse_flag,
    parse_int,
)
from starcube.functions.labels import label_for, two_decimals

__all__ = [
    "MAX_TEXT_LENGTH",
    "MISSING_MARKERS",
    "clean_text",
    "is_bad_flag",
    "is_bad_int",
    "is_missing",
    "is_too_long",
    "label_for",
    "parse_flag",
    "parse_int",
    "two_decimals",
]
