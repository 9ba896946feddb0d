"""Text labels for chart points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def two_decimals(c: Column | str) -> Column:
    """A number as text with exactly two decimals, rounded half up.

    ``8.125`` gives ``"8.13"`` and ``7`` gives ``"7.00"``; null stays null.
    ``round`` rounds the decimal form of the value half up, and the format
    then shows the rounded value with two digits.
    """
    c = F.col(c) if isinstance(c, str) else c
    # format_string renders a null argument as the text "null", so nulls
    # are kept out of it.
    return F.when(c.isNotNull(), F.format_string("%.2f", F.round(c.cast("double"), 2)))


def label_for(c: Column | str, data_type: DataType) -> Column:
    """Chart label of a value: two decimals for floating point, else its text."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (DoubleType, FloatType)):
        return two_decimals(c)
    return c.cast("string")
