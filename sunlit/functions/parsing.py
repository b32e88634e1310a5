"""Numeric parsing of measurement cells.

A text cell is a number when, after trimming surrounding white space, it is
an optionally signed decimal with an optional fraction and an optional
exponent.  Everything else (junk words, ``NaN``, ``inf``, ``1_000``, ``1d``,
the empty string) is missing.  NaN in a double column is missing too, so
that Spark never orders or aggregates a NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# A signed decimal with optional fraction and exponent, e.g. -1.5, .5, 1e3, 1.0123e+03.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def trimmed(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_number_text(col: Column) -> Column:
    """Parse a text column into a double; unparsable text becomes null."""
    t = trimmed(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def null_nan(col: Column) -> Column:
    """Turn NaN into null in a double column."""
    return F.nanvl(col, F.lit(None).cast("double"))


def to_measurement(col: Column, dtype: DataType) -> Column:
    """Coerce one measurement column of the given source type into a double."""
    if isinstance(dtype, StringType):
        return parse_number_text(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        return null_nan(col.cast("double"))
    return col.cast("double")


def unparsable(col: Column, dtype: DataType) -> Column:
    """True where a non-null source cell parses to null."""
    if isinstance(dtype, StringType):
        return col.isNotNull() & parse_number_text(col).isNull()
    return F.lit(False)
