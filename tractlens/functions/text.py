"""Column expressions for cleaning text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters trimmed from text values.
WHITESPACE = " \t\n\r\f"


def trimmed(col: str | Column) -> Column:
    """Trim surrounding white space (space, tab, newline, carriage return, form feed); empty becomes null.

    ``btrim`` with an explicit character set strips tabs and newlines too, and
    is far cheaper per row than a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def normalized_name(col: str | Column) -> Column:
    """Trim, collapse runs of white space to one space and upper-case a party or alias name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(trimmed(c), r"\s+", " "))


def flag01(col: str | Column) -> Column:
    """Keep a 0/1 flag; any other value becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(0, 1), c).cast("int")
