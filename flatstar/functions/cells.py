"""Missing-value tokens of flat exports.

A cell is missing when it is NULL or its whole text, compared exactly
(case-sensitive and untrimmed), is one of the tokens below. These are the
values a pandas-based loader treats as missing by default, so an export read
either way agrees on which cells are empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that mean "missing", the empty text included.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the cell is NULL or a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def as_null(c: str | Column) -> Column:
    """The cell text, or NULL when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def as_empty(c: str | Column) -> Column:
    """The cell text, or '' when it is missing."""
    c = _col(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)
