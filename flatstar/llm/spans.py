"""Matches of a pattern in a text as DataFrame expressions, with their places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap, or one group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def between(text: Column, pattern: str) -> Column:
    """The pieces around the matches, one more than there are matches."""
    return F.split(text, pattern, -1)


def total_length(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda n, part: n + F.length(part))
