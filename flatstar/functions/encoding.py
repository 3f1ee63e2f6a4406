"""Repair of text garbled by decoding UTF-8 bytes as Latin-1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_mojibake(c: str | Column) -> Column:
    """Undo a Latin-1 misreading of UTF-8 and leave sound text alone.

    A text is repaired when every character is at most U+00FF, at least one is
    not ASCII and the code points, taken as bytes, form valid UTF-8. Text with
    a character above U+00FF cannot be a misreading and is never re-encoded.
    """
    c = _col(c)
    suspect = ~c.rlike(r"[^\x00-\xff]") & c.rlike(r"[^\x00-\x7f]")
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(suspect, F.coalesce(decoded, c)).otherwise(c)
