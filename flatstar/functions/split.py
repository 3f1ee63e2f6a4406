"""Splitting composite and multi-valued cells.

Composite cells pack `code - name`; multi-valued cells join several items
with ` | `; places pack `country, district, municipality`. Splits use
`F.get`, which yields NULL for an absent piece instead of failing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_NAME_SEP = " - "
ITEM_SEP = " | "
LEVEL_SEP = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(sep: str) -> str:
    return re.escape(sep).replace("\\ ", " ")


def code_of(c: str | Column, sep: str = CODE_NAME_SEP) -> Column:
    """Text before the first separator, or the whole text without one."""
    return F.get(F.split(_col(c), _pattern(sep), 2), 0)


def name_of(c: str | Column, sep: str = CODE_NAME_SEP) -> Column:
    """Text after the first separator (it may contain more separators); NULL without one."""
    return F.get(F.split(_col(c), _pattern(sep), 2), 1)


def items(c: str | Column, sep: str = ITEM_SEP) -> Column:
    """Array of the items of a multi-valued cell, in cell order."""
    return F.split(_col(c), _pattern(sep))


def first_item(c: str | Column, sep: str = ITEM_SEP) -> Column:
    """The first item of a multi-valued cell."""
    return F.get(F.split(_col(c), _pattern(sep), 2), 0)


def level(c: str | Column, index: int, sep: str = LEVEL_SEP) -> Column:
    """Piece `index` (from 0) of a hierarchical cell; NULL when absent."""
    return F.get(F.split(_col(c), _pattern(sep)), index)
