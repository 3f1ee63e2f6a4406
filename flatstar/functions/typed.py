"""Strict typing of date, price and duration cells.

Each rule accepts one exact text form and gives NULL for anything else, so a
value is never guessed: dates must be `yyyy-MM-dd` naming a real day, prices
an optional '-' and digits with an optional '.' fraction (rounded half away
from zero to cents), durations digits with an optional all-zero fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PRICE_FORM = r"^-?[0-9]+(\.[0-9]+)?\z"
DURATION_FORM = r"^[0-9]+(\.0+)?\z"

PRICE_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_strict(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(DATE_FORM), F.try_to_date(c, "yyyy-MM-dd"))


def to_price(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(PRICE_FORM), c.try_cast(PRICE_TYPE))


def to_duration(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(DURATION_FORM), F.get(F.split(c, r"\."), 0).try_cast("bigint"))
