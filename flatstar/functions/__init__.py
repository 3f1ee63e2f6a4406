"""Column expressions: missing-value handling, splitting, typing and text repair."""

from flatstar.functions.cells import MISSING_TOKENS, as_empty, as_null, is_missing
from flatstar.functions.split import (
    code_of,
    first_item,
    items,
    level,
    name_of,
)
from flatstar.functions.typed import to_date_strict, to_duration, to_price
from flatstar.functions.encoding import repair_mojibake

__all__ = [
    "MISSING_TOKENS",
    "as_empty",
    "as_null",
    "is_missing",
    "code_of",
    "name_of",
    "first_item",
    "items",
    "level",
    "to_date_strict",
    "to_duration",
    "to_price",
    "repair_mojibake",
]
