"""Relational operators the star builders compose."""

from flatstar.operators.dedup import first_per_key
from flatstar.operators.keys import number_by_first_seen, lookup_key

__all__ = ["first_per_key", "number_by_first_seen", "lookup_key"]
