"""flatstar: turn flat, dirty record exports into validated star schemas on Spark.

The package reads delimited text exports and cell tables, splits composite and
multi-valued fields, deduplicates deterministically by file order, builds
dimension, bridge and fact tables with reproducible keys, checks keys and
dependencies, exports the result and serves dashboard measures and SQL over it.
Everything is expressed as DataFrame plans so Catalyst and adaptive execution
choose the physical strategy.
"""

from flatstar.schema import SOURCE_FIELDS

__all__ = ["SOURCE_FIELDS"]
