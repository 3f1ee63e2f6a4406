"""Staging of export cells: filled, typed, first normal form and first versions.

Input is a cell table with one row per export record: `row_seq` (file order,
unique), `source_file`, `ingested_at` and the 15 source fields as raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions import (
    as_empty,
    as_null,
    code_of,
    first_item,
    level,
    name_of,
    to_date_strict,
    to_duration,
    to_price,
)
from flatstar.operators import first_per_key
from flatstar.schema import (
    BASE_FIELDS,
    DATE_FIELDS,
    DURATION_FIELD,
    PRICE_FIELD,
    SOURCE_FIELDS,
)

SEQ = "row_seq"


def filled(rows: DataFrame) -> DataFrame:
    """Every source field with missing cells replaced by ''."""
    return rows.select(SEQ, *[as_empty(c).alias(c) for c in SOURCE_FIELDS])


def typed(c: str):
    """Typed value of source field `c`: missing cells NULL, dates, price and duration parsed."""
    v = as_null(c)
    if c in DATE_FIELDS:
        return to_date_strict(v)
    if c == PRICE_FIELD:
        return to_price(v)
    if c == DURATION_FIELD:
        return to_duration(v)
    return v


def typed_rows(rows: DataFrame) -> DataFrame:
    """One typed row per cell row, keeping row_seq and source_file; every row kept."""
    return rows.select(SEQ, "source_file", *[typed(c).alias(c) for c in SOURCE_FIELDS])


def first_normal_form(rows: DataFrame, first_place_only: bool = False, extra: dict[str, Column] | None = None) -> DataFrame:
    """One staged row per cell row: base fields, buyer and category codes, three place levels.

    Missing cells become ''. Codes are the text before the first ' - '; the
    place splits at every ', ' into its first three pieces, absent pieces NULL.
    With `first_place_only` the place is the cell's first ' | ' item, as the
    clean star keys its fact; otherwise later places stay inside the third piece.
    `extra` names further columns worked out from the filled cells.
    """
    f = filled(rows)
    place = first_item("localExecucao") if first_place_only else F.col("localExecucao")
    return f.select(
        SEQ,
        *BASE_FIELDS,
        code_of("adjudicante").alias("idAdjudicante_FK"),
        code_of("cpv").alias("CodigoCPV_FK"),
        level(place, 0).alias("Pais"),
        level(place, 1).alias("Distrito"),
        level(place, 2).alias("Concelho"),
        *[value.alias(name) for name, value in (extra or {}).items()],
    )


def first_versions(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed first version of each contract whose id is present.

    For each distinct non-missing idcontrato, its lowest-row_seq row, typed.
    Only `columns` (all source fields by default) travel through the shuffle.
    """
    keep = columns if columns is not None else SOURCE_FIELDS
    need = list(dict.fromkeys(["idcontrato", *keep]))
    present = rows.select(SEQ, *need).filter(as_null("idcontrato").isNotNull())
    first = first_per_key(present, ["idcontrato"], [SEQ])
    return first.select(SEQ, *[typed(c).alias(c) for c in need])


def buyer_code(c: str = "adjudicante"):
    """Buyer code of a cell, NULL when the cell is missing."""
    return code_of(as_null(c))


def after_code(c: str):
    """Text after the first ' - ' of a cell, NULL when missing or without a separator."""
    return name_of(as_null(c))
