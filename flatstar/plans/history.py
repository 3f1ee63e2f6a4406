"""Every version of each contract with the time it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.functions import as_null
from flatstar.plans.stage import SEQ
from flatstar.schema import SOURCE_FIELDS
from flatstar.sources import read_table

FIELDS = [c for c in SOURCE_FIELDS if c != "idcontrato"]


def versions(rows: DataFrame) -> DataFrame:
    """The versions of each contract in `rows`, numbered from 1, valid from one row's load to the next version's.

    A row starts a version if any field differs from the contract's row just
    before it; missing values are equal. So a copy adds nothing, and a return to
    earlier values is a version of its own. The last version has no valid_to.
    All steps share one shuffle and one sort by contract and file order.
    """
    in_order = Window.partitionBy("idcontrato").orderBy(SEQ)
    cells = rows.select(as_null("idcontrato").alias("idcontrato"), SEQ, "ingested_at", F.struct(*(as_null(c).alias(c) for c in FIELDS)).alias("fields"))
    cells = cells.filter("idcontrato is not null").withColumn("before", F.lag("fields").over(in_order))
    changed = cells.filter(~F.col("before").eqNullSafe(F.col("fields")))
    return changed.select(
        "idcontrato",
        F.row_number().over(in_order).alias("version"),
        SEQ,
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
        "fields.*",
    )


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The contract rows that an export at `moment` would have had, with their row_seq."""
    known = history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return known.select(SEQ, F.col("valid_from").alias("ingested_at"), *SOURCE_FIELDS)


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions(read_table(spark, data_dir, "contract_rows"))
