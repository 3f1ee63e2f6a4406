"""Deterministic deduplication by file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the earliest whole row per key, earliest by `order` ascending.

    Planned as a row_number() = 1 filter, which Spark turns into a partial
    WindowGroupLimit before the shuffle: each map task keeps one row per key,
    so a key holding a large share of the rows still moves one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
