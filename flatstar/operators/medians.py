"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.session import materialize

#: Ranges that a group's values are counted in at a time.
RANGES = 4096


def group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """(`group`, median): the middle value of each group, the lower of two.

    `value` is a whole number, `group` not null; rows without a value don't
    count. Each pass counts a group's values in ranges and goes on with the
    range that has the middle one, from its least to its greatest value. A
    task therefore keeps a few thousand counters a group, not one for each
    distinct value, and neither values nor groups are sorted. Two or three
    passes are usual, six the most for values of 64 bits.
    """
    v = F.col(value)
    middle = F.ceil(F.count(v) / 2).alias("rank")
    open_ = materialize(values.filter(v.isNotNull()).groupBy(group).agg(F.min(v).alias("low"), F.max(v).alias("high"), middle))
    done = [open_.filter("low = high")]
    so_far = Window.partitionBy(group).orderBy("range")
    while not (left := open_.filter("low < high")).isEmpty():
        # Integer division, so that no value loses digits.
        place = F.expr(f"(`{value}` - low) div ((high - low) div {RANGES} + 1)")
        inside = values.join(left, group).filter(v.between(F.col("low"), F.col("high")))
        counts = inside.groupBy(group, place.alias("range")).agg(
            F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"), F.first("rank").alias("rank")
        )
        counts = counts.withColumn("until", F.sum("n").over(so_far)).filter("rank > until - n and rank <= until")
        open_ = materialize(counts.select(group, "low", "high", (F.col("rank") - F.col("until") + F.col("n")).alias("rank")))
        done.append(open_.filter("low = high"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.select(group, F.col("low").alias("median"))
