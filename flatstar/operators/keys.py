"""Surrogate keys numbered by first appearance, and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the number of ordering buckets; the bucket table, which is
# broadcast, therefore never has more rows than this.
MAX_BUCKETS = 4096


def number_by_first_seen(
    df: DataFrame,
    cols: Sequence[str],
    order: Sequence[str],
    id_name: str,
) -> DataFrame:
    """Distinct `cols` tuples numbered 1..n by their first occurrence.

    NULL equals NULL when tuples are compared (grouping semantics). `order`
    lists the columns that define occurrence order; the first must be a long
    (the row's file position), the rest break ties within a row (such as an
    item position). Returns `id_name` followed by `cols`.

    No global window is used: members are grouped (a partial aggregation, so a
    hot member costs one row per task), bucketed by ranges of their first
    position, numbered within each bucket, and shifted by the cumulative count
    of earlier buckets. The bucket table has at most MAX_BUCKETS rows, so
    broadcasting it is safe at any scale; a bucket holds at most as many
    members as its position range is wide.
    """
    seq = order[0]
    # Bucket width from the position range, as scalar subqueries evaluated
    # with the plan (merged into one scan), so no job runs while planning.
    lo = F.coalesce(df.select(F.min(seq)).scalar(), F.lit(0))
    hi = F.coalesce(df.select(F.max(seq)).scalar(), F.lit(0))
    width = F.greatest(F.lit(1), F.ceil((hi - lo + F.lit(1)) / F.lit(MAX_BUCKETS)))
    first = F.min(F.struct(*order)) if len(order) > 1 else F.min(seq)
    members = df.groupBy(*cols).agg(first.alias("_first"))
    first_seq = F.col("_first")[seq] if len(order) > 1 else F.col("_first")
    members = members.withColumn("_bucket", F.floor((first_seq - lo) / width).cast("long"))
    counts = members.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy("_first")
    numbered = members.join(F.broadcast(offsets), "_bucket").withColumn(
        id_name, (F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return numbered.select(id_name, *cols)


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    key: str,
) -> DataFrame:
    """Left many-to-one join adding `dim[key]` to `fact`, with NULL matching NULL.

    The null-safe equality still plans as an equi-join (hash or sort-merge);
    adaptive execution broadcasts the dimension when its runtime size is
    small and falls back to a shuffle join when it is not.
    """
    d = dim.select(key, *[F.col(c).alias(f"_k{i}") for i, c in enumerate(on)])
    cond = None
    for i, c in enumerate(on):
        term = fact[c].eqNullSafe(d[f"_k{i}"])
        cond = term if cond is None else cond & term
    return fact.join(d, cond, "left").drop(*[f"_k{i}" for i in range(len(on))])
