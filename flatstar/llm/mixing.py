"""Mix sources to target weights, repeating none too often.

The words of the mix are shared out by weight. A source can give at most
`max_epochs` times its own words; what it can't take goes to the others by
weight until no share is above its limit. That is water filling: with sources
ordered by limit per weight, one running sum gives the common level.

A target is met with whole repetitions of the source and one more copy of some
documents, those whose seeded hash is at or below the source's cutoff. Finding
the cutoff takes word counts by source and hash range, then the documents of
one range in 4,096; no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.words import WORD
from flatstar.session import materialize
from flatstar.sources.tables import read_table

SHARE = 1.5
MAX_EPOCHS = 2
WEIGHTS = (5, 2, 1)
SEED = 11


def sized(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, source, size (words) and place (the seeded hash of id and text) of each row."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"), _place(seed).alias("place"))


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def weighted(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, weight): the sources by name, null last, weigh `weights` in turn."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double"))


def with_targets(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's target in words to (source, source_size, weight)."""
    limit, everything = F.col("source_size") * max_epochs, Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda x: F.coalesce(F.sum(x).over(before), F.lit(0.0))
    total = F.sum("source_size").over(everything) * share
    level = F.try_divide(total - so_far(limit), F.sum("weight").over(everything) - so_far(F.col("weight")))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def with_cutoffs(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `whole` (repetitions of every document) and `cutoff` (highest place that gets one more copy, or null)."""
    targets = targets.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = materialize(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    span = F.shiftright("place", 52)
    spans = sizes.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("span"))
    named = targets.select(F.col("source").alias("of"), "rest")
    last = (
        spans.withColumn("upto", running).join(named, F.col("source").eqNullSafe(F.col("of")))
        .filter((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select("of", F.col("span").alias("last_span"), (F.col("rest") - F.col("upto") + F.col("words")).alias("open"))
    )
    # Of the span in which the target falls, take places as long as that brings the sum nearer to it.
    inside = sizes.join(last, F.col("source").eqNullSafe(F.col("of")) & (span == F.col("last_span")))
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    inside = inside.select("of", "last_span", "place", (upto - F.col("size") / 2 <= F.col("open")).alias("taken"))
    below = F.shiftleft(F.col("last_span"), 52) - 1
    cutoffs = inside.groupBy("of", "last_span").agg(F.max(F.when(F.col("taken"), F.col("place"))).alias("place"))
    cutoffs = cutoffs.select("of", F.coalesce("place", below).alias("cutoff"))
    # Written, the plan has a known size, so Spark can tell whether it is small enough to be sent to all tasks.
    return materialize(targets.join(cutoffs, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"))


def _mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """`rows` (with source and place) with their source's plan and `copies`."""
    plan = plan.withColumnRenamed("source", "of")
    more = F.coalesce((F.col("place") <= F.col("cutoff")).cast("int"), F.lit(0))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("copies", (F.col("whole") + more).cast("int"))


def mix(documents: DataFrame) -> DataFrame:
    """`documents` with each row as often as the mix takes it.

    Rows of a null source form a source of their own. Rows without words take
    part like others. Rows that are equal in id and text get equal copies.
    """
    sizes = materialize(sized(documents))
    plan = with_cutoffs(with_targets(weighted(sizes)), sizes).select("source", "whole", "cutoff")
    rows = documents.select(F.struct("*").alias("row"), "source", _place(SEED).alias("place"))
    return _mixed(rows, plan).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = materialize(sized(read_table(spark, data_dir, "documents")))
    plan = with_cutoffs(with_targets(weighted(sizes)), sizes)
    return _mixed(sizes, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
