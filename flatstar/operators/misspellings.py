"""Join texts that differ in a few characters, without comparing all pairs.

If at most n edits turn one text into another, deleting up to n characters from
each can make them equal. So both sides are joined on all texts that deletions
lead to, and only the pairs found there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shorter(text: Column) -> Column:
    """The texts that deleting one character leads to."""
    places = F.sequence(F.lit(1), F.length(text))
    left_out = lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
    return F.when(F.length(text) > 0, F.transform(places, left_out))


def deletions(texts: DataFrame, column: str, most: int) -> DataFrame:
    """(`column`, key): each text with all texts that up to `most` deletions lead to."""
    every = level = texts.select(column, F.col(column).alias("key"))
    for _ in range(most):
        level = level.select(column, F.explode(_shorter(F.col("key"))).alias("key")).distinct()
        every = every.unionByName(level)
    return every


def similar_texts(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """(text, other, distance): texts of `left` and `right` (both with a column text) within `most` edits.

    An edit inserts, deletes or replaces one character. A text has about
    length ** most / most! keys, so very long ones are left out before, unless
    the other side has texts of that length.
    """
    a, b = left.select("text").distinct(), right.select(F.col("text").alias("other")).distinct()
    lengths = b.agg(F.min(F.length("other")).alias("least"), F.max(F.length("other")).alias("longest"))
    a = a.join(F.broadcast(lengths), F.length("text").between(F.col("least") - most, F.col("longest") + most)).select("text")
    pairs = deletions(a, "text", most).join(deletions(b, "other", most), "key").select("text", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "other", most)).filter("distance >= 0")
