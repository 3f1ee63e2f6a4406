"""Deal documents into shards of equal bytes, tokens and rows.

This is vector bin packing. An item's vector has its share of all bytes, tokens
and rows; a shard's has what room is left of each. Items go, the largest first,
to the shard where the dot product of both is highest, so an item full of
tokens goes where tokens are short.

Equal texts form a group and stay together, so later steps find copies side by
side. Only a group with more than a shard's share of anything is split, into
parts the size of a bundle. Bundles are groups too small to matter by
themselves, put together by hash, so that a few thousand items are packed
however many documents there are. Where a document belongs follows from its
text and id and a table of these items; no text is shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.words import WORD
from flatstar.session import materialize
from flatstar.sources.tables import read_table

SHARDS = 16
#: Bundles for each shard. A group as large as a bundle is an item by itself.
BUNDLES = 256
#: How much room for bytes, tokens and rows counts. Bytes come first: they decide how long a shard takes to read.
WEIGHTS = (16, 1, 1)
#: Ranges in which the documents of a shard are numbered.
RANGES = 1024

_MEASURES = ["size", "tokens", "rows"]


def pack(vectors: np.ndarray, shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The shard of each item: the largest items first, each to the highest weighted dot product with the room left."""
    shares = vectors / np.maximum(vectors.sum(axis=0), 1)
    room = np.full((shards, vectors.shape[1]), 1 / shards)
    place = np.zeros(len(vectors), np.int32)
    for item in np.argsort(-shares.max(axis=1), kind="stable"):
        place[item] = np.argmax(room @ (shares[item] * weights))
        room[place[item]] -= shares[item]
    return place


def measured(documents: DataFrame, tokens: Column | None = None) -> DataFrame:
    """(doc_id, size, tokens, rows, text_crc32, group) of each row."""
    text = F.coalesce("text", F.lit(""))
    tokens = F.regexp_count(text, F.lit(WORD)) if tokens is None else tokens
    return documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), tokens.cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    )


class Plan:
    """Where each group and bundle of `rows` (from `measured`) goes."""

    def __init__(self, rows: DataFrame, shards: int = SHARDS):
        self.bundles = shards * BUNDLES
        groups = rows.groupBy("group").agg(*(F.sum(m).alias(m) for m in _MEASURES))
        totals = groups.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in _MEASURES)).first()
        share = F.greatest(*(F.col(m) / max(totals[m], 1) for m in _MEASURES))
        # There are at most three times as many of these groups, and of their parts, as bundles.
        large = groups.select("group", share.alias("share")).filter(F.col("share") * self.bundles >= 1)
        self.large = F.broadcast(materialize(large.select("group", F.when(F.col("share") * shards > 1, F.ceil(F.col("share") * self.bundles)).otherwise(1).alias("parts"))))
        sums = self._items(rows).groupBy("item", "part").agg(*(F.sum(m).alias(m) for m in _MEASURES)).orderBy("item", "part").toArrow()
        vectors = np.stack([sums.column(m).to_numpy().astype(float) for m in _MEASURES], axis=1)
        table = sums.select(["item", "part"]).append_column("shard", [pack(vectors, shards)])
        self.places = F.broadcast(rows.sparkSession.createDataFrame(table))

    def _items(self, rows: DataFrame) -> DataFrame:
        """`rows` with their item: a large group's part, or a bundle of small groups."""
        part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(-1))
        item = F.when(F.col("parts").isNull(), F.pmod("group", F.lit(self.bundles))).otherwise(F.col("group"))
        return rows.join(self.large, "group", "left").withColumns({"item": item, "part": part}).drop("parts")

    def placed(self, rows: DataFrame) -> DataFrame:
        """`rows` (doc_id, group and others) with their shard."""
        return self._items(rows).join(self.places, ["item", "part"]).drop("item", "part")


def numbered(placed: DataFrame) -> DataFrame:
    """`placed` with `slot`: the rows of each shard numbered from 0 without gaps.

    Rows are numbered within hash ranges and moved up by what earlier ranges
    hold, so that no task sees a whole shard.
    """
    rows = placed.withColumn("range", F.pmod(F.xxhash64("doc_id", "group"), F.lit(RANGES)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))  # at most RANGES rows a shard
    offsets = offsets.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "group")) - 1
    return rows.join(F.broadcast(offsets), ["shard", "range"]).withColumn("slot", own + F.col("offset")).drop("range", "offset")


def sharded(documents: DataFrame, shards: int = SHARDS, tokens: Column | None = None) -> DataFrame:
    """(doc_id, size, tokens, text_crc32, shard, slot) of each row of `documents` (doc_id, text).

    size is the text's bytes in UTF-8 and one more; tokens are counted by
    `tokens`, or as words. Null texts count as empty. Every row gets a place;
    rows that repeat an id and text come side by side in one shard, also where
    their group is split. Other columns are ignored.
    """
    rows = materialize(measured(documents, tokens))
    placed = materialize(Plan(rows, shards).placed(rows))
    return numbered(placed).select("doc_id", "size", "tokens", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write `documents` with all their columns below `path`, one folder `shard=N` for each shard."""
    plan = Plan(materialize(measured(documents)), shards)
    own = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("group"))
    plan.placed(own).select("row.*", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of nearly equal size."""
    rows = sharded(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")
