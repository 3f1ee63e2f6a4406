"""Remove passages of 200 bytes or more that occur anywhere else in the corpus.

The starts of all 200-byte strings are sorted into suffix buckets, and ties are
settled by the ranks of a cover sample, so that no full suffix array is held.

* Cover sample: of each 200-byte string, the place of its smallest 64-byte gram
  (by hash). As in a difference cover, any two starts that tie for 200 bytes
  have a sample place at the same distance; chosen by content, about 1.5% of all
  places are enough. Consecutive starts that share a sample place form a run.
* Buckets: the gram at the sample place. A bucket with one run holds no repeat.
* Long ties: each run carries a rank (a 64-bit hash) of all the text its starts
  can see. Runs of equal rank repeat as a whole, which settles most copies.
* Runs at the edges of copies are cut into blocks of up to 16 starts, counted
  from the sample place. The text that all starts of a block share is its
  bucket, all they can see its rank. Blocks that stay open are compared start by start.

Buckets are counted before they are joined, so a passage that very many
documents share costs a row per task. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.session import discard, materialize
from flatstar.sources.tables import read_table

LENGTH = 200
GRAM = 64
BLOCK = 16
PIECE = 1 << 20  # places are kept in 20 bits, so longer texts are read piece by piece

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(PIECE - 1)
_VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substring of up to `PIECE` bytes, from one running sum."""

    def __init__(self, text: bytes):
        values = _VALUES[np.frombuffer(text, np.uint8)] * _UP[: len(text)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start] + (end - start).astype(np.uint64))


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Pieces that overlap so that each 200-byte string lies in one, and where they begin."""
    step = PIECE - LENGTH
    for offset in range(0, max(0, len(text) - LENGTH + 1), step):
        yield offset, text[offset : offset + step + LENGTH - 1]


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """start, number of starts, distance to the sample place, gram and rank of each run of a text."""
    found = [np.zeros((5, 0), np.int64)]
    for offset, piece in _pieces(text):
        hashes, count, width = Hashes(piece), len(piece) - LENGTH + 1, LENGTH - GRAM + 1
        at = np.arange(len(piece) - GRAM + 1)
        grams = hashes.of(at, at + GRAM)
        least, span = grams & ~_PLACE | at.astype(np.uint64), 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        place = (np.minimum(least[:count], least[width - span : width - span + count]) & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        end = np.append(start[1:], count)
        rank = hashes.of(start, end + LENGTH - 1)
        place = place[start]
        found.append(np.array([start + offset, end - start, place - start, grams[place].view(np.int64), rank.view(np.int64)]))
    return tuple(np.concatenate(found, axis=1))


def blocks(text: bytes, start: np.ndarray, count: np.ndarray, ahead: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """start, number of starts, shared text, seen text of each block of the given runs, and the string at each start."""
    for offset, piece in _pieces(text):
        own = (start >= offset) & (start < offset + PIECE - LENGTH)
        if not own.any():
            continue
        hashes, n = Hashes(piece), count[own]
        place = np.repeat(start[own] + ahead[own] - offset, n)
        at = np.arange(n.sum()) + np.repeat(start[own] - offset - np.cumsum(n) + n, n)
        # All starts of a block see the text from its last possible start on.
        last = place - (place - at) // BLOCK * BLOCK
        first = np.flatnonzero((np.diff(last, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
        size, begin, last = np.diff(np.append(first, len(at))), at[first], last[first]
        shared, seen = hashes.of(last, last + LENGTH - BLOCK + 1), hashes.of(begin, begin + size + LENGTH - 1)
        yield begin + offset, size, shared.view(np.int64), seen.view(np.int64), hashes.of(at, at + LENGTH).view(np.int64)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        each = [runs(_encoded(t)) for t in batch.column("text").to_pylist()]
        rows = np.repeat(batch.column("row").to_numpy(), [len(x[0]) for x in each])
        columns = (np.concatenate(x) for x in zip(*each)) if each else [np.zeros(0, np.int64)] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, *columns)], ["row", "start", "count", "ahead", "bucket", "rank"])


def _all_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text, own in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "runs"))):
            wanted = (np.array([run[c] for run in own]) for c in ("start", "count", "ahead"))
            for start, count, shared, seen, strings in blocks(_encoded(text), *wanted):
                ends = np.append(0, np.cumsum(count)).astype(np.int32)
                columns = [pa.array(x) for x in (np.full(len(start), row), start, count, shared, seen)]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(strings)))
                yield pa.RecordBatch.from_arrays(columns, ["row", "start", "count", "bucket", "rank", "strings"])


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        out = []
        for text, own in zip(texts.to_pylist(), repeats.to_pylist()):
            data = np.frombuffer(_encoded(text), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for run in own or []:
                change[run["start"]] += 1
                change[run["start"] + run["count"] + LENGTH - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append({"n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
        yield pa.array(out, pa.struct({"n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))


def _by_rank(found: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose rank repeats in their bucket, and rows to compare more closely.

    The latter are one row of each rank, from buckets where several ranks meet and one is single.
    """
    first = F.min(F.struct("row", "start", *keep)).alias("first")
    ranks = materialize(found.groupBy("bucket", "rank").agg(F.count(F.lit(1)).alias("n"), first))
    whole = found.join(ranks.filter("n > 1").select("bucket", "rank"), ["bucket", "rank"]).select("row", "start", "count")
    mixed = ranks.groupBy("bucket").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("ranks")).filter("least = 1 and ranks > 1")
    return whole, ranks.join(materialize(mixed.select("bucket")), "bucket").select("first.*")


def _twice(found: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs again. The keys are written first, so that Spark can split a hot one in the join."""
    return found.join(materialize(found.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key)), key)


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of `documents` (doc_id, text).

    Every byte is removed that lies in a 200-byte string which also starts
    elsewhere, in the same text or another; kept holds the other bytes. Texts
    of under 200 bytes stay whole, null counts as empty. Repeated rows repeat
    each other, so nothing is left of the long ones. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    found = materialize(texts.filter(F.octet_length("text") >= LENGTH).select("row", "text").mapInArrow(
        _all_runs, "row bigint, start bigint, count bigint, ahead bigint, bucket bigint, rank bigint"))
    shared = materialize(_twice(found, "bucket"))
    discard(found)
    whole_runs, open_runs = _by_rank(shared, "count", "ahead")
    open_runs = materialize(open_runs.groupBy("row").agg(F.collect_set(F.struct("start", "count", "ahead")).alias("runs")))
    parts = materialize(texts.select("row", "text").join(open_runs, "row").mapInArrow(
        _all_blocks, "row bigint, start bigint, count bigint, bucket bigint, rank bigint, strings array<bigint>"))
    whole_blocks, open_blocks = _by_rank(parts)
    strings = materialize(parts.select("row", "start", "strings").join(open_blocks, ["row", "start"]).select(
        "row", "start", F.posexplode("strings").alias("after", "string")))
    single = _twice(strings, "string").select("row", (F.col("start") + F.col("after")).alias("start"), F.lit(1).cast("long").alias("count"))
    repeats = whole_runs.unionByName(whole_blocks).unionByName(single)
    repeats = materialize(repeats.groupBy("row").agg(F.collect_set(F.struct("start", "count")).alias("repeats")))
    discard(shared, open_runs, parts, strings)
    cut = F.arrow_udf(_cut, "n_removed bigint, n_spans bigint, kept binary")
    return texts.join(repeats, "row", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut("text", "repeats").alias("cut")
    ).select("doc_id", "n_bytes", "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document, and a digest of what stays."""
    rest = without_repeats(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
