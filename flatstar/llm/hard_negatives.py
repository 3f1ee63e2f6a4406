"""Hard negatives: rows of another label that score nearly as high as a positive.

The index is an inverted multi-index. A vector's two halves each get the
nearest of a few centres, and the pair of centres is its cell. The score of a
query with any row of a cell is at most the sum of two bounds, one per half:
its score with the centre plus its length times the centre's radius. A heap
visits the cells by falling bound. It stops when a window is certified: no
cell left can hold a row that belongs to its best.

When to stop is known beforehand. The sample that the centres are fitted on is
searched first, and what it holds already limits how low the best can be. So
each query is sent once, to just the cells that it needs, and the result is
exact. How much this saves depends on the vectors: among clustered ones most
cells are left out, among evenly spread ones nearly none.

Cells with many rows are dealt into blocks. A block is held in memory while the
queries pass by as a stream, so neither hot cells nor many queries fill it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores this many percent of the positive.
LOWEST, HIGHEST = 30, 90
#: Rows that the centres are fitted on, at most.
SAMPLE = 4096
CELL_ROWS = 4096
MOST_CENTRES = 64
BLOCK_ROWS = 16_384
#: Queries that are scored at once.
STEP = 32

_NONE = np.iinfo(np.int64).min
_MOST = 2**63 - 1


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors: in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the `k` highest scores of each line, ties by smaller id; `_NONE` never counts."""
    least = np.partition(scores, -k, axis=1)[:, [-k]] if scores.shape[1] > k else _NONE
    line, column = np.nonzero((scores >= least) & (scores != _NONE))
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[first], column[first]


def centres(vectors: np.ndarray, n: int, turns: int = 10) -> np.ndarray:
    """`n` centres of the vectors by k-means, begun with evenly spaced rows."""
    found = vectors[np.linspace(0, len(vectors) - 1, n).astype(int)].astype(float)
    for _ in range(turns):
        own = nearest(vectors, found)[0]
        for c in np.unique(own):
            found[c] = vectors[own == c].mean(axis=0)
    return found


def nearest(vectors: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each vector and the distance to it."""
    own = (np.square(found).sum(axis=1) - 2 * vectors @ found.T).argmin(axis=1)
    return own, np.linalg.norm(vectors - found[own], axis=1)


def cells_down_to(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[int]:
    """Cells by falling sum of their halves' bounds, as long as it reaches `limit`."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap and -heap[0][0] >= limit:
        _, i, j = heappop(heap)
        yield int(a[i] * len(second) + b[j])
        for x, y in [(i, j + 1)] + [(i + 1, 0)] * (j == 0):
            if x < len(a) and y < len(b):
                heappush(heap, (-(first[a[x]] + second[b[y]]), x, y))


def _windowed(scores: np.ndarray, ids, labels, queries: dict[str, np.ndarray], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """One line of scores for each window of each query, `_NONE` outside, and each line's query."""
    own = labels == queries["label"][:, None]
    fits = own & (ids != queries["id"][:, None]) if same else ~own
    query = np.repeat(np.arange(len(scores)), queries["low"].shape[1])
    lines = scores[query]
    low, high = (queries[x].reshape(-1, 1) for x in ("low", "high"))
    return np.where(fits[query] & (lines >= low) & (lines <= high), lines, _NONE), query


class Index:
    """Rows (id, label, v) by cell, with what is needed to find the cells that a query must visit."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        self.sample = [sample.column(c).combine_chunks() for c in ("id", "label", "v")]
        self.sample = [self.sample[0].to_numpy(), self.sample[1].to_numpy(), _matrix(self.sample[2])]
        n = min(MOST_CENTRES, max(1, len(self.sample[0])), int(np.ceil(np.sqrt(rows.count() / CELL_ROWS))) + 1)
        vectors = self.sample[2]
        self.half = half = vectors.shape[1] // 2
        books = [centres(part, n) for part in (vectors[:, :half], vectors[:, half:])] if len(vectors) else []

        def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                v = _matrix(batch)
                (a, near_a), (b, near_b) = (nearest(part, book) for part, book in zip((v[:, :half], v[:, half:]), books)) if len(v) else [[np.zeros(0)] * 2] * 2
                cells = [pa.array(x, t) for x, t in ((a * n + b, pa.int32()), (near_a, pa.float64()), (near_b, pa.float64()))]
                yield pa.StructArray.from_arrays(cells, ["cell", "near_a", "near_b"])

        placed = F.arrow_udf(place, "cell int, near_a double, near_b double")(F.col("v"))
        placed = materialize(rows.withColumn("at", placed).select("id", "label", "v", "at.*"))
        # One row per cell, so at most MOST_CENTRES squared.
        sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("near_a").alias("a"), F.max("near_b").alias("b")).toArrow().to_pydict()
        radii = np.zeros((2, n))
        for cell, a, b in zip(sizes["cell"], sizes["a"], sizes["b"]):
            radii[0, cell // n] = max(radii[0, cell // n], a)
            radii[1, cell % n] = max(radii[1, cell % n], b)
        self.books, self.radii = books, radii
        blocks = [(cell, -(-rows // BLOCK_ROWS)) for cell, rows in zip(sizes["cell"], sizes["n"])]
        self.blocks = F.broadcast(self.spark.createDataFrame(blocks, "cell int, blocks int"))
        self.rows = placed.join(self.blocks, "cell").select("cell", F.pmod(F.xxhash64("id", "v"), F.col("blocks")).cast("int").alias("block"), "id", "label", "v")

    def _cells(self, k: int, same: bool) -> Column:
        """The cells that a query must visit for the best `k` rows of each of its windows."""
        shared = self.spark.sparkContext.broadcast((self.sample, self.books, self.radii, self.half))

        def visit(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            (ids, labels, vectors), books, radii, half = shared.value
            for batch in batches:
                queries = _queries(*batch)
                cells: list[list[int]] = []
                for start in range(0, len(batch[0]), STEP):
                    some = {name: x[start : start + STEP] for name, x in queries.items()}
                    lines, query = _windowed(products(some["v"], vectors), ids, labels, some, same)
                    known = np.partition(lines, -k, axis=1)[:, -k] if lines.shape[1] >= k else np.full(len(lines), _NONE)
                    limits = np.maximum(known, some["low"].reshape(-1)).astype(float)
                    limit = np.full(len(some["v"]), np.inf)
                    np.minimum.at(limit, query, limits)
                    parts = some["v"][:, :half].astype(float), some["v"][:, half:].astype(float)
                    # A little more than the radius, for rounding.
                    a, b = (p @ book.T + np.linalg.norm(p, axis=1)[:, None] * (r * (1 + 1e-9) + 1e-6) for p, book, r in zip(parts, books, radii))
                    cells += [list(cells_down_to(*one)) for one in zip(a, b, limit)]
                yield pa.array(cells, pa.list_(pa.int32()))

        return F.arrow_udf(visit, "array<int>")(*map(F.col, _QUERY))

    def search(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """(query, window, rank, id, score): the best `k` rows of each window of each query.

        `queries` has id, label, v and the lowest and highest score of each
        window, low and high. With `same`, rows of the query's label other than
        itself count, otherwise those of other labels.
        """
        sent = queries.select(*_QUERY, F.explode(self._cells(k, same)).alias("cell")).join(self.blocks, "cell")
        sent = sent.select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), *_QUERY, F.lit(True).alias("asks"))
        none = F.lit(None).cast("array<bigint>")
        every = self.rows.select("*", none.alias("low"), none.alias("high"), F.lit(False).alias("asks")).unionByName(sent)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            block, ids = None, np.zeros(0, np.int64)
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "block", "asks")]).astype(np.int64)
                edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows] if batch.num_rows else [0]
                for start, end in zip(edges, edges[1:]):
                    part, (cell, number, asks) = batch.slice(start, end - start), keys[:, start]
                    if block != (cell, number):
                        block, held, ids = (cell, number), [], None
                    if not asks:
                        held.append(part)
                        continue
                    if ids is None:
                        own = pa.Table.from_batches(held).combine_chunks()
                        ids, labels = own.column("id").to_numpy(), own.column("label").to_numpy()
                        vectors = np.concatenate([_matrix(b.column("v")) for b in held])
                        held = []
                    yield from _best_of_block(_queries(*(part.column(c) for c in _QUERY)), ids, labels, vectors, k, same)

        found = every.repartition("cell", "block").sortWithinPartitions("cell", "block", "asks").mapInArrow(scored, "query bigint, window int, id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)


_QUERY = ["id", "label", "v", "low", "high"]


def _queries(*columns: pa.Array) -> dict[str, np.ndarray]:
    return {name: c.to_numpy() if name in ("id", "label") else _matrix(c) for name, c in zip(_QUERY, columns)}


def _best_of_block(queries: dict[str, np.ndarray], ids, labels, vectors, k: int, same: bool) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(queries["id"]), STEP):
        some = {name: x[start : start + STEP] for name, x in queries.items()}
        lines, query = _windowed(products(some["v"], vectors), ids, labels, some, same)
        line, column = best(lines, ids, k)
        found = [some["id"][query[line]], (line % some["low"].shape[1]).astype(np.int32), ids[column], lines[line, column]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query", "window", "id", "score"])


def scaled(embeddings: DataFrame) -> DataFrame:
    """(id, label, v) of the rows that take part: v has floor(256 * x) of each component."""
    rows = embeddings.filter("vec_id is not null and label is not null").select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~x.isNaN() & (F.abs(x) < float("inf")))
    rows = rows.filter(finite & (F.size("x") > 0))
    length = F.size("x") == rows.select(F.mode(F.size("x"), True)).scalar()
    return rows.filter(length).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.transform("x", lambda x: F.floor(x * SCALE)).alias("v")
    )


def hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `embeddings` has vec_id, label and embedding; `is_anchor` is a condition on
    the column `id`. An anchor's positives are the 5 best other rows of its
    label; for each, up to 10 rows of other labels follow that score 30% to 90%
    of it, the best first. Scores are inner products of the scaled components;
    ties go to the smaller id.

    Rows with a null id or label, without a vector, with a null or non-finite
    component, or of another length than most vectors take no part. Anchors
    without a positive or a negative don't appear. Rows that repeat an id are
    rows of their own, but never positives of that id. Scores must fit 64 bits.
    """
    rows = materialize(scaled(embeddings))
    index = Index(rows)
    anchors = rows.filter(is_anchor).dropDuplicates(["id"])
    everything = [F.array(F.lit(x)).alias(name) for name, x in (("low", -_MOST), ("high", _MOST))]
    positives = materialize(index.search(anchors.select("id", "label", "v", *everything), POSITIVES, same=True))
    # Windows of one query have equal numbers, so a missing positive gets an empty window.
    scores = positives.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    score = lambda i: F.get("p", F.lit(i)).score
    low = [F.coalesce(F.ceil(score(i) * LOWEST / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(1)) for i in range(POSITIVES)]
    high = [F.coalesce(F.floor(score(i) * HIGHEST / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(0)) for i in range(POSITIVES)]
    asked = anchors.join(scores, anchors.id == scores.query).select("id", "label", "v", F.array(*low).alias("low"), F.array(*high).alias("high"))
    negatives = index.search(asked, NEGATIVES, same=False)
    own = positives.select("query", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(own, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
