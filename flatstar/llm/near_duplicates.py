"""Near-duplicate documents by a recursive set-similarity join on chosen minima.

A document's set holds its distinct 5-word shingles. Its sketch holds, for each
of 128 random orders, the smallest shingle; two sets agree on a smallest one
with the probability of their similarity. The join works on one document of
each distinct set:

1. Root nodes: in each of several independent trees, documents that agree on a
   chosen minimum share a node.
2. A node with over `LEAF` documents branches twice, by further minima that the
   node itself chooses, until its nodes are small. A node that keeps nearly all of
   the documents above it would multiply them, so it branches no further: it stays
   large and is compared in full, by steps 3 to 5.
3. In each small node all sketches are compared. Groups of likely partners go
   on; the same group found in several nodes or trees goes on once. Large nodes
   are dealt into blocks that share some of their documents, which links most copies
   of a popular text.
4. In each group, full sets decide. Documents that the group has joined already
   are not compared again, so a group gives fewer links than it has documents.
5. In each large node, most documents are linked by now. All others are compared
   with every document of the node, block by block, so memory stays bounded.

A pair just at the limit is missed by one root node with a chance of about 18%,
by all eight with about one in a million, however many documents share its minima.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.words import Remembered, coded, each, key_groups, words_of, worker_memory
from flatstar.operators.graph import connected_components
from flatstar.session import materialize
from flatstar.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
SKETCH = 128
TREES = 4
BRANCHES = 2
LEAF = 4000
#: Nodes on this level are compared in full, whatever their size.
MOST_LEVELS = 40
#: A branch that keeps more of its documents than this costs more than comparing all of them.
DENSE_PERCENT = 70
#: Rows at most of the table that tells which texts are compared in full.
MARKS = 1 << 18
#: Sketches agree this often or the pair isn't looked at: the limit less about 4.7 standard errors.
LIKELY = int(0.70 * SKETCH)

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _word_hashes() -> Remembered:
    """Hashes of lower-cased words."""
    return Remembered(lambda word: xxhash.xxh3_64_intdigest(word.lower()))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct 5-word shingles; a shorter text is one shingle, one without words none."""
    words = coded(words_of(text), worker_memory(_word_hashes), np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of `SKETCH` orders (uint32)."""
    least = np.full(SKETCH, 0xFFFFFFFF, np.uint32)
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(upper), 4096):
        least = np.minimum(least, (upper[start : start + 4096] * _FACTORS[:, None]).min(axis=1))
    return least


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sizes, digests, sketches = [], [], []
        for text in each(texts):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            sketches.append(minima(shingles))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        least = np.array(sketches)
        roots = np.ascontiguousarray(least[:, : TREES * BRANCHES]).view(np.int32)
        short = (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16).view(np.int16)
        lists = [pa.FixedSizeListArray.from_arrays(x.reshape(-1), x.shape[1]).cast(pa.list_(pa.from_numpy_dtype(x.dtype))) for x in (roots, short)]
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), *lists], ["n", "set_a", "set_b", "roots", "least"]
        )


def _likely_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each node: groups of documents that are joined by likely pairs of different parts."""
    for table in key_groups(batches, "node"):
        ids = table.column("doc_id").to_numpy()
        if len(ids) < 2:
            continue
        ids, first = np.unique(ids, return_index=True)
        parts = table.column("part").to_numpy()[first]
        least = table.column("least").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)[first]
        group, all_differ = np.arange(len(ids)), len(np.unique(parts)) == len(ids)
        for i in range(1, len(ids)):
            others = np.arange(i) if all_differ else np.flatnonzero(parts[:i] != parts[i])
            near = others[np.count_nonzero((least[:i] if all_differ else least[others]) == least[i], axis=1) >= LIKELY]
            if len(near):
                joined = np.unique(group[near])
                group[: i + 1][np.isin(group[: i + 1], joined)] = joined[0]
                group[i] = joined[0]
        members = [group == g for g, n in zip(*np.unique(group, return_counts=True)) if n > 1]
        if members:
            names = [int.from_bytes(hashlib.blake2b(ids[m].tobytes(), digest_size=8).digest(), "little", signed=True) for m in members]
            lists = [pa.array([x[m] for m in members], pa.list_(pa.int64())) for x in (ids, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), *lists], ["cluster", "members", "parts"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each group: links between similar documents, enough to join all parts that are joined by any."""
    for table in key_groups(batches, "cluster"):
        ids, sets = table.column("doc_id").to_pylist(), [shingle_set(t) for t in table.column("text").to_pylist()]
        least, group, links = np.array([minima(s) for s in sets]), table.column("part").to_numpy().copy(), []
        for i in range(1, len(ids)):
            agree = np.count_nonzero(least[:i] == least[i], axis=1)
            for j in sorted(np.flatnonzero((agree >= LIKELY) & (group[:i] != group[i])), key=lambda j: -agree[j]):
                if group[i] != group[j] and similar(sets[i], sets[j]):
                    links.append((ids[i], ids[j]))
                    group[group == group[i]] = group[j]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["src", "dst"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether 100 * shared >= 85 * all shingles of two non-empty sets."""
    if 100 * min(len(a), len(b)) < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    every = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((every[1:] == every[:-1]).sum())
    return 100 * shared >= SIMILAR_PERCENT * (len(every) - shared)


def _small_nodes(sketches: DataFrame) -> list[DataFrame]:
    """(node, doc_id, large) of nodes with 2 to about `LEAF` documents.

    `large` names the large node that a block is part of. Blocks of one large node
    share its first document and a sample; their other pairs are left to `_other_pairs`.
    """
    nodes = sketches.select("doc_id", F.posexplode("roots").alias("at", "least")).select(
        F.xxhash64("at", "least").alias("node"), "doc_id", F.lit(None).cast("long").alias("above"), F.array("at").alias("path")
    )
    small, dense = [], []
    for level in range(MOST_LEVELS):
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.first("above").alias("above"), F.first("path").alias("path"))
        sized = materialize(nodes.select("node", "doc_id").join(sizes.filter("size > 1"), "node"))
        small.append(sized.filter(F.col("size") <= LEAF).select("node", "doc_id", F.lit(None).cast("long").alias("large")))
        large = sized.filter(F.col("size") > LEAF)
        if large.isEmpty():
            break
        full = F.coalesce(100 * F.col("size") > DENSE_PERCENT * F.col("above"), F.lit(False)) | F.lit(level == MOST_LEVELS - 1)
        dense.append(large.filter(full).select("node", "doc_id", "size"))
        # A minimum that the path has used already would keep all documents.
        unused = F.array_except(F.sequence(F.lit(0), F.lit(SKETCH - 1)), "path")
        branches = large.filter(~full).select("node", "size", "path").distinct().withColumn("branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))))
        branches = branches.select("node", "size", "path", F.get(unused, F.pmod(F.xxhash64("node", "branch"), F.size(unused)).cast("int")).alias("at"))
        asked = large.select("node", "doc_id").join(branches, "node").join(sketches.select("doc_id", "least"), "doc_id")
        nodes = asked.select(
            F.xxhash64("node", "at", F.get("least", "at")).alias("node"), "doc_id", F.col("size").alias("above"), F.array_append("path", F.col("at")).alias("path")
        )
    if not dense:
        return small
    every = reduce(DataFrame.unionByName, dense)
    first = every.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sample = every.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.ceil(20 * F.col("size") / LEAF)) == 0).select("node", "doc_id")
    blocks = every.select("node", F.pmod(F.xxhash64("doc_id"), F.ceil(2 * F.col("size") / LEAF)).alias("block"), "doc_id")
    blocks = blocks.unionByName(blocks.select("node", "block").distinct().join(first.unionByName(sample), "node"))
    return [*small, blocks.select(F.xxhash64("node", "block").alias("node"), "doc_id", F.col("node").alias("large")).distinct()]


def _other_pairs(large: DataFrame) -> DataFrame:
    """(node, doc_id) that compare all documents of large nodes, except those of a node's largest part with each other.

    `large` has (large, doc_id, part). Both sides are dealt into blocks, and each
    block of one side meets each of the other.
    """
    half = LEAF / 2
    parts = large.groupBy("large", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("large").agg(F.max_by("part", F.struct("n", "part")).alias("most"), F.sum("n").alias("all"), F.max("n").alias("n"))
    counts = largest.filter(F.col("all") > F.col("n")).select(
        "large", "most", F.ceil((F.col("all") - F.col("n")) / half).alias("rows"), F.ceil(F.col("all") / half).alias("columns")
    )
    dealt = lambda into: F.pmod(F.xxhash64("doc_id"), F.col(into))
    others = lambda into: F.explode(F.sequence(F.lit(0).cast("long"), F.col(into) - 1))
    found = large.join(counts, "large")
    one = found.filter("part <> most").select("large", "doc_id", dealt("rows").alias("row"), others("columns").alias("column"))
    other = found.select("large", "doc_id", others("rows").alias("row"), dealt("columns").alias("column"))
    return one.unionByName(other).select(F.xxhash64("large", "row", "column").alias("node"), "doc_id").distinct()


def _mark() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def _compared(nodes: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (src, dst) between similar documents of a node whose parts aren't linked yet.

    `sketches` has (doc_id, part, least); documents of one part are known to be linked.
    """
    groups = (
        nodes.select("node", "doc_id").join(sketches, "doc_id").repartition("node").sortWithinPartitions("node")
        .mapInArrow(_likely_groups, "cluster bigint, members array<bigint>, parts array<bigint>")
    )
    groups = groups.groupBy("cluster").agg(F.first(F.arrays_zip("members", "parts")).alias("members"))
    members = materialize(groups.select("cluster", F.inline("members").alias("doc_id", "part")))
    # Leave out most other texts before the shuffle, by a table whose size has a fixed bound.
    marks = members.select(_mark().alias("mark")).distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(marks), _mark() == F.col("mark"), "left_semi")
    links = members.join(texts, "doc_id").repartition("cluster").sortWithinPartitions("cluster").mapInArrow(_links, "src bigint, dst bigint")
    return materialize(links)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `documents` (doc_id, text).

    component_id is the smallest id that links lead to, the document's own
    included; kept marks the documents that have it. Documents without words
    are linked with nothing. Rows with a null id are linked with nothing either:
    they keep a null component_id and are kept. Rows that repeat an id count as
    one document. Other columns are ignored.
    """
    found = F.arrow_udf(_sketches, "n bigint, set_a bigint, set_b bigint, roots array<int>, least array<smallint>")(F.col("text"))
    sets = materialize(documents.select("doc_id", found.alias("s")).select("doc_id", "s.*"))
    known = sets.filter("n > 0 and doc_id is not null")
    distinct = materialize(
        known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("roots").alias("roots"), F.first("least").alias("least"))
    )
    nodes = reduce(DataFrame.unionByName, _small_nodes(distinct))
    links = _compared(nodes, distinct.select("doc_id", F.col("doc_id").alias("part"), "least"), documents)
    large = materialize(nodes.filter("large is not null").select("large", "doc_id").distinct())
    if not large.isEmpty():
        linked = connected_components(links).withColumnRenamed("node", "doc_id")
        parts = materialize(distinct.select("doc_id", "least").join(linked, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("part"), "least"))
        others = _other_pairs(large.join(parts.select("doc_id", "part"), "doc_id"))
        links = links.unionByName(_compared(others, parts, documents))
    first = distinct.select("set_a", "set_b", F.col("doc_id").alias("first"))
    same = known.select("doc_id", "set_a", "set_b").join(first, ["set_a", "set_b"]).filter("doc_id <> first")
    joined = connected_components(links.unionByName(same.select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))))
    component = F.coalesce("component", "doc_id")
    return sets.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """`documents` without those that are near-duplicates of one with a smaller id."""
    dropped = near_duplicates(documents).filter(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
