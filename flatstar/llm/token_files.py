"""Token-id files: encode documents in id order and store the ids packed.

Documents are dealt out by ranges of their id, so that each task encodes and
writes one stretch of the corpus. A file is Parquet; each of its rows is a
segment of whole documents with about 262,144 ids: the documents' ids and
lengths, the packed blocks (see `packing`) and the offsets of the blocks.
Spark's committer makes the files appear only once they are whole, and a lost
task is run again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.packing import pack, unpack
from flatstar.llm.words import Remembered, each, worker_memory
from flatstar.session import scratch_dir
from flatstar.sources.tables import read_table

END_ID = 0
SEGMENT_IDS = 1 << 18
SEGMENTS = (
    "part int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block_starts array<int>, blocks binary"
)
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _Crossing(Exception):
    """A space next to other white space, which the pattern may join into one token."""


class WordwiseEncoder:
    """Encode texts with a byte-level BPE whose pattern joins one space to the word after it.

    Such a tokenizer never joins text across a single space between two words,
    so the ids of ` word` can be kept and used again.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = Remembered(lambda word: self._word("", word), 50_000)
        self.later = Remembered(lambda word: self._word(" ", word), 500_000)
        self.newline = self._ids("\n")
        self.space, *_ = self._spelled(" a")
        #: How the tokenizer spells each UTF-8 byte of the Latin letters.
        self.spelling = {b: c for code in range(33, 592) for b, c in zip(chr(code).encode(), self._spelled(chr(code)))}

    def _spelled(self, text: str) -> str:
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _ids(self, text: str) -> bytes:
        tokenize = self.tokenizer.model.tokenize
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return np.array([t.id for piece, _ in pieces for t in tokenize(piece)], "<u4").tobytes()

    def _word(self, before: str, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Crossing
        if word[-1] in ",." and word[:-1].isalpha():
            return (self.later if before else self.first)[word[:-1]] + self.first[word[-1]]
        if word.isalpha() and max(word) < "\u0250":  # one piece: no need to split it
            piece = (self.space if before else "") + word.encode().decode("latin-1").translate(self.spelling)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        return self._ids(before + word)

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian uint32."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        try:
            return self.newline.join(map(self._line, text.split("\n")))
        except _Crossing:
            first, *later = _INNER_SPACE.split(text)
            last = [self._ids(" " + later.pop())] if later else []
            return b"".join([self._ids(first), *map(self.later.__getitem__, later), *last])


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode `text` of every row of `documents` and write the ids below `path` in ascending `doc_id` order.

    Each document is followed by id 0. A null text counts as empty. Rows with a
    null id come first; rows with the same id stand together, each by itself.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = worker_memory(WordwiseEncoder, tokenizer_json.value), TaskContext.get().partitionId(), 0
        schema = pa.schema(
            {"part": pa.int32(), "start": pa.int64(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()),
             "lengths": pa.list_(pa.int64()), "block_starts": pa.list_(pa.int32()), "blocks": pa.binary()}
        )
        names: list[int | None] = []
        texts: list[bytes] = []
        end, waiting = np.array([END_ID], "<u4").tobytes(), 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks, starts = pack(ids)
            row = [part, start, len(ids), names, [len(t) // 4 for t in texts], starts, blocks]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for name, text in zip(each(batch.column("doc_id")), each(batch.column("text"))):
                names.append(name)
                texts.append(encoder.encode(text) + end)
                waiting += len(texts[-1]) // 4
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    start += waiting
                    names, texts, waiting = [], [], 0
        if names:
            yield segment()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it), ids (little-endian uint32)."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n, names, lengths, at, blocks = (c[row].as_py() if c.type != pa.binary() else c[row].as_buffer() for c in batch.columns)
                ids = unpack(blocks, np.array(at), n).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + begins, pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    # `parts` has one row per writing task, so it is small at any size.
    located = files.join(F.broadcast(parts), "part")
    return located.select(
        (F.col("before") + F.col("start")).alias("start"), "n_ids", "doc_ids", "lengths", "block_starts", "blocks"
    ).mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def tokenize_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write `documents` as token-id files to a new folder and describe each document from what was written."""
    spark = documents.sparkSession
    path = scratch_dir(spark, "token-files")
    write_token_files(documents, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the corpus's token-id files."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))
