"""Words of a text, shared by the corpus jobs.

A word is a run of characters other than space and the control characters
U+0009 to U+000D. No other Unicode space ends a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 (`bytes.split` cuts at exactly the characters above)."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def each(column: pa.Array, step: int = 500) -> Iterator:
    """The values of an Arrow column, with only `step` of them in Python at a time."""
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()


class Remembered(dict):
    """Values of `compute` by key, kept while a worker goes on; emptied at `limit` keys to bound memory."""

    def __init__(self, compute: Callable, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


@lru_cache(maxsize=1)
def worker_memory(make: Callable, *args):
    """What `make(*args)` gives, shared by the tasks of a worker process until they ask for another.

    Workers outlive a job's stages. With one memory at a time, a stage doesn't
    hold on to the words that an earlier one looked up.
    """
    return make(*args)


class Codes(dict):
    """Numbers keys 0, 1, 2... as they first appear."""

    def __missing__(self, key) -> int:
        value = self[key] = len(self)
        return value


def coded(keys: list, table: dict, dtype=np.int64) -> np.ndarray:
    """`table`'s value of each key as an array."""
    return np.fromiter(map(table.__getitem__, keys), dtype, len(keys))


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows of one non-null `key` each, from batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else [0]
        for start, end in zip(starts, starts[1:]):
            if rest and (start or rest[-1].column(key)[0].as_py() != keys[0]):
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)
