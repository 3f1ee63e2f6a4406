"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks of 1,024. A block stores its smallest id and, for each
id, the difference from it in `width` bits. The width fits all but the largest
2% of a block's differences; what those have above the width is kept in a list
of exceptions. Byte offsets of the blocks make any of them readable alone.

Block layout, little-endian: smallest id (uint32), exceptions (uint16), width
(uint16), positions of exceptions (uint16 each), their upper bits (uint32
each), packed differences (`width` uint64 for every 64 ids).
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
EXCEPTIONS = 0.02
_HEAD = np.dtype([("low", "<u4"), ("patches", "<u2"), ("width", "<u2")])


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """(n, 64) values below 2**width as (n, width) words."""
    columns, out = np.ascontiguousarray(values.T, np.uint64), np.zeros((width, len(values)), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T)


def _values(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of `_bits`."""
    columns, out = np.ascontiguousarray(words.T), np.zeros((64, len(words)), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= columns[word + 1] << np.uint64(64 - shift)
    return np.ascontiguousarray(out.T) & np.uint64((1 << width) - 1)


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Blocks of `ids` (uint32) and the byte offset at which each starts."""
    if not len(ids):
        return b"", np.zeros(0, np.int32)
    count = -(-len(ids) // BLOCK)
    table = np.full(count * BLOCK, ids[-1], np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(count, BLOCK)
    low = table.min(axis=1)
    table = table - low[:, None]
    at = int(BLOCK * (1 - EXCEPTIONS)) - 1
    widths = np.ceil(np.log2(np.partition(table, at, axis=1)[:, at] + 1.0)).astype(np.int64)
    upper = table >> widths[:, None].astype(np.uint32) if widths.max() < 32 else (table.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    rows, places = np.nonzero(upper)
    ends = np.searchsorted(rows, np.arange(count + 1))
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        lower = table[own].astype(np.uint64) & np.uint64((1 << int(width)) - 1)
        for block, words in zip(own, _bits(lower.reshape(-1, 64), int(width)).reshape(len(own), -1)):
            packed[block] = words.astype("<u8").tobytes()
    heads = np.zeros(count, _HEAD)
    heads["low"], heads["patches"], heads["width"] = low, np.diff(ends), widths
    parts = [
        heads[i].tobytes() + places[a:b].astype("<u2").tobytes() + upper[i, places[a:b]].astype("<u4").tobytes() + packed[i]
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))
    ]
    return b"".join(parts), np.cumsum([0, *map(len, parts[:-1])]).astype(np.int32)


def unpack(payload: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """The first `length` ids of the blocks of `payload` that begin at `starts`."""
    heads = np.array([np.frombuffer(payload, _HEAD, 1, s)[0] for s in starts], _HEAD)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]):
        own, words = np.flatnonzero(heads["width"] == width), int(width) * BLOCK // 64
        at = [int(starts[i]) + _HEAD.itemsize + 6 * int(heads["patches"][i]) for i in own]
        packed = np.array([np.frombuffer(payload, "<u8", words, a) for a in at], np.uint64)
        out[own] = _values(packed.reshape(-1, int(width)) if width else np.zeros((len(own) * BLOCK // 64, 0), np.uint64), int(width)).reshape(len(own), BLOCK)
    for i in np.flatnonzero(heads["patches"]):
        n, at = int(heads["patches"][i]), int(starts[i]) + _HEAD.itemsize
        places = np.frombuffer(payload, "<u2", n, at)
        out[i, places] |= np.frombuffer(payload, "<u4", n, at + 2 * n) << np.uint32(heads["width"][i])
    out += heads["low"][:, None]
    return out.reshape(-1)[:length]
