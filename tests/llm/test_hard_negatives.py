"""Hard negatives against scoring every pair. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatstar.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, id string"


def every_pair(rows):
    """The result by sorting all rows for each anchor (ids divisible by 5)."""
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for anchor, label, v in rows:
        if anchor % 5:
            continue
        ranked = sorted((-score(v, w), i, other) for i, other, w in rows if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 30 * -minus <= 100 * -r[0] <= 90 * -minus][:10]
            want += [(anchor, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(want)


def clustered(n, seed):
    """Vectors around a few directions, with exact copies among them."""
    rng = np.random.default_rng(seed)
    heads = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        v = heads[i % 6] + rng.normal(size=8) * 0.1 if i % 4 else heads[i % 6]
        rows.append((i, int(rng.integers(3)), [float(np.float32(x)) for x in v]))
    return rows


@pytest.mark.parametrize("block_rows", [H.BLOCK_ROWS, 16])
def test_negatives_equal_scoring_every_pair(spark, monkeypatch, block_rows):
    for name, value in {"CELL_ROWS": 16, "SAMPLE": 60, "BLOCK_ROWS": block_rows}.items():
        monkeypatch.setattr(H, name, value)
    rows = clustered(300, 1)
    got = H.hard_negatives(spark.createDataFrame([(*r, "name") for r in rows], SCHEMA), F.col("id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(rows)


def test_cells_are_visited_by_falling_bound_until_the_limit():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=7), rng.normal(size=7)
    every = (a[:, None] + b).reshape(-1)
    visited = list(H.cells_down_to(a, b, 0.3))
    assert len(visited) == (every >= 0.3).sum() and list(every[visited]) == sorted(every[every >= 0.3], reverse=True)


def test_clustered_queries_skip_most_cells(spark, monkeypatch):
    monkeypatch.setattr(H, "CELL_ROWS", 16)
    rows = H.scaled(spark.createDataFrame([(*r, "name") for r in clustered(600, 3)], SCHEMA))
    index = H.Index(rows)
    limits = [F.array(F.lit(x)).alias(name) for name, x in (("low", -(2**63) + 1), ("high", 2**63 - 1))]
    cells = rows.select("id", "label", "v", *limits).select(F.size(index._cells(5, True)).alias("n"))
    assert cells.agg(F.avg("n")).first()[0] < 0.5 * len(index.books[0]) ** 2


def test_rows_that_take_no_part(spark):
    good = clustered(40, 4)
    odd = [(100, None, [1.0] * 8), (105, 1, None), (110, 1, [None] + [1.0] * 7), (115, 1, [float("nan")] * 8), (120, 2, [float("inf")] * 8), (125, 2, [1.0]), (130, 2, []), (None, 1, [1.0] * 8)]
    got = H.hard_negatives(spark.createDataFrame([(*r, None) for r in good + odd], SCHEMA), F.col("id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(good)


def test_repeated_rows_and_empty_table(spark):
    twice = [(5, 1, [1.0, 0.0], None)] * 2 + [(6, 1, [1.0, 0.0], None), (7, 2, [0.5, 0.0], None)]
    got = H.hard_negatives(spark.createDataFrame(twice, SCHEMA), F.col("id") == 5).collect()
    assert [tuple(r) for r in got] == [(5, 6, 1, 7, 65536, 32768)]
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 5).count() == 0
