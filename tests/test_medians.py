import random

import pytest

from flatstar.operators import medians


@pytest.mark.parametrize("ranges", [3, medians.RANGES])
def test_medians_equal_those_of_sorted_values(spark, monkeypatch, ranges):
    monkeypatch.setattr(medians, "RANGES", ranges)
    rng = random.Random(5)
    groups = {
        "even": [1, 2, 3, 4], "odd": [5, -1, 9], "one": [7], "same": [4] * 50, "wide": [-(10**18), -5, 0, 10**18],
        "hot": [rng.choice([0, rng.randrange(-(10**9), 10**9)]) for _ in range(3001)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("none", None), ("even", None)]
    got = {r.g: r.median for r in medians.group_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    want = {g: sorted(vs)[(len(vs) - 1) // 2] for g, vs in groups.items()}
    assert {g: m for g, m in got.items() if g != "none"} == want and got.get("none") is None
