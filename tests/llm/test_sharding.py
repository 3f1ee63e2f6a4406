"""Shards of equal size. All texts are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from flatstar.llm.sharding import pack, sharded, write_shards

SCHEMA = "doc_id long, text string, shard string"


def documents(spark):
    """Texts of very different length; one text is that of a third of all rows."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(999)}" for _ in range(int(rng.paretovariate(1) * 9) % 900)) for _ in range(1200)]
    texts += ["the same text again"] * 600 + [None, "", "çãé"]
    return spark.createDataFrame([(i, t, "own column") for i, t in enumerate(texts)], SCHEMA), texts


def test_shards_are_balanced_and_copies_stay_together(spark):
    df, texts = documents(spark)
    rows = sharded(df, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    totals, slots, homes = defaultdict(lambda: np.zeros(3)), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.tokens, r.text_crc32) == (len(data) + 1, len(data.split()), zlib.crc32(data))
        totals[r.shard] += (r.size, r.tokens, 1)
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    even = sum(totals.values()) / 8
    assert sorted(totals) == list(range(8))
    assert all((np.abs(t / even - 1) < (0.02, 0.15, 0.15)).all() for t in totals.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    split = {text for text, shards in homes.items() if len(shards) > 1}
    assert split == {b"the same text again"}  # it has more than a shard's share of the rows
    again = sharded(df.repartition(5), 8).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_written_shards_keep_all_columns(spark, tmp_path):
    df, texts = documents(spark)
    df = df.withColumnRenamed("shard", "note")
    write_shards(df, str(tmp_path / "out"), 8)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(map(tuple, back.select("doc_id", "text", "note").collect())) == Counter(map(tuple, df.collect()))
    assert {r.doc_id: r.shard for r in back.collect()} == {r.doc_id: r.shard for r in sharded(df, 8).collect()}


def test_items_go_where_their_measure_is_short():
    # The first two fill one measure each; what has mostly the other joins them.
    assert list(pack(np.array([[10, 1], [1, 10], [1, 8], [8, 1]]), 2, (1, 1))) == [0, 1, 0, 1]


def test_repeated_ids_nulls_and_empty_table(spark):
    rows = [(1, "a", None), (1, "a", None), (1, None, None), (None, "b", None), (None, None, None)]
    got = sharded(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert len(got) == 5 and len({(r.shard, r.slot) for r in got}) == 5
    assert sharded(spark.createDataFrame([], SCHEMA), 2).count() == 0
