"""The corpus pipeline against its steps done one after another. All texts are made up for the test."""

import random
from collections import Counter

import corpus_pipeline
from flatstar.llm.quality import keep_good


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n=80: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    good = {i: text() for i in range(100, 160)}
    item = text(30)
    rows = [(i, t, f"s{i % 3}", "en") for i, t in good.items()]
    rows += [(200, good[100], "s1", None), (201, good[101] + " more", None, "en"), (202, f"{text()} {item}", "s0", "en")]  # copies and a leak
    rows += [(300, None, "s0", None), (301, "", None, None), (302, "too short", "s1", "en"), (303, "again and again " * 50, "s1", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in keep_good(docs).collect()} == {*good, 200, 201, 202}
    kept = stages["near-duplicates"](spark, kept, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {*good, 202}
    kept = stages["benchmark decontamination"](spark, kept, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(good)
    mixed = stages["source mixing"](spark, kept, str(tmp_path))
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert set(copies) <= set(good) and max(copies.values()) == 2

    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in written) == copies
    place = 0
    for row in sorted(written, key=lambda r: r.start):
        assert row.start == place and row.n_tokens > 80
        place += row.n_tokens
