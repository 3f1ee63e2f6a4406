import random

from pyspark.sql import functions as F

from flatstar.llm import mixing


def filled(sizes, weights, share, epochs):
    """Targets by handing the excess on until none is left."""
    budget, targets, free = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        level = (budget - sum(targets[i] for i in range(len(sizes)) if i not in free)) / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * level > epochs * sizes[i]}
        if not over:
            for i in free:
                targets[i] = weights[i] * level
            break
        for i in over:
            targets[i] = float(epochs * sizes[i])
        free -= over
    return targets


def test_targets_and_taken_words(spark, tmp_path):
    rnd = random.Random(1)
    names = ["b", "a", None, "é", "big", "", "Z"]
    rows = [(i, "w " * rnd.randrange(1, 60), names[4] if i % 3 else rnd.choice(names), 1) for i in range(3000)]
    rows += [(9000, None, "a", 1), (9001, " ", "only empty", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    source = {r[0]: r[2] for r in rows}
    order = sorted({r[2] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = [sum(r.size for r in got if source[r.doc_id] == s) for s in order]
    targets = dict(zip(order, filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5, 2)))
    assert len(got) == len(rows)
    for s, size in zip(order, sizes):
        own = [r for r in got if source[r.doc_id] == s]
        assert all(r.source_size == size and abs(r.target - targets[s]) < 1e-6 for r in own)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= 60, s
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in got if r.copies}


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(df).count() == 0
