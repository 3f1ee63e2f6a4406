import random
from collections import Counter

from flatstar.llm import repeated_bytes as rb


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = bytes(gone).split(b"\0")
        out.append((len(d), sum(gone), sum(1 for s in spans if s), bytes(x for x, g in zip(d, gone) if not g)))
    return out


def test_equals_brute_force(spark):
    """Invented texts that share passages around the limit, repeat themselves, or are copies."""
    rnd = random.Random(4)
    draw = lambda n: "".join(rnd.choice("abcdefgh é") for _ in range(n))
    passages = [draw(n) for n in (150, 180, 199, 200, 201, 260, 700)]
    texts = [None, "", "short", "a" * 150, "a" * 200, "a" * 201, "b" * 900, "ab" * 300, draw(5000)]
    for _ in range(60):
        texts.append("".join(rnd.choice([draw(rnd.randrange(120)), rnd.choice(passages), rnd.choice(passages)[rnd.randrange(60) :]]) for _ in range(5)))
    texts += [texts[20], texts[8] + "x", passages[6], passages[6][1:]]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rb.without_repeats(df).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    assert rb.without_repeats(df.limit(0)).count() == 0


def test_repeated_rows_null_ids_and_long_texts(spark):
    rnd = random.Random(6)
    long = "".join(rnd.choice("abcdefghijklmnop") for _ in range((1 << 20) + 5000))
    rows = [(1, long), (2, "x" + long[-3000:]), (3, "y" * 300), (3, "y" * 300), (None, "z" + long[:250])]
    got = sorted(rb.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: (r.doc_id or 0))
    assert [(r.doc_id, r.n_removed, r.n_spans) for r in got] == [(None, 250, 1), (1, 3250, 2), (2, 3000, 1), (3, 300, 1), (3, 300, 1)]
