import random

from flatstar.llm import near_duplicates as nd


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_texts():
    """Invented word lists: families of copies with some words changed, odd cases, and unrelated texts."""
    rnd = random.Random(3)
    draw = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    texts = ["", None, " \n", "one two", "One  TWO", "one two three four five", "x " * 500, "x " * 400, "É a b c d e", "é a b c d e"]
    for size in (6, 40, 300):
        for family in range(12):
            base = draw(size)
            for _ in range(rnd.randrange(1, 12)):
                copy = base[:]
                for _ in range(rnd.randrange(0, 1 + size // 40)):
                    copy[rnd.randrange(size)] = draw(1)[0]
                texts.append(" ".join(copy))
    texts += [" ".join(draw(100)) for _ in range(50)]
    rnd.shuffle(texts)
    return dict(enumerate(texts))


def result(spark, texts):
    df = spark.createDataFrame([(i, t, 0, "m") for i, t in texts.items()], "doc_id long, text string, n long, node string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(df).collect()}


def test_components_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    assert result(spark, texts) == brute_force(texts)


def test_large_nodes_branch_until_they_are_small(spark, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", 8)
    monkeypatch.setattr(nd, "MOST_LEVELS", 4)
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(w if k != i else f"new{i}" for k, w in enumerate(base)) for i in range(60)}
    texts |= {100 + i: " ".join(base[:60] + [f"v{rnd.randrange(9**9)}" for _ in range(100)]) for i in range(40)}
    got = result(spark, texts)
    assert {got[i][1] for i in range(60)} == {0}
    assert all(got[i][2] for i in range(100, 140))


def test_texts_whose_shingles_are_all_frequent_are_linked(spark, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", 8)
    monkeypatch.setattr(nd, "MOST_LEVELS", 1)
    common = [f"w{i}" for i in range(200)]  # made-up words that all texts begin with
    texts = {i: " ".join(common + [f"own{i}x{k}" for k in range(60)]) for i in range(200)}
    texts |= {300 + i: " ".join([*common, f"more{i}"]) for i in range(8)}
    want = brute_force(texts)
    assert {want[300 + i][1] for i in range(8)} == {300} and all(want[i][2] for i in range(200))
    assert result(spark, texts) == want


def test_every_copy_in_a_large_group_is_compared(spark, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", 60)
    rnd = random.Random(11)
    rows = [(i, [0, 1, 2, 3], [1000 + i if rnd.random() < 0.12 else k for k in range(nd.SKETCH)]) for i in range(200)]
    sketches = spark.createDataFrame(rows, "doc_id long, roots array<int>, least array<smallint>")
    met = {i: set() for i in range(200)}
    nodes = {}
    for level in nd._small_nodes(sketches):
        for r in level.collect():
            nodes.setdefault(r.node, set()).add(r.doc_id)
    for members in nodes.values():
        for i in members:
            met[i] |= members
    assert [i for i in met if len(met[i]) < 20] == []


def test_null_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (5, None)]
    got = sorted(nd.near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(2, 2, True), (3, 2, False), (3, 2, False), (5, 5, True)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, schema))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 5]
