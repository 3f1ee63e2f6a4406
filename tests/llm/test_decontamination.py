import random

from flatstar.llm.decontamination import contaminated, without_benchmark

ITEM = "A farmer called Anna has 12 apples and gives 5 of them to Ben, then walks 3 km home while Anna eats 2 more."
RENAMED = "A farmer called Ravi has 40 apples and gives 7 of them to Zoe, then walks 9 miles home while Ravi eats 6 more."
MIXED_UP = "A farmer called Ravi has 40 apples and gives 40 of them to Ravi, then"


def test_finds_items_also_with_other_values(spark):
    rnd = random.Random(2)
    noise = lambda n: " ".join(f"word{rnd.randrange(3000)}" for _ in range(n))
    items = [(1, ITEM), (2, noise(30)), (3, "too short"), (4, None), (None, noise(20))]
    texts = {
        10: ITEM, 11: f"{noise(500)}.\n{RENAMED} {noise(50)}", 12: f"{noise(9)} {items[1][1].upper()}\n", 13: noise(3000), 14: None, 15: "",
        16: f"{noise(20)} {MIXED_UP} {noise(20)}", 17: " ".join(items[1][1].split()[:12]), 18: f"too short {ITEM} {RENAMED}", None: ITEM,
    }
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, window long")
    documents = documents.unionByName(documents.filter("doc_id = 10"))
    assert {(r.doc_id, r.item_id) for r in contaminated(documents, benchmark).collect()} == {(10, 1), (11, 1), (12, 2), (18, 1)}
    left = without_benchmark(documents, benchmark)
    assert left.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 13, 14, 15, 16, 17]
    assert contaminated(documents, benchmark.limit(0)).count() == 0
    assert contaminated(documents.limit(0), benchmark).count() == 0


def test_finds_items_with_other_names_at_the_start_of_sentences(spark):
    item = "John has 12 apples. Anna has 7 apples. How many apples do they have together?"
    other = item.replace("John", "Ravi").replace("Anna", "Zoe")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    documents = spark.createDataFrame([(1, other), (2, item), (3, other.replace("Zoe", "Ravi"))], "doc_id long, text string")
    assert {(r.doc_id, r.n_windows, r.item_windows) for r in contaminated(documents, benchmark).collect()} == {(1, 8, 8), (2, 8, 8), (3, 7, 8)}


def test_short_items_are_found_word_for_word(spark):
    items = {1: "What is the capital of France?", 2: "Name three primes.", 3: "Yes", 4: "Add 2 and 3"}
    texts = {
        10: "So, what is the capital of France? Paris.", 11: "What is the capital of Spain?", 12: "name three PRIMES", 13: "Yes", 14: "Add 2 and 4",
        15: "Please add 2 and 3.", 16: "Name three", 17: " ".join(f"word{i}" for i in range(500)) + " Name three primes.",
    }
    rows = lambda table, name: spark.createDataFrame(list(table.items()), f"{name} long, text string")
    found = contaminated(rows(texts, "doc_id"), rows(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (12, 2), (15, 4), (17, 2)}


def test_shares_of_windows_equal_comparing_all(spark):
    """Plain lower-case words, so that windows are all there is to compare."""
    rnd = random.Random(3)
    words = lambda n: [f"w{rnd.randrange(40)}x" for _ in range(n)]
    items = {i: words(rnd.randrange(8, 20)) for i in range(40)}
    texts = {}
    for i in range(200):
        item = items[rnd.randrange(40)]
        texts[i] = words(rnd.randrange(30)) + item[rnd.randrange(len(item)) :] + words(5) + item[: rnd.randrange(len(item))]
    windows = lambda t: {tuple(t[i : i + 8]) for i in range(len(t) - 7)}
    want = {(d, i, len(windows(t) & windows(item)), len(windows(item))) for d, t in texts.items() for i, item in items.items() if 2 * len(windows(t) & windows(item)) >= len(windows(item))}
    rows = lambda table, name: spark.createDataFrame([(i, " ".join(t)) for i, t in table.items()], f"{name} long, text string")
    assert {tuple(r) for r in contaminated(rows(texts, "doc_id"), rows(items, "item_id")).select("doc_id", "item_id", "n_windows", "item_windows").collect()} == want
