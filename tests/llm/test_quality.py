"""Quality rules against counting every pair of windows. All texts are made up for the tests."""

import random
import re

from flatstar.llm.quality import keep_good, with_quality

SCHEMA = "doc_id long, text string, quality string"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            while i + longest < len(words) and words[j : j + longest + 1] == words[i : i + longest + 1]:
                longest += 1
    measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), longest)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (*measures, failed, not failed and longest <= 200)


def random_text(rng):
    """Words from a small set, some of them odd, with passages copied within the text."""
    words = [rng.choice(["a", "b", "c", " ", "é#", "東", "<x>", "d" * 9]) for _ in range(rng.randrange(60))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        words += [f"w{i}" for i in range(rng.randrange(200))] + words[start : start + rng.randrange(1, 20)]
    return "".join(w + rng.choice([" ", " ", "\n", "\t", " \r\n", "\x0b"]) for w in words)


def test_measures_equal_brute_force(spark):
    rng = random.Random(9)
    long = " ".join(f"w{i}" for i in range(260))
    texts = [None, "", " \n", "same line\nsame line\n", long, f"{long} between {' '.join(long.split()[:201])}", *(random_text(rng) for _ in range(300))]
    texts[5] += " " + " ".join(f"other{i}" for i in range(2500))  # repeats cover little of it, but one is long
    df = spark.createDataFrame([(i, t, "own column") for i, t in enumerate(texts)] + [(None, long, None), (4, long, None)], SCHEMA)
    got = with_quality(df).select("text", "quality.*").collect()
    assert len(got) == len(texts) + 2
    for text, *measures in got:
        assert tuple(measures) == expected(text), text
    assert not expected(texts[5])[-2] and not expected(texts[5])[-1]
    kept = keep_good(df)
    assert kept.columns == df.columns and kept.count() == sum(expected(r.text)[-1] for r in df.collect())


def test_empty_table_and_a_very_long_text(spark):
    assert with_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "one two three four five six " * 100_000
    assert with_quality(spark.createDataFrame([(1, text, None)], SCHEMA)).first().quality.n_repeat_words == 600_000
