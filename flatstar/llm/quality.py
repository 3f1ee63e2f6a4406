"""Quality rules: too few words, and text that repeats itself.

A suffix array over the words of one text, built by prefix doubling, puts
equal passages side by side. The longest common prefix of neighbours gives the
maximal repeated passages; their spans are united, and two limits apply: the
share of words that repeats cover, and the length of the longest repeat.
Texts are judged one by one inside the tasks, so no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.words import SPACES, Codes, coded, each, words_of
from flatstar.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_COVERED_PERCENT = 20
MAX_LONGEST_WORDS = 200

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def repeated_passages(codes: np.ndarray) -> np.ndarray:
    """For each position of a sequence, the length of the longest passage from it that also starts elsewhere."""
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    step = 1
    while ranks[-1].max() < n - 1:  # some suffixes still tie on their first `step` items
        last = ranks[-1]
        then = np.zeros(n, np.int64)
        then[: n - step] = last[step:] + 1
        ranks.append(np.unique(last * np.int64(n + 1) + then, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    left, right, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        a, b = left + common, right + common
        inside = np.flatnonzero((a < n) & (b < n))
        equal = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        common[equal] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(longest: np.ndarray, at_least: int) -> int:
    """How many positions lie in a repeated passage of `at_least` items or more."""
    at = np.arange(len(longest))
    ends = np.where(longest >= at_least, at + longest, 0)
    return int((np.maximum.accumulate(ends) > at).sum()) if len(at) else 0


def measure(text: str | None, codes: Codes, repeat_words: int = REPEAT_WORDS) -> tuple[int, ...]:
    """The values named in `_MEASURES` for one text; all 0 for null."""
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    longest = repeated_passages(coded(words, codes))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        covered(longest, repeat_words),
        int(longest.max(initial=0)),
    )


def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    codes = Codes()
    for batch in texts:
        rows = []
        for text in each(batch):
            rows.append(measure(text, codes))
            if len(codes) > 100_000:
                codes.clear()
        yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], _MEASURES)


def with_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` with a struct column `quality`: the measures and both verdicts.

    * n_words, word_chars (code points in words), n_symbols (`#*$%&|<>`),
      n_dup_lines (lines with a word that equal an earlier line),
      n_repeat_words (words in passages of 5 words or more that come twice),
      longest_repeat (words of the longest passage that comes twice).
    * base_failed: fewer than 10 words, or repeats cover over 20% of them.
    * kept: false if base_failed or if one passage of over 200 words comes twice.

    A null or empty text has no words and fails. Rows are judged one by one, so
    repeated rows, null ids and further columns don't matter; only an existing
    column `quality` is replaced.
    """
    q = F.col("quality")
    base_failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_COVERED_PERCENT * q.n_words)
    fits = q.longest_repeat <= MAX_LONGEST_WORDS
    measures = F.arrow_udf(_measures, ", ".join(f"{name} bigint" for name in _MEASURES))
    return documents.withColumn("quality", measures(F.col(text))).withColumn(
        "quality", q.withField("base_failed", base_failed).withField("kept", ~base_failed & fits)
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that pass the quality rules, with their own columns."""
    judged = with_quality(documents.select(F.struct("*").alias("row"), "text"))
    return judged.filter("quality.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    q = with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return q.select("doc_id", *(f"quality.{x}" for x in [*_MEASURES[:5], "base_failed", "kept", _MEASURES[5]]))
