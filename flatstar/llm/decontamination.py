"""Find benchmark items in documents, also with other numbers, names or units.

Words become templates: a number, a name (a capitalised word within a
sentence) and a unit after a number turn into typed placeholders; other words
lose case and outer punctuation. Windows of 8 template words of documents are
joined with those of the items. A shared window counts if its slots agree: two
slots hold the same value in the document exactly if they do in the item.

Names also begin sentences, where other words are capitalised too. So each text
has a second form, in which a capitalised word there is a name as well; items
are found in either form.

An item of 3 to 7 words is one window of its own length, in which no word is a
slot: documents are searched for exactly these words.

Windows of documents that can't be an item's are left out where they are read,
by a bit table of fixed size; a false hit there is harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.words import Remembered, coded, each, words_of, worker_memory
from flatstar.sources.tables import read_table

WINDOW = 8
SHORTEST = 3
FOUND_PERCENT = 50
BITS = 1 << 22
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons ml l litre "
    "litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degrees mph km/h".split()
)

_NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*%?")
_NUMBER_KIND, _UNIT_KIND, _CAPITAL_KIND, _ENDS = 1, 2, 3, 4


def _described(word: bytes) -> int:
    """Hash of the bare word, with its kind and whether it ends a sentence in the lowest 3 bits."""
    text = word.decode("utf-8", "surrogatepass")
    bare = text.strip(".,;:!?\"'()[]{}«»“”‘’…")
    kind = 0
    if _NUMBER.fullmatch(bare):
        kind = _NUMBER_KIND
    elif bare.lower() in UNITS:
        kind = _UNIT_KIND
    elif bare[:1].isupper() and bare[1:].islower():
        kind = _CAPITAL_KIND
    ends = _ENDS if text.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":", "…") else 0
    return xxhash.xxh3_64_intdigest(bare.lower().encode("utf-8", "surrogatepass")) & ~7 | kind | ends


def _descriptions() -> Remembered:
    """What is known of words."""
    return Remembered(_described)


def templates(text: str | None, lengths: list[int] | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By form: hash of each window of template words, and of each word its value if it fills a slot, else 0.

    Forms 0 and 1 are those described above. A form from `SHORTEST` on has the
    windows of that many plain words, for each of `lengths`. Without `lengths`,
    a short text has one window, all of its words.
    """
    words = coded(words_of(text), worker_memory(_descriptions), np.uint64)
    lengths = [len(words)] if lengths is None else lengths
    plain, none = words & ~np.uint64(7), np.zeros(len(words) + WINDOW, np.uint64)
    forms = {n: (_hashes(plain, n), none) for n in lengths if SHORTEST <= n < WINDOW and n <= len(words)}
    if len(words) < WINDOW:
        return forms
    kind, ends = words & np.uint64(3), (words & np.uint64(_ENDS)) > 0
    number, after = kind == _NUMBER_KIND, np.zeros(len(words), bool)
    after[1:] = number[:-1]
    inside = np.zeros(len(words), bool)
    inside[1:] = ~ends[:-1]
    value, capital = number | (kind == _UNIT_KIND) & after, kind == _CAPITAL_KIND
    for form, names in enumerate((capital & inside, capital)):
        slot = value | names
        forms[form] = _hashes(np.where(slot, kind, plain), WINDOW), np.where(slot, plain, 0)
    return forms


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    windows = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - length + 1 + i]
    return windows ^ (windows >> np.uint64(29))


def _windows(text: Column, bits=None, lengths: list[int] | None = None) -> Column:
    """Windows of each text with their slot values; of those that `bits` (a broadcast table) has, if given."""

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes, slots, forms, ends = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int32)], [0]
            for one in each(texts):
                before = len(hashes)
                for form, (windows, values) in templates(one, lengths).items():
                    at = np.flatnonzero(bits.value[windows % np.uint64(BITS)]) if bits else np.arange(len(windows))
                    hashes.append(windows[at].view(np.int64))
                    forms.append(np.full(len(at), form, np.int32))
                    if len(at):
                        slots.append(values[at[:, None] + np.arange(WINDOW)].view(np.int64).reshape(-1))
                ends.append(sum(map(len, hashes[before:])) + ends[-1])
            values = pa.array(np.concatenate(slots) if slots else np.zeros(0, np.int64))
            slot_lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, WINDOW), pa.int32()), values)
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), slot_lists, pa.array(np.concatenate(forms))], ["window", "slots", "form"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return F.explode(F.arrow_udf(found, "array<struct<window: bigint, slots: array<bigint>, form: int>>")(text))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_windows, item_windows): the items found in documents.

    An item is found if a document has at least half of its distinct windows in
    one form; the counts are those of the first form that does.
    Items of one or two words, null texts and rows with a null id are found
    nowhere. Repeated rows count once; further columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.filter("item_id is not null").select("item_id", _windows(F.col("text")).alias("w")).select("item_id", "w.*").distinct()
    pattern = lambda slots: F.transform(slots, lambda x: F.array_position(slots, x))
    items = items.select("item_id", "form", "window", pattern(F.col("slots")).alias("pattern")).distinct()
    # At most BITS marks come to the driver, however large the benchmark is.
    marks = items.select(F.pmod(F.conv(F.hex("window"), 16, 10).cast("decimal(20,0)"), F.lit(BITS)).cast("int").alias("mark")).distinct().toArrow()
    table = np.zeros(BITS, bool)
    table[marks.column("mark").to_numpy()] = True
    bits = spark.sparkContext.broadcast(table)
    lengths = [r.form for r in items.filter(F.col("form") >= SHORTEST).select("form").distinct().collect()]  # 3 to 7
    own = documents.filter("doc_id is not null").select("doc_id", _windows(F.col("text"), bits, lengths).alias("w")).select("doc_id", "w.*")
    own = own.select("doc_id", "form", "window", pattern(F.col("slots")).alias("pattern"))
    sizes = items.groupBy("item_id", "form").agg(F.count_distinct("window").alias("item_windows"))
    shared = own.join(items, ["form", "window", "pattern"]).groupBy("doc_id", "item_id", "form").agg(F.count_distinct("window").alias("n_windows"))
    found = shared.join(sizes, ["item_id", "form"]).filter(100 * F.col("n_windows") >= FOUND_PERCENT * F.col("item_windows"))
    return found.groupBy("doc_id", "item_id").agg(*(F.min_by(x, "form").alias(x) for x in ("n_windows", "item_windows")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those in which an item of `benchmark` is found."""
    found = contaminated(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
