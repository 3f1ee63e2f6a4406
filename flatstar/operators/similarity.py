"""MinHash signatures and banded locality-sensitive hashing, on JVM-side expressions.

Texts become sets of word shingles; each of `num_hashes` seeded 64-bit hashes
keeps its minimum over the set. Two texts agree on one position with
probability equal to their Jaccard similarity. Bands of `rows_per_band`
positions are hashed into bucket keys; texts sharing any bucket are
candidates. Each candidate is compared only with its bucket's smallest
member, its head (never all pairs), and joins the smallest head whose
signature agrees with its own on at least `threshold` of the positions.
Every member of a group is therefore verified against the group's id, and
groups never chain through intermediate texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.session import materialize



def normalize_text(c: Column) -> Column:
    """Lower case, words of three or more letters only (digits and punctuation dropped)."""
    t = F.lower(F.coalesce(c, F.lit("")))
    t = F.regexp_replace(t, r"[^\p{L}]+", " ")
    t = F.regexp_replace(t, r"(^| )\p{L}{1,2}(?= |$)", " ")
    return F.trim(F.regexp_replace(t, " +", " "))


def words_of(c: Column) -> Column:
    return F.filter(F.split(c, " "), lambda w: w != "")


def shingles(words: Column, width: int = 3) -> Column:
    """Distinct word `width`-grams of a word array (the whole text when shorter).

    Built by zipping the array with its shifted copies, so each word array is
    read a fixed number of times rather than once per shingle.
    """
    n = F.size(words)
    shifted = [F.slice(words, i + 1, F.greatest(n - i, F.lit(1))) for i in range(width)]
    grams = F.transform(
        F.arrays_zip(*shifted),
        lambda z: F.concat_ws(" ", *[z[str(i)] for i in range(width)]),
    )
    full = F.filter(grams, lambda g: F.size(F.split(g, " ")) == width)
    return F.when(n >= width, F.array_distinct(full)).otherwise(F.array(F.array_join(words, " ")))


def minhash(sh: Column, num_hashes: int) -> Column:
    """Minimum of `num_hashes` seeded hashes over a shingle set (pass a column, not an expression)."""

    def least(seed: int) -> Column:
        # A second argument of the lambda would be the element's position, so the seed comes from here.
        return F.array_min(F.transform(sh, lambda s: F.xxhash64(F.lit(seed), s)))

    return F.array(*[least(k) for k in range(num_hashes)])


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    num_hashes: int = 24,
    rows_per_band: int = 4,
    threshold: float = 0.8,
) -> DataFrame:
    """(id, group_id, group_size) for documents in groups of two or more; group_id is the head's id.

    Each pair of (id, group_id) comes once. A document can be in two groups: the one it heads, and
    that of a smaller head it resembles.
    """
    # Equal texts have equal signatures, so each distinct text is hashed and compared
    # once, under its smallest id. Only ids and texts of all documents are moved.
    texts = docs.select(F.col(id_col).alias("id"), normalize_text(F.col(text_col)).alias("text"))
    # Texts with no word of three or more letters have nothing to compare.
    texts = materialize(texts).filter(F.col("text") != "")
    # As an element of an array the shingle set is worked out once, not once per hash.
    signed = F.transform(F.array(shingles(words_of(F.col("text")))), lambda sh: minhash(sh, num_hashes))[0]
    # Distinct texts are few but take long to hash, so they are dealt to all tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.groupBy("text").agg(F.min("id").alias("id")).repartition(tasks, "id")
    sig = materialize(distinct.select("id", "text", signed.alias("sig")))
    bands = [F.xxhash64(F.slice("sig", b + 1, rows_per_band)) for b in range(0, num_hashes - rows_per_band + 1, rows_per_band)]
    keyed = sig.select("id", F.posexplode(F.array(*bands)).alias("band", "bucket"))
    heads = keyed.groupBy("band", "bucket").agg(F.min("id").alias("head"))
    candidates = keyed.join(heads, ["band", "bucket"]).select("head", "id").distinct()
    head_sig = sig.select(F.col("id").alias("head"), F.col("sig").alias("head_sig"))
    scored = candidates.join(sig.select("id", "sig"), "id").join(head_sig, "head")
    agree = F.aggregate(
        F.zip_with("sig", "head_sig", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    ) / F.lit(num_hashes)
    # A text's smallest head may be its own first document: then the text's other documents join that one.
    joined = scored.filter(agree >= threshold).groupBy("id").agg(F.min("head").alias("group_id"))
    joined = joined.join(sig.select("id", "text"), "id").select("text", "group_id")
    assigned = texts.join(joined, "text").filter(F.col("id") != F.col("group_id")).select("id", "group_id")
    assigned = materialize(assigned)
    heads_self = assigned.select(F.col("group_id").alias("id")).distinct().withColumn("group_id", F.col("id"))
    # A head stays in its own group even if it also joined another one.
    members = assigned.unionByName(heads_self)
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select(
        F.col("id").alias(id_col), "group_id", "group_size"
    )
