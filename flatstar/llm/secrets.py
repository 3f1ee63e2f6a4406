"""Scan texts for secrets and tell live-looking ones from widely copied examples.

Candidates are found by pattern. Across the corpus, a candidate's digest is
then counted by distinct repositories and distinct owners: a credential that
several owners have is an example that was copied around, one that a single
owner has looks live. Opaque strings, which no keyword or prefix gives away,
are reported only if they look live. Texts are read once; after that only
candidates move, and counts are summed before they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.spans import between, matches
from flatstar.session import materialize
from flatstar.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
OPAQUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}"
KINDS = ("assign", "access", "hex", "opaque")
COPIED_OWNERS = 3


def _found(text: Column, order: int, pattern: str, value_group: int = 0) -> Column:
    """Matches of one kind: length of the match and of the text since the one before, and digest of the value."""
    parts = F.arrays_zip(*(x.alias(name) for name, x in (("match", matches(text, pattern)), ("value", matches(text, pattern, value_group)), ("gap", between(text, pattern)))))
    described = lambda p: F.struct(
        F.lit(order).alias("order"), F.length(p.gap).alias("gap"), F.length(p.match).alias("length"), F.when(F.length(p.value) >= 8, F.sha2(p.value, 256)).alias("digest")
    )
    found = F.transform(F.filter(parts, lambda p: p.match.isNotNull()), described)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<order:int,gap:int,length:int,digest:string>>"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s.order), s.start, s.stop)), ",")


def secrets(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """`documents` (doc_id, text, `repository`, `owner`) with the secrets in each text.

    Adds n_assign, n_access, n_hex and base (their spans), n_opaque, spans (all
    spans), n_live and n_copied (of all candidates, by whether at least three
    owners have the value). A null text has none. Each row is reported by
    itself; a null repository or owner isn't counted as one.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(_found(text, 0, ASSIGN, 2), _found(text, 1, ACCESS), _found(text, 2, HEX), _found(text, 3, OPAQUE))
    rows = materialize(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), found.alias("found"))
    )
    # A running sum gives the places, so the work grows with the number of matches and no faster.
    each = rows.filter(F.size("found") > 0).select("row", "repository", "owner", F.posexplode("found").alias("at", "m")).select("*", "m.*")
    stop = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "order").orderBy("at")).cast("int")
    span = F.struct((F.col("stop") - F.col("length")).alias("start"), "order", "stop")
    candidates = each.withColumn("stop", stop).filter("digest is not null").select("row", "repository", "owner", "digest", span.alias("s"))
    owned = candidates.groupBy("digest").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = candidates.select("row", "s", "digest").join(owned, "digest")
    copied, kind = F.col("owners") >= COPIED_OWNERS, F.col("s.order")
    per_row = judged.groupBy("row").agg(
        *(F.count_if(kind == i).alias(f"n_{name}") for i, name in enumerate(KINDS[:3])),
        F.count_if((kind == 3) & ~copied).alias("n_opaque"),
        F.count_if(~copied).alias("n_live"),
        F.count_if(copied).alias("n_copied"),
        F.max("repositories").alias("most_repositories"),
        _listed(F.collect_list(F.when(kind < 3, F.col("s")))).alias("base"),
        _listed(F.collect_list(F.when((kind < 3) | ~copied, F.col("s")))).alias("spans"),
    )
    found = rows.select("row", "doc_id").join(per_row, "row", "left")
    return found.select("doc_id", *(F.coalesce(c, F.lit("" if c in ("base", "spans") else 0)).alias(c) for c in per_row.columns[1:]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document. A document stands for a repository and its source for the owner."""
    found = secrets(read_table(spark, data_dir, "documents"), "doc_id", "source")
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_opaque", "n_live", "n_copied", "most_repositories"
    )
