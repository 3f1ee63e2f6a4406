"""Link records whose contract id is lost to their contracts, by their other fields.

Fields may be missing, garbled or changed, so no single one decides. Each field
that agrees counts for a link, the more the rarer its agreement is by chance;
each that differs counts against it. A link is made if the evidence outweighs
how unlikely any one contract is among all.

Only records and contracts that agree on one of three groups of fields are
compared. The groups share no field, so two changed fields leave one intact.
Values are compared and moved as hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions import as_null, repair_mojibake
from flatstar.plans.text_jobs import text_records
from flatstar.schema import SOURCE_FIELDS
from flatstar.session import materialize, scratch_dir
from flatstar.sources import read_table
from flatstar.sources.delimited import written

FIELDS = [c for c in SOURCE_FIELDS if c != "idcontrato"]
BLOCKS = [
    ["objectoContrato", "adjudicante"],
    ["precoContratual", "dataCelebracaoContrato", "cpv", "prazoExecucao"],
    ["adjudicatarios", "dataPublicacao", "localExecucao"],
]
#: Contracts that may share a group's values; more have nothing in common but common values.
BLOCK_SIZE = 200
#: A field of a record and its contract differs about this often.
CHANGED = 0.05
#: A link must be this many times as likely as not.
ODDS = 20


def compared(fields: list[str] = FIELDS) -> Column:
    """Hashes of the fields as they are compared: repaired, without case and outer spaces; NULL when missing."""
    return F.array(*(F.xxhash64(F.lower(F.trim(repair_mojibake(as_null(c))))) * F.when(as_null(c).isNotNull(), 1) for c in fields))


def _keys(values: Column) -> Column:
    """One key for each group of fields that has a value."""
    keys = []
    for i, block in enumerate(BLOCKS):
        own = [F.get(values, F.lit(FIELDS.index(c))) for c in block]
        keys.append(F.when(F.coalesce(*own).isNotNull(), F.xxhash64(F.lit(i), *own)))
    return F.explode(F.array_compact(F.array(*keys)))


def chance_of_agreement(contracts: DataFrame) -> list[float]:
    """For each field, how often two contracts have the same value."""
    values = contracts.select(F.posexplode("values").alias("field", "value")).filter("value is not null")
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = {r.field: r.p for r in counts.groupBy("field").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias("p")).collect()}
    return [found.get(i, 1.0) for i in range(len(FIELDS))]


def link_records(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """(file_name, line_no, idcontrato): the contract that each record belongs to, if any is likely enough.

    `contracts` has idcontrato and the other fields, one row per version;
    `records` has file_name, line_no and the fields. Of equally likely
    contracts, the one with the lowest id is taken.
    """
    known = contracts.filter(as_null("idcontrato").isNotNull()).select("idcontrato", compared().alias("values")).distinct()
    known = materialize(known)
    asked = materialize(records.select("file_name", "line_no", compared().alias("asked")))
    agree = [math.log2((1 - CHANGED) / p) for p in chance_of_agreement(known)]
    differ = math.log2(CHANGED)
    keyed = known.select("*", _keys(F.col("values")).alias("key"))
    common = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_SIZE).select("key")
    pairs = asked.select("*", _keys(F.col("asked")).alias("key")).join(keyed.join(common, "key", "left_anti"), "key")
    weight = lambda i: F.coalesce(F.when(F.get("asked", F.lit(i)) == F.get("values", F.lit(i)), F.lit(agree[i])).when(F.get("asked", F.lit(i)) != F.get("values", F.lit(i)), F.lit(differ)), F.lit(0.0))
    score = sum((weight(i) for i in range(1, len(FIELDS))), weight(0))
    best = pairs.withColumn("score", score).groupBy("file_name", "line_no").agg(F.min(F.struct((-F.col("score")).alias("less"), "idcontrato")).alias("best"))
    likely = -F.col("best.less") >= math.log2(max(known.count(), 1) * ODDS)
    return best.filter(likely).select("file_name", "line_no", "best.idcontrato")


def quality_of_links(links: DataFrame, records: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row: share of the links that name the removed id, and share of the records with a known id that are linked to it."""
    known = contracts.select("idcontrato").distinct().withColumn("known", F.lit(True))
    told = records.select("file_name", "line_no", "idcontrato").filter("idcontrato is not null").join(known, "idcontrato", "left")
    both = told.join(links.withColumnRenamed("idcontrato", "linked"), ["file_name", "line_no"], "left")
    right = F.count_if(F.col("linked") == F.col("idcontrato"))
    return both.agg(F.count("linked").alias("links"), (right / F.count("linked")).alias("precision"), (right / F.count("known")).alias("recall"))


def link_contracts_without_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link the text export's records without their ids, and write the links with their measured quality."""
    records, contracts = materialize(text_records(spark, data_dir)), read_table(spark, data_dir, "contract_rows")
    links = materialize(link_records(records.drop("idcontrato"), contracts))
    tables = {"links": links, "link_quality": quality_of_links(links, records, contracts)}
    return written(spark, tables, out_dir or scratch_dir(spark, "contract-links"))["links"]
