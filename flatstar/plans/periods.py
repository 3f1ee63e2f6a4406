"""Distinct buyers of any period, from one stored summary per publication date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.plans.stage import buyer_code, first_versions
from flatstar.session import scratch_dir
from flatstar.sources import read_table
from flatstar.sources.delimited import written

#: A summary has 2 to the power of this many counters: 16 KB at most, and an error of about 0.8%.
PRECISION = 14


def buyer_summaries(contracts: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(date, buyers): a mergeable sketch of the buyers of each publication date.

    `contracts` has dataPublicacao and adjudicante. A summary depends on its own
    date's contracts alone, so loading another date leaves it as it was.
    """
    dated = contracts.filter("dataPublicacao is not null").select(F.col("dataPublicacao").alias("date"), buyer_code().alias("buyer"))
    return dated.groupBy("date").agg(F.hll_sketch_agg("buyer", precision).alias("buyers"))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """(first_date, last_date, buyers_estimate) for each pair of dates that have a summary.

    From each first date on, summaries are merged one after another, so a period
    takes one merge however long it is. Buyers active on several days count once.
    """
    starts = summaries.select(F.col("date").alias("first_date"))
    periods = starts.join(summaries, F.col("first_date") <= F.col("date"))
    until = Window.partitionBy("first_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("buyers").over(until)
    return periods.select("first_date", F.col("date").alias("last_date"), F.hll_sketch_estimate(merged).cast("double").alias("buyers_estimate"))


def active_buyers_any_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the summaries of all dates, and answer every period from them alone."""
    contracts = first_versions(read_table(spark, data_dir, "contract_rows"), ["dataPublicacao", "adjudicante"])
    tables = written(spark, {"buyer_summaries": buyer_summaries(contracts)}, out_dir or scratch_dir(spark, "buyer-summaries"))
    return buyers_by_period(tables["buyer_summaries"])
