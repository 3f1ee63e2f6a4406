"""Load a star into tables that keep their declared constraints.

Parquet tables accept any row, so the rows are checked before they are written.
Tables come parents first: a row is accepted if its required columns are not
NULL and each of its references is NULL or names an accepted row. One pass over
the tables therefore carries a refusal on to everything that depends on it.
"""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.plans.export_jobs import build_compat_star
from flatstar.schema import STAR_REFERENCES, STAR_TABLES
from flatstar.session import materialize, scratch_dir
from flatstar.sources import read_table
from flatstar.sources.delimited import new_run_id, publish_tables

FAULTS = "faults"


def with_faults(table: str, df: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """`df` with an array of (column_name, reason) that is empty for rows to accept.

    `accepted` holds the accepted rows of the tables that this one refers to.
    """
    fault = lambda column, reason: F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"))
    found = [F.when(F.col(c).isNull(), fault(c, "null")) for c, _, flag in STAR_TABLES[table] if flag]
    out = df
    for child, column, parent, key in STAR_REFERENCES:
        if child == table:
            known = f"_{column}_known"
            keys = accepted[parent].select(F.col(key).alias(f"_{column}")).distinct().withColumn(known, F.lit(True))
            out = out.join(keys, F.col(column) == F.col(f"_{column}"), "left")
            found.append(F.when(F.col(column).isNotNull() & F.col(known).isNull(), fault(column, "no_parent")))
    return out.select(*df.columns, F.array_compact(F.array(*found)).alias(FAULTS))


def checked(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The accepted rows of each star table, and the refused ones with their faults."""
    parents = {name: {parent for child, _, parent, _ in STAR_REFERENCES if child == name} for name in STAR_TABLES}
    accepted, refused = {}, {}
    for name in TopologicalSorter(parents).static_order():
        rows = materialize(with_faults(name, tables[name], accepted))
        accepted[name] = rows.filter(F.size(FAULTS) == 0).drop(FAULTS)
        refused[name] = rows.filter(F.size(FAULTS) > 0)
    return accepted, refused


def load_checked(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish the rows that keep all constraints, set the others aside, and return (faults, report).

    The run's folder holds each table under its name and its refused rows, with
    all columns and their faults, under `refused_<name>`. Faults have a row for
    each refused row and column; the report, kept under `load_reports`, has the
    numbers of accepted and refused rows per table.
    """
    accepted, refused = checked(tables)
    run_id = new_run_id()
    paths = publish_tables(spark, accepted | {f"refused_{name}": df for name, df in refused.items()}, out_dir, "parquet", run_id)
    faults, counts = [], []
    for name, columns in STAR_TABLES.items():
        table, aside = spark.read.parquet(paths[name]), spark.read.parquet(paths[f"refused_{name}"])
        key = F.array(*[F.col(c).cast("string") for c, _, flag in columns if flag == "*"])
        faults.append(aside.select(F.lit(name).alias("table_name"), key.alias("row_key"), F.inline(FAULTS)))
        both = table.select(F.lit(True).alias("ok")).unionAll(aside.select(F.lit(False).alias("ok")))
        counts.append(both.agg(
            F.lit(name).alias("table_name"), F.count_if("ok").alias("accepted_rows"), F.count_if(~F.col("ok")).alias("refused_rows")
        ))
    report = f"{out_dir.rstrip('/')}/load_reports/{run_id}"
    reduce(DataFrame.unionAll, counts).coalesce(1).write.parquet(report)
    return reduce(DataFrame.unionAll, faults), spark.read.parquet(report)


def constraint_checked_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export's star into checked tables and list what was refused, and why."""
    star = build_compat_star(read_table(spark, data_dir, "contract_rows"))
    return load_checked(spark, star, out_dir or scratch_dir(spark, "checked-star"))[0]
