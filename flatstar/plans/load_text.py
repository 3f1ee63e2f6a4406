"""Load a folder of text exports: parse, type, set failures aside, build the star and report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.plans.export_jobs import build_compat_star, export_with_report
from flatstar.plans.quality import failures_per_field, typing_failures
from flatstar.plans.stage import SEQ, typed_rows
from flatstar.plans.text_jobs import export_line_report
from flatstar.schema import SOURCE_FIELDS
from flatstar.session import materialize
from flatstar.sources.text_export import accepted, read_records, rejected
from flatstar.sources.text_files import read_lines


def as_cells(records: DataFrame, file: Sequence[str] = ("file_name",)) -> DataFrame:
    """Accepted records as a cell table: files follow each other by the columns `file`, lines keep their order."""
    last = records.groupBy(*file).agg(F.max("line_no").alias("last"))
    earlier = Window.orderBy(*file).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = last.select(*file, F.coalesce(F.sum("last").over(earlier), F.lit(0)).alias("offset"))
    return records.join(F.broadcast(offsets), list(file)).select(
        (F.col("offset") + F.col("line_no")).alias(SEQ), F.col("file_name").alias("source_file"), *SOURCE_FIELDS
    )


def load_text_exports(spark: SparkSession, in_dir: str, out_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Load every text export in `in_dir` and publish the results together under `out_dir`, as Parquet.

    Beside the eight tables of the star, a run holds `typed_rows`,
    `records_per_file` (read, accepted and rejected), `rejected_records`,
    `typing_failures` (each value that has no typed form) and
    `failures_per_field`. Returns the load report: rows of the input, written
    and read back, by table.
    """
    records = materialize(read_records(read_lines(spark, in_dir, encoding)))
    rows = materialize(as_cells(accepted(records)))
    failures = materialize(typing_failures(rows))
    tables = {
        **build_compat_star(rows),
        "typed_rows": typed_rows(rows),
        "records_per_file": export_line_report(records),
        "rejected_records": rejected(records),
        "typing_failures": failures,
        "failures_per_field": failures_per_field(failures),
    }
    return export_with_report(spark, records, tables, out_dir, "parquet")
