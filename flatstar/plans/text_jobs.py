"""Jobs over the text export: parse, quarantine rejects, reconcile with the cell export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions import as_null
from flatstar.operators.checks import compare_sources
from flatstar.operators import first_per_key
from flatstar.schema import SOURCE_FIELDS
from flatstar.session import materialize, scratch_dir
from flatstar.sources import read_table
from flatstar.sources.delimited import written
from flatstar.sources.text_export import accepted, read_records, rejected


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of the text export, the 15 fields as text, missing values NULL."""
    return accepted(read_records(read_table(spark, data_dir, "export_lines")))


def parse_export_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the well-formed records, the rejected ones and the counts of both per file; returns the first."""
    records = materialize(read_records(read_table(spark, data_dir, "export_lines")))
    tables = {"records": accepted(records), "rejected_records": rejected(records), "records_per_file": export_line_report(records)}
    return written(spark, tables, out_dir or scratch_dir(spark, "text-records"))["records"]


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the reader rejects, with field count, reason and the record's text."""
    return rejected(read_records(read_table(spark, data_dir, "export_lines")))


def export_line_report(records: DataFrame) -> DataFrame:
    """Records read, accepted and rejected per file."""
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


OTHER_FIELDS = [c for c in SOURCE_FIELDS if c != "idcontrato"]


def reconcile_text_and_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts missing from the text or the cell export of the same file, or differing."""
    text = text_records(spark, data_dir).withColumn(
        "file_stem", F.regexp_replace("file_name", r"\.txt$", "")
    )
    cells = read_table(spark, data_dir, "contract_rows").select(
        F.regexp_replace("source_file", r"\.tsv$", "").alias("file_stem"),
        F.col("row_seq").alias("line_no"),
        *[as_null(c).alias(c) for c in SOURCE_FIELDS],
    )
    # A file counts as exported as text even if none of its records is well formed.
    files = read_table(spark, data_dir, "export_lines").select(F.regexp_replace("file_name", r"\.txt$", "").alias("file_stem"))
    cells = cells.join(files.distinct(), "file_stem", "left_semi")
    key = ["file_stem", "idcontrato"]
    text_first = first_per_key(text.select("file_stem", "line_no", *SOURCE_FIELDS), key, ["line_no"])
    cell_first = first_per_key(cells, key, ["line_no"])
    diff = compare_sources(text_first, cell_first, key, OTHER_FIELDS)
    status = F.when(F.col("status") == "only_left", F.lit("only_text")).when(
        F.col("status") == "only_right", F.lit("only_cells")
    ).otherwise(F.col("status"))
    return diff.select("file_stem", "idcontrato", status.alias("status"), "differing_fields")
