"""Load a folder of monthly workbooks and text exports into one clean star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.plans.export_jobs import build_clean_star, export_with_report
from flatstar.plans.load_text import as_cells
from flatstar.plans.text_jobs import export_line_report
from flatstar.schema import SOURCE_FIELDS
from flatstar.session import materialize
from flatstar.sources.text_export import accepted, read_records, rejected
from flatstar.sources.text_files import read_lines
from flatstar.sources.workbook import read_workbooks


def load_export_folder(
    spark: SparkSession, in_dir: str, out_dir: str, encoding: str = "UTF-8", fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Load the .xlsx and .txt files of `in_dir` together and publish the star under `out_dir`.

    Records are taken in order: workbooks before text files, then by file name
    and row. A contract's first record gives its fact row, so one that both
    forms have keeps the workbook's values, and text files add the contracts
    that only they have. Dimensions and bridges come from all records.

    Beside the nine tables of the star, a run holds `records_per_file` (read,
    accepted and rejected) and `rejected_records` of the text files. `encoding`
    is that of the text files. Returns the fact table and the load report.
    """
    cells = materialize(read_workbooks(spark, in_dir, SOURCE_FIELDS))
    books = cells.select(
        F.lit(False).alias("is_text"),
        F.regexp_replace(F.substring_index("workbook", "/", -1), r"\.xlsx$", "").alias("file_name"),
        F.col("row_no").alias("line_no"),
        *SOURCE_FIELDS,
    )
    records = materialize(read_records(read_lines(spark, in_dir, encoding, "*.txt")))
    text = accepted(records).withColumn("is_text", F.lit(True))
    rows = materialize(as_cells(books.unionByName(text), ["is_text", "file_name"]))
    tables = {
        **build_clean_star(rows),
        "records_per_file": export_line_report(books.withColumn("reason", F.lit(None))).unionByName(export_line_report(records)),
        "rejected_records": rejected(records),
    }
    return tables["T_FATO_CONTRATO"], export_with_report(spark, rows, tables, out_dir, fmt)
