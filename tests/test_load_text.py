"""Loading text exports from a folder. The records are made up for the test."""

import pytest
from pyspark.sql import functions as F

from flatstar.plans.load_text import as_cells, load_text_exports
from flatstar.schema import SOURCE_FIELDS
from flatstar.session import scratch_dir
from flatstar.sources.delimited import published_path
from flatstar.sources.text_files import read_lines


def record(**cells) -> str:
    return "\t".join(cells.get(c, "") for c in SOURCE_FIELDS)


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_lines_keep_their_numbers_across_blocks(spark, tmp_path, encoding):
    lines = {f"{name}.txt": [f"{name} ação {i}" if i % 7 else "" for i in range(n)] for name, n in (("a", 500), ("b", 1), ("c", 90))}
    for name, text in lines.items():
        (tmp_path / name).write_bytes("\n".join(text).encode(encoding))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_lines(spark, str(tmp_path), encoding).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i): line for name, text in lines.items() for i, line in enumerate(text, 1)}
    want.pop(("b.txt", 1))  # a file with one empty line and no line break has no line
    assert got == want


def test_wide_characters_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        read_lines(spark, str(tmp_path), "UTF-16")


def test_every_output_of_a_load_reads_back(spark, tmp_path):
    header = "\t".join(SOURCE_FIELDS)
    first = [header, record(idcontrato="1", precoContratual="10.50", adjudicante="5 - Câmara", localExecucao="Portugal, Braga"),
             "too\tshort", record(idcontrato="2", precoContratual="1,5", prazoExecucao="soon")]
    second = [header, record(idcontrato="1", precoContratual="99.00"), record(idcontrato="3", precoContratual="7")]
    for name, text in (("jan.txt", first), ("feb.txt", second)):
        (tmp_path / name).write_text("\n".join(text) + "\n", encoding="latin-1")
    out = scratch_dir(spark, "test-load")
    report = {r.table_name: r for r in load_text_exports(spark, str(tmp_path), out, "ISO-8859-1").collect()}
    assert all(r.rows == r.rows_read_back and r.input_rows == 5 for r in report.values()) and len(report) == 13

    def table(name, *cols):
        return {tuple(r) for r in spark.read.parquet(published_path(spark, out, name)).select(*cols).collect()}

    # feb.txt comes first by name, so its version of contract 1 is the first one.
    assert {(i, str(p)) for i, p in table("T_FATO_CONTRATO", "idcontrato", "precoContratual")} == {("1", "99.00"), ("2", "None"), ("3", "7.00")}
    assert ("5", "Câmara") in table("T_ADJUDICANTE", "idAdjudicante", "NomeAdjudicante")
    assert table("records_per_file", "file_name", "records", "accepted", "rejected") == {("jan.txt", 3, 2, 1), ("feb.txt", 2, 2, 0)}
    assert table("rejected_records", "file_name", "line_no", "reason") == {("jan.txt", 3, "short")}
    assert table("typing_failures", "idcontrato", "field", "value") == {("2", "precoContratual", "1,5"), ("2", "prazoExecucao", "soon")}
    assert table("failures_per_field", "field", "failures") == {("precoContratual", 1), ("prazoExecucao", 1)}
    assert len(table("typed_rows", "row_seq")) == 4


def test_numbering_moves_no_record(spark):
    """Offsets go to the records, not the records to the offsets, however large Spark takes either to be."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        records = spark.range(1, 4).select(F.lit("b").alias("file_name"), F.col("id").alias("line_no"), *[F.lit("x").alias(c) for c in SOURCE_FIELDS])
        cells = as_cells(records.unionByName(records.withColumn("file_name", F.lit("a"))))
        assert {(r.source_file, r.row_seq) for r in cells.collect()} == {("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("b", 6)}
        assert "SortMergeJoin" not in cells._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
