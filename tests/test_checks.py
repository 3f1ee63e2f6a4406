"""Comparison of two sources, and checks of a star with faults. The rows are made up for the tests."""

from flatstar.operators.checks import compare_sources
from flatstar.plans import text_jobs


def test_compare_sources_lists_missing_extra_and_differing_keys(spark):
    schema = "k string, n long, a string, b string"
    left = [("same", 1, "x", None), ("left", 1, "x", "y"), ("a", 1, "x", "y"), ("both", None, "x", None), (None, 1, "n", "n")]
    right = [("same", 1, "x", None), ("right", 1, "x", "y"), ("a", 1, "X", "y"), ("both", None, None, ""), (None, 1, "n", "n"), ("a", 2, "x", "y")]
    diff = compare_sources(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k", "n"], ["a", "b"])
    assert {(r.k, r.n): (r.status, r.differing_fields) for r in diff.collect()} == {
        ("left", 1): ("only_left", []), ("right", 1): ("only_right", []), ("a", 2): ("only_right", []),
        ("a", 1): ("differs", ["a"]), ("both", None): ("differs", ["a", "b"]),
    }


def test_text_and_cells_agree_but_for_planted_differences(spark, tmp_path, sf001):
    """Lines written from the cells of one file, with one record changed, one left out and one added."""
    fields = text_jobs.SOURCE_FIELDS
    cells = spark.read.parquet(f"{sf001}/contract_rows.parquet").filter("source_file like '%-01_%'")
    cells.write.parquet(f"{tmp_path}/contract_rows.parquet")
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if v and any(c in v for c in '\t\n"') else v or ""
    rows = {}
    for r in cells.orderBy("row_seq").collect():
        if r.idcontrato and r.idcontrato.isdigit():
            rows.setdefault(r.idcontrato, [r[f] for f in fields])
    changed, dropped, *_ = rows
    rows[changed][8] = "123456789.01"
    del rows[dropped]
    rows["424242424242"] = ["424242424242"] + ["x"] * 14
    text = "\n".join("\t".join(map(quoted, r)) for r in [fields, *rows.values()])
    stem = cells.first().source_file.removesuffix(".tsv")
    lines = [(i, f"{stem}.txt", i, line) for i, line in enumerate(text.split("\n"), 1)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
    got = {r.idcontrato: (r.status, r.differing_fields) for r in text_jobs.reconcile_text_and_cells(spark, str(tmp_path)).collect() if r.idcontrato}
    assert got == {changed: ("differs", ["precoContratual"]), dropped: ("only_cells", []), "424242424242": ("only_text", [])}
