import os

import pytest

from flatstar.plans import linkage
from flatstar.plans.text_jobs import text_records
from flatstar.schema import SOURCE_FIELDS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_removed_ids_are_found_again(spark, scale):
    data = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    links = linkage.link_contracts_without_id(spark, data)
    assert links.groupBy("file_name", "line_no").count().filter("count > 1").count() == 0
    contracts = spark.read.parquet(f"{data}/contract_rows.parquet")
    measured = linkage.quality_of_links(links, text_records(spark, data), contracts).first()
    assert measured.precision >= 0.95 and measured.recall >= 0.95


def test_changed_missing_and_unknown_records(spark):
    """Contracts made up for the test; every value but the type is rare."""
    contract = lambda i: [str(i), "type", *(f"{c} of {i}" for c in SOURCE_FIELDS[2:])]
    cells = spark.createDataFrame([contract(i) for i in range(500)], SOURCE_FIELDS)
    garbled = ["Ação " + "x" * 5 for _ in SOURCE_FIELDS]
    cells = cells.unionByName(spark.createDataFrame([["900", *garbled[1:]]], SOURCE_FIELDS))
    records = [contract(7), contract(8), contract(9), contract(600), ["", *(x.encode().decode("latin-1") for x in garbled[1:])], [None] * 15]
    records[1][3] = records[1][5] = "changed"
    records[2][8] = records[2][10] = None
    records[3][1:3] = contract(10)[1:3]
    rows = spark.createDataFrame([("f", i, *r[1:]) for i, r in enumerate(records)], "file_name string, line_no long, " + ", ".join(f"{c} string" for c in SOURCE_FIELDS[1:]))
    assert {r.line_no: r.idcontrato for r in linkage.link_records(rows, cells).collect()} == {0: "7", 1: "8", 2: "9", 4: "900"}
