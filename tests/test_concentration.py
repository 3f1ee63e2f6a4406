"""Supplier concentration per buyer, worked out by hand on a few rows."""

import pytest
from pyspark.sql import functions as F

from flatstar.plans import reports
from flatstar.schema import SOURCE_FIELDS

# Made-up contract rows for the test: a shared contract credited to two
# suppliers, a repeated contract id (only its first row counts), a tie between
# suppliers, a missing price and an empty supplier cell.
ROWS = [
    (1, "c1", "501 - Buyer A", "601 - Supplier X", "300.00"),
    (2, "c2", "501 - Buyer A", "601 - Supplier X | 602 - Supplier Y", "100.00"),
    (3, "c3", "502 - Buyer B", "603 - Supplier Z", "50.00"),
    (4, "c3", "502 - Buyer B", "699 - Later Version", "999.00"),
    (5, "c4", "503 - Buyer C", "605 - Supplier V", "70.00"),
    (6, "c5", "503 - Buyer C", "604 - Supplier W", "70.00"),
    (7, "c6", "504 - Buyer D", "606 - Supplier U", ""),
    (8, "c7", "501 - Buyer A", "", "5000.00"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    df = spark.createDataFrame(
        ROWS, "row_seq long, idcontrato string, adjudicante string, adjudicatarios string, precoContratual string"
    )
    for c in SOURCE_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("source_file", F.lit("made_up.tsv"))
    path = tmp_path_factory.mktemp("concentration")
    df.coalesce(1).write.parquet(str(path / "contract_rows.parquet"))
    return str(path)


def test_concentration_by_hand(spark, data_dir):
    got = {r["buyer_code"]: r for r in reports.supplier_concentration_by_buyer(spark, data_dir).collect()}
    assert set(got) == {"501", "502", "503", "504"}

    a = got["501"]
    assert (a["suppliers"], float(a["supplier_value"]), a["top_supplier_code"]) == (2, 500.0, "601")
    assert a["hhi"] == pytest.approx(0.8**2 + 0.2**2)
    assert a["top_supplier_share"] == pytest.approx(0.8)

    b = got["502"]
    assert (b["suppliers"], float(b["supplier_value"]), b["top_supplier_code"]) == (1, 50.0, "603")
    assert b["hhi"] == pytest.approx(1.0) and b["top_supplier_share"] == pytest.approx(1.0)

    c = got["503"]
    assert (c["suppliers"], c["top_supplier_code"]) == (2, "604")
    assert c["hhi"] == pytest.approx(0.5) and c["top_supplier_share"] == pytest.approx(0.5)

    d = got["504"]
    assert (d["suppliers"], float(d["supplier_value"]), d["top_supplier_code"]) == (1, 0.0, "606")
    assert d["hhi"] is None and d["top_supplier_share"] is None
