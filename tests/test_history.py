"""Contract versions. The rows are made up for the test."""

import datetime as dt

from flatstar.plans.history import as_of, versions
from flatstar.schema import SOURCE_FIELDS


def test_a_return_to_earlier_values_is_a_version(spark):
    prices = ["10", "10", "20", "10", None, "NULL", "30"]
    time = lambda i: dt.datetime(2024, 2, 1 + i)
    rows = [(i, time(i), "7", price) for i, price in enumerate(prices)] + [(9, time(9), None, "1"), (10, time(9), "8", None)]
    fields = [c for c in SOURCE_FIELDS if c not in ("idcontrato", "precoContratual")]
    df = spark.createDataFrame(rows, "row_seq long, ingested_at timestamp, idcontrato string, precoContratual string").selectExpr("*", *(f"'x' as {c}" for c in fields))
    history = versions(df)
    got = [tuple(r) for r in history.select("idcontrato", "version", "row_seq", "valid_from", "valid_to", "precoContratual").orderBy("idcontrato", "version").collect()]
    assert got == [
        ("7", 1, 0, time(0), time(2), "10"), ("7", 2, 2, time(2), time(3), "20"), ("7", 3, 3, time(3), time(4), "10"),
        ("7", 4, 4, time(4), time(6), None), ("7", 5, 6, time(6), None, "30"), ("8", 1, 10, time(9), None, None),
    ]
    assert [(r.idcontrato, r.row_seq, r.precoContratual) for r in as_of(history, time(2)).collect()] == [("7", 2, "20")]
