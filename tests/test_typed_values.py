"""Typed values take the whole cell, a final line break included."""

from flatstar.functions.typed import to_date_strict, to_duration, to_price


def test_a_final_line_break_makes_a_value_untyped(spark):
    rows = [("12.50", "90", "2024-01-31"), ("12.50\n", "90\n", "2024-01-31\n"), (None, None, None)]
    df = spark.createDataFrame(rows, "price string, days string, day string")
    got = df.select(to_price("price"), to_duration("days"), to_date_strict("day")).collect()
    assert [x is None for row in got for x in row] == [False] * 3 + [True] * 6
