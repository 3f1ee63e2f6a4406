"""Cell functions: missing tokens, splits, strict typing and encoding repair."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flatstar.functions import (
    as_empty,
    as_null,
    code_of,
    level,
    name_of,
    repair_mojibake,
    to_date_strict,
    to_duration,
    to_price,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_missing_tokens(spark):
    for token in ["", "NULL", "N/A", "nan", "None", "NA", "n/a", "#N/A", "-1.#IND"]:
        assert one(spark, as_null, token) is None
        assert one(spark, as_empty, token) == ""
    for kept in [" ", "null ", "Nan", "0"]:
        assert one(spark, as_null, kept) == kept


def test_code_and_name(spark):
    assert one(spark, code_of, "501 - A - B") == "501"
    assert one(spark, name_of, "501 - A - B") == "A - B"
    assert one(spark, code_of, "503") == "503"
    assert one(spark, name_of, "503") is None


def test_levels(spark):
    assert one(spark, lambda c: level(c, 2), "P, D, M, X") == "M"
    assert one(spark, lambda c: level(c, 1), "") is None
    assert one(spark, lambda c: level(c, 0), "") == ""


def test_typing_rules(spark):
    assert one(spark, to_date_strict, "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ["2024-02-30", "01/02/2024", "2024-2-3", " 2024-01-01"]:
        assert one(spark, to_date_strict, bad) is None
    assert one(spark, to_price, "12.345") == Decimal("12.35")
    assert one(spark, to_price, "-0.005") == Decimal("-0.01")
    assert one(spark, to_price, "1234") == Decimal("1234.00")
    for bad in ["1234,56", "1e3", " 12", "12."]:
        assert one(spark, to_price, bad) is None
    assert one(spark, to_duration, "90.0") == 90
    assert one(spark, to_duration, "90") == 90
    for bad in ["90.5", "-3", "9 0"]:
        assert one(spark, to_duration, bad) is None


def test_repair_mojibake(spark):
    assert one(spark, repair_mojibake, "GÃ³is") == "Góis"
    for sound in ["Góis", "5 €", "plain", None]:
        assert one(spark, repair_mojibake, sound) == sound
