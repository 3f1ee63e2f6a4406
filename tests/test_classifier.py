"""Held-out accuracy of the category-division classifier."""

import os

from pyspark.sql import functions as F

from flatstar.functions import as_null, code_of
from flatstar.plans import analytics
from flatstar.plans.stage import first_versions


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    predictions = analytics.cpv_division_from_description(spark, data_dir)
    rows = spark.read.parquet(os.path.join(data_dir, "contract_rows.parquet"))
    first = first_versions(rows, ["cpv"])
    held = first.filter(F.col("cpv").isNotNull() & F.col("idcontrato").endswith("7")).select(
        "idcontrato", F.substring(code_of("cpv"), 1, 2).alias("label")
    )
    joined = held.join(predictions, "idcontrato", "left")
    accuracy = joined.select(F.avg((F.col("label") == F.col("predicted_division")).cast("double"))).first()[0]
    assert joined.count() == held.count()
    assert accuracy >= 0.7
