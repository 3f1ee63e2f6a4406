"""Plan shapes that keep the jobs scalable."""

import os

from flatstar.plans import reports, star
from flatstar.sources import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_limits_before_the_shuffle(spark):
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "contract_rows")
    fact = star.fact_contract(rows)
    text = fact._jdf.queryExecution().optimizedPlan().toString() + plan(fact)
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = reports.monthly_active_buyers(spark, data_dir)
    text = plan(df)
    assert "ReadSchema: struct<row_seq:bigint,idcontrato:string,adjudicante:string,dataPublicacao:string>" in text


def test_no_python_in_core_jobs(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (reports.value_by_place_and_procedure, reports.top_suppliers_by_value):
        text = plan(job(spark, data_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
