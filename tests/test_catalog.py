"""The star as catalog tables, and one buyer's contracts by SQL."""

import os
import uuid

from flatstar.plans import tables


def test_contracts_of_one_buyer(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    fact = tables.fact_contract(spark, odd)
    buyer = tables.busiest_buyer(spark.read.parquet(os.path.join(odd, "contract_rows.parquet")))
    want = fact.filter((fact.idAdjudicante_FK == buyer) & fact.dataPublicacao.between("2024-01-01", "2024-01-31"))
    got = tables.sql_contracts_by_buyer(spark, odd)
    assert {r.idcontrato: r.precoContratual for r in got.collect()} == {r.idcontrato: r.precoContratual for r in want.collect()}
