"""Merging the files of a standing star while it is read and loaded."""

import pytest

from flatstar.plans import star


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_facts_leave_out_stored_contracts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/contract_rows.parquet")
    facts = star.fact_contract(rows)
    stored = facts.filter("hash(idcontrato) % 2 = 0")
    assert 0 < stored.count() < facts.count()
    assert same(star.fact_contract(rows, stored=stored), facts.filter("hash(idcontrato) % 2 <> 0"))
