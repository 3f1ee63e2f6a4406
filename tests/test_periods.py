import os
from collections import defaultdict

import pytest

from flatstar.plans import periods
from flatstar.plans.stage import buyer_code, first_versions


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimates_of_every_period(spark, scale):
    data = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    contracts = first_versions(spark.read.parquet(f"{data}/contract_rows.parquet"), ["dataPublicacao", "adjudicante"])
    buyers = defaultdict(set)
    for date, code in contracts.select("dataPublicacao", buyer_code()).filter("dataPublicacao is not null").collect():
        buyers[date].add(code)
    got = {(r.first_date, r.last_date): r.buyers_estimate for r in periods.active_buyers_any_period(spark, data).collect()}
    dates = sorted(buyers)
    assert set(got) == {(a, b) for a in dates for b in dates if a <= b}
    for i, first in enumerate(dates):
        seen = set()
        for last in dates[i:]:
            seen |= buyers[last] - {None}
            assert abs(got[first, last] - len(seen)) <= 0.05 * len(seen)


def test_a_day_without_named_buyers_has_none(spark):
    rows = spark.sql("select date'2024-01-02' dataPublicacao, cast(null as string) adjudicante")
    assert periods.buyers_by_period(periods.buyer_summaries(rows)).first().buyers_estimate == 0
