"""Approximate queries against exact answers computed the slow way."""

import pytest
from pyspark.sql import functions as F

from couponspark.operators import offline as off
from couponspark.plans import reports as R
from couponspark.sources import logs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_users_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    est = R.approx_distinct_users_per_merchant(spark, tables)
    exact = logs.online_log(spark, tables).groupBy("merchant_id").agg(F.countDistinct("user_id").alias("n"))
    rows = est.join(exact, "merchant_id", "full").collect()
    assert rows and all(r.users_estimate is not None and r.n is not None for r in rows)
    assert all(abs(r.users_estimate - r.n) <= 0.05 * r.n for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delay_quantiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    delays = sorted(r.delay_days for r in off.redemption_delays(logs.offline_log(spark, tables)).collect())
    n = len(delays)
    got = {r.quantile: r.delay_days for r in R.approx_redemption_delay_quantiles(spark, tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, d in got.items():
        below = sum(1 for x in delays if x < d)
        at_most = sum(1 for x in delays if x <= d)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n
