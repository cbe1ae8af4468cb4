"""Whole jobs: their files, headers, single-file outputs and save modes."""

import glob
import os

import pytest

from couponspark.plans import jobs
from couponspark.sources import logs


def _parts(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_online_statistics_files(spark, scratch, sf0001):
    out = os.path.join(scratch, "stats")
    coupons, merchants = jobs.run_online_statistics(logs.read_table(spark, sf0001, "online_log"), out)
    assert len(_parts(coupons)) == 1 and len(_parts(merchants)) == 1
    with open(_parts(merchants)[0]) as f:
        ids = [line.split(",")[0] for line in f]
    assert ids == sorted(ids)
    assert len(ids) == logs.read_table(spark, sf0001, "online_log").select("merchant_id").distinct().count()
    with pytest.raises(Exception):
        jobs.run_online_statistics(logs.read_table(spark, sf0001, "online_log"), out)


def test_sql_reports_files(spark, scratch, sf0001):
    out, reports = os.path.join(scratch, "statistics"), os.path.join(scratch, "reports")
    _, merchants = jobs.run_online_statistics(logs.read_table(spark, sf0001, "online_log"), out)
    ranking = jobs.run_sql_reports(spark, logs.read_table(spark, sf0001, "offline_log"), merchants, reports)
    with open(_parts(os.path.join(reports, "coupon_time_distribution"))[0]) as f:
        assert f.readline().strip() == "coupon_id,early_prob,mid_prob,late_prob"
    lines = []
    for part in _parts(ranking):
        with open(part) as f:
            lines += [line.strip() for line in f][1:]
    ranks = [int(line.split(",")[0]) for line in lines]
    assert ranks == list(range(1, len(ranks) + 1))
    with pytest.raises(Exception):
        jobs.run_sql_reports(spark, logs.read_table(spark, sf0001, "offline_log"), merchants, reports)


def test_quarantine_split_keeps_every_row(spark, scratch, odd):
    raw = logs.read_table(spark, odd, "offline_log")
    out = jobs.run_offline_quarantine(raw, os.path.join(scratch, "quarantine"))
    kept = jobs.clean_offline_rows(spark, out)
    held = jobs.quarantined_rows(spark, out)
    assert kept.count() + held.count() == raw.count()
    assert held.filter("reason IS NULL").count() == 0
    with pytest.raises(Exception):
        jobs.run_offline_quarantine(raw, out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merchant_report_history(spark, request, which):
    from couponspark.operators import incremental as inc
    from couponspark.operators import online as on
    from tests.oracle import assert_same, duck

    tables = request.getfixturevalue(which)
    history = jobs.merchant_report_history(spark, tables).cache()
    con = duck(tables)
    refreshes = [r.refresh for r in history.select("refresh").distinct().orderBy("refresh").collect()]
    dates = [r[0] for r in con.sql(
        "SELECT DISTINCT regexp_extract(file_name, '_([0-9]{8})_[^/]*$', 1) FROM online_lines").fetchall()]
    assert len(refreshes) == len(set(dates)) + 1
    ranked = "rank, merchant_id, pos_ratio"
    # The first ranking sees the online log alone; the last has every delivered file merged.
    first = history.filter(history.refresh == refreshes[0])
    assert first.filter("delivered_through IS NOT NULL").isEmpty()
    assert_same(first.selectExpr(*ranked.split(", ")), con, f"SELECT {ranked} FROM ({on.MERCHANT_RANKING_SQL})")
    last = history.filter(history.refresh == refreshes[-1])
    assert_same(last.selectExpr(*ranked.split(", ")), con,
                f"SELECT {ranked} FROM ({inc.INCREMENTAL_MERCHANT_REPORT_SQL})")
    # previous_rank is the merchant's rank at the latest earlier refresh that ranked it.
    rows = history.toPandas().sort_values(["merchant_id", "refresh"])
    expected = rows.groupby("merchant_id")["rank"].shift(1)
    assert (rows["previous_rank"].isna() == expected.isna()).all()
    both = expected.notna()
    assert (rows.loc[both, "previous_rank"] == expected[both]).all()
    assert (rows.loc[both, "rank_change"] == expected[both] - rows.loc[both, "rank"]).all()
    history.unpersist()
