"""Approximate reports keep their accuracy promises against exact answers."""

import bisect

from compare import data_dir
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_finite
from ledgerlens.plans import over_tables as q


def test_distinct_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r["transaction_date"]: r for r in q.approx_distinct_accounts_daily(spark, root).collect()}
    exact = (
        q._clean(spark, root)
        .where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.count_distinct("account_from").alias("s"), F.count_distinct("account_to").alias("d"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        e = est[r["transaction_date"]]
        assert abs(e["est_sources"] - r["s"]) <= 0.05 * r["s"]
        assert abs(e["est_destinations"] - r["d"]) <= 0.05 * r["d"]


def _rank_ok(values, v, quantile):
    """``v`` occurs in ``values`` and its rank is within 1% of n of q * n.

    The rank of a value in a multiset is the interval from the number of
    values below it to the number at or below it.
    """
    n = len(values)
    below, at_or_below = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if below == at_or_below:
        return False
    target, slack = quantile * n, 0.01 * n
    return below - slack <= target <= at_or_below + slack


def test_amount_quantiles_are_amounts_of_the_right_rank(spark):
    root = data_dir("sf0.01")
    clean = q._clean(spark, root).where(is_finite("amount"))
    by_channel = {}
    for r in clean.select("channel", "amount").collect():
        by_channel.setdefault(r["channel"], []).append(r["amount"])
    for r in q.approx_amount_quantiles(spark, root).collect():
        values = sorted(by_channel[r["channel"]])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, r[name], quantile), (r["channel"], name)


def test_landing_lag_quantiles_are_lags_of_the_right_rank(spark):
    from ledgerlens.operators.quality import with_lag
    from ledgerlens.sources import tables

    root = data_dir("sf0.01")
    lags = {}
    for r in with_lag(tables.raw_transactions(spark, root)).select(F.to_date("landed_at").alias("d"), "lag").collect():
        lags.setdefault(r["d"], []).append(r["lag"])
    for r in q.landing_lag_quantiles(spark, root).collect():
        values = sorted(lags[r["landing_date"]])
        assert r["rows"] == len(values)
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(values, r[name], quantile), (r["landing_date"], name)
