"""Relations that must hold between reports, on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from compare import data_dir

from ledgerlens.plans import over_tables as q


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def test_breakdown_and_wins_sum_to_flagged(spark, root):
    summary = q.fraud_summary(spark, root).first()
    assert summary["clean"] == summary["total"] - summary["flagged"]
    breakdown = q.reason_breakdown(spark, root).collect()
    assert sum(r["count"] for r in breakdown) == summary["flagged"] and len(breakdown) <= 5
    assert [r["count"] for r in breakdown] == sorted((r["count"] for r in breakdown), reverse=True)
    hits = q.rule_hit_counts(spark, root).collect()
    assert len(hits) == 5 and all(r["wins"] <= r["hits"] for r in hits)
    assert sum(r["wins"] for r in hits) == summary["flagged"]
    assert q.flagged_alerts(spark, root).count() == summary["flagged"]


def test_funnel_is_monotone_and_matches_clean_rows(spark, root):
    f = q.cleaning_funnel(spark, root).first()
    assert f["raw_rows"] >= f["complete_rows"] >= f["valid_rows"] > 0
    assert q.clean_transactions(spark, root).count() == f["valid_rows"]


def test_warehouse_row_counts(spark, root):
    flagged = q.fraud_summary(spark, root).first()["total"]
    assert q.load_fact_transactions(spark, root).count() == flagged
    assert q.star_join(spark, root).count() == flagged
    daily = q.load_daily_summary(spark, root).collect()
    assert sum(r["total_transactions"] for r in daily) == flagged


def test_trend_sums_to_breakdown_and_history_has_one_current_row(spark, root):
    trend = q.reason_trend_daily(spark, root).groupBy("flag_reason").sum("count").collect()
    breakdown = {r["flag_reason"]: r["count"] for r in q.reason_breakdown(spark, root).collect()}
    assert {r[0]: r[1] for r in trend} == breakdown
    history = q.customer_profile_history(spark, root)
    current = history.where("is_current").groupBy("customer_id").count()
    assert current.where("count != 1").count() == 0
    assert current.count() == q.load_dim_customers(spark, root).count()
    dims = {r["customer_id"]: tuple(r) for r in q.load_dim_customers(spark, root).collect()}
    cols = ["customer_id", "full_name", "age", "city", "account_tier", "join_date", "is_active"]
    for r in history.where("is_current").select(*cols).collect():
        assert tuple(r) == dims[r["customer_id"]]


def test_landing_counts_sum_to_raw_rows(spark, root):
    landed = q.land_raw_batches(spark, root).groupBy().sum("row_count").first()[0]
    assert landed == q.cleaning_funnel(spark, root).first()["raw_rows"]


def test_raw_zone_reads_back_every_landed_row(spark, root):
    from compare import as_multiset

    from ledgerlens.schemas import RAW_COLUMNS
    from ledgerlens.sources import tables

    got = q.read_raw_transactions(spark, root).collect()
    expected = tables.raw_transactions(spark, root).select(*RAW_COLUMNS).collect()
    assert as_multiset(map(tuple, got)) == as_multiset(map(tuple, expected))


def test_scheduled_run_delivers_each_alert_once(spark):
    from compare import data_dir

    root = data_dir("sf0.001")
    log = q.hourly_orchestrated_run(spark, root).collect()
    windows = {r["window_end"] for r in log}
    assert len(windows) == 3 and len(log) == 11 * len(windows)
    delivered = sum(r["rows"] for r in log if r["step"] == "alert_delivery")
    expected = q.alert_feed(spark, root).select("transaction_id").distinct().count()
    assert delivered == expected
    assert spark.catalog.currentDatabase() == "default"
