"""Thresholds, frame edges and precedence of the cleaning filters and fraud rules."""

import pytest
from rows import at, raw_df, raw_row

from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.fraud import flag_fraud


def reasons(spark, rows):
    out = flag_fraud(clean(raw_df(spark, rows))).orderBy("transaction_id").collect()
    return [r["flag_reason"] for r in out]


def test_cleaning_drops_and_keeps(spark):
    rows = [
        raw_row(0, amount=None),
        raw_row(1, amount=float("nan")),
        raw_row(2, amount=0.0),
        raw_row(3, amount=-5.0),
        raw_row(4, amount=0.004),
        raw_row(5, amount=0.005),
        raw_row(6, amount=1.005),
        raw_row(7, amount=float("inf")),
        raw_row(8, account="ACC_1", to="ACC_1"),
        raw_row(9, account="ACC_1", to="acc_1"),
        raw_row(10, status="SUCCESS"),
        raw_row(11, status=" success"),
        raw_row(12, status=None),
        raw_row(13, transaction_type="REFUND"),
        raw_row(14, ts="junk"),
        raw_row(15, channel="pos"),
        raw_row(16, transaction_id=" "),
    ]
    out = {r["transaction_id"]: r for r in clean(raw_df(spark, rows)).collect()}
    assert set(out) == {"T0005", "T0006", "T0007", "T0009", "T0010", "T0013", "T0014", " "}
    assert out["T0005"]["amount"] == 0.01 and out["T0006"]["amount"] == 1.01
    assert out["T0010"]["status"] == "success" and out["T0013"]["transaction_type"] == "refund"
    assert out["T0014"]["timestamp"] is None and out["T0014"]["transaction_date"] is None
    assert out["T0014"]["transaction_hour"] is None


def test_repeated_ids_are_kept(spark):
    rows = [raw_row(1), raw_row(1)]
    assert clean(raw_df(spark, rows)).count() == 2


@pytest.mark.parametrize(
    "amount,ts,expected",
    [
        (1_000_000.01, at(0), "HIGH_VALUE_TRANSACTION"),
        (float("inf"), at(0), "HIGH_VALUE_TRANSACTION"),
        (101_000.0, at(0), "ROUND_AMOUNT"),
        (1_000_000.0, at(0), "ROUND_AMOUNT"),
        (2_000_000.0, at(0), "ROUND_AMOUNT"),
        (100_000.0, at(0), None),
        (101_000.01, at(0), None),
        (50.0, "2025-02-10 01:00:00", "OFF_HOURS_TRANSACTION"),
        (50.0, "2025-02-10 04:59:59", "OFF_HOURS_TRANSACTION"),
        (50.0, "2025-02-10 00:59:59", None),
        (50.0, "2025-02-10 05:00:00", None),
        (1_500_000.50, "2025-02-10 02:00:00", "OFF_HOURS_TRANSACTION"),
        (200_000.0, "2025-02-10 02:00:00", "ROUND_AMOUNT"),
    ],
)
def test_row_rules(spark, amount, ts, expected):
    assert reasons(spark, [raw_row(0, ts=ts, amount=amount)]) == [expected]


def test_velocity_edge(spark):
    rows = [raw_row(i, ts=at(12 * i)) for i in range(6)]
    assert reasons(spark, rows) == [None] * 5 + ["HIGH_VELOCITY"]
    rows = [raw_row(i, ts=at(o)) for i, o in enumerate([0, 12, 24, 36, 48, 61])]
    assert reasons(spark, rows) == [None] * 6


def test_same_second_and_undated_peers(spark):
    assert reasons(spark, [raw_row(i) for i in range(6)]) == ["HIGH_VELOCITY"] * 6
    assert reasons(spark, [raw_row(i, ts="junk") for i in range(6)]) == ["HIGH_VELOCITY"] * 6
    assert reasons(spark, [raw_row(i, ts="junk") for i in range(5)] + [raw_row(9)]) == [None] * 6


def test_velocity_is_per_account(spark):
    rows = [raw_row(i, account=f"ACC_{i}") for i in range(6)]
    assert reasons(spark, rows) == [None] * 6


def test_failure_edges(spark):
    rows = [raw_row(i, ts=at(100 * i), status="failed") for i in range(4)]
    assert reasons(spark, rows) == [None, None, None, "MULTIPLE_FAILURES"]
    rows = [raw_row(i, ts=at(o), status="failed") for i, o in enumerate([0, 100, 200, 301])]
    assert reasons(spark, rows) == [None] * 4
    rows = [raw_row(i, ts=at(10 * i), status="failed") for i in range(4)] + [raw_row(4, ts=at(40))]
    assert reasons(spark, rows) == [None, None, None, "MULTIPLE_FAILURES", "MULTIPLE_FAILURES"]


def test_failures_beat_velocity(spark):
    rows = [raw_row(i, status="failed") for i in range(6)]
    assert reasons(spark, rows) == ["MULTIPLE_FAILURES"] * 6


def test_frames_cross_midnight(spark):
    rows = [raw_row(i, ts=f"2025-02-10 23:59:{50 + 2 * i:02d}") for i in range(5)]
    rows.append(raw_row(5, ts="2025-02-11 00:00:01"))
    assert reasons(spark, rows) == [None] * 5 + ["HIGH_VELOCITY"]


def test_flagging_keeps_every_row(spark):
    rows = [raw_row(i, ts=at(7 * i), account=f"ACC_{i % 3}", status="failed" if i % 2 else "success") for i in range(40)]
    df = clean(raw_df(spark, rows))
    assert flag_fraud(df).count() == df.count()
