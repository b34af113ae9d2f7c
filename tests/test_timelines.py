"""Incidents, split payments, impossible journeys and statements against brute force over small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql.types import StructField, StructType, TimestampType
from rows import raw_df, raw_row

from ledgerlens.operators import timelines
from ledgerlens.operators.cleaning import clean
from ledgerlens.schemas import RAW

START = dt.datetime(2025, 2, 10)


def at(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def seconds_of(moment):
    return int((moment - START).total_seconds())


def test_structured_payments_equal_brute_force(spark):
    rng = random.Random(4)
    # Spans end exactly at the limit of a day, and cross the borders of the blocks of time.
    moments = [0, 1, 86_399, 86_400, 86_401, 172_800, 172_801, 172_802] + [rng.randrange(600_000) for _ in range(60)]
    paid = [(rng.choice(moments), rng.choice(["BUSY", "BUSY", "A", "B"]), rng.choice([400_000.0, 250_000.01, 1_000_000.0, 999.99])) for _ in range(70)]
    rows = [raw_row(i, ts=at(t), amount=m, account=a) for i, (t, a, m) in enumerate(paid)]
    rows += rows[:20] + [raw_row(900, ts=at(5), amount=5e6, account="C"), raw_row(901, ts=at(5), amount=9e5, account="C"), raw_row(902, ts="junk", amount=9e5, account="C")]
    want = []
    for t, a, m in paid:
        ends = [e for e, b, _ in paid if a == b and t <= e <= t + 86_400]
        largest = max(sum(round(100 * n) for s, b, n in paid if a == b and e - 86_400 <= s <= e) for e in ends)
        if largest > 100_000_000:
            want.append((t, a, m, largest / 100))
    got = [(seconds_of(r["timestamp"]), r["account_from"], r["amount"], r["largest_total"]) for r in timelines.structured_payments(clean(raw_df(spark, rows))).collect()]
    assert 0 < len(want) < len(paid) and sorted(got) == sorted(want)


def test_impossible_travel_equals_brute_force(spark):
    rng = random.Random(5)
    seen = [(rng.choice([0, 3600, 7200, 7201, 10_800, 86_400, rng.randrange(90_000)]), rng.choice(["Oslo", " oslo", "OSLO ", "Bergen", "Bodø"])) for _ in range(45)]
    rows = [raw_row(i, ts=at(t), channel="atm", customer_id=f"C{i % 3}", city=c) for i, (t, c) in enumerate(seen)]
    unseen = [(None, "atm"), ("  ", "atm"), ("Rome", "web")]
    rows += [raw_row(900 + i, ts=at(0), channel=channel, customer_id="C0", city=city) for i, (city, channel) in enumerate(unseen)] + [rows[0]]
    want = defaultdict(int)
    for i, (t, c) in enumerate(seen):
        others = {d.strip().lower() for j, (s, d) in enumerate(seen) if i % 3 == j % 3 and abs(s - t) <= 3600} - {c.strip().lower()}
        if others:
            want[rows[i][0], c, len(others)] += 1 + (i == 0)
    got = defaultdict(int)
    for r in timelines.impossible_travel(clean(raw_df(spark, rows))).collect():
        got[r["transaction_id"], r["city"], r["other_cities"]] += 1
    assert want and got == want


def test_statements_follow_the_latest_landing(spark):
    hour = dt.timedelta(hours=1)
    rows = [
        (*raw_row(1, ts=at(0), amount=10.1, account="A", to="B"), START),
        (*raw_row(1, ts=at(0), amount=10.1, account="A", to="B"), START + hour),  # lands again
        (*raw_row(2, ts=at(9), amount=5.0, account="A", to="B"), START),
        (*raw_row(2, ts=at(9), amount=5.0, account="A", to="B", status="failed"), START + hour),  # is cancelled
        (*raw_row(3, ts=at(30 * 86_400), amount=0.2, account="B", to="A", status="pending"), START),
        (*raw_row(3, ts=at(30 * 86_400), amount=0.2, account="B", to="A"), START + hour),
        (*raw_row(4, ts="junk", account="A", to="B"), START),
    ]
    lines = timelines.account_statements(clean(spark.createDataFrame(rows, StructType([*RAW.fields, StructField("landed_at", TimestampType())])), keep=["landed_at"])).collect()
    got = sorted((r["account"], r["month"].month, r["amount"], r["balance"]) for r in lines)
    assert got == [("A", 2, -10.1, -10.1), ("A", 3, 0.2, -9.9), ("B", 2, 10.1, 10.1), ("B", 3, -0.2, 9.9)]


def test_statements_settle_the_landed_rows_once(spark, tmp_path):
    landed = str(tmp_path / "landed")
    row = (*raw_row(1, ts=at(0), account="A", to="B"), START)
    spark.createDataFrame([row], StructType([*RAW.fields, StructField("landed_at", TimestampType())])).write.parquet(landed)
    lines = timelines.account_statements(clean(spark.read.parquet(landed), keep=["landed_at"]))
    assert lines.count() == 2
    assert not [path for path in lines.inputFiles() if landed in path]


def test_incidents_split_after_the_gap(spark):
    flagged = spark.createDataFrame(
        [(i, f"T{i % 5}", START + dt.timedelta(seconds=s) if s is not None else None, "A", f"P{i % 2}", 2.5, True, reason)
         for i, (s, reason) in enumerate([(0, "X"), (1800, "Y"), (3600, "X"), (5401, "X"), (86_390, "Y"), (86_410, "Y"), (None, "Z")])]
        + [(9, "T9", START, "A", "P", 1.0, False, None)],
        "n int, transaction_id string, timestamp timestamp, account_from string, account_to string, amount double, is_flagged boolean, flag_reason string",
    )
    sent = spark.createDataFrame([("T0", START, "failed"), ("T0", START + dt.timedelta(days=2), "delivered"), ("T1", START + dt.timedelta(days=1), "delivered")],
                                 "transaction_id string, sent_at timestamp, delivery_status string")
    cases = spark.createDataFrame([("T0", 1), ("T0", 2), ("T3", 3)], "transaction_id string, case_id long")
    got = {r["started_at"] and seconds_of(r["started_at"]): r for r in timelines.fraud_incidents(flagged, sent, cases).collect()}
    assert {k: (r["flagged_rows"], r["payees"], r["volume"], r["reasons"], r["cases"]) for k, r in got.items()} == {
        0: (3, 2, 7.5, ["X", "Y"], 2), 5401: (1, 1, 2.5, ["X"], 1), 86_390: (2, 2, 5.0, ["Y"], 2), None: (1, 1, 2.5, ["Z"], 0),
    }
    assert got[0]["first_alert_at"] == START + dt.timedelta(days=1) and got[5401]["first_alert_at"] is None
