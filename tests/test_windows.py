"""Bucketed trailing counts equal a brute-force count, whatever the bucket width."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.windows import TrailingCount, trailing_counts


def brute_force(rows, seconds, failed_only):
    out = []
    for i, (_, acct, ts, status) in enumerate(rows):
        n = 0
        for _, acct2, ts2, status2 in rows:
            if acct2 != acct or (failed_only and status2 != "failed"):
                continue
            if ts is None or ts2 is None:
                n += ts is None and ts2 is None
            elif 0 <= (ts - ts2).total_seconds() <= seconds:
                n += 1
        out.append(n)
    return out


@pytest.mark.parametrize("bucket_seconds", [300, 450, 3600])
def test_trailing_counts_match_brute_force(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    base = dt.datetime(2025, 2, 10, 23, 50)
    rows = []
    for i in range(400):
        # One hot account holds about a third of the rows.
        acct = "HOT" if rng.random() < 0.35 else f"A{rng.randrange(6)}"
        ts = None if rng.random() < 0.05 else base + dt.timedelta(seconds=rng.randrange(0, 1500))
        status = "failed" if rng.random() < 0.4 else "success"
        rows.append((f"T{i}", acct, ts, status))
    # A burst of one hour on an account that is quiet for the next two months.
    rows += [(f"B{i}", "BURST", base + dt.timedelta(seconds=rng.randrange(3600)), "failed") for i in range(900)]
    rows += [("B900", "BURST", base + dt.timedelta(days=60), "failed"), ("N1", None, base, "failed"), ("N2", None, base, "failed")]
    rows += [rows[3], rows[3]]  # repeated rows count each time
    df = spark.createDataFrame(rows, "transaction_id string, account_from string, timestamp timestamp, status string")
    counts = [TrailingCount("n60", 60), TrailingCount("f300", 300, F.col("status") == "failed")]
    got = trailing_counts(df, counts, bucket_seconds=bucket_seconds).collect()
    got_pairs = sorted((r["transaction_id"], r["n60"], r["f300"]) for r in got)
    n60 = brute_force(rows, 60, False)
    f300 = brute_force(rows, 300, True)
    expected = sorted((rows[i][0], n60[i], f300[i]) for i in range(len(rows)))
    assert got_pairs == expected


def test_bucket_must_cover_lookback(spark):
    df = spark.createDataFrame([], "transaction_id string, account_from string, timestamp timestamp")
    with pytest.raises(ValueError):
        trailing_counts(df, [TrailingCount("n", 300)], bucket_seconds=60)
