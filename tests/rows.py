"""Small raw-transaction rows built by tests (all values are made up for the tests)."""

from __future__ import annotations

from ledgerlens.schemas import RAW

BASE = "2025-02-10 12:00:00"


def raw_row(i, ts=BASE, amount=50.0, account="ACC_1", to="ACC_9", status="success", channel="web", **kw):
    row = {
        "transaction_id": kw.get("transaction_id", f"T{i:04d}"),
        "timestamp": ts,
        "customer_id": kw.get("customer_id", "CUST_1"),
        "account_from": account,
        "account_to": to,
        "amount": amount,
        "transaction_type": kw.get("transaction_type", "transfer"),
        "channel": channel,
        "status": status,
        "city": kw.get("city", "Lagos"),
    }
    return tuple(row[c] for c in RAW.fieldNames())


def at(offset_seconds: int, base_hour: int = 12) -> str:
    h, rem = divmod(offset_seconds, 3600)
    m, s = divmod(rem, 60)
    return f"2025-02-10 {base_hour + h:02d}:{m:02d}:{s:02d}"


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW)
