"""Checks on the landed raw input: duplicates, lateness and data-quality violations.

Ids, accounts and customers are pre-aggregated before any join, so a hot key is
one row by the time it is shuffled to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import VALID_CHANNELS, VALID_STATUSES
from ledgerlens.functions.columns import event_time, is_complete, round_cents
from ledgerlens.schemas import RAW_COLUMNS


def dedupe_latest(landed: DataFrame) -> DataFrame:
    """One row per non-NULL transaction id: the most recently landed version, taken whole.

    ``max`` over a struct led by ``landed_at`` is a partial aggregate, so a hot
    id is reduced inside each task; ties on ``landed_at`` are broken by the
    remaining columns, which makes the choice deterministic.
    """
    payload = F.struct(F.col("landed_at"), *[F.col(c) for c in RAW_COLUMNS if c != "transaction_id"])
    latest = landed.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.max(payload).alias("v"))
    return latest.select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS[1:]], F.col("v.landed_at"))


def duplicate_id_report(landed: DataFrame) -> DataFrame:
    """Ids held by two or more raw rows, with copies, distinct versions and landing span."""
    version = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    per_id = landed.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_id.where(F.col("copies") >= 2)


def lag_seconds(landed_at: str | Column, event: str | Column) -> Column:
    """Whole seconds from event time to landing time, floored (negative if landed first)."""
    la = F.col(landed_at) if isinstance(landed_at, str) else landed_at
    ev = F.col(event) if isinstance(event, str) else event
    return F.floor((F.unix_micros(la) - F.unix_micros(ev)) / F.lit(1_000_000)).cast("long")


def with_lag(landed: DataFrame) -> DataFrame:
    """Raw rows whose event time parses, with that time and their landing lag."""
    ev = event_time("timestamp")
    return (
        landed.select("landed_at", ev.alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withColumn("lag", lag_seconds("landed_at", "event_time"))
    )


def late_arrival_report(landed: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    return with_lag(landed).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("early_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def landing_lag_quantiles(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 landing lag per landing date (rank error about n / accuracy)."""
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    agg = with_lag(landed).groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select(
        "landing_date",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def _unknown_key_rows(raw: DataFrame, column: str, known: DataFrame, known_column: str, check: str) -> DataFrame:
    """Rows whose non-NULL ``column`` is absent from ``known``.

    Rows are counted per key first (a partial aggregate), so only one row per
    key reaches the join with the known keys.
    """
    per_key = raw.groupBy(F.col(column).alias("__k")).agg(F.count(F.lit(1)).alias("n"))
    keys = known.select(F.col(known_column).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    marked = per_key.join(keys.withColumn("__known", F.lit(True)), "__k", "left")
    unknown = F.col("__k").isNotNull() & F.col("__known").isNull()
    return marked.agg(
        F.lit(check).alias("check"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("long").alias("failing_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
    )


def row_checks(statuses: Sequence[str] = VALID_STATUSES, channels: Sequence[str] = VALID_CHANNELS) -> dict[str, Column]:
    """Checks that a raw row fails on its own, each judged apart from the others; never NULL."""
    amount = F.col("amount")
    not_nan = amount.isNotNull() & ~F.isnan(amount)
    checks = {
        "missing_required": ~is_complete(),
        "bad_timestamp": event_time("timestamp").isNull(),
        "non_positive_amount": not_nan & (round_cents(amount) <= 0),
        "infinite_amount": amount.isNotNull() & (F.abs(amount) == F.lit(float("inf"))),
        "self_transfer": F.col("account_from").isNotNull() & (F.col("account_from") == F.col("account_to")),
        "invalid_status": ~F.coalesce(F.lower("status").isin(list(statuses)), F.lit(False)),
        "invalid_channel": ~F.coalesce(F.lower("channel").isin(list(channels)), F.lit(False)),
    }
    return {name: F.coalesce(cond, F.lit(False)) for name, cond in checks.items()}


#: The checks that keep a row out of the clean zone, in the order they are reported.
REJECTING = ("missing_required", "non_positive_amount", "self_transfer", "invalid_status", "invalid_channel")


def rejected_rows(raw: DataFrame, statuses: Sequence[str] = VALID_STATUSES, channels: Sequence[str] = VALID_CHANNELS) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with ``reasons``: the names of all checks they fail."""
    checks = row_checks(statuses, channels)
    reasons = F.filter(F.array(*[F.when(checks[name], F.lit(name)) for name in REJECTING]), lambda name: name.isNotNull())
    return raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def quality_report(
    raw: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    statuses: Sequence[str] = VALID_STATUSES,
    channels: Sequence[str] = VALID_CHANNELS,
) -> DataFrame:
    """Ten data-quality checks, each judged on every raw row: failing rows against the total.

    Row-level checks share one aggregate; duplicate ids and unknown keys each
    come from a per-key aggregate.  The four results are unioned.
    """
    checks = row_checks(statuses, channels)
    counted = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in checks)
    row_level = counted.selectExpr(f"stack({len(checks)}, {stacked}) as (check, failing_rows)", "total_rows")
    dup = (
        raw.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.lit("duplicate_id").alias("check"),
            F.coalesce(
                F.sum(F.when(F.col("transaction_id").isNotNull() & (F.col("n") >= 2), F.col("n"))), F.lit(0)
            ).alias("failing_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        )
    )
    parts = [
        row_level,
        dup,
        _unknown_key_rows(raw, "account_from", accounts, "account_id", "unknown_account"),
        _unknown_key_rows(raw, "customer_id", customers, "customer_id", "unknown_customer"),
    ]
    out = parts[0].select("check", "failing_rows", "total_rows")
    for p in parts[1:]:
        out = out.unionByName(p.select("check", "failing_rows", "total_rows"))
    return out.select("check", F.col("failing_rows").cast("long"), F.col("total_rows").cast("long"))
