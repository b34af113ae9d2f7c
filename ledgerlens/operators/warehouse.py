"""Star-schema models: date, customer and account dimensions, the fact table,
the daily summary, the staging view and the star join.

The warehouse DDL declares these tables but not how to fill them; the formulas
here follow the column names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import flag_rate, money_from_parts, money_parts, money_sum, rolled_money_parts
from ledgerlens.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, STG_TRANSACTIONS


def _date_or_column(value: dt.date | str | None, fallback: Column) -> Column:
    return fallback if value is None else F.lit(value).cast("date")


def dim_date(
    clean: DataFrame,
    holidays: DataFrame | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` (default: the clean rows' date range).

    The range is one aggregate row expanded by ``sequence``: its size is the
    number of days, not the number of transactions.  Holidays are distinct
    dates, joined on the date.
    """
    bounds = clean.agg(
        _date_or_column(start, F.min("transaction_date")).alias("lo"),
        _date_or_column(end, F.max("transaction_date")).alias("hi"),
    ).where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    if holidays is not None:
        marks = holidays.select(F.col("holiday_date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
        days = days.join(marks.withColumn("__holiday", F.lit(True)), "full_date", "left")
    else:
        days = days.withColumn("__holiday", F.lit(None).cast("boolean"))
    dow = F.dayofweek("full_date")
    return days.select(
        F.date_format("full_date", "yyyyMMdd").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").cast("int").alias("day"),
        F.month("full_date").cast("int").alias("month"),
        F.year("full_date").cast("int").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
        F.coalesce(F.col("__holiday"), F.lit(False)).alias("is_holiday"),
    )


def latest_versions(snapshots: DataFrame, key: str, columns: Sequence[str], version: str = "updated_at") -> DataFrame:
    """One row per ``key``, taken whole from its row with the greatest ``version``.

    A ``max`` over a struct led by the version is a partial aggregate, so one
    key with many versions is reduced inside each task.  Ties on the version are
    broken by the other columns, deterministically.
    """
    rest = [c for c in columns if c not in (key, version)]
    pick = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("v")
    latest = snapshots.where(F.col(key).isNotNull()).groupBy(key).agg(pick)
    return latest.select(*[F.col(key if c == key else f"v.{c}").alias(c) for c in columns])


def dim_customers(profiles: DataFrame) -> DataFrame:
    """The customer dimension: the latest profile of each customer, values unchanged."""
    return latest_versions(profiles, "customer_id", DIM_CUSTOMERS.fieldNames())


def dim_accounts(registry: DataFrame) -> DataFrame:
    """The account dimension: the latest registry row of each account, values unchanged."""
    return latest_versions(registry, "account_id", DIM_ACCOUNTS.fieldNames())


def next_version_time(versions: DataFrame, key: str, at: str, bucket: str = "hour") -> DataFrame:
    """Add ``__next``: the key's next greater ``at`` (NULL for the latest), without a window per key.

    Versions are ordered inside (key, time bucket) groups; the last version of
    a bucket takes the first version of the key's next non-empty bucket, found
    with a window over the key's buckets (a calendar, not its versions).  A key
    with very many versions is therefore spread over many groups.
    """
    b = F.date_trunc(bucket, at)
    rows = versions.withColumn("__b", b)
    inside = F.lead(at).over(Window.partitionBy(key, "__b").orderBy(at))
    firsts = rows.groupBy(F.col(key).alias("__k"), F.col("__b").alias("__kb")).agg(F.min(at).alias("__first"))
    following = F.lead("__first").over(Window.partitionBy("__k").orderBy("__kb"))
    bridges = firsts.select("__k", "__kb", following.alias("__following"))
    joined = rows.withColumn("__inside", inside).join(
        bridges, (F.col(key) == F.col("__k")) & (F.col("__b") == F.col("__kb")), "left"
    )
    return joined.withColumn("__next", F.coalesce("__inside", "__following")).drop(
        "__b", "__inside", "__k", "__kb", "__following"
    )


def customer_profile_history(profiles: DataFrame) -> DataFrame:
    """Versioned customer history: one row per (customer, updated_at) with validity intervals.

    Versions are first collapsed per (customer, updated_at) with a partial
    aggregate; the next version's time is then found bucket by bucket.
    """
    attrs = [c for c in DIM_CUSTOMERS.fieldNames() if c != "customer_id"]
    versions = (
        profiles.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("customer_id", "updated_at")
        .agg(F.max(F.struct(*[F.col(c) for c in attrs])).alias("v"))
    )
    timed = next_version_time(versions, "customer_id", "updated_at")
    return timed.select(
        "customer_id",
        *[F.col(f"v.{c}").alias(c) for c in attrs],
        F.col("updated_at").alias("valid_from"),
        F.col("__next").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def fact_transactions(flagged: DataFrame) -> DataFrame:
    """Fact rows: one per flagged-zone row, with ``date_id`` and a text partition date."""
    return flagged.select(
        "transaction_id",
        F.date_format("transaction_date", "yyyyMMdd").alias("date_id"),
        "customer_id",
        "account_from",
        "account_to",
        "amount",
        "transaction_type",
        "channel",
        "status",
        "is_flagged",
        "flag_reason",
        "processed_at",
        "transaction_hour",
        F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
    )


def stage_transactions(flagged: DataFrame) -> DataFrame:
    """The staging view: flagged rows in declared order, ``timestamp`` renamed ``txn_timestamp``."""
    return flagged.withColumnRenamed("timestamp", "txn_timestamp").select(*STG_TRANSACTIONS.fieldNames())


def star_join(fact: DataFrame, dates: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows with date, customer, source- and destination-account attributes.

    Left joins keep every fact row.  Dimensions are keyed uniquely, so no join
    multiplies rows; adaptive execution broadcasts the small ones and splits
    skewed partitions of a hot account on the large ones.  A join with a large
    dimension shuffles all rows, so the dimensions that add most to a row come
    last; dates are a calendar and are always broadcast.
    """
    d = dates.select(F.col("date_id").alias("__date_id"), "day_of_week", "is_weekend", "is_holiday")
    c = customers.select(
        F.col("customer_id").alias("__customer_id"),
        F.col("city").alias("customer_city"),
        "account_tier",
        "is_active",
    )
    src = accounts.select(
        F.col("account_id").alias("__from_id"),
        F.col("account_type").alias("from_account_type"),
        F.col("currency").alias("from_currency"),
        F.col("customer_id").alias("from_owner_id"),
    )
    dst = accounts.select(
        F.col("account_id").alias("__to_id"),
        F.col("account_type").alias("to_account_type"),
        F.col("currency").alias("to_currency"),
    )
    out = (
        fact.join(dst, F.col("account_to") == F.col("__to_id"), "left")
        .join(c, F.col("customer_id") == F.col("__customer_id"), "left")
        .join(src, F.col("account_from") == F.col("__from_id"), "left")
        .join(F.broadcast(d), F.col("date_id") == F.col("__date_id"), "left")
    )
    return out.select(
        "transaction_id",
        "date_id",
        "customer_id",
        "account_from",
        "account_to",
        "amount",
        "channel",
        "status",
        "is_flagged",
        "flag_reason",
        "day_of_week",
        "is_weekend",
        "is_holiday",
        "customer_city",
        "account_tier",
        "is_active",
        "from_account_type",
        "from_currency",
        "from_owner_id",
        "to_account_type",
        "to_currency",
    )


def risk_report(star: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, volume, flagged count and volume, and flag rate by any star attributes."""

    agg = star.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
        F.coalesce(money_sum(F.when(F.col("is_flagged"), F.col("amount"))), F.lit(0.0)).alias("flagged_volume"),
    )
    return agg.withColumn("flag_rate", flag_rate("flagged", "transactions"))


def weekday_holiday_report(flagged: DataFrame, dates: DataFrame) -> DataFrame:
    """Activity and flag rates by weekday and holiday.

    Rows are first reduced to one row per date (partial aggregate), so the join
    with the date dimension sees dates, not transactions.
    """

    per_date = flagged.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_flagged")).alias("f"), *money_parts("amount")
    )
    joined = per_date.join(
        dates.select(F.col("full_date").alias("transaction_date"), "day_of_week", "is_holiday"), "transaction_date", "inner"
    )
    agg = joined.groupBy("day_of_week", "is_holiday").agg(
        F.sum("n").alias("transactions"), F.sum("f").alias("flagged"), *rolled_money_parts()
    )
    return agg.select(
        "day_of_week",
        "is_holiday",
        F.col("transactions").cast("long"),
        money_from_parts().alias("volume"),
        F.col("flagged").cast("long"),
        flag_rate("flagged", "transactions").alias("flag_rate"),
    )
