"""Aggregate reports over clean and flagged rows.

Every report is a partial + final hash aggregation (map-side combine), so a hot
account, customer or city is collapsed inside each task before the shuffle.
Money is summed as exact cents (see ``money_sum``), which makes results
independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import RULE_LABELS
from ledgerlens.functions.columns import flag_rate, is_finite, money_mean, money_sum

# The columns an alert carries downstream.
ALERT_COLUMNS = ("transaction_id", "amount", "channel", "status", "flag_reason")


def only_flagged(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("is_flagged"))


def alert_columns(flagged: DataFrame) -> DataFrame:
    """Flagged rows with the alert columns; one row per flagged row."""
    return only_flagged(flagged).select(*ALERT_COLUMNS)


def fraud_summary(flagged: DataFrame) -> DataFrame:
    """Total, flagged and clean counts and the flag rate in percent (NULL for no rows)."""
    counts = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_flagged")).alias("flagged"))
    return counts.select(
        "total",
        "flagged",
        (F.col("total") - F.col("flagged")).alias("clean"),
        flag_rate("flagged", "total").alias("flag_rate"),
    )


def reason_breakdown(flagged: DataFrame) -> DataFrame:
    """Flagged rows per winning reason, largest first (ties by reason)."""
    return (
        only_flagged(flagged)
        .groupBy("flag_reason")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("flag_reason"))
    )


def rule_hit_counts(hits: DataFrame) -> DataFrame:
    """Per rule: rows it matches and rows it wins, from rows carrying one boolean per rule."""
    aggs = []
    for label in RULE_LABELS:
        aggs.append(F.count_if(F.col(label)).alias(f"{label}__hits"))
        aggs.append(F.count_if(F.col("flag_reason") == F.lit(label)).alias(f"{label}__wins"))
    wide = hits.agg(*aggs)
    stacked = ", ".join(f"'{label}', `{label}__hits`, `{label}__wins`" for label in RULE_LABELS)
    return wide.selectExpr(f"stack({len(RULE_LABELS)}, {stacked}) as (rule, hits, wins)")


def reason_trend_daily(flagged: DataFrame) -> DataFrame:
    return only_flagged(flagged).groupBy("transaction_date", "flag_reason").agg(F.count(F.lit(1)).alias("count"))


def hourly_activity_profile(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("transaction_hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
    )


def channel_type_cube(flagged: DataFrame) -> DataFrame:
    """Counts and volume for every grouping of channel and type, with subtotals and total."""
    return flagged.cube("channel", "transaction_type").agg(
        (F.grouping("channel") == 1).alias("all_channels"),
        (F.grouping("transaction_type") == 1).alias("all_types"),
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
    ).select("channel", "transaction_type", "all_channels", "all_types", "transactions", "volume", "flagged")


def city_risk_report(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("city").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
        F.coalesce(money_sum(F.when(F.col("is_flagged"), F.col("amount"))), F.lit(0.0)).alias("flagged_volume"),
    )


def customer_risk_extract(flagged: DataFrame) -> DataFrame:
    """Per customer: activity, volume, flagged activity and the last flagged event time."""
    flagged_amount = F.when(F.col("is_flagged"), F.col("amount"))
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
        F.coalesce(money_sum(flagged_amount), F.lit(0.0)).alias("flagged_volume"),
        F.max(F.when(F.col("is_flagged"), F.col("timestamp"))).alias("last_flagged_at"),
    )


def top_accounts_by_volume(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` source accounts with the largest volume, ranked 1..k (ties by account).

    The aggregate is partial/final; the sort is a top-k (``TakeOrderedAndProject``),
    and only the k survivors are ranked.
    """
    per_account = clean.groupBy("account_from").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("volume")
    )
    order = [F.desc_nulls_last("volume"), F.asc("account_from")]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "account_from", "transactions", "volume"
    )


def load_daily_summary(flagged: DataFrame) -> DataFrame:
    """Daily counts, volumes and flags; undated rows form the NULL-date row.

    Counts are stored as 32-bit integers; the cast raises on overflow (ANSI)
    rather than wrapping.
    """
    flagged_amount = F.when(F.col("is_flagged"), F.col("amount"))
    agg = flagged.groupBy(F.col("transaction_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("amount").alias("total_volume"),
        F.max("amount").alias("max_transaction"),
        F.count_if(F.col("status") == "success").alias("successful"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
        F.coalesce(money_sum(flagged_amount), F.lit(0.0)).alias("flagged_volume"),
    )
    return agg.select(
        "summary_date",
        F.col("n").cast("int").alias("total_transactions"),
        "total_volume",
        (F.col("total_volume") / F.col("n")).alias("avg_transaction"),
        "max_transaction",
        F.col("successful").cast("int").alias("successful_count"),
        F.col("failed").cast("int").alias("failed_count"),
        F.col("flagged").cast("int").alias("flagged_count"),
        "flagged_volume",
    )


def monthly_rollup(flagged: DataFrame) -> DataFrame:
    """Date, month, year and grand-total levels; undated rows count only in the total."""
    dated = flagged.select(
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        "transaction_date",
        "amount",
        "is_flagged",
    )
    rolled = dated.rollup("year", "month", "transaction_date").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("date"))
        .when(F.col("gid") == 1, F.lit("month"))
        .when(F.col("gid") == 3, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return rolled.where((F.col("gid") == 7) | F.col("year").isNotNull()).select(
        level.alias("level"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "transaction_date",
        "transactions",
        "volume",
        "flagged",
    )


def account_net_flow_daily(clean: DataFrame) -> DataFrame:
    """Per account and date: outflow, inflow and net flow of successful transactions."""
    ok = clean.where((F.col("status") == "success") & F.col("transaction_date").isNotNull())
    sides = ok.select(
        F.col("account_from").alias("account"), "transaction_date", F.lit(True).alias("outgoing"), "amount"
    ).unionByName(
        ok.select(F.col("account_to").alias("account"), "transaction_date", F.lit(False).alias("outgoing"), "amount")
    )
    out_amount = F.when(F.col("outgoing"), F.col("amount"))
    in_amount = F.when(~F.col("outgoing"), F.col("amount"))
    agg = sides.groupBy("account", "transaction_date").agg(
        F.count_if(F.col("outgoing")).alias("out_count"),
        F.coalesce(money_sum(out_amount), F.lit(0.0)).alias("outflow"),
        F.count_if(~F.col("outgoing")).alias("in_count"),
        F.coalesce(money_sum(in_amount), F.lit(0.0)).alias("inflow"),
    )
    return agg.withColumn("net", F.col("inflow") - F.col("outflow"))


def counterparty_pairs(clean: DataFrame) -> DataFrame:
    return clean.groupBy("account_from", "account_to").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def account_amount_outliers(clean: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Rows far above their source account's mean amount.

    Per-account statistics come from a partial aggregate; they are joined back
    to the rows, which adaptive execution can broadcast or split when one account is
    hot.
    """

    finite = clean.where(is_finite("amount"))
    stats = finite.groupBy(F.col("account_from").alias("__acct")).agg(
        F.count(F.lit(1)).alias("__n"), money_mean("amount").alias("account_mean"), F.stddev_pop("amount").alias("account_stddev")
    ).where(F.col("__n") >= min_rows)
    joined = finite.join(stats, F.col("account_from") == F.col("__acct"), "inner")
    return joined.where(F.col("amount") > F.col("account_mean") + F.lit(sigmas) * F.col("account_stddev")).select(
        "transaction_id", "account_from", "amount", "account_mean", "account_stddev"
    )


def heaviest_keys(df: DataFrame, keys: dict[str, str], k: int = 10) -> DataFrame:
    """Per key kind, the ``k`` values holding the most rows, with their share of all rows.

    Each kind is a partial + final count per value followed by a top-k sort.
    The total row count is one scalar computed up front (an eager count).
    """
    total = df.count()
    parts = []
    for kind, column in keys.items():
        counts = df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        order = [F.desc("rows"), F.asc_nulls_first("key")]
        top = counts.orderBy(*order).limit(k)
        share = F.round(F.col("rows") / F.lit(max(total, 1)) * F.lit(100.0), 4)
        parts.append(
            top.select(
                F.lit(kind).alias("key_kind"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                "key",
                "rows",
                share.alias("share_percent"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_payee_transfers(clean: DataFrame) -> DataFrame:
    """Dated transfers to a payee the source account had never paid before.

    A row qualifies when its time equals the earliest time of its (source,
    payee) pair; rows in that same first second all qualify.  Each row carries
    its account's mean finite amount (exact cents) and the ratio to it.  Both
    the first times and the means are partial aggregates joined back, so a busy
    pair or account is one row at the join.
    """
    dated = clean.where(F.col("timestamp").isNotNull())
    firsts = dated.groupBy(F.col("account_from").alias("__f"), F.col("account_to").alias("__t")).agg(
        F.min("timestamp").alias("__first")
    )
    means = clean.where(is_finite("amount")).groupBy(F.col("account_from").alias("__a")).agg(
        money_mean("amount").alias("account_mean")
    )
    first_rows = dated.join(
        firsts,
        (F.col("account_from") == F.col("__f")) & (F.col("account_to") == F.col("__t")) & (F.col("timestamp") == F.col("__first")),
        "inner",
    )
    with_mean = first_rows.join(means, F.col("account_from") == F.col("__a"), "left")
    return with_mean.select(
        "transaction_id",
        "account_from",
        "account_to",
        "timestamp",
        "amount",
        "account_mean",
        F.try_divide(F.col("amount"), F.col("account_mean")).alias("amount_ratio"),
    )
