"""What investigators open first: mule accounts, the files of open cases, and undelivered alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds, is_finite
from ledgerlens.operators.alerts import FRAUD, fraud_labels
from ledgerlens.operators.reports import ALERT_COLUMNS
from ledgerlens.operators.running import running_totals

MONEY = "decimal(28,2)"


def pass_through_accounts(clean: DataFrame, seconds: int = 86_400, share: str = "0.90") -> DataFrame:
    """Accounts that send on nearly all the money they received within ``seconds``, a sign of money mules.

    At each second in which an account sends money, what it sent and received in the trailing window
    (both ends included) is the difference of two running totals.  The account counts there if it sent at
    least ``share`` of what it received, and no more than that.  Only successful, dated, finite amounts
    take part; sums are exact to the cent.
    """
    paid = clean.where((F.col("status") == "success") & F.col("timestamp").isNotNull() & is_finite("amount"))
    amount, none = F.col("amount").cast(MONEY), F.lit(0).cast(MONEY)
    sides = F.array(
        F.struct(F.col("account_from").alias("account"), amount.alias("sent"), none.alias("received"), F.lit(True).alias("sends")),
        F.struct(F.col("account_to").alias("account"), none.alias("sent"), amount.alias("received"), F.lit(False).alias("sends")),
    )
    per_second = paid.select(epoch_seconds("timestamp").alias("at"), F.explode(sides).alias("side")).groupBy("side.account", "at").agg(
        F.sum("side.sent").alias("sent"), F.sum("side.received").alias("received"), F.bool_or("side.sends").alias("sends")
    )
    now = F.struct(F.col("at").alias("read_at"), F.lit(1).alias("sign"))
    before = F.struct((F.col("at") - seconds - 1).alias("read_at"), F.lit(-1).alias("sign"))
    reads = per_second.withColumn("read", F.explode(F.when(F.col("sends"), F.array(now, before)).otherwise(F.array(now))))
    moved = [F.when(F.col("read.sign") == 1, F.col(m)).otherwise(F.lit(0)).alias(m) for m in ("sent", "received")]
    totals = running_totals(reads.select("account", "at", "sends", "read.*", *moved), "account", "read_at", ["sent", "received"])
    windows = totals.where("sends").groupBy("account", "at").agg(
        *[F.sum(F.when(F.col("sign") == 1, F.col(m)).otherwise(-F.col(m))).alias(m) for m in ("sent", "received")]
    )
    passed = windows.where((F.col("sent") <= F.col("received")) & (F.col("sent") >= F.col("received") * F.lit(Decimal(share))))
    return passed.groupBy("account").agg(
        F.count(F.lit(1)).alias("moments"),
        F.max("sent").cast("double").alias("largest_sent"),
        F.timestamp_seconds(F.min("at")).alias("first_at"),
    )


def _earlier_flagged(flagged: DataFrame, moments: DataFrame) -> DataFrame:
    """``account_from, at, earlier_flagged``: flagged rows of the account before each given second."""
    accounts = moments.select("account_from").distinct()
    hits = flagged.where("is_flagged and timestamp is not null").join(accounts, "account_from", "left_semi")
    per_second = hits.groupBy("account_from", epoch_seconds("timestamp").alias("read_at")).agg(F.count(F.lit(1)).alias("earlier_flagged"))
    reads = moments.select("account_from", (F.col("at") - 1).alias("read_at"), F.lit(0).cast("long").alias("earlier_flagged"), "at")
    rows = per_second.withColumn("at", F.lit(None).cast("long")).unionByName(reads)
    return running_totals(rows, "account_from", "read_at", ["earlier_flagged"]).where("at is not null").drop("read_at")


def open_case_files(cases: DataFrame, flagged: DataFrame, history: DataFrame) -> DataFrame:
    """The file of every open case: its transactions, the customer's profile then, and the account's record.

    One row per open case and transaction row with its id; a case without one keeps a row of its own, with
    NULLs.  The profile is the version valid at the transaction's time.  ``earlier_flagged`` counts the
    account's flagged rows before that time (0 if undated), ``other_frauds`` the other ids of confirmed
    fraud on the account.
    """
    opened = cases.where(F.lower(F.trim("outcome")) == "open").select("case_id", "transaction_id", "opened_at")
    found = flagged.join(opened.select("transaction_id").distinct(), "transaction_id", "left_semi").withColumn("at", epoch_seconds("timestamp"))
    earlier = _earlier_flagged(flagged, found.where("at is not null").select("account_from", "at").distinct())

    frauds = fraud_labels(cases).where(F.col("label") == FRAUD).select("transaction_id")
    on_accounts = flagged.select("account_from", "transaction_id").join(frauds, "transaction_id", "left_semi").distinct()
    per_account = on_accounts.groupBy("account_from").agg(F.count(F.lit(1)).alias("frauds"))

    version = history.select(F.col("customer_id").alias("version_of"), "valid_from", "valid_to", "account_tier", F.col("city").alias("home_city"))
    valid = (F.col("customer_id") == F.col("version_of")) & (F.col("valid_from") <= F.col("timestamp")) & (
        F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))
    )
    files = (
        found.join(version, valid, "left")
        .join(earlier, ["account_from", "at"], "left")
        .join(per_account, "account_from", "left")
        .join(on_accounts.withColumn("own", F.lit(1)), ["account_from", "transaction_id"], "left")
    )
    record = files.select(
        "transaction_id", "timestamp", "customer_id", "account_from", "account_to", "amount", "channel", "status", "is_flagged", "flag_reason",
        "account_tier", "home_city", F.coalesce("earlier_flagged", F.lit(0)).alias("earlier_flagged"),
        (F.coalesce("frauds", F.lit(0)) - F.coalesce("own", F.lit(0))).alias("other_frauds"),
    )
    return opened.join(record, "transaction_id", "left").select("case_id", "transaction_id", "opened_at", *record.columns[1:])


def alert_backlog_by_hour(flagged: DataFrame, sent: DataFrame) -> DataFrame:
    """Distinct alerts per landing hour, and those not delivered yet.

    ``flagged`` carries ``landed_at``.  An alert belongs to the hour in which it first landed, so files
    that land again add nothing.
    """
    alerts = flagged.where("is_flagged").groupBy(*ALERT_COLUMNS).agg(F.date_trunc("hour", F.min("landed_at")).alias("landing_hour"))
    delivered = sent.where(F.col("delivery_status") == "delivered").select("transaction_id", F.lit(True).alias("delivered")).distinct()
    return alerts.join(delivered, "transaction_id", "left").groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("delivered").isNull()).alias("undelivered")
    )
