"""What an account's or customer's time line shows: incidents, split payments, impossible journeys, statements.

A busy key may hold a large part of all rows, so none of these orders a key's rows in one group.
Windows run over summaries per span of time, whose number the calendar bounds, or over the rows of one hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds, is_finite, money_sum
from ledgerlens.operators.running import running_totals
from ledgerlens.session import materialize

MONEY = "decimal(28,2)"
PAYMENT = ["transaction_id", "timestamp", "account_from", "account_to", "amount"]


def _stretches(points: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """One row per key and span of ``gap`` seconds with points, numbered by stretch: ``*keys, span, from_at, to_at, stretch``.

    A stretch is a longest run of points ``at``, each at most ``gap`` seconds after the one before.
    Points of one span always belong together, so only spans are ordered.
    """
    spans = points.groupBy(*keys, F.floor(F.col("at") / gap).alias("span")).agg(F.min("at").alias("from_at"), F.max("at").alias("to_at"))
    order = Window.partitionBy(*keys).orderBy("span")
    apart = F.coalesce(F.col("from_at") - F.lag("to_at").over(order) > gap, F.lit(True))
    return spans.withColumn("apart", apart).withColumn("stretch", F.sum(F.col("apart").cast("long")).over(order)).drop("apart")


def fraud_incidents(flagged: DataFrame, sent: DataFrame, cases: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """One row per incident: flagged rows of an account, each at most ``gap_seconds`` after the one before.

    Undated rows of an account form one more incident, with NULL times.  ``first_alert_at`` is the
    earliest delivered alert on one of its transactions, ``cases`` the number of fraud cases on them.
    ``flagged`` is read several times and should be a stored table.
    """
    rows = flagged.where("is_flagged").withColumn("at", epoch_seconds("timestamp")).withColumn("span", F.floor(F.col("at") / gap_seconds))
    numbers = _stretches(rows.where("at is not null"), ["account_from"], gap_seconds).select("account_from", "span", "stretch")
    rows = rows.join(numbers, ["account_from", "span"], "left").withColumn("stretch", F.coalesce("stretch", F.lit(0)))
    incident = ["account_from", "stretch"]
    found = rows.groupBy(*incident).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("flagged_rows"),
        F.count_distinct("account_to").alias("payees"),
        money_sum("amount").alias("volume"),
        F.sort_array(F.collect_set("flag_reason")).alias("reasons"),
    )
    alerts = sent.where(F.col("delivery_status") == "delivered").groupBy("transaction_id").agg(F.min("sent_at").alias("alerted_at"))
    opened = cases.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("opened"))
    ids = rows.select(*incident, "transaction_id").distinct().join(alerts, "transaction_id", "left").join(opened, "transaction_id", "left")
    known = ids.groupBy(*incident).agg(F.min("alerted_at").alias("first_alert_at"), F.coalesce(F.sum("opened"), F.lit(0)).alias("cases"))
    return found.join(known, incident).drop("stretch")


def structured_payments(clean: DataFrame, limit: float = 1_000_000.0, seconds: int = 86_400) -> DataFrame:
    """Payments by which an account moves more than ``limit`` within ``seconds``, though none of them exceeds it.

    ``largest_total`` is the greatest total of the spans that hold the payment, both ends included.
    Repeated rows of a payment count once.
    """
    small = clean.where((F.col("status") == "success") & F.col("timestamp").isNotNull() & (F.col("amount") <= limit))
    payments = small.select(*PAYMENT).distinct().withColumn("at", epoch_seconds("timestamp"))
    per_second = payments.groupBy("account_from", "at").agg(F.sum(F.col("amount").cast(MONEY)).alias("total"))
    # The total of the span that ends at a second is the difference of two running totals.
    none = F.lit(0).cast(MONEY)
    now = F.struct(F.col("at").alias("read_at"), F.lit(1).alias("sign"), F.col("total").cast("decimal(38,2)").alias("moved"))
    before = F.struct((F.col("at") - seconds - 1).alias("read_at"), F.lit(-1).alias("sign"), none.cast("decimal(38,2)").alias("moved"))
    reads = per_second.select("account_from", "at", F.inline(F.array(now, before)))
    ending = running_totals(reads, "account_from", "read_at", ["moved"]).groupBy("account_from", "at").agg(
        F.sum(F.when(F.col("sign") == 1, F.col("moved")).otherwise(-F.col("moved"))).alias("total")
    )
    above = ending.where(F.col("total") > limit)
    # A payment lies in the spans that end up to ``seconds`` after it.  Those seconds are the rest of one
    # block of time and the beginning of the next, so two running maxima inside blocks give the largest.
    asked = per_second.join(above.select("account_from").distinct(), "account_from", "left_semi").select(
        "account_from", "at", F.lit(None).cast("decimal(38,2)").alias("total"), F.lit(seconds).alias("ahead")
    )
    moments = above.select("account_from", "at", F.col("total").cast("decimal(38,2)").alias("total"), F.lit(0).alias("ahead")).unionByName(asked)
    rest = F.struct(F.lit(True).alias("rest"), F.col("at").alias("read_at"))
    beginning = F.struct(F.lit(False).alias("rest"), (F.col("at") + F.col("ahead")).alias("read_at"))
    moments = moments.select("*", F.inline(F.array(rest, beginning)))
    block = Window.partitionBy("account_from", "rest", F.floor(F.col("read_at") / (seconds + 1)))
    nearest = block.orderBy(F.when(F.col("rest"), -F.col("read_at")).otherwise(F.col("read_at"))).rangeBetween(Window.unboundedPreceding, 0)
    largest = moments.withColumn("largest", F.max("total").over(nearest)).where("ahead > 0").groupBy("account_from", "at").agg(F.max("largest").alias("largest"))
    return payments.join(largest.where("largest is not null"), ["account_from", "at"]).select(*PAYMENT, F.col("largest").cast("double").alias("largest_total"))


def impossible_travel(clean: DataFrame, seconds: int = 3_600) -> DataFrame:
    """Rows made in person while the same customer was in another city at most ``seconds`` before or after.

    Cities are equal if they differ only in case or surrounding spaces.  Each city of a customer covers
    the time around its rows; a row's ``other_cities`` are the cities that cover its second, less its own.
    """
    place = F.lower(F.trim("city"))
    rows = clean.where(F.col("channel").isin("atm", "branch") & F.col("timestamp").isNotNull() & (place != "")).select(
        "transaction_id", "customer_id", "timestamp", "channel", "status", "city", epoch_seconds("timestamp").alias("at"), place.alias("place")
    )
    # Two rows cover adjoining times if they are at most twice ``seconds`` apart.
    covered = _stretches(rows, ["customer_id", "place"], 2 * seconds).groupBy("customer_id", "place", "stretch").agg(
        (F.min("from_at") - seconds).alias("begins"), (F.max("to_at") + seconds + 1).alias("ends")
    )
    turn = F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).cast("long").alias("cities")) for c, n in (("begins", 1), ("ends", -1))])
    turns = covered.select("customer_id", F.inline(turn), F.lit(False).alias("asked"))
    asked = rows.select("customer_id", "at", F.lit(0).cast("long").alias("cities"), F.lit(True).alias("asked")).distinct()
    cities = running_totals(turns.unionByName(asked), "customer_id", "at", ["cities"]).where("asked and cities > 1")
    others = cities.select("customer_id", "at", (F.col("cities") - 1).alias("other_cities"))
    return rows.join(others, ["customer_id", "at"]).select("transaction_id", "customer_id", "timestamp", "channel", "status", "city", "other_cities")


def account_statements(landed: DataFrame) -> DataFrame:
    """Every payment in or out of an account, with the balance after its second.

    ``landed`` holds clean rows with ``landed_at``.  A payment counts if one of its latest landed rows
    succeeded, so files that land again add nothing and a later failure cancels it.  Accounts start at
    0; undated and infinite payments are left out.
    """
    dated = landed.where(F.col("timestamp").isNotNull() & is_finite("amount"))
    latest = dated.groupBy(*PAYMENT).agg(F.max(F.struct("landed_at", (F.col("status") == "success").alias("paid"))).alias("latest"))
    sides = F.array(
        F.struct(F.col("account_from").alias("account"), F.col("account_to").alias("counterparty"), (-F.col("amount")).alias("moved")),
        F.struct(F.col("account_to").alias("account"), F.col("account_from").alias("counterparty"), F.col("amount").alias("moved")),
    )
    # Both the hourly totals and the lines themselves read the payments, so those are settled and stored once.
    paid = materialize(latest.where("latest.paid").select(*PAYMENT), "payments")
    lines = paid.select("transaction_id", "timestamp", epoch_seconds("timestamp").alias("at"), F.inline(sides))
    lines = lines.withColumn("balance", F.col("moved").cast(MONEY))
    return running_totals(lines, "account", "at", ["balance"]).select(
        "account", F.trunc("timestamp", "month").alias("month"), "timestamp", "transaction_id", "counterparty",
        F.col("moved").alias("amount"), F.col("balance").cast("double").alias("balance"),
    )
