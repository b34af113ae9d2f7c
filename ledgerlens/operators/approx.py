"""Approximate aggregates for very large inputs: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles, both mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_finite


def approx_distinct_accounts_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source and destination accounts per dated day.

    ``rsd=0.01`` keeps each estimate well inside 5% of the exact count (five
    standard errors); small counts are exact in HyperLogLog++'s sparse mode.
    """
    return clean.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.approx_count_distinct("account_from", rsd).alias("est_sources"),
        F.approx_count_distinct("account_to", rsd).alias("est_destinations"),
    )


def approx_amount_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of finite amounts per channel; each is an observed amount
    whose rank is within about n / accuracy of the target."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = clean.where(is_finite("amount")).groupBy("channel").agg(q.alias("q"))
    return agg.select("channel", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
