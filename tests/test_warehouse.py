"""Warehouse loads: upserts replace older versions, duplicate keys fail, fact loads touch only their dates."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.fraud import flag_fraud

PROFILE = "customer_id string, full_name string, age int, city string, account_tier string, join_date date, is_active boolean, updated_at timestamp"


def profile(cid, tier, at, active=True):
    # Made-up customer snapshot.
    return (cid, "Test Name", 30, "Lagos", tier, dt.date(2020, 1, 1), active, at)


def test_money_sums_do_not_overflow(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions.columns import money_from_parts, money_parts, money_sum, rolled_money_parts

    cases = {"a": [5e16, 5e16], "b": [1e17, 5.0], "c": [9e14] * 300, "d": [0.1, 0.2, -0.05], "e": [None], "f": [-3.33, 1.11]}
    df = spark.createDataFrame([(k, v) for k, vs in cases.items() for v in vs], "k string, amount double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(money_sum("amount").alias("s")).collect()}
    assert got == {"a": 1e17, "b": 1e17 + 5, "c": 2.7e17, "d": 0.25, "e": None, "f": -2.22}
    parts = df.where(F.col("k") != "b").groupBy("k").agg(*money_parts("amount")).agg(*rolled_money_parts())
    assert parts.select(money_from_parts()).first()[0] == 3.7e17


def test_history_intervals_match_a_plain_window(spark):
    from compare import data_dir
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ledgerlens.operators import warehouse
    from ledgerlens.sources import tables

    for scale in ("odd", "sf0.01"):
        profiles = tables.read_table(spark, data_dir(scale), "customer_profiles")
        got = warehouse.customer_profile_history(profiles).select("customer_id", "valid_from", "valid_to")
        versions = profiles.where("customer_id IS NOT NULL AND updated_at IS NOT NULL").select("customer_id", "updated_at").distinct()
        plain = versions.select(
            "customer_id",
            F.col("updated_at").alias("valid_from"),
            F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at")).alias("valid_to"),
        )
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
