"""Event times parse from one exact text form."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.columns import event_time


def test_only_four_digit_years_parse(spark):
    texts = ["2025-02-10 12:00:00", "+12025-02-10 12:00:00", "-2025-02-10 12:00:00", "12025-02-10 12:00:00", "025-02-10 12:00:00", " 2025-02-10 12:00:00", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(event_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 2, 10, 12), None, None, None, None, None, None]
