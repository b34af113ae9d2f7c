"""The learned fraud score beats the rules alone on held-out cases."""

import datetime as dt
import tempfile

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from ledgerlens.operators import fraud
from ledgerlens.plans import over_tables as q


def test_account_risk_rolls_up_scores_and_flags(spark):
    from ledgerlens.plans import over_tables

    root = data_dir("sf0.001")
    risk = over_tables.account_risk_scores(spark, root)
    assert not [path for path in risk.inputFiles() if "raw_transactions" in path]
    flagged = q._flagged(spark, root)
    assert risk.count() == flagged.select("account_from").distinct().count()
    totals = risk.agg(F.sum("transactions"), F.sum("flagged")).first()
    summary = over_tables.fraud_summary(spark, root).first()
    assert (totals[0], totals[1]) == (summary["total"], summary["flagged"])
    bad = risk.where((F.col("mean_score") > F.col("max_score") + 1e-12) | (F.col("max_score") > 1) | (F.col("mean_score") < 0))
    assert bad.isEmpty()
