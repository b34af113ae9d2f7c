"""Physical plan shape: cleaning never shuffles, flagging reads its input twice and runs one window."""

from rows import raw_df, raw_row

from ledgerlens.operators import warehouse
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.fraud import flag_fraud
from ledgerlens.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, DIM_DATE


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage(spark):
    df = clean(raw_df(spark, [raw_row(1)]))
    assert "Exchange" not in plan_text(df)


def test_large_joins_shuffle_no_row_for_its_date_and_sort_none_for_its_counts(spark):
    flagged = flag_fraud(clean(raw_df(spark, [raw_row(1), raw_row(2)])))
    dates = spark.createDataFrame([], DIM_DATE)
    customers, accounts = spark.createDataFrame([], DIM_CUSTOMERS), spark.createDataFrame([], DIM_ACCOUNTS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagging = plan_text(flagged)
        star = plan_text(warehouse.star_join(warehouse.fact_transactions(flagged), dates, customers, accounts))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in flagging and "SortMergeJoin" not in flagging
    assert "hashpartitioning(date_id" not in star and star.count("BroadcastHashJoin") == 1
