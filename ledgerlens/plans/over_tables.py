"""One job per report, each reading the landed tables under a root folder.

Every function takes ``(spark, root)`` where ``root`` holds
``raw_transactions.parquet`` and the master-data tables, and returns a
DataFrame.  Shared stages (clean rows, flagged rows, dimensions) are built by
the helpers at the top, so each report plans as one query from the Parquet
scans to its result.  Jobs that publish a zone or table write it under a fresh
folder below the session's checkpoint folder and return what they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_THRESHOLDS, FAILURE_COUNT, VELOCITY_COUNT
from ledgerlens.functions.columns import event_time, money_from_parts, money_parts, money_sum, rolled_money_parts, round_cents
from ledgerlens.operators import alerts, approx, cleaning, fraud, graph, investigations, model, quality, reports, timelines, warehouse
from ledgerlens.operators.windows import trailing_counts
from ledgerlens.plans import build, incremental, jobs, orchestration, warehouse_loads
from ledgerlens.schemas import CLEAN_COLUMNS, FLAGGED_COLUMNS
from ledgerlens.session import materialize, run_folder, use_utc
from ledgerlens.sources import catalog, compaction, raw_zone, tables, zones

T = DEFAULT_THRESHOLDS


def _raw(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_transactions(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(_raw(spark, root))


def _counted(spark: SparkSession, root: str) -> DataFrame:
    return fraud.with_window_counts(_clean(spark, root), T)


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return fraud.flag_fraud(_clean(spark, root), T)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, name)


def _dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_accounts(_table(spark, root, "account_registry"))


def _dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_customers(_table(spark, root, "customer_profiles"))


def _dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date(_clean(spark, root), _table(spark, root, "holidays"))


def _inputs(spark: SparkSession, root: str) -> orchestration.Inputs:
    masters = [_table(spark, root, name) for name in ("customer_profiles", "account_registry", "holidays", "alerts_sent")]
    return orchestration.Inputs(_raw(spark, root), *masters)


# --- cleaning steps -------------------------------------------------------------------------


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with every required field present and a non-NaN amount."""
    return cleaning.drop_incomplete(cleaning.conform_raw(_raw(spark, root)))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each raw row's event-time text and its strict parse (NULL for anything else)."""
    return _raw(spark, root).select(
        "transaction_id", F.col("timestamp").alias("timestamp_text"), event_time("timestamp").alias("timestamp")
    )


def round_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each raw amount next to its cent rounding."""
    return _raw(spark, root).select("transaction_id", "amount", round_cents("amount").alias("amount_rounded"))


def lower_categories(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased type, channel and status, untrimmed."""
    raw = _raw(spark, root).select("transaction_id", *cleaning.CATEGORY_COLUMNS)
    return cleaning.lower_categories(raw)


def keep_positive_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows whose cent-rounded amount is positive."""
    raw = cleaning.conform_raw(_raw(spark, root))
    kept = raw.transform(cleaning.drop_incomplete).transform(cleaning.round_amount).transform(cleaning.keep_positive)
    return kept.select("transaction_id", "account_from", "amount")


def drop_self_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Rows moving money between two different accounts."""
    return cleaning.drop_self_transfers(_raw(spark, root)).select("transaction_id", "account_from", "account_to")


def keep_valid_status(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an allowed lower-cased status."""
    rows = cleaning.lower_categories(_raw(spark, root).select("transaction_id", "status"), ["status"])
    return cleaning.keep_valid_status(rows)


def keep_valid_channel(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an allowed lower-cased channel."""
    rows = cleaning.lower_categories(_raw(spark, root).select("transaction_id", "channel"), ["channel"])
    return cleaning.keep_valid_channel(rows)


def add_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed event time, its date and hour, and the run's processing time."""
    rows = _raw(spark, root).select("transaction_id", "timestamp")
    timed = cleaning.add_time_parts(cleaning.parse_timestamp(rows))
    return timed.select("transaction_id", "timestamp", "transaction_date", "transaction_hour", "processed_at")


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Raw, complete and valid row counts."""
    return cleaning.cleaning_funnel(_raw(spark, root))


def sample_clean(spark: SparkSession, root: str) -> DataFrame:
    """The five clean rows with the smallest ids."""
    return cleaning.smallest_ids(_clean(spark, root), 5)


def describe_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Column names and simple type names of the raw, clean and flagged stages."""
    raw = cleaning.conform_raw(_raw(spark, root))
    clean = cleaning.clean(raw)
    flagged = fraud.flag_fraud(clean, T)
    rows = [
        (stage, i + 1, f.name, f.dataType.simpleString())
        for stage, df in (("raw", raw), ("clean", clean), ("flagged", flagged))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "stage string, position int, column_name string, data_type string")


# --- published zones -------------------------------------------------------------------------


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job: publish the clean zone and return its rows."""
    path = run_folder(spark, "clean-zone")
    jobs.clean_to_zone(_raw(spark, root), path)
    return zones.read_clean_zone(spark, path).select(*CLEAN_COLUMNS)


def read_clean_zone(spark: SparkSession, root: str) -> DataFrame:
    """The published clean zone read back; the date comes from folder names and reads last."""
    path = run_folder(spark, "clean-zone")
    jobs.clean_to_zone(_raw(spark, root), path)
    return zones.read_clean_zone(spark, path)


def flag_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning then the fraud job: publish both zones and return the flagged rows."""
    clean_path, flagged_path = run_folder(spark, "clean-zone"), run_folder(spark, "flagged-zone")
    jobs.clean_to_zone(_raw(spark, root), clean_path)
    jobs.fraud_job(spark, clean_path, flagged_path, T)
    return zones.read_flagged_zone(spark, flagged_path).select(*FLAGGED_COLUMNS)


def land_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land every upload batch as headed CSV under its hour folder; one summary row per batch."""
    return raw_zone.land_raw_batches(_raw(spark, root), run_folder(spark, "raw-zone"))


def read_raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw rows as CSV, then scan the whole raw zone back with the fixed schema."""
    zone = run_folder(spark, "raw-zone")
    raw_zone.land_raw_batches(_raw(spark, root), zone)
    return raw_zone.read_raw(spark, zone)


def compact_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw rows as one small file per batch, then merge the files of each upload hour."""
    zone = run_folder(spark, "raw-zone")
    raw_zone.land_raw_batches(_raw(spark, root), zone)
    return compaction.compact_raw_zone(spark, zone)


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cleaning rejects, set aside with all their reasons."""
    path = run_folder(spark, "quarantine")
    jobs.quarantine_job(_raw(spark, root), path)
    return spark.read.parquet(path)


# --- fraud rules -----------------------------------------------------------------------------


def trailing_count_1min(spark: SparkSession, root: str) -> DataFrame:
    """Per clean row: transactions of its source account in the trailing minute."""
    counts = trailing_counts(_clean(spark, root), fraud.window_counts(T)[:1], bucket_seconds=T.bucket_seconds)
    return counts.select("transaction_id", "account_from", "timestamp", VELOCITY_COUNT)


def trailing_failures_5min(spark: SparkSession, root: str) -> DataFrame:
    """Per clean row: failures of its source account in the trailing five minutes."""
    counts = trailing_counts(_clean(spark, root), fraud.window_counts(T)[1:], bucket_seconds=T.bucket_seconds)
    return counts.select("transaction_id", "account_from", "timestamp", "status", FAILURE_COUNT)


def high_value_hits(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).where(fraud.high_value(T.high_value_limit).predicate).select(
        "transaction_id", "account_from", "amount"
    )


def off_hours_hits(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).where(fraud.off_hours(T.off_hours_first, T.off_hours_last).predicate).select(
        "transaction_id", "timestamp", "transaction_hour"
    )


def round_amount_hits(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).where(fraud.round_value(T.round_floor, T.round_unit).predicate).select(
        "transaction_id", "amount"
    )


def high_velocity_hits(spark: SparkSession, root: str) -> DataFrame:
    return trailing_count_1min(spark, root).where(fraud.high_velocity(T.velocity_limit).predicate)


def multiple_failure_hits(spark: SparkSession, root: str) -> DataFrame:
    return trailing_failures_5min(spark, root).where(fraud.multiple_failures(T.failure_limit).predicate)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: clean rows it matches and rows where it is the winning reason (one shuffle)."""
    scored = _counted(spark, root)
    reason = fraud.winning_reason(fraud.default_rules(T), T.priority)
    return reports.rule_hit_counts(fraud.rule_hits(scored.withColumn("flag_reason", reason), T))


def fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_summary(_flagged(spark, root))


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.reason_breakdown(_flagged(spark, root))


def flagged_alerts(spark: SparkSession, root: str) -> DataFrame:
    return reports.alert_columns(_flagged(spark, root))


def sample_flagged(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.smallest_ids(reports.alert_columns(_flagged(spark, root)), 5)


# --- landing quality -------------------------------------------------------------------------


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_latest(_raw(spark, root))


def duplicate_id_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_id_report(_raw(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(_raw(spark, root))


def landing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_lag_quantiles(_raw(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(
        _raw(spark, root), _table(spark, root, "account_registry"), _table(spark, root, "customer_profiles")
    )


# --- accounts and customers ------------------------------------------------------------------


def orphan_accounts_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts used by clean rows that the registry does not know."""

    clean = _clean(spark, root)
    sides = clean.select(F.col("account_from").alias("account_id"), F.lit(1).alias("s"), F.lit(0).alias("d"), "amount")
    sides = sides.unionByName(
        clean.select(F.col("account_to").alias("account_id"), F.lit(0).alias("s"), F.lit(1).alias("d"), "amount")
    )
    per_account = sides.groupBy("account_id").agg(
        F.sum("s").cast("long").alias("as_source"), F.sum("d").cast("long").alias("as_destination"),
        money_sum("amount").alias("volume"),
    )
    known = _table(spark, root, "account_registry").select("account_id").distinct()
    return per_account.join(known, "account_id", "left_anti")


def ownership_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose customer is not the registered owner of the source account."""
    owners = _dim_accounts(spark, root).select(F.col("account_id").alias("__acct"), F.col("customer_id").alias("owner_id"))
    joined = _clean(spark, root).join(owners, F.col("account_from") == F.col("__acct"), "inner")
    return joined.where(F.col("owner_id").isNotNull() & (F.col("owner_id") != F.col("customer_id"))).select(
        "transaction_id", "customer_id", "account_from", "owner_id"
    )


def new_account_activity(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Activity on source accounts in their first ``days`` days, reduced per account and date first."""

    flagged = _flagged(spark, root).where(F.col("transaction_date").isNotNull())
    per_day = flagged.groupBy("account_from", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_flagged")).alias("f"), *money_parts("amount")
    )
    opened = _dim_accounts(spark, root).select(F.col("account_id").alias("account_from"), "opened_date").where(
        F.col("opened_date").isNotNull()
    )
    joined = per_day.join(opened, "account_from", "inner")
    age = F.datediff("transaction_date", "opened_date")
    agg = joined.where((age >= 0) & (age <= days)).groupBy("account_from", "opened_date").agg(
        F.sum("n").cast("long").alias("transactions"), F.sum("f").cast("long").alias("flagged"), *rolled_money_parts()
    )
    return agg.select("account_from", "opened_date", "transactions", money_from_parts().alias("volume"), "flagged")


def inactive_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity of customers whose current profile is inactive (reduced per customer first)."""

    per_customer = _flagged(spark, root).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
        F.max("timestamp").alias("last_timestamp"),
    )
    inactive = _dim_customers(spark, root).where(F.col("is_active") == F.lit(False)).select("customer_id")
    return per_customer.join(inactive, "customer_id", "left_semi")


def account_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_net_flow_daily(_clean(spark, root))


def counterparty_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.counterparty_pairs(_clean(spark, root))


def account_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_amount_outliers(_clean(spark, root))


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_accounts_by_volume(_clean(spark, root), 20)


# --- alerts and cases ------------------------------------------------------------------------


def stale_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.stale_alerts(_table(spark, root, "alerts_sent"), _flagged(spark, root))


def alert_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_delivery_report(_table(spark, root, "alerts_sent"), _clean(spark, root))


def rule_precision_report(spark: SparkSession, root: str) -> DataFrame:
    return alerts.rule_precision_report(_flagged(spark, root), _table(spark, root, "fraud_cases"))


def missed_fraud(spark: SparkSession, root: str) -> DataFrame:
    return alerts.missed_fraud(_flagged(spark, root), _table(spark, root, "fraud_cases"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return alerts.threshold_sweep(_clean(spark, root), _table(spark, root, "fraud_cases"))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the alerts still due and enter them in a sent ledger."""
    return warehouse_loads.deliver_alerts(spark, _flagged(spark, root), _table(spark, root, "alerts_sent"), run_folder(spark, "sent-ledger"))


# --- reports ---------------------------------------------------------------------------------


def customer_risk_extract(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "customer-extract")
    warehouse_loads.write_extract(reports.customer_risk_extract(_flagged(spark, root)), path)
    return spark.read.parquet(path)


def reason_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.reason_trend_daily(_flagged(spark, root))


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_activity_profile(_flagged(spark, root))


def channel_type_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_type_cube(_flagged(spark, root))


def city_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_risk_report(_flagged(spark, root))


def weekday_holiday_report(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.weekday_holiday_report(_flagged(spark, root), _dim_date(spark, root))


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_rollup(_flagged(spark, root))


def approx_distinct_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_accounts_daily(_clean(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles(_clean(spark, root))


# --- warehouse -------------------------------------------------------------------------------


def _warehouse(spark: SparkSession) -> str:
    return catalog.new_warehouse(spark, run_folder(spark, "warehouse"))


def load_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_loads.load_dim_date(spark, _warehouse(spark), _dim_date(spark, root))


def load_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_loads.load_dim_customers(spark, _warehouse(spark), _table(spark, root, "customer_profiles"))


def load_dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_loads.load_dim_accounts(spark, _warehouse(spark), _table(spark, root, "account_registry"))


def load_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_loads.load_fact(spark, _warehouse(spark), _flagged(spark, root))


def load_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_loads.load_daily_summary(spark, _warehouse(spark), reports.load_daily_summary(_flagged(spark, root)))


def stage_flagged_transactions(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.stage_transactions(_flagged(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    fact = warehouse.fact_transactions(_flagged(spark, root))
    return warehouse.star_join(fact, _dim_date(spark, root), _dim_customers(spark, root), _dim_accounts(spark, root))


def risk_report_by_channel_tier(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.risk_report(star_join(spark, root), ["channel", "account_tier"])


def customer_profile_history(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_loads.load_profile_history(spark, _warehouse(spark), _table(spark, root, "customer_profiles"))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from raw uploads in a new folder and database; one row per table with what it holds."""
    base = run_folder(spark, "build")
    ws = orchestration.Workspace(base, "warehouse_" + base.rsplit("-", 1)[-1])
    return build.build_warehouse(spark, _inputs(spark, root), ws)


# --- networks --------------------------------------------------------------------------------


def flagged_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped into networks linked by flagged transactions."""
    links = _flagged(spark, root).where(F.col("is_flagged")).select("account_from", "account_to")
    return graph.connected_components(links, "account_from", "account_to")


def fraud_neighbourhood(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """Accounts reached within ``max_hops`` successful transfers from accounts in confirmed fraud."""
    clean = _clean(spark, root)
    fraud_ids = alerts.fraud_labels(_table(spark, root, "fraud_cases")).where(F.col("label") == alerts.FRAUD)
    seeds = clean.join(fraud_ids.select("transaction_id"), "transaction_id", "left_semi").select("account_from")
    links = clean.where(F.col("status") == "success").select("account_from", "account_to")
    return graph.reachable_within(seeds, links, "account_from", "account_to", max_hops)


# --- incremental -----------------------------------------------------------------------------


def refresh_hourly(spark: SparkSession, root: str, hourly_tail: int = 12) -> DataFrame:
    """Backfill all but the last ``hourly_tail`` landing hours, then refresh hour by hour.

    Returns the flagged zone after the last hour, which equals a full run.
    """


    raw = _raw(spark, root)
    last = raw.agg(F.max(F.date_trunc("hour", "landed_at"))).first()[0]
    base = run_folder(spark, "refresh")
    zones_ = incremental.Zones(f"{base}/clean", f"{base}/flagged", f"{base}/state")
    backfill = None if last is None else last - dt.timedelta(hours=hourly_tail - 1)
    incremental.run_hourly(spark, raw, zones_, backfill_before=backfill)
    return zones.read_flagged_zone(spark, zones_.flagged).select(*FLAGGED_COLUMNS)


# --- learned score ---------------------------------------------------------------------------

MODEL_CUTOFF = "2025-03-10 00:00:00"


def _tested(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with their window counts, rule outcomes and flag, stored because the model reads them several times."""
    reason = fraud.winning_reason(fraud.default_rules(T), T.priority)
    tested = fraud.rule_hits(_counted(spark, root).withColumn("flag_reason", reason), T)
    return materialize(tested.withColumn("is_flagged", F.col("flag_reason").isNotNull()).drop("city", "processed_at"), "tested-transactions")


def _scores(spark: SparkSession, root: str, scored: DataFrame) -> DataFrame:
    """Train the fraud model on cases opened before the cutoff, save it, and score every id of ``scored``."""
    base = run_folder(spark, "fraud-model")
    features = model.transaction_features(scored, _dim_accounts(spark, root), _dim_customers(spark, root))
    features = materialize(features, "fraud-features")
    labels = model.id_labels(alerts.fraud_labels(_table(spark, root, "fraud_cases")), dt.datetime.fromisoformat(MODEL_CUTOFF))
    fitted = model.fit_and_save(features, labels, f"{base}/model")
    scores = materialize(model.score_ids(fitted, features), "fraud-scores")
    report = model.evaluate(scores, labels)
    spark.createDataFrame([report.__dict__]).write.mode("overwrite").json(f"{base}/report")
    return scores.select("transaction_id", "fraud_score")


def fraud_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the fraud model on cases opened before the cutoff, save it, and score every clean id."""
    return _scores(spark, root, _tested(spark, root))


def account_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per source account: the learned fraud score rolled up, with flagged activity, for investigators."""
    tested = _tested(spark, root)
    return model.account_risk(tested, _scores(spark, root, tested))


# --- scheduled run ---------------------------------------------------------------------------


def hourly_orchestrated_run(spark: SparkSession, root: str, hourly_tail: int = 2) -> DataFrame:
    """Backfill all but the last ``hourly_tail`` landing hours, then run the hourly chain per hour.

    Returns the run log: one row per step and window with the rows it produced.
    """


    raw = _raw(spark, root)
    inputs = _inputs(spark, root)
    base = run_folder(spark, "scheduled")
    ws = orchestration.Workspace(base, "txn_warehouse_" + base.rsplit("-", 1)[-1])
    last = raw.agg(F.max(F.date_trunc("hour", "landed_at"))).first()[0]
    log = []
    caller_database = spark.catalog.currentDatabase()
    try:
        if last is not None:
            first_hour = last - dt.timedelta(hours=hourly_tail - 1)
            log += orchestration.hourly_run(spark, inputs, ws, None, first_hour)
            for i in range(hourly_tail):
                start = first_hour + dt.timedelta(hours=i)
                log += orchestration.hourly_run(spark, inputs, ws, start, start + dt.timedelta(hours=1))
    finally:
        spark.catalog.setCurrentDatabase(caller_database)
    return orchestration.run_log(spark, log)


# --- added reports ---------------------------------------------------------------------------


def skewed_key_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The heaviest source accounts, customers and upload files by share of raw rows.

    A hot key here is what the bucketed windows, partial aggregates and skew
    handling are sized for; the report tells operators how hot it is.
    """
    raw = _raw(spark, root)
    return reports.heaviest_keys(raw, {"account_from": "account_from", "customer_id": "customer_id", "file_name": "file_name"}, k)


def fraud_ring_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per network of accounts linked by flagged transactions.

    Accounts, flagged rows and their volume, rows on confirmed fraud, and the
    first and last event time.  Flagged rows are joined to their component
    through the source account (each account has exactly one component).
    """

    flagged = materialize(_flagged(spark, root).where(F.col("is_flagged")), "ring-flagged")
    members = graph.connected_components(flagged.select("account_from", "account_to"), "account_from", "account_to")
    fraud_ids = alerts.fraud_labels(_table(spark, root, "fraud_cases")).where(F.col("label") == alerts.FRAUD)
    rows = flagged.join(fraud_ids.select("transaction_id", F.lit(True).alias("__fraud")), "transaction_id", "left")
    rows = rows.join(members.select(F.col("account").alias("account_from"), "component_id"), "account_from", "inner")
    per_ring = rows.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("flagged_rows"),
        money_sum("amount").alias("flagged_volume"),
        F.count_if(F.coalesce(F.col("__fraud"), F.lit(False))).alias("confirmed_fraud_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    sizes = members.groupBy("component_id").agg(F.first("component_size").alias("accounts"))
    return sizes.join(per_ring, "component_id", "left").select(
        "component_id",
        "accounts",
        F.coalesce("flagged_rows", F.lit(0)).alias("flagged_rows"),
        F.coalesce("flagged_volume", F.lit(0.0)).alias("flagged_volume"),
        F.coalesce("confirmed_fraud_rows", F.lit(0)).alias("confirmed_fraud_rows"),
        "first_timestamp",
        "last_timestamp",
    )


def new_payee_transfers(spark: SparkSession, root: str) -> DataFrame:
    """First transfers from each source account to each payee, with the amount against the account's mean."""
    return reports.new_payee_transfers(_clean(spark, root))


# --- investigations --------------------------------------------------------------------------


def pass_through_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that send on nearly all the money they received within a day."""
    return investigations.pass_through_accounts(_clean(spark, root))


def open_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Every open fraud case with its transactions, the customer's profile then, and the account's record."""
    history = warehouse.customer_profile_history(_table(spark, root, "customer_profiles"))
    flagged = materialize(_flagged(spark, root), "case-transactions")
    return investigations.open_case_files(_table(spark, root, "fraud_cases"), flagged, history)


def alert_backlog_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per landing hour, and how many of them are still to be delivered."""
    clean = cleaning.clean(_raw(spark, root), keep=["landed_at"])
    return investigations.alert_backlog_by_hour(fraud.flag_fraud(clean, T, keep=["landed_at"]), _table(spark, root, "alerts_sent"))


def fraud_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Flagged transactions grouped into one incident per attack on an account."""
    flagged = materialize(_flagged(spark, root).where("is_flagged"), "incident-transactions")
    return timelines.fraud_incidents(flagged, _table(spark, root, "alerts_sent"), _table(spark, root, "fraud_cases"))


def structured_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments that together move more than the high-value limit within a day, though none exceeds it."""
    return timelines.structured_payments(_clean(spark, root), T.high_value_limit)


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Customers who appear in person in two cities within an hour."""
    return timelines.impossible_travel(_clean(spark, root))


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every account's statement, stored by month."""
    statements = timelines.account_statements(cleaning.clean(_raw(spark, root), keep=["landed_at"]))
    path = run_folder(spark, "statements")
    statements.write.partitionBy("month").parquet(path)
    return spark.read.schema(statements.schema).parquet(path).select(*statements.columns)
