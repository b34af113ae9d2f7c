"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names.  Tests run them in DuckDB and compare with the Spark
jobs of ``ledgerlens.plans.over_tables``.  Outputs that hold the run's
processing time are compared without that column.
"""

from __future__ import annotations

# A strict reading of the event-time text: exactly yyyy-MM-dd HH:mm:ss.
_PARSE = (
    "CASE WHEN regexp_full_match(\"timestamp\", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END"
)
# Cent rounding, half away from zero, on the shortest decimal text of the double.
_ROUND = (
    "CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) THEN amount "
    "ELSE CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) END"
)
_COMPLETE = (
    "transaction_id IS NOT NULL AND customer_id IS NOT NULL AND account_from IS NOT NULL "
    "AND account_to IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)"
)


def money(x: str) -> str:
    """Order-independent money sum: exact cents, with NaN and infinities handled."""
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({x})) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN count(*) FILTER (WHERE {x} = 'inf'::DOUBLE) > 0 AND count(*) FILTER (WHERE {x} = '-inf'::DOUBLE) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN count(*) FILTER (WHERE {x} = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE "
        f"WHEN count(*) FILTER (WHERE {x} = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE "
        f"ELSE CAST(sum(CAST(round(CASE WHEN isinf({x}) OR isnan({x}) THEN NULL ELSE {x} END * 100) AS BIGINT)) AS DOUBLE) / 100.0 END"
    )


def rate(flagged: str, total: str) -> str:
    return f"CASE WHEN {total} = 0 THEN NULL ELSE round(CAST(100.0 * {flagged} AS DOUBLE) / {total}, 2) END"


RAW_CTE = f"""raw AS (
  SELECT transaction_id, "timestamp", customer_id, account_from, account_to, amount, transaction_type,
         channel, status, city, CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at, file_name,
         {_PARSE} AS ts, {_ROUND} AS amt
  FROM raw_transactions
)"""

CLEAN_CTE = f"""{RAW_CTE},
clean AS (
  SELECT transaction_id, ts AS "timestamp", customer_id, account_from, account_to, amt AS amount,
         lower(transaction_type) AS transaction_type, lower(channel) AS channel, lower(status) AS status, city,
         CAST(ts AS DATE) AS transaction_date, CAST(hour(ts) AS INTEGER) AS transaction_hour
  FROM raw
  WHERE {_COMPLETE} AND amt > 0 AND account_from <> account_to
    AND lower(status) IN ('success', 'failed', 'pending') AND lower(channel) IN ('mobile', 'atm', 'web', 'branch')
)"""

def counts_ctes(source: str) -> str:
    """CTEs ``epoched`` and ``counted``: trailing counts over the rows of relation ``source``."""
    return f"""epoched AS (SELECT *, CAST(epoch("timestamp") AS BIGINT) AS e FROM {source}),
counted AS (
  SELECT *,
    CASE WHEN "timestamp" IS NULL THEN count(*) OVER (PARTITION BY account_from, "timestamp" IS NULL)
         ELSE count(*) OVER (PARTITION BY account_from, "timestamp" IS NULL ORDER BY e
                             RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) END AS txn_count_1min,
    CASE WHEN "timestamp" IS NULL THEN count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY account_from, "timestamp" IS NULL)
         ELSE count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY account_from, "timestamp" IS NULL ORDER BY e
                             RANGE BETWEEN 300 PRECEDING AND CURRENT ROW) END AS fail_count_5min
  FROM epoched
)"""


_HIGH_VALUE = "amount > 1000000"
_OFF_HOURS = "transaction_hour BETWEEN 1 AND 4"
_ROUND_AMOUNT = "(amount > 100000 AND NOT isinf(amount) AND amount % 1000 = 0)"
_VELOCITY = "txn_count_1min > 5"
_FAILURES = "fail_count_5min > 3"


def flagged_ctes(source: str) -> str:
    """CTEs ending in ``flagged``: the rows of ``source`` with their winning flag reason."""
    return f"""{counts_ctes(source)},
scored AS (
  SELECT *, CASE WHEN {_FAILURES} THEN 'MULTIPLE_FAILURES' WHEN {_VELOCITY} THEN 'HIGH_VELOCITY'
                 WHEN {_ROUND_AMOUNT} THEN 'ROUND_AMOUNT' WHEN {_OFF_HOURS} THEN 'OFF_HOURS_TRANSACTION'
                 WHEN {_HIGH_VALUE} THEN 'HIGH_VALUE_TRANSACTION' END AS flag_reason
  FROM counted
),
flagged AS (
  SELECT transaction_id, "timestamp", customer_id, account_from, account_to, amount, transaction_type, channel,
         status, city, transaction_date, transaction_hour, flag_reason IS NOT NULL AS is_flagged, flag_reason
  FROM scored
)"""


COUNTS_CTE = f"""{CLEAN_CTE},
{counts_ctes("clean")}"""

FLAGGED_CTE = f"""{CLEAN_CTE},
{flagged_ctes("clean")}"""

# Clean dated rows that arrive on time: event time at least the latest event time
# among rows landed strictly earlier, minus one hour.
ON_TIME_CTE = f"""{RAW_CTE},
landed_clean AS (
  SELECT transaction_id, ts AS "timestamp", customer_id, account_from, account_to, amt AS amount,
         lower(transaction_type) AS transaction_type, lower(channel) AS channel, lower(status) AS status, city,
         CAST(ts AS DATE) AS transaction_date, CAST(hour(ts) AS INTEGER) AS transaction_hour, landed_at
  FROM raw
  WHERE {_COMPLETE} AND amt > 0 AND account_from <> account_to
    AND lower(status) IN ('success', 'failed', 'pending') AND lower(channel) IN ('mobile', 'atm', 'web', 'branch')
    AND ts IS NOT NULL
),
landings AS (SELECT landed_at, max("timestamp") AS gmax FROM landed_clean GROUP BY landed_at),
prior AS (SELECT landed_at, max(gmax) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
          FROM landings),
on_time AS (
  SELECT c.* EXCLUDE (landed_at) FROM landed_clean c JOIN prior p USING (landed_at)
  WHERE p.prior IS NULL OR c."timestamp" >= p.prior - INTERVAL 1 HOUR
)"""

STREAM_FLAG_TRANSACTIONS_SQL = f"""WITH {ON_TIME_CTE},
{flagged_ctes("on_time")}
SELECT * FROM flagged"""

STREAM_DAILY_VOLUME_SQL = f"""WITH {CLEAN_CTE}
SELECT transaction_date, count(*) AS transactions, {money("amount")} AS volume,
       count(*) FILTER (WHERE status = 'failed') AS failed
FROM clean GROUP BY transaction_date"""

STREAM_LANDING_MONITOR_SQL = f"""WITH {RAW_CTE}
SELECT date_trunc('hour', landed_at) AS landing_hour, count(DISTINCT file_name) AS files, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(landed_at) - epoch_us(ts) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time_rows
FROM raw GROUP BY 1"""

LABELS_CTE = """labels AS (
  SELECT transaction_id,
         CASE WHEN count(*) FILTER (WHERE lower(trim(outcome)) = 'confirmed') > 0 THEN 'fraud'
              WHEN count(*) FILTER (WHERE lower(trim(outcome)) = 'rejected') > 0 THEN 'legit' END AS label,
         sum(loss_amount) FILTER (WHERE lower(trim(outcome)) = 'confirmed') AS loss
  FROM fraud_cases GROUP BY transaction_id
)"""

DIM_ACCOUNTS_CTE = """dim_accounts AS (
  SELECT account_id, arg_max(customer_id, updated_at) AS customer_id, arg_max(opened_date, updated_at) AS opened_date
  FROM account_registry GROUP BY account_id
)"""

DIM_CUSTOMERS_CTE = """dim_customers AS (
  SELECT customer_id, arg_max(is_active, updated_at) AS is_active FROM customer_profiles GROUP BY customer_id
)"""

DIM_DATE_CTE = """bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM clean),
dim_date AS (
  SELECT strftime(d, '%Y%m%d') AS date_id, CAST(d AS DATE) AS full_date, CAST(day(d) AS INTEGER) AS day,
         CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         dayname(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend,
         CAST(d AS DATE) IN (SELECT holiday_date FROM holidays) AS is_holiday
  FROM bounds, range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
  WHERE lo IS NOT NULL
)"""

DROP_INCOMPLETE_SQL = f"""SELECT transaction_id, "timestamp", customer_id, account_from, account_to, amount,
       transaction_type, channel, status, city
FROM raw_transactions WHERE {_COMPLETE}"""

PARSE_TIMESTAMPS_SQL = f"""SELECT transaction_id, "timestamp" AS timestamp_text, {_PARSE} AS "timestamp" FROM raw_transactions"""

ROUND_AMOUNTS_SQL = f"""SELECT transaction_id, amount, {_ROUND} AS amount_rounded FROM raw_transactions"""

LOWER_CATEGORIES_SQL = """SELECT transaction_id, lower(transaction_type) AS transaction_type, lower(channel) AS channel,
       lower(status) AS status FROM raw_transactions"""

KEEP_POSITIVE_AMOUNTS_SQL = f"""SELECT transaction_id, account_from, {_ROUND} AS amount FROM raw_transactions
WHERE {_COMPLETE} AND {_ROUND} > 0"""

DROP_SELF_TRANSFERS_SQL = """SELECT transaction_id, account_from, account_to FROM raw_transactions
WHERE account_from <> account_to"""

KEEP_VALID_STATUS_SQL = """SELECT transaction_id, lower(status) AS status FROM raw_transactions
WHERE lower(status) IN ('success', 'failed', 'pending')"""

KEEP_VALID_CHANNEL_SQL = """SELECT transaction_id, lower(channel) AS channel FROM raw_transactions
WHERE lower(channel) IN ('mobile', 'atm', 'web', 'branch')"""

CLEAN_ROWS_SQL = f"""WITH {CLEAN_CTE}
SELECT transaction_id, "timestamp", customer_id, account_from, account_to, amount, transaction_type, channel, status,
       city, transaction_date, transaction_hour FROM clean"""

FLAGGED_ROWS_SQL = f"""WITH {FLAGGED_CTE} SELECT * FROM flagged"""

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
       (SELECT count(*) FROM raw_transactions WHERE {_COMPLETE}) AS complete_rows,
       (SELECT count(*) FROM clean) AS valid_rows"""

FRAUD_SUMMARY_SQL = f"""WITH {FLAGGED_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE is_flagged) AS flagged,
       count(*) - count(*) FILTER (WHERE is_flagged) AS clean,
       {rate("count(*) FILTER (WHERE is_flagged)", "count(*)")} AS flag_rate
FROM flagged"""

REASON_BREAKDOWN_SQL = f"""WITH {FLAGGED_CTE}
SELECT flag_reason, count(*) AS count FROM flagged WHERE is_flagged GROUP BY flag_reason"""

TRAILING_COUNT_1MIN_SQL = f"""WITH {COUNTS_CTE}
SELECT transaction_id, account_from, "timestamp", txn_count_1min FROM counted"""

TRAILING_FAILURES_5MIN_SQL = f"""WITH {COUNTS_CTE}
SELECT transaction_id, account_from, "timestamp", status, fail_count_5min FROM counted"""

HIGH_VALUE_HITS_SQL = f"""WITH {CLEAN_CTE} SELECT transaction_id, account_from, amount FROM clean WHERE {_HIGH_VALUE}"""

OFF_HOURS_HITS_SQL = f"""WITH {CLEAN_CTE} SELECT transaction_id, "timestamp", transaction_hour FROM clean WHERE {_OFF_HOURS}"""

ROUND_AMOUNT_HITS_SQL = f"""WITH {CLEAN_CTE} SELECT transaction_id, amount FROM clean WHERE {_ROUND_AMOUNT}"""

HIGH_VELOCITY_HITS_SQL = f"""WITH {COUNTS_CTE}
SELECT transaction_id, account_from, "timestamp", txn_count_1min FROM counted WHERE {_VELOCITY}"""

MULTIPLE_FAILURE_HITS_SQL = f"""WITH {COUNTS_CTE}
SELECT transaction_id, account_from, "timestamp", status, fail_count_5min FROM counted WHERE {_FAILURES}"""

RULE_HIT_COUNTS_SQL = f"""WITH {FLAGGED_CTE},
rules(rule) AS (VALUES ('HIGH_VALUE_TRANSACTION'), ('OFF_HOURS_TRANSACTION'), ('ROUND_AMOUNT'), ('HIGH_VELOCITY'), ('MULTIPLE_FAILURES'))
SELECT r.rule,
  (SELECT count(*) FROM scored WHERE CASE r.rule WHEN 'HIGH_VALUE_TRANSACTION' THEN coalesce({_HIGH_VALUE}, false)
       WHEN 'OFF_HOURS_TRANSACTION' THEN coalesce({_OFF_HOURS}, false) WHEN 'ROUND_AMOUNT' THEN coalesce({_ROUND_AMOUNT}, false)
       WHEN 'HIGH_VELOCITY' THEN coalesce({_VELOCITY}, false) ELSE coalesce({_FAILURES}, false) END) AS hits,
  (SELECT count(*) FROM scored WHERE flag_reason = r.rule) AS wins
FROM rules r"""

FLAGGED_ALERTS_SQL = f"""WITH {FLAGGED_CTE}
SELECT transaction_id, amount, channel, status, flag_reason FROM flagged WHERE is_flagged"""

SAMPLE_FLAGGED_SQL = f"""WITH {FLAGGED_CTE}
SELECT transaction_id, amount, channel, status, flag_reason FROM flagged WHERE is_flagged
ORDER BY transaction_id, amount, channel, status, flag_reason LIMIT 5"""

DUPLICATE_ID_REPORT_SQL = """SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (transaction_id, "timestamp", customer_id, account_from, account_to, amount, transaction_type,
                       channel, status, city)) AS versions,
       CAST(min(landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_landed_at,
       CAST(max(landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_landed_at
FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {RAW_CTE},
lags AS (SELECT CAST(ts AS DATE) AS event_date,
                CAST(floor((epoch_us(landed_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag
         FROM raw WHERE ts IS NOT NULL)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS early_rows, max(lag) AS max_lag_seconds
FROM lags GROUP BY event_date"""

QUALITY_REPORT_SQL = f"""WITH {RAW_CTE},
ids AS (SELECT transaction_id, count(*) AS n FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY 1),
checks AS (
  SELECT 'missing_required' AS "check", count(*) FILTER (WHERE NOT coalesce({_COMPLETE}, false)) AS failing_rows FROM raw
  UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE ts IS NULL) FROM raw
  UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND amt <= 0) FROM raw
  UNION ALL SELECT 'infinite_amount', count(*) FILTER (WHERE isinf(amount)) FROM raw
  UNION ALL SELECT 'self_transfer', count(*) FILTER (WHERE account_from = account_to) FROM raw
  UNION ALL SELECT 'invalid_status', count(*) FILTER (WHERE NOT coalesce(lower(status) IN ('success', 'failed', 'pending'), false)) FROM raw
  UNION ALL SELECT 'invalid_channel', count(*) FILTER (WHERE NOT coalesce(lower(channel) IN ('mobile', 'atm', 'web', 'branch'), false)) FROM raw
  UNION ALL SELECT 'duplicate_id', coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM ids
  UNION ALL SELECT 'unknown_account', count(*) FILTER (WHERE account_from IS NOT NULL
      AND account_from NOT IN (SELECT account_id FROM account_registry WHERE account_id IS NOT NULL)) FROM raw
  UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL)) FROM raw
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows, (SELECT count(*) FROM raw_transactions) AS total_rows FROM checks"""

ORPHAN_ACCOUNTS_REPORT_SQL = f"""WITH {CLEAN_CTE},
sides AS (SELECT account_from AS account_id, 1 AS s, 0 AS d, amount FROM clean
          UNION ALL SELECT account_to, 0, 1, amount FROM clean)
SELECT account_id, CAST(sum(s) AS BIGINT) AS as_source, CAST(sum(d) AS BIGINT) AS as_destination, {money("amount")} AS volume
FROM sides WHERE account_id NOT IN (SELECT account_id FROM account_registry) GROUP BY account_id"""

OWNERSHIP_MISMATCH_REPORT_SQL = f"""WITH {CLEAN_CTE}, {DIM_ACCOUNTS_CTE}
SELECT c.transaction_id, c.customer_id, c.account_from, a.customer_id AS owner_id
FROM clean c JOIN dim_accounts a ON c.account_from = a.account_id
WHERE a.customer_id IS NOT NULL AND a.customer_id <> c.customer_id"""

NEW_ACCOUNT_ACTIVITY_SQL = f"""WITH {FLAGGED_CTE}, {DIM_ACCOUNTS_CTE}
SELECT f.account_from, a.opened_date, count(*) AS transactions, {money("f.amount")} AS volume,
       count(*) FILTER (WHERE f.is_flagged) AS flagged
FROM flagged f JOIN dim_accounts a ON f.account_from = a.account_id
WHERE a.opened_date IS NOT NULL AND f.transaction_date IS NOT NULL
  AND f.transaction_date - a.opened_date BETWEEN 0 AND 30
GROUP BY f.account_from, a.opened_date"""

INACTIVE_CUSTOMER_ACTIVITY_SQL = f"""WITH {FLAGGED_CTE}, {DIM_CUSTOMERS_CTE}
SELECT f.customer_id, count(*) AS transactions, {money("f.amount")} AS volume,
       count(*) FILTER (WHERE f.is_flagged) AS flagged, max(f."timestamp") AS last_timestamp
FROM flagged f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE c.is_active = false GROUP BY f.customer_id"""

ACCOUNT_NET_FLOW_DAILY_SQL = f"""WITH {CLEAN_CTE},
sides AS (SELECT account_from AS account, transaction_date, true AS outgoing, amount FROM clean
          WHERE status = 'success' AND transaction_date IS NOT NULL
          UNION ALL SELECT account_to, transaction_date, false, amount FROM clean
          WHERE status = 'success' AND transaction_date IS NOT NULL),
agg AS (
  SELECT account, transaction_date, count(*) FILTER (WHERE outgoing) AS out_count,
         coalesce({money("CASE WHEN outgoing THEN amount END")}, 0.0) AS outflow,
         count(*) FILTER (WHERE NOT outgoing) AS in_count,
         coalesce({money("CASE WHEN NOT outgoing THEN amount END")}, 0.0) AS inflow
  FROM sides GROUP BY account, transaction_date)
SELECT *, inflow - outflow AS net FROM agg"""

COUNTERPARTY_PAIRS_SQL = f"""WITH {CLEAN_CTE}
SELECT account_from, account_to, count(*) AS transactions, {money("amount")} AS volume,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM clean GROUP BY account_from, account_to"""

ACCOUNT_AMOUNT_OUTLIERS_SQL = f"""WITH {CLEAN_CTE},
finite AS (SELECT *, CAST(round(amount * 100) AS HUGEINT) AS c FROM clean WHERE NOT isinf(amount)),
stats AS (SELECT account_from, count(*) AS n, sum(c) AS s1, sum(c * c) AS s2 FROM finite GROUP BY account_from HAVING count(*) >= 10),
moments AS (SELECT account_from, CAST(s1 AS DOUBLE) / n / 100.0 AS account_mean,
                   sqrt(greatest(CAST(n * s2 - s1 * s1 AS DOUBLE), 0.0)) / n / 100.0 AS account_stddev FROM stats)
SELECT f.transaction_id, f.account_from, f.amount, m.account_mean, m.account_stddev
FROM finite f JOIN moments m USING (account_from)
WHERE f.amount > m.account_mean + 3 * m.account_stddev"""

STALE_ALERTS_SQL = f"""WITH {FLAGGED_CTE},
ids AS (SELECT transaction_id, bool_or(is_flagged) AS any_flagged FROM flagged GROUP BY transaction_id)
SELECT s.alert_id, s.transaction_id, CAST(s.sent_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS sent_at,
       CASE WHEN i.transaction_id IS NULL THEN 'unknown' ELSE 'not_flagged' END AS problem
FROM alerts_sent s LEFT JOIN ids i ON s.transaction_id = i.transaction_id
WHERE NOT coalesce(i.any_flagged, false)"""

ALERT_DELIVERY_REPORT_SQL = f"""WITH {CLEAN_CTE},
events AS (SELECT transaction_id, min("timestamp") AS ev FROM clean GROUP BY transaction_id),
lat AS (SELECT s.destination, s.delivery_status, s.transaction_id,
               CAST(floor((epoch_us(CAST(s.sent_at AT TIME ZONE 'UTC' AS TIMESTAMP)) - epoch_us(e.ev)) / 1000000.0) AS BIGINT) AS latency
        FROM alerts_sent s LEFT JOIN events e ON s.transaction_id = e.transaction_id)
SELECT destination, delivery_status, count(*) AS alerts, count(DISTINCT transaction_id) AS transactions,
       max(latency) AS max_latency_seconds, quantile_disc(latency, 0.5) AS median_latency_seconds
FROM lat GROUP BY destination, delivery_status"""

RULE_PRECISION_REPORT_SQL = f"""WITH {FLAGGED_CTE}, {LABELS_CTE},
agg AS (SELECT f.flag_reason, count(*) AS rows, count(*) FILTER (WHERE l.label = 'fraud') AS confirmed_rows,
               count(*) FILTER (WHERE l.label = 'legit') AS rejected_rows
        FROM flagged f LEFT JOIN labels l ON f.transaction_id = l.transaction_id GROUP BY f.flag_reason)
SELECT *, CASE WHEN confirmed_rows + rejected_rows = 0 THEN NULL
               ELSE CAST(confirmed_rows AS DOUBLE) / (confirmed_rows + rejected_rows) END AS precision FROM agg"""

MISSED_FRAUD_SQL = f"""WITH {FLAGGED_CTE}, {LABELS_CTE},
ids AS (SELECT transaction_id, count(*) AS rows, bool_or(is_flagged) AS any_flagged FROM flagged GROUP BY transaction_id)
SELECT i.transaction_id, i.rows, l.loss FROM ids i JOIN labels l ON i.transaction_id = l.transaction_id
WHERE l.label = 'fraud' AND NOT i.any_flagged"""

THRESHOLD_SWEEP_SQL = f"""WITH {CLEAN_CTE}, {LABELS_CTE},
ids AS (SELECT c.transaction_id, max(c.amount) AS top, any_value(l.label) AS label FROM clean c
        JOIN labels l ON c.transaction_id = l.transaction_id WHERE l.label IS NOT NULL GROUP BY c.transaction_id),
limits(lim) AS (VALUES (250000.0), (500000.0), (1000000.0), (2000000.0)),
agg AS (SELECT CAST(lim AS DOUBLE) AS "limit",
               count(*) FILTER (WHERE top > lim AND label = 'fraud') AS tp,
               count(*) FILTER (WHERE top > lim AND label = 'legit') AS fp,
               count(*) FILTER (WHERE NOT (top > lim) AND label = 'fraud') AS fn
        FROM limits LEFT JOIN ids ON true GROUP BY lim)
SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
          CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM agg"""

CUSTOMER_RISK_EXTRACT_SQL = f"""WITH {FLAGGED_CTE}
SELECT customer_id, count(*) AS transactions, {money("amount")} AS volume, count(*) FILTER (WHERE is_flagged) AS flagged,
       coalesce({money("CASE WHEN is_flagged THEN amount END")}, 0.0) AS flagged_volume,
       max(CASE WHEN is_flagged THEN "timestamp" END) AS last_flagged_at
FROM flagged GROUP BY customer_id"""

REASON_TREND_DAILY_SQL = f"""WITH {FLAGGED_CTE}
SELECT transaction_date, flag_reason, count(*) AS count FROM flagged WHERE is_flagged GROUP BY 1, 2"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""WITH {FLAGGED_CTE}
SELECT transaction_hour, count(*) AS transactions, {money("amount")} AS volume,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE is_flagged) AS flagged
FROM flagged GROUP BY transaction_hour"""

CHANNEL_TYPE_CUBE_SQL = f"""WITH {FLAGGED_CTE}
SELECT channel, transaction_type, grouping(channel) = 1 AS all_channels, grouping(transaction_type) = 1 AS all_types,
       count(*) AS transactions, {money("amount")} AS volume, count(*) FILTER (WHERE is_flagged) AS flagged
FROM flagged GROUP BY CUBE (channel, transaction_type)"""

CITY_RISK_REPORT_SQL = f"""WITH {FLAGGED_CTE}
SELECT city, count(*) AS transactions, count(*) FILTER (WHERE is_flagged) AS flagged,
       coalesce({money("CASE WHEN is_flagged THEN amount END")}, 0.0) AS flagged_volume
FROM flagged GROUP BY city"""

TOP_ACCOUNTS_BY_VOLUME_SQL = f"""WITH {CLEAN_CTE},
agg AS (SELECT account_from, count(*) AS transactions, {money("amount")} AS volume FROM clean GROUP BY account_from)
SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, account_from) AS INTEGER) AS rank, account_from,
       transactions, volume
FROM agg ORDER BY volume DESC NULLS LAST, account_from LIMIT 20"""

LOAD_DAILY_SUMMARY_SQL = f"""WITH {FLAGGED_CTE},
agg AS (SELECT transaction_date AS summary_date, count(*) AS n, {money("amount")} AS total_volume,
               max(amount) AS max_transaction, count(*) FILTER (WHERE status = 'success') AS s,
               count(*) FILTER (WHERE status = 'failed') AS f, count(*) FILTER (WHERE is_flagged) AS fl,
               coalesce({money("CASE WHEN is_flagged THEN amount END")}, 0.0) AS flagged_volume
        FROM flagged GROUP BY transaction_date)
SELECT summary_date, CAST(n AS INTEGER) AS total_transactions, total_volume, total_volume / n AS avg_transaction,
       max_transaction, CAST(s AS INTEGER) AS successful_count, CAST(f AS INTEGER) AS failed_count,
       CAST(fl AS INTEGER) AS flagged_count, flagged_volume FROM agg"""

MONTHLY_ROLLUP_SQL = f"""WITH {FLAGGED_CTE},
dated AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
                 transaction_date, amount, is_flagged FROM flagged),
r AS (SELECT year, month, transaction_date, grouping(year, month, transaction_date) AS gid, count(*) AS transactions,
             {money("amount")} AS volume, count(*) FILTER (WHERE is_flagged) AS flagged
      FROM dated GROUP BY ROLLUP (year, month, transaction_date))
SELECT CASE gid WHEN 0 THEN 'date' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, month, transaction_date, transactions, volume, flagged
FROM r WHERE gid = 7 OR year IS NOT NULL"""

LOAD_DIM_DATE_SQL = f"""WITH {CLEAN_CTE}, {DIM_DATE_CTE} SELECT * FROM dim_date"""

WEEKDAY_HOLIDAY_REPORT_SQL = f"""WITH {FLAGGED_CTE}, {DIM_DATE_CTE},
agg AS (SELECT d.day_of_week, d.is_holiday, count(*) AS transactions, {money("f.amount")} AS volume,
               count(*) FILTER (WHERE f.is_flagged) AS flagged
        FROM flagged f JOIN dim_date d ON f.transaction_date = d.full_date GROUP BY 1, 2)
SELECT *, {rate("flagged", "transactions")} AS flag_rate FROM agg"""

FRAUD_NEIGHBOURHOOD_SQL = f"""WITH {CLEAN_CTE}, {LABELS_CTE},
seeds AS (SELECT DISTINCT c.account_from AS account FROM clean c JOIN labels l ON c.transaction_id = l.transaction_id
          WHERE l.label = 'fraud'),
edges AS (SELECT DISTINCT account_from AS src, account_to AS dst FROM clean WHERE status = 'success'),
h1 AS (SELECT DISTINCT e.dst AS account FROM seeds s JOIN edges e ON s.account = e.src),
h2 AS (SELECT DISTINCT e.dst AS account FROM h1 JOIN edges e ON h1.account = e.src),
h3 AS (SELECT DISTINCT e.dst AS account FROM h2 JOIN edges e ON h2.account = e.src),
hops AS (SELECT account, 0 AS hops FROM seeds UNION ALL SELECT account, 1 FROM h1
         UNION ALL SELECT account, 2 FROM h2 UNION ALL SELECT account, 3 FROM h3)
SELECT account, CAST(min(hops) AS INTEGER) AS hops FROM hops GROUP BY account"""

SKEWED_KEY_REPORT_SQL = """WITH kinds AS (
  SELECT 'account_from' AS key_kind, account_from AS key FROM raw_transactions
  UNION ALL SELECT 'customer_id', customer_id FROM raw_transactions
  UNION ALL SELECT 'file_name', file_name FROM raw_transactions),
counts AS (SELECT key_kind, key, count(*) AS rows FROM kinds GROUP BY key_kind, key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key_kind ORDER BY rows DESC, key ASC NULLS FIRST) AS rank FROM counts)
SELECT key_kind, CAST(rank AS INTEGER) AS rank, key, rows,
       round(rows / (SELECT count(*) FROM raw_transactions) * 100.0, 4) AS share_percent
FROM ranked WHERE rank <= 10"""

NEW_PAYEE_TRANSFERS_SQL = f"""WITH {CLEAN_CTE},
firsts AS (SELECT account_from, account_to, min("timestamp") AS first_at FROM clean WHERE "timestamp" IS NOT NULL
           GROUP BY 1, 2),
means AS (SELECT account_from, CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / count(*) / 100.0 AS account_mean
          FROM clean WHERE NOT isinf(amount) GROUP BY 1)
SELECT c.transaction_id, c.account_from, c.account_to, c."timestamp", c.amount, m.account_mean,
       CASE WHEN m.account_mean IS NULL OR m.account_mean = 0 THEN NULL ELSE c.amount / m.account_mean END AS amount_ratio
FROM clean c JOIN firsts f ON c.account_from = f.account_from AND c.account_to = f.account_to AND c."timestamp" = f.first_at
LEFT JOIN means m ON c.account_from = m.account_from"""

# Reference SQL keyed by the report job it states.
PASS_THROUGH_ACCOUNTS_SQL = f"""WITH {CLEAN_CTE},
paid AS (SELECT *, CAST(amount AS DECIMAL(38, 2)) AS money FROM clean
         WHERE status = 'success' AND "timestamp" IS NOT NULL AND NOT isinf(amount)),
moves AS (SELECT account_from AS account, "timestamp" AS t, money AS sent, 0 AS received FROM paid
          UNION ALL SELECT account_to, "timestamp", 0, money FROM paid),
sums AS (SELECT account, t, sum(sent) OVER w AS sent, sum(received) OVER w AS received FROM moves
         WINDOW w AS (PARTITION BY account ORDER BY t RANGE BETWEEN INTERVAL 86400 SECONDS PRECEDING AND CURRENT ROW))
SELECT account, count(DISTINCT t) AS moments, CAST(max(sent) AS DOUBLE) AS largest_sent, min(t) AS first_at
FROM sums SEMI JOIN paid ON account = account_from AND t = "timestamp"
WHERE sent <= received AND sent * 10 >= received * 9
GROUP BY account"""

FRAUD_INCIDENTS_SQL = f"""WITH {FLAGGED_CTE},
hits AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY account_from ORDER BY "timestamp") > INTERVAL 30 MINUTES AS apart
         FROM flagged WHERE is_flagged),
numbered AS (SELECT *, CASE WHEN "timestamp" IS NULL THEN -1 ELSE count(*) FILTER (WHERE apart)
                       OVER (PARTITION BY account_from ORDER BY "timestamp") END AS incident FROM hits),
alerts AS (SELECT account_from, incident, min(sent_at) AS first_alert_at FROM numbered JOIN alerts_sent USING (transaction_id)
           WHERE delivery_status = 'delivered' GROUP BY ALL),
opened AS (SELECT account_from, incident, count(DISTINCT case_id) AS cases FROM numbered JOIN fraud_cases USING (transaction_id) GROUP BY ALL)
SELECT n.account_from, min(n."timestamp") AS started_at, max(n."timestamp") AS ended_at, count(*) AS flagged_rows,
       count(DISTINCT account_to) AS payees, {money("amount")} AS volume, list_sort(list(DISTINCT flag_reason)) AS reasons,
       any_value(CAST(first_alert_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS first_alert_at, coalesce(any_value(cases), 0) AS cases
FROM numbered n LEFT JOIN alerts USING (account_from, incident) LEFT JOIN opened USING (account_from, incident)
GROUP BY n.account_from, incident"""

STRUCTURED_PAYMENTS_SQL = f"""WITH {CLEAN_CTE},
payments AS (SELECT DISTINCT transaction_id, "timestamp", account_from, account_to, amount FROM clean
             WHERE status = 'success' AND "timestamp" IS NOT NULL AND amount <= 1000000),
ending AS (SELECT *, sum(CAST(amount AS DECIMAL(18, 2))) OVER (PARTITION BY account_from ORDER BY "timestamp"
           RANGE BETWEEN INTERVAL 86400 SECONDS PRECEDING AND CURRENT ROW) AS total FROM payments),
spans AS (SELECT *, max(total) OVER (PARTITION BY account_from ORDER BY "timestamp"
          RANGE BETWEEN CURRENT ROW AND INTERVAL 86400 SECONDS FOLLOWING) AS largest FROM ending)
SELECT transaction_id, "timestamp", account_from, account_to, amount, CAST(largest AS DOUBLE) AS largest_total
FROM spans WHERE largest > 1000000"""

IMPOSSIBLE_TRAVEL_SQL = f"""WITH {CLEAN_CTE},
seen AS (SELECT *, lower(trim(city)) AS place FROM clean
         WHERE channel IN ('atm', 'branch') AND "timestamp" IS NOT NULL AND trim(city) <> ''),
points AS (SELECT DISTINCT customer_id, "timestamp", place FROM seen),
others AS (SELECT a.customer_id, a."timestamp", a.place, count(DISTINCT b.place) AS other_cities
           FROM points a JOIN points b ON a.customer_id = b.customer_id AND a.place <> b.place
            AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 3600 SECONDS AND a."timestamp" + INTERVAL 3600 SECONDS
           GROUP BY ALL)
SELECT transaction_id, customer_id, "timestamp", channel, status, city, other_cities
FROM seen JOIN others USING (customer_id, "timestamp", place)"""

ACCOUNT_STATEMENTS_SQL = f"""WITH {RAW_CTE},
rows AS (SELECT transaction_id, ts AS "timestamp", account_from, account_to, amt AS amount, landed_at, lower(status) AS status,
                max(landed_at) OVER (PARTITION BY transaction_id, ts, account_from, account_to, amt) AS latest
         FROM raw
         WHERE {_COMPLETE} AND amt > 0 AND NOT isinf(amt) AND ts IS NOT NULL AND account_from <> account_to
           AND lower(status) IN ('success', 'failed', 'pending') AND lower(channel) IN ('mobile', 'atm', 'web', 'branch')),
payments AS (SELECT DISTINCT transaction_id, "timestamp", account_from, account_to, amount FROM rows
             WHERE landed_at = latest AND status = 'success'),
lines AS (SELECT account_from AS account, "timestamp", transaction_id, account_to AS counterparty, -amount AS amount FROM payments
          UNION ALL SELECT account_to, "timestamp", transaction_id, account_from, amount FROM payments)
SELECT account, CAST(date_trunc('month', "timestamp") AS DATE) AS month, "timestamp", transaction_id, counterparty, amount,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) OVER (PARTITION BY account ORDER BY "timestamp") AS DOUBLE) AS balance
FROM lines"""

ALERT_BACKLOG_BY_HOUR_SQL = f"""WITH {RAW_CTE},
landed AS (
  SELECT transaction_id, ts AS "timestamp", customer_id, account_from, account_to, amt AS amount, transaction_type,
         lower(channel) AS channel, lower(status) AS status, city, CAST(ts AS DATE) AS transaction_date,
         CAST(hour(ts) AS INTEGER) AS transaction_hour, landed_at
  FROM raw
  WHERE {_COMPLETE} AND amt > 0 AND account_from <> account_to
    AND lower(status) IN ('success', 'failed', 'pending') AND lower(channel) IN ('mobile', 'atm', 'web', 'branch')
),
{flagged_ctes("landed")},
alerts AS (SELECT transaction_id, min(landed_at) AS first_landed FROM scored WHERE flag_reason IS NOT NULL
           GROUP BY transaction_id, amount, channel, status, flag_reason)
SELECT date_trunc('hour', first_landed) AS landing_hour, count(*) AS alerts,
       count(*) FILTER (WHERE transaction_id NOT IN (SELECT transaction_id FROM alerts_sent WHERE delivery_status = 'delivered')) AS undelivered
FROM alerts GROUP BY 1"""

QUARANTINE_REJECTED_ROWS_SQL = f"""WITH judged AS (
  SELECT r.*, list_filter([
    CASE WHEN NOT ({_COMPLETE}) THEN 'missing_required' END,
    CASE WHEN NOT isnan(amount) AND {_ROUND} <= 0 THEN 'non_positive_amount' END,
    CASE WHEN account_from = account_to THEN 'self_transfer' END,
    CASE WHEN coalesce(lower(status) NOT IN ('success', 'failed', 'pending'), true) THEN 'invalid_status' END,
    CASE WHEN coalesce(lower(channel) NOT IN ('mobile', 'atm', 'web', 'branch'), true) THEN 'invalid_channel' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_transactions r
)
SELECT * FROM judged WHERE len(reasons) > 0"""

BY_JOB = {
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "round_amounts": ROUND_AMOUNTS_SQL,
    "lower_categories": LOWER_CATEGORIES_SQL,
    "keep_positive_amounts": KEEP_POSITIVE_AMOUNTS_SQL,
    "drop_self_transfers": DROP_SELF_TRANSFERS_SQL,
    "keep_valid_status": KEEP_VALID_STATUS_SQL,
    "keep_valid_channel": KEEP_VALID_CHANNEL_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "fraud_summary": FRAUD_SUMMARY_SQL,
    "reason_breakdown": REASON_BREAKDOWN_SQL,
    "trailing_count_1min": TRAILING_COUNT_1MIN_SQL,
    "trailing_failures_5min": TRAILING_FAILURES_5MIN_SQL,
    "high_value_hits": HIGH_VALUE_HITS_SQL,
    "off_hours_hits": OFF_HOURS_HITS_SQL,
    "round_amount_hits": ROUND_AMOUNT_HITS_SQL,
    "high_velocity_hits": HIGH_VELOCITY_HITS_SQL,
    "multiple_failure_hits": MULTIPLE_FAILURE_HITS_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "flagged_alerts": FLAGGED_ALERTS_SQL,
    "duplicate_id_report": DUPLICATE_ID_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "orphan_accounts_report": ORPHAN_ACCOUNTS_REPORT_SQL,
    "ownership_mismatch_report": OWNERSHIP_MISMATCH_REPORT_SQL,
    "new_account_activity": NEW_ACCOUNT_ACTIVITY_SQL,
    "inactive_customer_activity": INACTIVE_CUSTOMER_ACTIVITY_SQL,
    "account_net_flow_daily": ACCOUNT_NET_FLOW_DAILY_SQL,
    "counterparty_pairs": COUNTERPARTY_PAIRS_SQL,
    "account_amount_outliers": ACCOUNT_AMOUNT_OUTLIERS_SQL,
    "stale_alerts": STALE_ALERTS_SQL,
    "alert_delivery_report": ALERT_DELIVERY_REPORT_SQL,
    "rule_precision_report": RULE_PRECISION_REPORT_SQL,
    "missed_fraud": MISSED_FRAUD_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "customer_risk_extract": CUSTOMER_RISK_EXTRACT_SQL,
    "reason_trend_daily": REASON_TREND_DAILY_SQL,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE_SQL,
    "channel_type_cube": CHANNEL_TYPE_CUBE_SQL,
    "city_risk_report": CITY_RISK_REPORT_SQL,
    "top_accounts_by_volume": TOP_ACCOUNTS_BY_VOLUME_SQL,
    "load_daily_summary": LOAD_DAILY_SUMMARY_SQL,
    "monthly_rollup": MONTHLY_ROLLUP_SQL,
    "load_dim_date": LOAD_DIM_DATE_SQL,
    "weekday_holiday_report": WEEKDAY_HOLIDAY_REPORT_SQL,
    "fraud_neighbourhood": FRAUD_NEIGHBOURHOOD_SQL,
    "skewed_key_report": SKEWED_KEY_REPORT_SQL,
    "new_payee_transfers": NEW_PAYEE_TRANSFERS_SQL,
    "pass_through_accounts": PASS_THROUGH_ACCOUNTS_SQL,
    "alert_backlog_by_hour": ALERT_BACKLOG_BY_HOUR_SQL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
    "fraud_incidents": FRAUD_INCIDENTS_SQL,
    "structured_payments": STRUCTURED_PAYMENTS_SQL,
    "impossible_travel": IMPOSSIBLE_TRAVEL_SQL,
    "account_statements": ACCOUNT_STATEMENTS_SQL,
}
