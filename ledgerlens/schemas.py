"""Fixed schemas of every zone and warehouse table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, DT, I, B, L = StringType(), DoubleType(), TimestampType(), DateType(), IntegerType(), BooleanType(), LongType()

# Raw transaction lines as uploaded; CSV columns bind by position.
RAW = _schema(
    ("transaction_id", S),
    ("timestamp", S),
    ("customer_id", S),
    ("account_from", S),
    ("account_to", S),
    ("amount", D),
    ("transaction_type", S),
    ("channel", S),
    ("status", S),
    ("city", S),
)
RAW_COLUMNS = tuple(RAW.fieldNames())

# Landing metadata carried by the raw_transactions table next to the raw columns.
LANDED = StructType(list(RAW.fields) + [StructField("landed_at", TS, True), StructField("file_name", S, True)])

# Clean zone rows: raw columns with a parsed event time plus derived columns.
CLEAN = _schema(
    ("transaction_id", S),
    ("timestamp", TS),
    ("customer_id", S),
    ("account_from", S),
    ("account_to", S),
    ("amount", D),
    ("transaction_type", S),
    ("channel", S),
    ("status", S),
    ("city", S),
    ("processed_at", TS),
    ("transaction_date", DT),
    ("transaction_hour", I),
)
CLEAN_COLUMNS = tuple(CLEAN.fieldNames())

# Flagged zone rows: every clean row plus its verdict.
FLAGGED = StructType(list(CLEAN.fields) + [StructField("is_flagged", B, True), StructField("flag_reason", S, True)])
FLAGGED_COLUMNS = tuple(FLAGGED.fieldNames())

PARTITION_COLUMN = "transaction_date"


def zone_layout(schema: StructType) -> StructType:
    """The schema as read back from a date-partitioned zone: the date moves last."""
    fields = [f for f in schema.fields if f.name != PARTITION_COLUMN]
    return StructType(fields + [StructField(PARTITION_COLUMN, DT, True)])


CLEAN_ZONE = zone_layout(CLEAN)
FLAGGED_ZONE = zone_layout(FLAGGED)

# Warehouse tables, as declared by the warehouse DDL.
DIM_DATE = _schema(
    ("date_id", S),
    ("full_date", DT),
    ("day", I),
    ("month", I),
    ("year", I),
    ("quarter", I),
    ("day_of_week", S),
    ("is_weekend", B),
    ("is_holiday", B),
)
DIM_CUSTOMERS = _schema(
    ("customer_id", S),
    ("full_name", S),
    ("age", I),
    ("city", S),
    ("account_tier", S),
    ("join_date", DT),
    ("is_active", B),
)
DIM_ACCOUNTS = _schema(
    ("account_id", S),
    ("customer_id", S),
    ("account_type", S),
    ("currency", S),
    ("opened_date", DT),
)
#: Dimension tables also store when each version was recorded, so that an older snapshot never replaces a newer one.
VERSION = "updated_at"
STORED_CUSTOMERS = StructType([*DIM_CUSTOMERS.fields, StructField(VERSION, TimestampType())])
STORED_ACCOUNTS = StructType([*DIM_ACCOUNTS.fields, StructField(VERSION, TimestampType())])
PROFILE_HISTORY = StructType(
    [*DIM_CUSTOMERS.fields, StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()), StructField("is_current", BooleanType())]
)
FACT_TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("date_id", S),
    ("customer_id", S),
    ("account_from", S),
    ("account_to", S),
    ("amount", D),
    ("transaction_type", S),
    ("channel", S),
    ("status", S),
    ("is_flagged", B),
    ("flag_reason", S),
    ("processed_at", TS),
    ("transaction_hour", I),
    ("transaction_date", S),
)
AGG_DAILY_SUMMARY = _schema(
    ("summary_date", DT),
    ("total_transactions", I),
    ("total_volume", D),
    ("avg_transaction", D),
    ("max_transaction", D),
    ("successful_count", I),
    ("failed_count", I),
    ("flagged_count", I),
    ("flagged_volume", D),
)
STG_TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("txn_timestamp", TS),
    ("customer_id", S),
    ("account_from", S),
    ("account_to", S),
    ("amount", D),
    ("transaction_type", S),
    ("channel", S),
    ("status", S),
    ("city", S),
    ("processed_at", TS),
    ("transaction_date", DT),
    ("transaction_hour", I),
    ("is_flagged", B),
    ("flag_reason", S),
)
