"""Cleaning: raw transaction lines -> validated, normalised clean-zone rows.

Every step is a narrow transformation (filter or projection), so the whole
cleaning transform runs inside one scan stage with no shuffle.  The steps are
applied in a fixed order that matters: rounding precedes the positivity test
and lower-casing precedes the allow-lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import REQUIRED_COLUMNS, VALID_CHANNELS, VALID_STATUSES
from ledgerlens.functions.columns import event_time, is_complete, round_cents
from ledgerlens.schemas import CLEAN_COLUMNS, RAW

CATEGORY_COLUMNS = ("transaction_type", "channel", "status")


def conform_raw(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ten raw columns, typed as the fixed raw schema (plus any ``keep`` columns)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW.fields], *keep)


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing a required field or carrying a NaN amount; values are untouched."""
    return df.where(is_complete(*required))


def parse_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the event-time text by its parsed timestamp; junk becomes NULL and the row stays."""
    return df.withColumn(column, event_time(column))


def round_amount(df: DataFrame, column: str = "amount") -> DataFrame:
    """Round the amount to cents, half away from zero."""
    return df.withColumn(column, round_cents(column))


def lower_categories(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Lower-case the category columns without trimming them."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def keep_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows whose (already rounded) amount is strictly positive."""
    return df.where(F.col(column) > 0)


def drop_self_transfers(df: DataFrame) -> DataFrame:
    """Keep rows whose source and destination accounts differ as exact strings."""
    return df.where(F.col("account_from") != F.col("account_to"))


def keep_valid_status(df: DataFrame, allowed: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """Keep rows whose status is in the allow-list; NULL is dropped."""
    return df.where(F.col("status").isin(list(allowed)))


def keep_valid_channel(df: DataFrame, allowed: Sequence[str] = VALID_CHANNELS) -> DataFrame:
    """Keep rows whose channel is in the allow-list; NULL is dropped."""
    return df.where(F.col("channel").isin(list(allowed)))


def processed_at_column(at: dt.datetime | None = None) -> Column:
    """The run's processing time: one instant for all rows of a query."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def add_time_parts(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Stamp the processing time and derive event date and hour (NULL with the time)."""
    return df.withColumns(
        {
            "processed_at": processed_at_column(at),
            "transaction_date": F.to_date(F.col("timestamp")),
            "transaction_hour": F.hour(F.col("timestamp")).cast("int"),
        }
    )


def valid_rows(
    df: DataFrame,
    statuses: Sequence[str] = VALID_STATUSES,
    channels: Sequence[str] = VALID_CHANNELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Complete rows that survive every cleaning filter, before time parsing.

    Amount is rounded and categories lower-cased, since the filters test the
    normalised values.
    """
    return (
        conform_raw(df, keep)
        .transform(drop_incomplete)
        .transform(round_amount)
        .transform(lower_categories)
        .transform(keep_positive)
        .transform(drop_self_transfers)
        .transform(lambda d: keep_valid_status(d, statuses))
        .transform(lambda d: keep_valid_channel(d, channels))
    )


def clean(
    df: DataFrame,
    at: dt.datetime | None = None,
    statuses: Sequence[str] = VALID_STATUSES,
    channels: Sequence[str] = VALID_CHANNELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The whole cleaning transform: raw rows in, clean-zone rows out.

    Repeated rows and repeated ids are kept; nothing is trimmed.  ``keep``
    names extra columns (such as landing metadata) carried through unchanged.
    """
    return (
        valid_rows(df, statuses, channels, keep)
        .transform(parse_timestamp)
        .transform(lambda d: add_time_parts(d, at))
        .select(*CLEAN_COLUMNS, *keep)
    )


def cleaning_funnel(
    raw: DataFrame,
    statuses: Sequence[str] = VALID_STATUSES,
    channels: Sequence[str] = VALID_CHANNELS,
) -> DataFrame:
    """Raw, complete and valid row counts in one pass over the raw rows."""
    raw = conform_raw(raw)
    amount = round_cents("amount")
    status = F.lower(F.col("status"))
    channel = F.lower(F.col("channel"))
    complete = is_complete()
    valid = (
        complete
        & (amount > 0)
        & (F.col("account_from") != F.col("account_to"))
        & status.isin(list(statuses))
        & channel.isin(list(channels))
    )
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(complete).alias("complete_rows"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid_rows"),
    )


def smallest_ids(df: DataFrame, n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` rows with the smallest transaction ids (a top-k sort, not a full sort)."""
    out = df.orderBy(F.col("transaction_id").asc(), *[F.col(c).asc() for c in df.columns if c != "transaction_id"])
    out = out.limit(n)
    return out.select(*columns) if columns else out
