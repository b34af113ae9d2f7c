"""Scalar and aggregate column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import EVENT_TIME_PATTERN, REQUIRED_COLUMNS

INF = float("inf")
#: Doubles from here on are further apart than a cent.
LARGE_AMOUNT = 1e15
CENTS_UNIT = 1_000_000_000
MONEY_PARTS = ("__cents_high", "__cents_low", "__large", "__pos_inf", "__neg_inf", "__nan")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: str | Column) -> Column:
    """Event time from ``yyyy-MM-dd HH:mm:ss`` text, NULL for anything else.

    The parser is strict: unpadded fields, surrounding spaces, a ``T``
    separator, zone suffixes, fractions, hour 24, signed or five-digit years and
    impossible dates all give NULL rather than an error.
    """
    parsed = F.try_to_timestamp(_col(text), F.lit(EVENT_TIME_PATTERN))
    # The parser takes a signed year for four digits, so the shape is checked as well.
    return F.when(_col(text).rlike(r"^[0-9]{4}-"), parsed)


def round_cents(amount: str | Column) -> Column:
    """Amount rounded to cents, half away from zero on its shortest decimal text.

    Spark rounds a double through its shortest decimal representation, so
    1.005 becomes 1.01; NaN and infinities pass through unchanged.
    """
    return F.round(_col(amount).cast("double"), 2)


def is_complete(*required: str) -> Column:
    """True when every required column is non-NULL and the amount is not NaN."""
    names = required or REQUIRED_COLUMNS
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    if "amount" in names:
        cond = cond & ~F.isnan(F.col("amount"))
    return cond


def is_finite(amount: str | Column) -> Column:
    """True for a non-NULL amount that is neither NaN nor infinite."""
    c = _col(amount)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, the order key of the trailing windows."""
    return F.unix_seconds(_col(ts))


def cents(amount: str | Column) -> Column:
    """An amount below ``LARGE_AMOUNT`` as exact integer cents (NULL otherwise)."""
    c = _col(amount)
    return F.when(is_finite(c) & (F.abs(c) < LARGE_AMOUNT), F.round(c * F.lit(100.0)).cast("long"))


def _money_aggregates(amount: str | Column) -> list[Column]:
    c = _col(amount)
    exact = cents(c)
    low = exact % F.lit(CENTS_UNIT)
    return [
        F.sum(((exact - low) / F.lit(CENTS_UNIT)).cast("long")),
        F.sum(low),
        F.sum(F.when(is_finite(c) & (F.abs(c) >= LARGE_AMOUNT), c)),
        F.count_if(c == F.lit(INF)),
        F.count_if(c == F.lit(-INF)),
        F.count_if(F.isnan(c)),
    ]


def money_parts(amount: str | Column) -> list[Column]:
    """Aggregates that a money sum is built from; each can be summed again later.

    Keeping the parts lets a job pre-aggregate per key and date and roll the
    parts up further (by summing them) without losing exactness.  Cents are
    summed as billions and remainder, so that neither sum outgrows 64 bits.
    """
    return [part.alias(name) for part, name in zip(_money_aggregates(amount), MONEY_PARTS)]


def rolled_money_parts() -> list[Column]:
    """``money_parts`` summed again, for a roll-up of pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in MONEY_PARTS]


def _total_cents(high: Column, low: Column) -> Column:
    """Both parts of a cents sum as the nearest double."""
    total = high.cast("decimal(19,0)") * F.lit(CENTS_UNIT).cast("decimal(10,0)") + low.cast("decimal(19,0)")
    return total.cast("double")


def money_from_parts(*parts: str | Column) -> Column:
    """The money sum from its parts: NaN if any NaN or both infinities, else an
    infinity if present, else the exact cents as a double (NULL with no amounts)."""
    high, low, large, p, n, q = (_col(x) for x in parts or MONEY_PARTS)
    exact = _total_cents(high, low) / F.lit(100.0)
    return (
        F.when(q > 0, F.lit(float("nan")))
        .when((p > 0) & (n > 0), F.lit(float("nan")))
        .when(p > 0, F.lit(INF))
        .when(n > 0, F.lit(-INF))
        .otherwise(F.coalesce(exact + large, exact, large))
    )


def money_sum(amount: str | Column) -> Column:
    """Sum of money amounts that does not depend on row order.

    Amounts below ``LARGE_AMOUNT`` are summed as exact integer cents; the result
    is then a double again.  Larger ones have no exact cents and are summed as
    doubles.  Any NaN, or both infinities, give NaN; otherwise an infinite
    amount makes the sum infinite.  A group with no non-NULL amount sums to NULL.
    """
    return money_from_parts(*_money_aggregates(amount))


def money_mean(amount: str | Column) -> Column:
    """Mean of finite amounts, from the same exact cents as ``money_sum``."""
    high, low, large = _money_aggregates(amount)[:3]
    n = F.count(_col(amount))
    exact = _total_cents(high, low) / n / F.lit(100.0)
    return F.coalesce(exact + large / n, exact, large / n)


def flag_rate(flagged: str | Column, total: str | Column) -> Column:
    """Percentage ``100 * flagged / total`` rounded half up to 2 places; NULL for 0 rows."""
    return F.round(F.try_divide(_col(flagged).cast("double") * F.lit(100.0), _col(total).cast("double")), 2)
