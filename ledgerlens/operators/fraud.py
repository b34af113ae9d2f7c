"""Fraud rules and the flagging operator.

A rule is data: a label and a boolean ``Column``.  Three rules look at the row
alone; two look at trailing-window counts of the source account.  Every rule is
tested on every row, and the winning reason is the highest-priority rule that
holds.  A NULL test counts as false, so ``is_flagged`` is never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    DEFAULT_THRESHOLDS,
    FAILURE_COUNT,
    HIGH_VALUE_TRANSACTION,
    HIGH_VELOCITY,
    MULTIPLE_FAILURES,
    OFF_HOURS_TRANSACTION,
    ROUND_AMOUNT,
    VELOCITY_COUNT,
    FraudThresholds,
)
from ledgerlens.functions.columns import is_finite
from ledgerlens.operators.windows import TrailingCount, trailing_counts
from ledgerlens.schemas import CLEAN_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A fraud rule: rows where ``predicate`` holds are flagged with ``label``."""

    label: str
    predicate: Column


def high_value(limit: float = DEFAULT_THRESHOLDS.high_value_limit) -> Rule:
    """Amount strictly above the limit (+Infinity included)."""
    return Rule(HIGH_VALUE_TRANSACTION, F.col("amount") > F.lit(limit))


def off_hours(first: int = DEFAULT_THRESHOLDS.off_hours_first, last: int = DEFAULT_THRESHOLDS.off_hours_last) -> Rule:
    """Event hour within ``[first, last]``, so 01:00:00 to 04:59:59 by default."""
    return Rule(OFF_HOURS_TRANSACTION, F.col("transaction_hour").between(first, last))


def round_value(floor: float = DEFAULT_THRESHOLDS.round_floor, unit: float = DEFAULT_THRESHOLDS.round_unit) -> Rule:
    """A finite amount above ``floor`` that is a whole multiple of ``unit``."""
    amount = F.col("amount")
    return Rule(ROUND_AMOUNT, is_finite(amount) & (amount > F.lit(floor)) & ((amount % F.lit(unit)) == 0))


def high_velocity(limit: int = DEFAULT_THRESHOLDS.velocity_limit) -> Rule:
    """More than ``limit`` transactions of the source account in the trailing minute."""
    return Rule(HIGH_VELOCITY, F.col(VELOCITY_COUNT) > F.lit(limit))


def multiple_failures(limit: int = DEFAULT_THRESHOLDS.failure_limit) -> Rule:
    """More than ``limit`` failures of the source account in the trailing five minutes."""
    return Rule(MULTIPLE_FAILURES, F.col(FAILURE_COUNT) > F.lit(limit))


def default_rules(t: FraudThresholds = DEFAULT_THRESHOLDS) -> dict[str, Rule]:
    """The five rules keyed by label, configured by ``t``."""
    rules = [
        high_value(t.high_value_limit),
        off_hours(t.off_hours_first, t.off_hours_last),
        round_value(t.round_floor, t.round_unit),
        high_velocity(t.velocity_limit),
        multiple_failures(t.failure_limit),
    ]
    return {r.label: r for r in rules}


def window_counts(t: FraudThresholds = DEFAULT_THRESHOLDS) -> list[TrailingCount]:
    """The two trailing counts the window rules read."""
    return [
        TrailingCount(VELOCITY_COUNT, t.velocity_seconds),
        TrailingCount(FAILURE_COUNT, t.failure_seconds, F.col("status") == F.lit("failed")),
    ]


def with_window_counts(clean: DataFrame, t: FraudThresholds = DEFAULT_THRESHOLDS, only: Column | None = None) -> DataFrame:
    """Clean rows plus ``txn_count_1min`` and ``fail_count_5min``, NULL where the counts fail ``only``."""
    return trailing_counts(clean, window_counts(t), key="account_from", ts="timestamp", bucket_seconds=t.bucket_seconds, only=only)


def winning_reason(rules: dict[str, Rule], priority: tuple[str, ...]) -> Column:
    """The label of the highest-priority rule that holds, else NULL."""
    return F.coalesce(*[F.when(rules[label].predicate, F.lit(label)) for label in priority])


def flag_fraud(clean: DataFrame, t: FraudThresholds = DEFAULT_THRESHOLDS, keep: Sequence[str] = ()) -> DataFrame:
    """Every clean row, unchanged, plus ``is_flagged`` and ``flag_reason``.

    The window counts are dropped from the output, so only those that break a limit are looked up.
    ``keep`` names extra columns to carry through.
    """
    rules = default_rules(t)
    over_limit = rules[HIGH_VELOCITY].predicate | rules[MULTIPLE_FAILURES].predicate
    scored = with_window_counts(clean, t, over_limit)
    reason = winning_reason(rules, t.priority)
    return scored.select(*CLEAN_COLUMNS, reason.alias("flag_reason"), *keep).select(
        *CLEAN_COLUMNS, F.col("flag_reason").isNotNull().alias("is_flagged"), "flag_reason", *keep
    )


def rule_hits(scored: DataFrame, t: FraudThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Scored rows plus one boolean column per rule label: does that rule hold (NULL as false)."""
    rules = default_rules(t)
    return scored.withColumns({label: F.coalesce(rule.predicate, F.lit(False)) for label, rule in rules.items()})
