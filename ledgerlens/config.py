"""Fixed vocabularies and tunable thresholds of the cleaning and fraud jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Columns a raw transaction must carry to be kept (a NaN amount also fails).
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "account_from", "account_to", "amount")

# Allowed lower-cased statuses and channels; anything else is rejected by cleaning.
VALID_STATUSES = ("success", "failed", "pending")
VALID_CHANNELS = ("mobile", "atm", "web", "branch")

# The only accepted event-time text layout (UTC wall-clock, whole seconds).
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Flag labels, one per fraud rule.
HIGH_VALUE_TRANSACTION = "HIGH_VALUE_TRANSACTION"
OFF_HOURS_TRANSACTION = "OFF_HOURS_TRANSACTION"
ROUND_AMOUNT = "ROUND_AMOUNT"
HIGH_VELOCITY = "HIGH_VELOCITY"
MULTIPLE_FAILURES = "MULTIPLE_FAILURES"

# Rule labels in the order rules are declared; the winning reason is decided by
# FraudThresholds.priority, not by this order.
RULE_LABELS = (
    HIGH_VALUE_TRANSACTION,
    OFF_HOURS_TRANSACTION,
    ROUND_AMOUNT,
    HIGH_VELOCITY,
    MULTIPLE_FAILURES,
)

# Names of the per-row trailing window counts used by the two window rules.
VELOCITY_COUNT = "txn_count_1min"
FAILURE_COUNT = "fail_count_5min"


@dataclass(frozen=True)
class FraudThresholds:
    """Thresholds of the five fraud rules.

    A rule fires when its measure is strictly above its limit, except the
    off-hours rule which tests an inclusive hour range.  ``bucket_seconds`` is
    the width of the time buckets the trailing windows are computed in; it only
    affects how work is spread over tasks, never the counts, and must be at
    least the longest look-back.
    """

    high_value_limit: float = 1_000_000.0
    off_hours_first: int = 1
    off_hours_last: int = 4
    round_floor: float = 100_000.0
    round_unit: float = 1_000.0
    velocity_seconds: int = 60
    velocity_limit: int = 5
    failure_seconds: int = 300
    failure_limit: int = 3
    bucket_seconds: int = 3_600

    # When several rules match, the first label here wins.
    priority: tuple[str, ...] = (
        MULTIPLE_FAILURES,
        HIGH_VELOCITY,
        ROUND_AMOUNT,
        OFF_HOURS_TRANSACTION,
        HIGH_VALUE_TRANSACTION,
    )

    def __post_init__(self) -> None:
        if self.bucket_seconds < max(self.velocity_seconds, self.failure_seconds):
            raise ValueError("bucket_seconds must cover the longest trailing window")
        if sorted(self.priority) != sorted(RULE_LABELS):
            raise ValueError("priority must name every rule label exactly once")


DEFAULT_THRESHOLDS = FraudThresholds()
