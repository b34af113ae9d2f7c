"""Column expressions shared by the operators; all run inside the JVM."""

from ledgerlens.functions.columns import (
    cents,
    epoch_seconds,
    event_time,
    flag_rate,
    is_complete,
    is_finite,
    money_from_parts,
    money_parts,
    money_sum,
    rolled_money_parts,
    round_cents,
)

__all__ = [
    "cents",
    "epoch_seconds",
    "event_time",
    "flag_rate",
    "is_complete",
    "is_finite",
    "money_from_parts",
    "money_parts",
    "money_sum",
    "rolled_money_parts",
    "round_cents",
]
