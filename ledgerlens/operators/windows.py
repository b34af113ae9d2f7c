"""Exact trailing-window counts per key that survive hot keys and bursts.

Rows of one key and second always get the same count, so rows are first counted
per (key, second); the frames then run over those seconds, and the result is
joined back to the rows.  The seconds are grouped by (key, time bucket).  One in
the last ``lookback`` seconds of its bucket is also copied into the next bucket
as context, so every frame ``[t - lookback, t]`` is complete inside its bucket.
A window group thus holds at most ``bucket_seconds + lookback`` rows, however
busy the key is.

Rows with a NULL time are peers of each other within their key and of nothing
else: they count as one more "second" of the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds

_EPOCH = "__epoch"
_BUCKET = "__bucket"
_CONTEXT = "__context"


@dataclass(frozen=True)
class TrailingCount:
    """Count rows of the same key in ``[t - seconds, t]`` (optionally only those where ``where`` holds)."""

    name: str
    seconds: int
    where: Column | None = None

    def measure(self) -> Column:
        return F.lit(1) if self.where is None else F.when(self.where, F.lit(1))


def trailing_counts(
    df: DataFrame,
    counts: Sequence[TrailingCount],
    key: str = "account_from",
    ts: str = "timestamp",
    bucket_seconds: int = 3_600,
    only: Column | None = None,
) -> DataFrame:
    """Add one ``bigint`` column per ``TrailingCount``.

    Frames are RANGE frames over whole epoch seconds: both ends inclusive, the
    row itself, same-second rows and repeated rows all count, and frames cross
    midnight.  Rows with a NULL time count the NULL-time rows of their key, and
    rows with a NULL key count each other.

    With ``only``, a condition on the counts, rows that fail it get NULL counts.  Where few rows meet
    it, this saves sorting all rows to join them with their seconds.
    """
    lookback = max(c.seconds for c in counts)
    if bucket_seconds < lookback:
        raise ValueError("bucket_seconds must be at least the longest look-back")

    per_second = df.groupBy(F.col(key).alias("__key"), epoch_seconds(ts).alias(_EPOCH)).agg(
        *[F.count(c.measure()).alias(c.name) for c in counts]
    )
    bucket = F.floor(F.col(_EPOCH) / bucket_seconds).cast("long")
    tail_of_bucket = F.col(_EPOCH) >= (bucket + 1) * bucket_seconds - lookback
    copies = F.when(tail_of_bucket, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    expanded = per_second.withColumn(_CONTEXT, F.explode(copies)).withColumn(_BUCKET, bucket + F.col(_CONTEXT))
    frame = Window.partitionBy("__key", _BUCKET).orderBy(_EPOCH)
    trailing = expanded.select(
        "__key", _EPOCH, _CONTEXT, *[F.sum(c.name).over(frame.rangeBetween(-c.seconds, 0)).alias(c.name) for c in counts]
    ).where(F.col(_CONTEXT) == 0)
    same_second = F.col(key).eqNullSafe(F.col("__key")) & epoch_seconds(ts).eqNullSafe(F.col(_EPOCH))
    if only is None:
        joined = df.join(trailing, same_second)
    else:
        joined = df.join(trailing.where(only).hint("shuffle_hash"), same_second, "left")
    return joined.select(*df.columns, *[c.name for c in counts])
