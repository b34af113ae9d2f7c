"""Running totals per key that stay small for busy keys.

Rows are summed per key and hour, and the totals before an hour come from a window over the key's
hours: a calendar, not its rows.  Only the rows inside one hour are ordered in one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600


def running_totals(rows: DataFrame, key: str, at: str, measures: Sequence[str]) -> DataFrame:
    """Replace each measure by its sum over the key's rows up to and including the second ``at``.

    A key's rows of one hour are sorted together, on disk if they are many.  A row with zero measures reads the totals at
    any other moment.  Rows with a null key are left out.
    """
    hourly = rows.withColumn("__hour", F.floor(F.col(at) / HOUR).cast("long"))
    earlier = Window.partitionBy("__key").orderBy("__h").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.groupBy(F.col(key).alias("__key"), F.col("__hour").alias("__h")).agg(*[F.sum(m).alias(f"__{m}") for m in measures])
    before = before.select("__key", "__h", *[F.sum(f"__{m}").over(earlier).alias(f"__{m}") for m in measures])
    inside = Window.partitionBy(key, "__hour").orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    summed = hourly.select("*", *[F.sum(m).over(inside).alias(f"__in_{m}") for m in measures])
    joined = summed.join(before, (F.col(key) == F.col("__key")) & (F.col("__hour") == F.col("__h")))
    total = {m: F.col(f"__in_{m}") + F.coalesce(F.col(f"__{m}"), F.lit(0)) for m in measures}
    return joined.select(*[total[c].alias(c) if c in total else c for c in rows.columns])
