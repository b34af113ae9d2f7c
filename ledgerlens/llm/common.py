"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_library

ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
MAX_ARROW_ROWS = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and hand them small batches.

    A batch holds whole texts, some of them very long, so its row count bounds a worker's memory.
    """
    ship_library(spark)
    rows = int(spark.conf.get(ARROW_ROWS_KEY))
    if rows <= 0 or rows > MAX_ARROW_ROWS:
        spark.conf.set(ARROW_ROWS_KEY, str(MAX_ARROW_ROWS))


@contextmanager
def sifted_joins(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows that a join cannot match before it shuffles them, whatever the tables' sizes.

    Spark does this with a Bloom filter of the smaller side's keys, of 8 MB at most; it loses no match.
    It applies to jobs that start inside this block, where the smaller side has a filter of its own.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "100g"}
    before = {key: spark.conf.get(prefix + key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(prefix + key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(prefix + key, value)


def bounded_sample(labelled: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of the key, so a rerun picks the same ones.

    All rows are kept while there are no more than ``max_rows``.
    """
    share = min(1.0, max_rows / max(1, labelled.count()))
    unit = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 11) / F.lit(float(2**53))
    return labelled.where(unit < share)


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (string) of ``docs``.

    Columns of the right type stay bare: an added cast would keep Spark from sharing one shuffle
    between several joins on the same texts.
    """
    wanted = {"doc_id": "bigint", "text": "string"}
    have = dict(docs.dtypes)
    return docs.select(*[n if have[n] == kind else F.col(n).cast(kind).alias(n) for n, kind in wanted.items()])
