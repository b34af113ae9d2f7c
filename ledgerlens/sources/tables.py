"""Access to the landed Parquet tables kept under one root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw transactions with their landing metadata, typed as the fixed schema."""
    df = read_table(spark, root, "raw_transactions")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED.fields])
