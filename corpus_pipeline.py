"""Turn raw documents into packed training sequences, one stage at a time.

Every stage works on all that the one before kept.  All but the last return the columns of
``documents``; each result is written below the shared checkpoint folder and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.contamination import find_leaks
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.toxicity import drop_toxic, train
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, judged by the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return drop_toxic(docs, train(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies; documents without an id stay."""
    copies = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of nothing else goes."""
    # Blank texts hold no passage to cut, so they stay.
    has_words = F.coalesce(F.col("text").rlike("[^ \\t\\n\\r]"), F.lit(False))
    cut = remove_repeated_passages(docs.withColumn("__had_words", has_words)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(has_words | ~F.col("__had_words")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaking = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").where("doc_id is not null").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2048."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", clean_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark leaks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
