"""The text operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import clustering, contamination, manifest, near_duplicates, packing, page_text, quality, repeated_passages, repeated_text, sharding, toxicity, vector_search
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding against all others, on integer components."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), vector_search.quantize(F.col("embedding")).alias("vector")
    )
    found = vector_search.top_k(vectors, F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens; a checksum stands for each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents placed on eight shards by their id, and where each would lie with a ninth shard."""
    cluster = sharding.even_cluster(regions=2, racks=2, shards=2)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), cluster).alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.add_region_shard(cluster)).alias("grown_shard"),
    )
    return sharding.with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def _training_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Labels outside the held-out fold, as ``doc_id, label``."""
    return labels.where(_fold("doc_id", folds) != held_out).select("doc_id", F.col(label).alias("label"))


def _fold(key: str, folds: int):
    return F.crc32(F.col(key).cast("string")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside one of four folds."""
    docs = read_table(spark, root, "documents")
    weights = quality.train(docs, _training_labels(read_table(spark, root, "labels"), "quality", 4, 2))
    return quality.score(docs, weights).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside one of five folds."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, _training_labels(read_table(spark, root, "labels"), "toxic", 5, 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return contamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies at a similarity of 0.75, and whether it is the one kept."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier, as a checksum."""
    cut = repeated_text.remove_repeats(read_table(spark, root, "documents"), length=100)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_found(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph that repeats an earlier one, with the document that keeps it."""
    return repeated_passages.find_repeated_passages(read_table(spark, root, "documents"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which some texts were lower-cased.

    A copy's row is verified if its leaf and the original witness still lead to the original root.
    """
    docs = read_table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "lang", manifest.digest_of(*fields, "text").alias("leaf"), manifest.digest_of(*fields, copied).alias("copied_leaf")
    )
    checked = manifest.with_witnesses(leaves, more=["copied_leaf"]).withColumn("folded_root", manifest.fold("copied_leaf"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", manifest.witness_digest().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of 64 components in 16 clusters after three rounds, with the spread of each cluster and of all."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), clustering.quantize("embedding", scale=64, length=64).alias("vector")
    )
    assigned, centroids = clustering.cluster(vectors, clustering.first_by_hash(vectors, k=16, seed=1), rounds=3)
    assigned = materialize(assigned, "clusters")
    # One row per cluster: 16 at most.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    spread = clustering.centroid_table(spark, centroids).select(
        "cluster", F.lit(sum(inertia.values())).cast("long").alias("inertia"), digest.alias("centroid_sha256")
    ).join(spark.createDataFrame(list(inertia.items()), "cluster int, cluster_inertia long"), "cluster")
    return assigned.join(F.broadcast(spread), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    found = page_text.with_main_text(pages, page_text.default_model(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
