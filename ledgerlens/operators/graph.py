"""Account networks: connected components over flagged links and a bounded-hop
reachability search from fraud seeds.

Both are iterative DataFrame jobs.  Each round is a partial aggregate plus a
join, and the working edge set is written to the shared checkpoint folder
every round so lineage (and recovery after a lost executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _checkpointed(df: DataFrame) -> DataFrame:
    return materialize(df, "graph-round")


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest vertex of u's neighbourhood."""
    sym = _symmetric(edges)
    mins = sym.groupBy(F.col("u").alias("__u")).agg(F.min("v").alias("__m"))
    joined = sym.join(mins, F.col("u") == F.col("__u"))
    m = F.least(F.col("u"), F.col("__m"))
    # Duplicates are removed once, at the end of the round's small-star step.
    return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), m.alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges)
    smaller = sym.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy(F.col("u").alias("__u")).agg(F.min("v").alias("__m"))
    joined = smaller.join(mins, F.col("u") == F.col("__u"))
    to_min = joined.where(F.col("v") != F.col("__m")).select(F.col("v").alias("u"), F.col("__m").alias("v"))
    self_to_min = mins.select(F.col("__u").alias("u"), F.col("__m").alias("v"))
    return to_min.unionByName(self_to_min).distinct()


def connected_components(links: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """Undirected connected components: ``account, component_id, component_size``.

    ``component_id`` is the smallest account of the component (string order,
    i.e. UTF-8 bytes).  Alternating large-star and small-star rounds converge
    in a logarithmic number of rounds; the loop stops once the edges form
    stars around each component's smallest account, and raises if that has not
    happened after ``max_rounds``.
    """
    pairs = links.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    oriented = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    singles = links.select(F.col(src).alias("a")).unionByName(links.select(F.col(dst).alias("a"))).where(
        F.col("a").isNotNull()
    ).distinct()
    edges = _checkpointed(oriented)
    for _ in range(max_rounds):
        edges = _checkpointed(_small_star(_large_star(edges)))
        # Converged when every edge points at a root: no edge's target is another edge's source.
        parents = edges.select(F.col("v").alias("__p")).distinct()
        if parents.join(edges.select(F.col("u").alias("__p")), "__p", "left_semi").isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Converged edges form stars (vertex -> root); roots map to themselves.
    labels = edges.select(F.col("u").alias("account"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("account"), F.col("v").alias("component_id"))
    ).groupBy("account").agg(F.min("component_id").alias("component_id"))
    # Accounts whose only links are to themselves form components of one.
    labels = singles.join(labels, F.col("a") == F.col("account"), "left").select(
        F.col("a").alias("account"), F.coalesce(F.col("component_id"), F.col("a")).alias("component_id")
    )
    sizes = labels.groupBy(F.col("component_id").alias("__c")).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, F.col("component_id") == F.col("__c")).select("account", "component_id", "component_size")


def reachable_within(seeds: DataFrame, links: DataFrame, src: str, dst: str, max_hops: int = 3) -> DataFrame:
    """Shortest directed distance (0..max_hops) from any seed: ``account, hops``.

    Breadth-first: each hop joins the current frontier to the distinct links
    and removes accounts already reached.  Links are de-duplicated first, so a
    busy pair of accounts is one edge.
    """
    edges = links.select(F.col(src).alias("__from"), F.col(dst).alias("__to")).where(
        F.col("__from").isNotNull() & F.col("__to").isNotNull()
    ).distinct()
    edges = _checkpointed(edges)
    reached = _checkpointed(
        seeds.select(F.col(seeds.columns[0]).alias("account")).where(F.col("account").isNotNull()).distinct()
        .withColumn("hops", F.lit(0))
    )
    frontier = reached.select("account")
    for hop in range(1, max_hops + 1):
        step = frontier.join(edges, F.col("account") == F.col("__from")).select(F.col("__to").alias("account")).distinct()
        new = _checkpointed(step.join(reached.select("account"), "account", "left_anti"))
        if new.isEmpty():
            break
        reached = _checkpointed(reached.unionByName(new.withColumn("hops", F.lit(hop))))
        frontier = new
    return reached.select("account", F.col("hops").cast("int"))
