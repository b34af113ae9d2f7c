"""Place keyed rows on shards by descending a weighted tree of regions, racks and shards.

At every level each child draws an exponential variate from a hash of the key and the child's own
name, scaled by the child's weight, and the smallest draw wins.  A child is chosen with a
probability in proportion to its weight, and a changed weight moves keys only into or out of the
subtree it belongs to.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 4096


@dataclass(frozen=True)
class Shard:
    id: int
    weight: float = 1.0


@dataclass(frozen=True)
class Rack:
    name: str
    shards: tuple[Shard, ...]

    @property
    def weight(self) -> float:
        return sum(s.weight for s in self.shards)


@dataclass(frozen=True)
class Region:
    name: str
    racks: tuple[Rack, ...]

    @property
    def weight(self) -> float:
        return sum(r.weight for r in self.racks)


@dataclass(frozen=True)
class Cluster:
    regions: tuple[Region, ...]


def even_cluster(regions: int, racks: int, shards: int) -> Cluster:
    """Equal weights everywhere; shards are numbered from 0 in tree order."""
    return Cluster(tuple(
        Region(f"region{a}", tuple(
            Rack(f"region{a}/rack{b}", tuple(Shard((a * racks + b) * shards + c) for c in range(shards)))
            for b in range(racks)
        ))
        for a in range(regions)
    ))


def add_region_shard(cluster: Cluster, weight: float = 1.0) -> Cluster:
    """One more shard in a region of its own, so keys that move all move to the new shard."""
    new = 1 + max((s.id for g in cluster.regions for r in g.racks for s in r.shards), default=-1)
    name = f"region-of-{new}"
    return replace(cluster, regions=(*cluster.regions, Region(name, (Rack(f"{name}/rack", (Shard(new, weight),)),))))


def _lowest_draw(key: Column, children: Column) -> Column:
    """The child with the smallest weighted draw; equal draws go to the smaller name."""

    def draw(child: Column) -> Column:
        # 53 hash bits give a double strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["name"].alias("name"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def _node(name: str, weight: float, *more: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), *more)


def shard_of(key: Column, cluster: Cluster) -> Column:
    """The shard id (int) of a key.  Children without weight receive nothing; a null key is a key like others."""
    tree = F.array(*[
        _node(g.name, g.weight, F.array(*[
            _node(r.name, r.weight, F.array(*[
                _node(f"shard{s.id}", s.weight, F.lit(s.id).alias("id")) for s in r.shards if s.weight > 0
            ]).alias("shards")) for r in g.racks if r.weight > 0
        ]).alias("racks")) for g in cluster.regions if g.weight > 0
    ])
    region = _lowest_draw(key, tree)
    return _lowest_draw(key, _lowest_draw(key, region["racks"])["shards"])["id"]


def with_slots(placed: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in hash-bucket and key order.

    Counts per bucket give each bucket its first slot, so no task orders a whole shard.  The table
    of counts holds ``SLOT_BUCKETS`` rows per shard at most, however many rows there are.
    """
    bucketed = placed.withColumn("__bucket", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        bucketed.groupBy(shard, "__bucket").agg(F.count(F.lit(1)).alias("__rows"))
        .select(shard, "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__first"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "__bucket").orderBy(key))
    return (
        bucketed.withColumn("__within", within)
        .join(F.broadcast(first), [shard, "__bucket"])
        .withColumn(slot, F.col("__first") + F.col("__within") - 1)
        .drop("__bucket", "__within", "__first")
    )
