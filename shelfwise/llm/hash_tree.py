"""Sharding by a weighted hash tree.

Shards are leaves of a tree of regions, racks and shards. Every shard draws
``-ln(u) / weight``, with ``u`` hashed from the key and the shard's number, so the
smallest draw falls to a shard in proportion to its weight. The draw of a rack or
region is the smallest one below it; a key walks down from the root to the child
with the smallest draw on each level.

So a subtree's draw changes only with the weights in it. When the weight of one
shard changes, keys move only into or out of that shard, and when a shard is
added, only into the new one, wherever it stands in the tree.

Only column expressions are used. Rows with a null key share one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep, read

#: Rows in a block that is numbered at once, over all shards, on average.
ROWS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class Shard:
    """A leaf: its number, the names of its region and rack, and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` leaves of weight 1, spread over racks and regions in order."""
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    per_rack = -(-shards // racks)
    return [
        Shard(i, f"region-{i // per_rack // racks_per_region}", f"rack-{i // per_rack}") for i in range(shards)
    ]


def grow(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in the last rack. Keys move only into the new shard."""
    last = tree[-1]
    return [*tree, Shard(max(s.number for s in tree) + 1, last.region, last.rack, weight)]


def path_of(key: Column, tree: list[Shard]) -> Column:
    """The region, rack and number (``shard``) that a key reaches in a tree whose weights are positive."""
    if not tree or any(s.weight <= 0 for s in tree):
        raise ValueError("a tree needs shards, all with positive weights")
    if len({s.number for s in tree}) < len(tree):
        raise ValueError("shard numbers must differ")
    regions: dict[str, dict[str, list[Shard]]] = {}
    for s in tree:
        regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)

    def draw(shard: Column) -> Column:
        # 52 bits of the hash, centred so that the logarithm is finite
        u = (F.shiftrightunsigned(F.xxhash64(key, shard["number"]), 12).cast("double") + 0.5) / F.lit(2.0**52)
        return F.struct((-F.log(u) / shard["weight"]).alias("draw"), shard["number"].alias("shard"))

    def first(children: dict[str, Column], name: str) -> Column:
        """The smallest draw of some subtrees, with the way to it."""
        best = [F.struct(x["draw"].alias("draw"), F.struct(F.lit(n).alias(name), x["below"].alias("below")).alias("below")) for n, x in children.items()]
        return F.array_min(F.array(*best))

    def rack(shards: list[Shard]) -> Column:
        leaves = F.array(*[F.struct(F.lit(s.number).alias("number"), F.lit(float(s.weight)).alias("weight")) for s in shards])
        best = F.array_min(F.transform(leaves, draw))
        return F.struct(best["draw"].alias("draw"), best["shard"].alias("below"))

    way = first({region: first({name: rack(shards) for name, shards in racks.items()}, "rack") for region, racks in regions.items()}, "region")["below"]
    return F.struct(way["region"].alias("region"), way["below"]["rack"].alias("rack"), way["below"]["below"].alias("shard"))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key."""
    return path_of(key, tree)["shard"]


def number_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are cut into hashed blocks whose number follows the row count, and the
    sizes of the blocks before it give each block its first slot, so no task
    ever orders a whole shard. ``rows`` is read three times and should be a
    narrow stored table. Rows with equal keys share a block, in any order.
    """
    blocks = -(-rows.count() // ROWS_PER_BLOCK) + 1
    placed = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("slots"), F.col(key)), F.lit(blocks)))
    before = W.partitionBy(shard).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        placed.groupBy(shard, "_block")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(W.partitionBy(shard, "_block").orderBy(key)) - 1
    return (
        placed.withColumn("_place", within)
        .join(starts, [shard, "_block"])
        .withColumn(slot, F.col("_start") + F.col("_place"))
        .drop("_block", "_start", "_place")
    )


def write_shards(rows: DataFrame, tree: list[Shard], key: str, path: str) -> None:
    """Write whole rows to one folder per shard, ``_shard=<number>``."""
    placed = rows.withColumn("_shard", shard_of(F.col(key), tree))
    placed.write.partitionBy("_shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, and its shard after growth by one.

    The id and the tree alone decide the shard (``law`` is ``key``), so equal
    texts may lie in different shards. ``size`` is the UTF-8 length plus 1; a
    null text counts as empty.
    """
    tree = even_tree(shards)
    key, text = F.col("doc_id"), F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, even_tree(shards + 1)).alias("grown_shard"),
    )
    numbered = number_slots(keep(rows, "shard_documents"), "shard", "doc_id")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
