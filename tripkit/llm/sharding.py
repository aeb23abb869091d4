"""Assign rows to storage shards by weighted hash draws down a region, rack and shard tree.

At each level every child draws ``-ln(u) / weight`` from a hash of the row's key
and the child's name, and the smallest draw wins, so a child wins in proportion
to its weight. A draw depends on nothing but key, name and weight: changing a
weight moves rows only into or out of the subtrees whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.tables import documents


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` racks to a region."""
    return [Shard(f"region{n // (per_rack * racks)}", f"rack{n // per_rack}", n) for n in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own: rows move only into that shard."""
    new = max(s.shard for s in tree) + 1
    return [*tree, Shard(f"region-of-{new}", f"rack-of-{new}", new, weight)]


def _winner(key: Column, children: Column) -> Column:
    """Name of the child with the smallest weighted draw, of an array of (name, weight)."""

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def _nodes(children: dict[str, float]) -> Column:
    """Literal array of (name, weight)."""
    return F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")) for name, weight in sorted(children.items())))


def _below(chosen: Column, levels: dict[str, dict[str, float]]) -> Column:
    """The children of the node named by ``chosen``."""
    return F.element_at(F.create_map(*(x for name, children in sorted(levels.items()) for x in (F.lit(name), _nodes(children)))), chosen)


def assign_shard(df: DataFrame, key: str, tree: list[Shard], into: str) -> DataFrame:
    """Add the column ``into``: the shard of each row, decided by ``key`` and the tree alone.

    Rows with a NULL key share one shard. Shards of weight 0 get no row.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight > 0:
            rack = f"{s.region}/{s.rack}"
            regions[s.region] = regions.get(s.region, 0) + s.weight
            racks.setdefault(s.region, {})[rack] = racks.get(s.region, {}).get(rack, 0) + s.weight
            shards.setdefault(rack, {})[str(s.shard)] = s.weight
    k = F.col(key)
    region = _winner(k, _nodes(regions))
    rack = _winner(k, _below(region, racks))
    return df.withColumn(into, _winner(k, _below(rack, shards)).cast("int"))


def add_slots(df: DataFrame, key: str, groups: int = 256) -> DataFrame:
    """Add ``slot``: each row's place in its ``shard``, from 0 without gaps.

    Rows are numbered inside small hash groups of a shard, behind the rows of the
    groups before; no task sorts a whole shard. The offsets have at most
    ``groups`` rows a shard, so they are broadcast.
    """
    grouped = df.withColumn("slot__group", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("slot__group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        grouped.groupBy("shard", "slot__group")
        .agg(F.count("*").alias("rows"))
        .select("shard", "slot__group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("slot__offset"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "slot__group").orderBy(key)) - 1
    return (
        grouped.withColumn("slot__place", place)
        .join(F.broadcast(offsets), ["shard", "slot__group"])
        .withColumn("slot", F.col("slot__offset") + F.col("slot__place"))
        .drop("slot__group", "slot__offset", "slot__place")
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, and its shard once one more is added.

    Documents with a NULL text have size 1 and the checksum of an empty text.
    """
    tree = even_tree(shards)
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shard(assign_shard(rows, "doc_id", tree, "shard"), "doc_id", with_new_region(tree), "grown_shard")
    return add_slots(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
