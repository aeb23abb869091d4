"""Station network analytics as iterative DataFrame jobs.

Stations are nodes and trips are edges. Both algorithms keep one row per
node and one row per distinct route, iterate with joins and grouped
aggregations, and cut the lineage with reliable checkpoints (written below
``spark.checkpoint.dir``) so a lost executor recomputes at most the rounds
since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_pairs(fact: DataFrame) -> DataFrame:
    """Trips per (start name, end name), NULL names included, checkpointed.

    One grouped pass over the trips; nodes and edges of both algorithms are
    derived from this table, whose size is bounded by the station pairs
    rather than the trips.
    """
    return (
        fact.groupBy(F.col("start_station_name").alias("src"), F.col("end_station_name").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
        .checkpoint(eager=True)
    )


def station_nodes(pairs: DataFrame) -> DataFrame:
    """Distinct non-NULL start and end station names, as ``node``."""
    starts = pairs.select(F.col("src").alias("node"))
    ends = pairs.select(F.col("dst").alias("node"))
    return starts.union(ends).filter(F.col("node").isNotNull()).distinct()


def route_weights(pairs: DataFrame) -> DataFrame:
    """Trips per directed route (``src``, ``dst``), both names non-NULL."""
    return pairs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def component_labels(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns ``a`` and ``b``): ``node`` and ``label``, its component's smallest node.

    Alternates two steps that keep components as they are: every node hangs its
    larger neighbours under the smallest node it sees, then its smaller ones.
    The edges shrink to one star per component; the loop ends when a round
    changes nothing, after about the logarithm of the longest path. Each round
    is checkpointed.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while True:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("least").alias("low")).distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        others = hung.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = others.union(lowest).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("label")).union(roots)


def connected_components(fact: DataFrame) -> DataFrame:
    """Per station: ``component`` (smallest name in its component) and ``size``."""
    grouped = station_pairs(fact)
    labels = component_labels(route_weights(grouped).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    stations = station_nodes(grouped).join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = stations.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return stations.join(sizes, "label").select(F.col("node").alias("station"), F.col("label").alias("component"), "size")


def pagerank(fact: DataFrame, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """Trip-weighted PageRank of stations; ranks sum to 1.

    Every node starts at 1/N; each iteration a node passes its rank along
    its out-routes in proportion to their trips, the rank of nodes without
    out-routes is spread evenly over all nodes, and every node receives
    (1 - damping)/N plus ``damping`` times what reaches it. Each iteration is
    one job ending in a checkpoint of the new ranks, so the next iteration
    reads a small table instead of replaying the lineage.
    """
    grouped = station_pairs(fact)
    nodes = station_nodes(grouped).checkpoint(eager=True)
    n = nodes.count()
    routes = route_weights(grouped)
    out_weight = routes.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = routes.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(
        eager=True
    )
    sinks = nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left_anti").checkpoint(eager=True)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for _ in range(iterations):
        # Rank held by nodes without out-routes, as a scalar subquery over the
        # checkpointed ranks: it runs inside the same job as the iteration.
        dangling = ranks.join(sinks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        # Every node receives along its in-routes; the zero rows keep nodes without any.
        flows = shares.join(ranks.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("inflow")
        )
        received = flows.union(nodes.select("node", F.lit(0.0).alias("inflow")))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
        ranks = (
            received.groupBy("node")
            .agg((base + F.lit(damping) * F.sum("inflow")).alias("rank"))
            .checkpoint(eager=True)
        )
    return ranks.select(F.col("node").alias("station"), "rank")
