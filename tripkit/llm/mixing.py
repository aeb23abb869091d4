"""Mix sources to target weights, with a limit on how often a source may repeat.

Targets come from water-filling: each source gets its weight's share of the
words, sources above their limit are clamped, and the excess is shared by weight
among the others until none is above. Whole repetitions take every document of a
source; the fraction left takes documents in a seeded random order until it is
filled, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.tables import WORD, documents, keep, small_side, word_count

SEED = 17
IN_LAST_CELL = "coalesce(cell = end_cell, false)"


def fill(sources: DataFrame, epochs: int) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Sources are clamped in the order of limit by weight. All up to the last one
    whose share of what the clamped ones leave exceeds its limit are clamped;
    the others share the rest by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = epochs * F.col("source_size")
    clamped_before = F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_before = F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - clamped_before) / (F.sum("weight").over(everything) - weight_before)
    ranked = sources.withColumn("level", level).withColumn("clamped", F.col("level") * F.col("weight") > limit)
    rest = F.max(F.when(~F.col("clamped"), F.struct(-F.col("source_size") / F.col("weight"), "level"))).over(everything)
    return ranked.withColumn("target", F.when(F.col("clamped"), limit.cast("double")).otherwise(rest["level"] * F.col("weight"))).drop("level", "clamped")


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("plan_source"))


def _cell(seed: int) -> Column:
    """A document's place in the random order, by its id: one of 65,536 cells."""
    return F.pmod(F.shiftright(F.xxhash64(F.lit(seed), "doc_id"), 8), F.lit(256)) * 256 + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(256))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _cell(seed).alias("cell")))


def _plan(sized: DataFrame, weights: tuple[int, ...], epochs: int) -> DataFrame:
    """One row per source: its target, its whole repetitions, and the cell where its fraction ends."""
    halves = {"high": F.expr("cell div 256"), "low": F.col("cell") % 256}
    cells = keep(sized.withColumns(halves).groupBy("source", "high", "low").agg(F.sum("size").alias("words")))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    totals = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = fill(totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))), epochs)
    times = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(epochs)))).otherwise(0.0)
    planned = (
        targets.withColumn("whole", F.floor(times))
        .withColumn("fraction", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
        .drop("weight")
        .withColumnRenamed("source", "plan_source")
    )

    # The cell of the random order in which each source's fraction ends.
    highs = cells.groupBy("source", "high").agg(F.sum("words").alias("words"))
    up_to_high = Window.partitionBy("source").orderBy("high")
    reached = highs.withColumn("before", F.sum("words").over(up_to_high) - F.col("words")).join(planned, _same_source())
    in_high = reached.where("fraction > before and fraction <= before + words").select("source", "high", "before", "fraction")
    lows = (
        small_side(in_high)
        .withColumnsRenamed({"source": "cut_source", "high": "cut_high"})
        .join(cells, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("high") == F.col("cut_high")))
    )
    up_to_low = F.sum("words").over(Window.partitionBy("source").orderBy("low"))
    ends = (
        lows.withColumn("before", F.col("before") + up_to_low - F.col("words"))
        .where("fraction > before and fraction <= before + words")
        .select(F.col("source").alias("end_source"), (F.col("high") * 256 + F.col("low")).alias("end_cell"), "before")
    )
    return keep(planned.join(ends, F.col("plan_source").eqNullSafe(F.col("end_source")), "left").drop("end_source"))


def _fill_up(ending: DataFrame) -> DataFrame:
    """Add ``part`` to the documents of the cells where fractions end: each is taken until its source's fraction is full."""
    filled = F.sum("size").over(Window.partitionBy("source").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return ending.withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("fraction") - F.col("before") - filled)))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = SEED) -> DataFrame:
    """Words that the mix takes of every document.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's), ``whole`` (times the whole document is taken), ``part`` (words
    of one more, partial repetition) and ``taken`` (words, repeats counted).
    Sources in code point order, NULL last as a source of its own, take the
    weights in turn. Empty and NULL texts have size 0 and are never taken.
    Repeated rows count each for themselves.
    """
    sized = _sized(docs, seed)
    placed = sized.join(small_side(_plan(sized, weights, epochs)), _same_source())
    others = placed.where(f"not {IN_LAST_CELL}").withColumn("part", F.when(F.col("cell") < F.col("end_cell"), F.col("size")).otherwise(0))
    return others.unionByName(_fill_up(placed.where(IN_LAST_CELL))).select(
        "doc_id", "source", "size", "source_size", "target", "whole", "part", (F.col("whole") * F.col("size") + F.col("part")).alias("taken")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of every document."""
    return mix(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = SEED) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Texts are not cut: a partial repetition counts as a whole one from half of the
    document on. Documents without words have no place in the mix. Each row is placed by
    its id and source alone, so texts stay where they are; only those of the cells where
    a fraction ends are sorted.
    """
    rows = docs.select("doc_id", "source", _cell(seed).alias("cell"), F.struct(*docs.columns).alias("row"))
    placed = rows.where(F.col("row.text").rlike(WORD)).join(small_side(_plan(_sized(docs, seed), weights, epochs)), _same_source())
    others = placed.where(f"not {IN_LAST_CELL}").withColumn("times", F.col("whole") + F.coalesce(F.col("cell") < F.col("end_cell"), F.lit(False)).cast("int"))
    ending = _fill_up(placed.where(IN_LAST_CELL).withColumn("size", word_count(F.col("row.text"))))
    ending = ending.withColumn("times", F.col("whole") + (2 * F.col("part") >= F.col("size")).cast("int"))
    taken = others.select("row", "times").union(ending.select("row", "times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
