"""Helpers shared by the corpus operators: table access, bounded broadcasts, even batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import read_table, run_folder

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")


def pass_small_batches(spark: SparkSession, most: str = "4m") -> None:
    """Hand texts to Python in batches of ``most`` bytes, so that many rows of long texts don't fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared checkpoint folder, and read it."""
    folder = run_folder(df.sparkSession, "kept")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, most: int = 50_000, items: str | None = None) -> DataFrame:
    """Mark ``df`` for a broadcast join if it holds at most ``most`` rows; else leave the join to Spark.

    For rows that hold an array, ``items`` names it, and its elements count instead.
    """
    held = df.agg(F.coalesce(F.sum(F.size(items)), F.lit(0))).first()[0] if items else df.limit(most + 1).count()
    return F.broadcast(df) if held <= most else df


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold about ``most_bytes``.

    A slice has at least one row, so a single longer text is a slice of its own. After
    each batch, memory that Arrow keeps for later goes back to the system.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + (length or 0) > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length or 1
        if start < len(lengths):
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()
