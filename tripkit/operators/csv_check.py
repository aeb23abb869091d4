"""Check trip CSV files against the layout they are read with.

Each line is parsed twice, as text and with the declared types, by the parser and
the options that the trip reader uses; a cell that only the text keeps is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.names import base_name
from tripkit.schemas import LEGACY_CSV, MODERN_CSV
from tripkit.sources.trip_csv import PARSING

LAYOUTS = {"legacy": LEGACY_CSV, "modern": MODERN_CSV}
#: Added to a line as its last cell, to see how many cells come before.
END = "\u0001"


def header_layout(line: str) -> Column:
    """The layout whose column names a header line holds, in order; spelling of names aside."""
    names = F.lower(F.translate(line, '"_ \t\r\ufeff', ""))
    found = F.lit("unknown")
    for layout, schema in LAYOUTS.items():
        found = F.when(names == ",".join(schema.fieldNames()).replace("_", ""), layout).otherwise(found)
    return found


def check_lines(lines: DataFrame, layout: str) -> DataFrame:
    """``short``, ``lost_starts`` and ``lost_cells`` of each line (column ``value``), read in ``layout``."""
    schema = LAYOUTS[layout]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    parsed = lines.withColumns(
        {
            "typed": F.from_csv("value", schema.simpleString()[7:-1].replace(":", " "), PARSING),
            "text": F.from_csv("value", text.simpleString()[7:-1].replace(":", " "), PARSING),
            "ended": F.from_csv(F.concat("value", F.lit(f",{END}")), text.simpleString()[7:-1].replace(":", " "), PARSING),
        }
    )
    lost = {f.name: (F.col(f"text.{f.name}").isNotNull() & F.col(f"typed.{f.name}").isNull()).cast("int") for f in schema if f.dataType != T.StringType()}
    start = "starttime" if layout == "legacy" else "started_at"
    *before, last = schema.fieldNames()
    # In a line with an open quote the mark is the end of the last cell.
    short = F.coalesce(F.col(f"ended.{last}") == END, F.lit(False))
    for name in before:
        short |= F.coalesce(F.col(f"ended.{name}").endswith(END), F.lit(False))
    return parsed.select(*lines.columns, short.cast("int").alias("short"), lost[start].alias("lost_starts"), sum(lost.values()).alias("lost_cells"))


def check_files(spark: SparkSession, paths: str, layout: str) -> DataFrame:
    """One row for each CSV file in ``paths`` that has a line, by its base name ``file``.

    The first line that isn't empty is the header; lines are counted after it,
    empty ones left out. A file may be read by many tasks.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text(paths)
    placed = lines.select(
        base_name(F.col("_metadata.file_path")).alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("place"),
        "value",
    ).where(F.trim(F.translate("value", "\t\r", "  ")) != "")
    sums = ("short", "lost_starts", "lost_cells")
    first = F.min(F.struct("place", header_layout("value").alias("header_as"), *sums)).alias("first")
    per_file = check_lines(placed, layout).groupBy("file").agg(first, F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in sums))
    return per_file.select("file", "first.header_as", (F.col("n") - 1).alias("rows"), *((F.col(c) - F.col(f"first.{c}")).alias(c) for c in sums))
