"""The Parquet lake: one folder per delivery batch, ``{root}/batch_year=Y``.

Batches are written in one pass with dynamic partition overwrite, which
replaces exactly the batch folders present in the input and leaves every
other batch alone; a rerun after a failed write replaces the folder again
rather than adding to it. The lake is always read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.area import SERVICE_AREA, ServiceArea, in_service_area
from tripkit.operators.clean import drop_identifiers, to_lake_columns, trips, with_calendar
from tripkit.operators.fact import conform
from tripkit.schemas import LAKE

# Columns stored in each batch file (the batch is the folder name).
LAKE_FILE = T.StructType([f for f in LAKE.fields if f.name != "batch_year"])
LAKE_READ = T.StructType(LAKE_FILE.fields + [T.StructField("batch_year", T.IntegerType())])


def batch_path(root: str, year: int) -> str:
    """Folder of one batch."""
    return f"{root.rstrip('/')}/batch_year={int(year)}"


def write_batches(rows: DataFrame, root: str, files: int | None = None) -> None:
    """Replace the lake folders of the batches in ``rows`` with their rows.

    ``files`` set to N spreads the rows over N tasks, each of which writes one
    file per batch.
    """
    out = rows
    if files is not None:
        out = rows.repartition(int(files))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_year")
        .parquet(root)
    )


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """All lake batches with the declared column list, never inferred."""
    df = spark.read.schema(LAKE_READ).option("basePath", root).parquet(root)
    return df.select(*LAKE.fieldNames())


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a lake that keeps each archive in a folder of its own, with ``archive``."""
    schema = T.StructType([*LAKE_READ.fields, T.StructField("archive", T.StringType())])
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def read_batch(spark: SparkSession, root: str, year: int) -> DataFrame:
    """One batch folder with the declared file schema."""
    return spark.read.schema(LAKE_FILE).parquet(batch_path(root, year)).withColumn(
        "batch_year", F.lit(int(year)).cast("int")
    )


def conformed_lake(spark: SparkSession, root: str) -> DataFrame:
    """All batches as the 16 declared columns plus ``batch_year`` from the folder."""
    return conform(read_lake(spark, root), keep=("batch_year",))


def register_external(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare a batch folder as a 16-column temporary view (no copy).

    The view reads the Parquet files in place with the declared file schema
    and presents the declared column types.
    """
    ext = conform(spark.read.schema(LAKE_FILE).parquet(path))
    ext.createOrReplaceTempView(name)
    return spark.table(name)


def ingest(
    legacy: DataFrame,
    modern: DataFrame,
    root: str,
    years: list[int],
    box: ServiceArea = SERVICE_AREA,
    files: int | None = None,
) -> dict[int, dict[str, int]]:
    """Clean both feeds' rows of ``years`` into the lake; return the area audit."""
    return ingest_rows(trips(legacy, modern), root, years, box, files)


def ingest_rows(
    rows: DataFrame,
    root: str,
    years: list[int],
    box: ServiceArea = SERVICE_AREA,
    files: int | None = None,
) -> dict[int, dict[str, int]]:
    """Clean renamed trip rows of ``years`` into the lake; return the area audit.

    One pass: rows are counted per batch before and after the area filter by
    observed metrics while the write runs, so the input is scanned once (not
    once per count and once more to write). Returns, per batch year,
    ``rows_read``, ``rows_kept`` and ``rows_dropped``. Without ``years`` the lake
    stays as it is, or is created empty.
    """
    years = sorted(int(y) for y in years)
    if not years:
        rows.sparkSession.createDataFrame([], LAKE_READ).write.mode("append").partitionBy("batch_year").parquet(root)
        return {}
    picked = rows.filter(F.col("batch_year").isin(years))
    before = Observation("rows_read")
    after = Observation("rows_kept")
    counts = [F.count_if(F.col("batch_year") == y).alias(str(y)) for y in years]
    observed = with_calendar(picked).observe(before, *counts)
    kept = observed.filter(in_service_area(box)).observe(after, *counts)
    write_batches(to_lake_columns(drop_identifiers(kept)), root, files)
    read, kept_n = before.get, after.get
    for year in years:
        if not kept_n[str(year)]:  # the write replaced only folders of batches with rows
            rows.sparkSession.createDataFrame([], LAKE_FILE).write.mode("overwrite").parquet(batch_path(root, year))
    return {
        y: {
            "rows_read": int(read[str(y)]),
            "rows_kept": int(kept_n[str(y)]),
            "rows_dropped": int(read[str(y)]) - int(kept_n[str(y)]),
        }
        for y in years
    }


AUDIT = T.StructType(
    [
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
    ]
)


def write_audit(spark: SparkSession, audit: dict[int, dict[str, int]], path: str) -> None:
    """Store the per-batch area audit (one row per batch year) as a table."""
    rows = [(y, a["rows_read"], a["rows_kept"], a["rows_dropped"]) for y, a in sorted(audit.items())]
    spark.createDataFrame(rows, AUDIT).write.mode("overwrite").parquet(path)


def batch_years(*tables: DataFrame) -> list[int]:
    """Distinct non-NULL batch years of the feeds, ascending.

    The result has one value per delivery year, so collecting it is bounded.
    """
    years = None
    for t in tables:
        y = t.select("batch_year")
        years = y if years is None else years.union(y)
    rows = years.filter(F.col("batch_year").isNotNull()).distinct().collect()
    return sorted(int(r[0]) for r in rows)
