"""Lake jobs: clean the trip feeds into per-batch Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans.shared_sql import KEPT_SQL
from tripkit.session import is_written, read_trip_tables, run_folder
from tripkit.sources import lake


def build_lake(spark: SparkSession, tables_dir: str, root: str) -> dict[int, dict[str, int]]:
    """Ingest every batch year of the trip tables into the lake at ``root``.

    The area filter's counts per batch are stored next to the lake, in
    ``{root}_audit``.
    """
    legacy, modern = read_trip_tables(spark, tables_dir)
    audit = lake.ingest(legacy, modern, root, lake.batch_years(legacy, modern))
    lake.write_audit(spark, audit, f"{root}_audit")
    return audit


def ingest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every batch year into a fresh lake and return the lake's rows.

    Each batch folder is replaced as a whole; the area filter's counts per
    batch are recorded while the lake is written (see ``lake.ingest``).
    """
    root = run_folder(spark, "lake")
    build_lake(spark, tables_dir, root)
    return lake.read_lake(spark, root)


INGEST_YEAR_SQL = KEPT_SQL + """
SELECT batch_year, tripduration, started_at, ended_at, start_station_name, start_lat, start_lng,
       end_station_name, end_lat, end_lng, usertype, birth_year, gender, year, month, rideable_type, member_casual
FROM kept"""


def lake_conformed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lake batches as the 16 declared columns and types, plus the batch."""
    root = run_folder(spark, "lake")
    build_lake(spark, tables_dir, root)
    return lake.conformed_lake(spark, root)


LAKE_CONFORMED_VIEW_SQL = KEPT_SQL + """
SELECT CAST(tripduration AS DECIMAL(38, 9)) AS tripduration, started_at, ended_at, start_station_name,
       start_lat, start_lng, end_station_name, end_lat, end_lng, usertype,
       CAST(birth_year AS BIGINT) AS birth_year, CAST(gender AS BIGINT) AS gender,
       CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, rideable_type, member_casual, batch_year
FROM kept"""


def compact_lake(spark: SparkSession, root: str, years: list[int], staging: str) -> None:
    """Rewrite each listed batch folder as exactly one Parquet file.

    Each batch is first copied to ``staging`` by many tasks and the folder is then
    replaced from the copy by a single one; other batch folders are not touched.
    That one task reads the copy's files themselves, without a shuffle, so the
    copy is sorted by stations and compressed well to leave it little to read.
    ``staging`` belongs to one compaction: after a stop, call again with the
    same folder, and batches whose copy is complete are restored from it.
    """
    for year in years:
        copy = f"{staging.rstrip('/')}/batch_year={int(year)}"
        if not is_written(spark, copy):
            batch = spark.read.schema(lake.LAKE_FILE).parquet(lake.batch_path(root, year))
            alike = batch.sortWithinPartitions("start_station_name", "end_station_name", "started_at")
            alike.write.mode("overwrite").option("compression", "zstd").parquet(copy)
        rows = spark.read.schema(lake.LAKE_FILE).parquet(copy)
        rows.coalesce(1).write.mode("overwrite").parquet(lake.batch_path(root, year))


def compact_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lake, rewrite each batch folder as one file, return its rows."""
    root = run_folder(spark, "lake")
    audit = build_lake(spark, tables_dir, root)
    compact_lake(spark, root, sorted(audit), run_folder(spark, "lake-compaction"))
    return lake.read_lake(spark, root)


COMPACT_BATCH_SQL = INGEST_YEAR_SQL
