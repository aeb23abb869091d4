"""Session settings and working storage shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripkit.schemas import LEGACY_TABLE, MODERN_TABLE

TRIP_TABLES = ("legacy_trips", "modern_trips")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times are wall-clock values stored as UTC instants. Reading them in
    any other zone would shift hours, months and start dates (and skip the
    hour of a daylight-saving change), so every job calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    All intermediate tables, landing folders and streaming checkpoints live
    below it, so they survive the loss of an executor and are visible to every
    node of a cluster. The setting is read from the session, never invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running tripkit jobs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tripkit/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a table below the checkpoint root and read it from there."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Parquet write to ``folder`` ran to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_trip_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The parsed legacy-layout and modern-layout trip tables, with declared schemas.

    Declaring the schema skips the footer-reading job that schema inference
    would run, and pins the column types the cleaning rules expect.
    """
    use_utc(spark)
    base = tables_dir.rstrip("/")
    legacy = spark.read.schema(LEGACY_TABLE).parquet(f"{base}/legacy_trips.parquet")
    modern = spark.read.schema(MODERN_TABLE).parquet(f"{base}/modern_trips.parquet")
    return legacy, modern
