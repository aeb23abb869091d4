"""Trip feeds as streams: continuous ingest, fact upsert and running counts.

The cleaning rules are the batch ones (``tripkit.operators.clean``) applied
to streaming DataFrames. Every query keeps its progress (and aggregation
state) in a checkpoint folder, so a restart resumes without loss or
duplicates:

- the lake is written by the Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once;
- the fact upsert is an insert-only merge per micro-batch, so replaying a
  micro-batch after a failure inserts nothing;
- running counts are aggregations in complete mode, rewritten as a whole
  table after every micro-batch.

Running counts keep no watermark: late trips are still counted, which the
live views require. Their state is bounded by the number of groups (months,
hours, stations, batches), not by the number of trips.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tripkit.functions.area import SERVICE_AREA, ServiceArea, in_service_area, kept_flag
from tripkit.operators.clean import drop_identifiers, to_lake_columns, trips, with_calendar
from tripkit.operators.fact import stage
from tripkit.schemas import LEGACY_TABLE, MODERN_TABLE
from tripkit.session import use_utc
from tripkit.sources import warehouse


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Parquet files and folders of them in ``folder`` that match ``pattern``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def feed_streams(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The legacy and modern trip tables of ``tables_dir`` read as streams."""
    use_utc(spark)
    legacy = table_stream(spark, tables_dir, LEGACY_TABLE, "legacy_trips*.parquet", max_files)
    modern = table_stream(spark, tables_dir, MODERN_TABLE, "modern_trips*.parquet", max_files)
    return legacy, modern


def kept_stream(legacy: DataFrame, modern: DataFrame, box: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Renamed, dated and area-filtered trips of both streams, repeats kept."""
    return with_calendar(trips(legacy, modern)).filter(in_service_area(box))


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


class AreaAudit(StreamingQueryListener):
    """Keeps the area filter's counts of every micro-batch of one query."""

    def __init__(self):
        self.batches: dict[int, dict] = {}
        self.ended: set[str] = set()
        self.news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get("area_audit")
        if metrics:
            read, kept = int(metrics["rows_read"]), int(metrics["rows_kept"])
            batch = event.progress.batchId
            self.batches[batch] = {"micro_batch": batch, "rows_read": read, "rows_kept": kept, "rows_dropped": read - kept}

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def complete(self, query: StreamingQuery) -> list[dict]:
        """The counts in the order of micro-batches, once the ended query's last event is in."""
        with self.news:
            if not self.news.wait_for(lambda: str(query.runId) in self.ended, timeout=60):
                raise RuntimeError("the end of the streaming query was not reported")
        return [self.batches[k] for k in sorted(self.batches)]


def ingest_stream(
    legacy: DataFrame, modern: DataFrame, lake_root: str, checkpoint: str, box: ServiceArea = SERVICE_AREA
) -> list[dict]:
    """Append cleaned trips to the lake as files land; return per-micro-batch audit.

    The lake is partitioned by ``batch_year`` like the batch lake. Rows read
    and kept by the area filter are observed metrics of each micro-batch, so
    they cost no extra pass; the returned list holds one entry per
    micro-batch that read rows.
    """
    rows = with_calendar(trips(legacy, modern)).observe(
        "area_audit", F.count(F.lit(1)).alias("rows_read"), F.count_if(kept_flag(box)).alias("rows_kept")
    )
    out = to_lake_columns(drop_identifiers(rows.filter(in_service_area(box))))
    audit = AreaAudit()
    streams = out.sparkSession.streams
    streams.addListener(audit)
    try:
        query = (
            out.writeStream.format("parquet")
            .partitionBy("batch_year")
            .option("path", lake_root)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        return audit.complete(_finish(query))
    finally:
        streams.removeListener(audit)


def upsert_stream(spark: SparkSession, lake_rows: DataFrame, table: str, checkpoint: str) -> None:
    """Merge a stream of cleaned trips into the fact table, insert-only.

    Each micro-batch is staged with its row key, reduced to one row per key,
    and appended where the table lacks the key. Because arrival splits vary,
    copies are removed everywhere, so the table ends with one row per key;
    replaying a micro-batch after a failure inserts nothing.
    """
    warehouse.ensure_fact_table(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            warehouse.append_new(batch.sparkSession, table, stage(batch), dedupe=True, measure=False)
        finally:
            batch.unpersist()

    query = (
        lake_rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def running_table(spark: SparkSession, aggregated: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep a streaming aggregation's current result as a Parquet table.

    The aggregation runs in complete mode with its state checkpointed; after
    each micro-batch the whole (small) result replaces the table, so
    replaying a micro-batch rewrites the same table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    # Appending no rows creates the table before the first micro-batch and keeps it on a restart.
    spark.createDataFrame([], aggregated.schema).write.mode("append").parquet(out)

    query = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return spark.read.schema(aggregated.schema).parquet(out)


def monthly_counts(kept: DataFrame) -> DataFrame:
    """Running trips per calendar year and month."""
    return kept.filter(F.col("started_at").isNotNull()).groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))


def hourly_starts(kept: DataFrame) -> DataFrame:
    """Running trip starts per one-hour event-time window."""
    return (
        kept.filter(F.col("started_at").isNotNull())
        .groupBy(F.window("started_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("w.start").alias("window_start"), "trips")
    )


def station_departures(kept: DataFrame) -> DataFrame:
    """Running departures per start station name."""
    return (
        kept.filter(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def filter_audit(legacy: DataFrame, modern: DataFrame, box: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Running rows read, kept and dropped by the area filter per batch."""
    return (
        trips(legacy, modern)
        .groupBy("batch_year")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(kept_flag(box)).alias("rows_kept"))
        .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
    )
