"""The fact table: date-partitioned Parquet, loaded by an insert-only merge.

A load stages one lake batch with its row key and appends the staged rows
whose key the table does not hold yet. Parquet tables have no MERGE, so the
merge is a left anti-join against the table's key column followed by an
append; reloading a batch therefore adds nothing. Only the table partitions
that can hold a matching key are scanned (see ``load_batch``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.fact import dedupe_repeated, dedupe_staged, fact_rows, key_day, merge_new, repeated_keys, stage
from tripkit.schemas import FACT, FACT_COLUMNS, FACT_COMMENTS, ddl
from tripkit.session import is_written, stored
from tripkit.sources.lake import batch_path, register_external

# Up to so many repeated keys are sent to every task (8 bytes each).
SENT_KEYS = 4_000_000


def ensure_fact_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the database and the empty fact table if absent.

    The table is partitioned by ``start_date`` (the date of ``started_at``),
    which is the grain of most reports and of the merge's partition pruning.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl(FACT, FACT_COMMENTS)}) "
        f"USING parquet PARTITIONED BY (start_date){where}"
    )


def stage_batch(spark: SparkSession, lake_root: str, year: int, view: str | None = None) -> DataFrame:
    """Staged rows of one lake batch: row key first, then the declared columns."""
    ext = register_external(spark, view or f"trips_batch_{int(year)}_ext", batch_path(lake_root, year))
    return stage(ext)


def candidate_days(staged: DataFrame) -> list:
    """Distinct dates under which a stored row sharing a staged key can sit.

    A key digests start text, end text and latitude joined without a
    separator, so a row with no start time can share a key with a row whose
    start equals its end. A stored row with an equal key therefore sits in
    the partition of ``coalesce(started_at, ended_at)`` of the staged row, or
    in the NULL partition. The list has one entry per calendar day present in
    the batch, so collecting it is bounded by the days a batch covers.
    """
    return [r[0] for r in staged.select(key_day().alias("d")).filter(F.col("d").isNotNull()).distinct().collect()]


def _partitions(spark: SparkSession, table: str, days: list) -> DataFrame:
    """Rows of the table in the given date partitions plus the NULL partition.

    The filter is on the partition column, so every other partition is
    pruned at planning time and its files are never opened, however
    scattered (or dirty) the batch's dates are.
    """
    target = spark.table(table)
    return target.filter(F.col("start_date").isin(days) | F.col("start_date").isNull())


def keys_that_can_match(spark: SparkSession, table: str, staged: DataFrame) -> DataFrame:
    """Row keys of the table partitions a staged key can collide with."""
    return _partitions(spark, table, candidate_days(staged)).select("unique_row_id")


def _one_per_key(new: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per key of ``new``, which are some of the ``staged`` rows.

    Where few keys of the batch repeat, only the rows with such keys are shuffled.
    """
    repeated = stored(repeated_keys(staged), "repeated-keys")
    return dedupe_repeated(new, repeated) if repeated.count() <= SENT_KEYS else dedupe_staged(new)


def _without_stored(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Staged rows whose key is not among the ``existing`` rows.

    Rows with equal keys lie on one day, so only days that the table holds are
    compared; rows of all other days pass without a shuffle.
    """
    held = [r[0] for r in existing.select(key_day().alias("d")).distinct().collect()]
    if not held:
        return staged
    dated = [d for d in held if d]
    compared = F.when(key_day().isNull(), F.lit(None in held)).otherwise(key_day().isin(dated))
    return staged.where(~compared).unionByName(merge_new(staged.where(compared), existing))


def _insert(rows: DataFrame, table: str, days: int) -> None:
    """Append rows of so many ``days``, each day in one file unless it is unusually busy.

    Days are dealt to far more partitions than there are days. AQE splits large
    partitions, and so seldom tears apart days that only share one.
    """
    rows.hint("rebalance", min(4 * days + 1, 2000), "start_date").write.insertInto(table)


def append_new(
    spark: SparkSession, table: str, staged: DataFrame, dedupe: bool = False, measure: bool = True, journal: str | None = None
) -> int | None:
    """Insert-only merge of ``staged`` into ``table``; returns rows inserted.

    With ``dedupe`` only one row per key of the batch goes in. Rows are
    rebalanced by ``start_date`` before the write, so most date partitions
    get one file while AQE splits an unusually busy date across tasks.
    With ``measure`` the inserted count is returned: the growth of the
    touched partitions (a count served from Parquet footers); the table is
    assumed to have one writer. Without it nothing is counted and None is
    returned.

    ``journal`` names a folder for this one load. The new rows are stored there
    before they are appended, so a load that stopped half-way is completed by
    calling again with the same folder: it appends exactly the copies that the
    table still lacks, and the count is that of an undisturbed load.
    """
    days = candidate_days(staged)
    existing = _partitions(spark, table, days)
    resumed = bool(journal) and is_written(spark, journal)
    if not resumed:
        new = _without_stored(staged, existing)
        if dedupe:  # without a journal it is a stream's small batch
            new = _one_per_key(new, staged) if journal else dedupe_staged(new)
        new = new.select(*FACT_COLUMNS)
    if journal:
        if not resumed:
            new.write.mode("overwrite").option("compression", "zstd").parquet(journal)
        new = spark.read.schema(FACT).parquet(journal).select(*FACT_COLUMNS)
        missing = new.exceptAll(existing.select(*FACT_COLUMNS)) if resumed else new
        _insert(missing, table, len(days))
        spark.catalog.refreshTable(table)
        return new.count()
    before = existing.count() if measure else 0
    _insert(new, table, len(days))
    if not measure:
        return None
    spark.catalog.refreshTable(table)
    return _partitions(spark, table, days).count() - before


def load_batch(
    spark: SparkSession,
    lake_root: str,
    table: str,
    year: int,
    dedupe: bool = False,
    measure: bool = True,
    journal: str | None = None,
) -> int | None:
    """Load one lake batch into the fact table; safe to repeat. Returns rows inserted when measured.

    See ``append_new`` for ``journal``, which makes a load resumable.
    """
    ensure_fact_table(spark, table)
    return append_new(spark, table, stage_batch(spark, lake_root, year), dedupe, measure, journal)


def load_batch_once(spark: SparkSession, lake_root: str, table: str, year: int, dedupe: bool = False) -> int:
    """Load one lake batch so that a stop at any point does no harm; returns rows inserted.

    Each load has a folder next to the lake with its journal and a mark that it
    ended. A load that stopped is first completed from its journal, then the batch
    is loaded as it stands now, which adds only keys that are still new.
    """
    loads = f"{lake_root.rstrip('/')}_loads/{table}/batch_year={int(year)}"
    number = inserted = 0
    while is_written(spark, f"{loads}/{number}/ended"):
        number += 1
    while True:
        resumed = is_written(spark, f"{loads}/{number}/rows")
        inserted += load_batch(spark, lake_root, table, year, dedupe, journal=f"{loads}/{number}/rows")
        spark.createDataFrame([], "x int").write.mode("overwrite").parquet(f"{loads}/{number}/ended")
        if not resumed:
            return inserted
        number += 1


def _replace_days(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the date partitions that occur in ``rows``; all others stay as they are."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    spark.catalog.refreshTable(table)


def reload_days(spark: SparkSession, table: str, lake_rows: DataFrame, days: list) -> None:
    """Make the table hold, for trips of the given days, what loading all of ``lake_rows`` would give.

    Only these days' partitions and the one of trips without a start are replaced.
    Trips that lack a time can share a key across partitions, so all of them are
    read; for the rest, the days' bounds reach the Parquet scan.
    """
    dated = sorted(d for d in days if d is not None)
    scope = F.col("started_at").isNull() | F.col("ended_at").isNull()
    if dated:
        inside = (F.col("started_at") >= F.lit(dated[0]).cast("timestamp")) & (F.col("started_at") < F.lit(dated[-1] + dt.timedelta(1)).cast("timestamp"))
        scope |= inside & F.to_date("started_at").isin(dated)
    wanted = F.col("start_date").isNull() | F.col("start_date").isin(dated)
    rows = stored(fact_rows(lake_rows.where(scope)).where(wanted), "reloaded-days")
    _replace_days(spark, table, rows.hint("rebalance", "start_date"))
    # Days that lost all their trips have no rows to replace the old ones.
    held = spark.table(table).where(wanted).select("start_date").distinct()
    for (day,) in held.exceptAll(rows.select("start_date").distinct()).collect():
        value = f"DATE'{day}'" if day else "NULL"
        nothing = ", ".join(f"NULL AS {c}" for c in FACT_COLUMNS if c != "start_date")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (start_date = {value}) SELECT {nothing} WHERE false")
    spark.catalog.refreshTable(table)


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact table's rows in declared column order."""
    return spark.table(table).select(*FACT_COLUMNS)


def compact_partitions(spark: SparkSession, table: str, staging: str) -> None:
    """Rewrite the table so each ``start_date`` partition holds one file.

    Partitions that lie in several files are first copied to ``staging``, then
    replaced from that copy with one task per date; those of a single file are
    what they should be and stay. ``staging`` belongs to one compaction: after a
    stop, call again with the same folder, and the partitions are restored from
    the copy if that is complete.
    """
    if not is_written(spark, staging):
        spark.catalog.refreshTable(table)
        rows = spark.table(table)
        files = rows.select("start_date", F.col("_metadata.file_path").alias("file")).distinct()
        scattered = [r[0] for r in files.groupBy("start_date").count().where("count > 1").select("start_date").collect()]
        wanted = F.col("start_date").isin([d for d in scattered if d])
        if None in scattered:
            wanted |= F.col("start_date").isNull()
        rows.where(wanted).select(*FACT_COLUMNS).write.mode("overwrite").option("compression", "zstd").parquet(staging)
    copy = spark.read.schema(FACT).parquet(staging).select(*FACT_COLUMNS)
    _replace_days(spark, table, copy.repartition("start_date"))
