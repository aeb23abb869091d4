"""From lake rows to fact rows: declared types, row key, insert-only merge.

The fact table holds, for every row key, the rows of the first batch that
delivered the key: a batch inserts each staged row whose key the table does
not hold yet, copies inside the batch included, and never updates or deletes.
``first_deliveries`` computes exactly that result for many batches at once,
which is what loading every batch year once in ascending order leaves behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.keys import row_key
from tripkit.schemas import DECLARED, FACT_COLUMNS


def conform(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Present any batch as the 16 declared columns, in order.

    Duration becomes decimal seconds, integer columns become bigint, and a
    column the batch lacks (such as the modern columns before 2020) is NULL.
    Columns named in ``keep`` are carried along after the declared ones.
    """
    cols = []
    for field in DECLARED.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[F.col(c) for c in keep])


def with_row_key(df: DataFrame) -> DataFrame:
    """Prepend ``unique_row_id``, the MD5 key of start, end and start latitude."""
    return df.select(row_key().alias("unique_row_id"), *df.columns)


def with_start_date(df: DataFrame) -> DataFrame:
    """Add the partition column ``start_date`` (NULL when the start is NULL)."""
    return df.withColumn("start_date", F.to_date("started_at"))


def stage(lake_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows of the fact table: key, declared columns, start date."""
    return with_start_date(with_row_key(conform(lake_rows, keep)))


def merge_new(staged: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Staged rows whose key is not among ``existing_keys`` (insert-only).

    A left anti-join on the key: the target contributes only its key column,
    so the shuffle carries 16 bytes per stored row, and AQE can split a
    skewed key across tasks.
    """
    return staged.join(existing_keys.select("unique_row_id"), "unique_row_id", "left_anti")


def dedupe_staged(staged: DataFrame) -> DataFrame:
    """One staged row per key (the dedupe variant of the merge).

    The kept row is the smallest by every column, which is deterministic
    across reruns; exact copies make the choice irrelevant. ``min`` of a
    struct is a partial (map-side) aggregation, so a key held by a third of
    all rows is reduced before the shuffle instead of landing in one task.
    """
    cols = [c for c in staged.columns if c != "unique_row_id"]
    row = F.struct(*[F.col(c) for c in cols])
    return (
        staged.groupBy("unique_row_id")
        .agg(F.min(row).alias("r"))
        .select("unique_row_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Hashes (``same``) that several staged rows share, among them those of all repeated keys."""
    return staged.groupBy(key_hash().alias("same")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("same")


def dedupe_repeated(staged: DataFrame, repeated: DataFrame) -> DataFrame:
    """As ``dedupe_staged``, given the ``repeated_keys``: only rows with one of those are compared.

    ``repeated`` is sent to every task, so all other rows stay where they are.
    """
    keyed = staged.withColumn("same", key_hash())
    once = keyed.join(F.broadcast(repeated), "same", "left_anti").select(*staged.columns)
    several = keyed.join(F.broadcast(repeated), "same", "left_semi").select(*staged.columns)
    return once.unionByName(dedupe_staged(several))


def key_day() -> Column:
    """The day on which all rows with a row's key lie; NULL for rows without any time."""
    return F.to_date(F.coalesce(F.col("started_at"), F.col("ended_at")))


def key_hash() -> Column:
    """A number that is equal for rows with equal keys, cheaper than the key."""
    return F.xxhash64(*key_parts())


def key_parts() -> list[Column]:
    """Columns equal exactly when two area-filtered rows have equal row keys.

    The key digests the start text, end text and latitude text, joined
    without a separator, each time 26 characters or empty when NULL. For rows
    with a latitude (every row that passed the area filter) the joined texts
    are equal exactly when the non-NULL times, in order, and the latitude
    are equal; so (first non-NULL time, end time when both are set,
    latitude) compared NULL-safe identifies the key without formatting or
    hashing every row.
    """
    both = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    return [
        F.coalesce(F.col("started_at"), F.col("ended_at")).alias("_k1"),
        F.when(both, F.col("ended_at")).alias("_k2"),
        F.col("start_lat").alias("_k3"),
    ]


def first_deliveries(rows: DataFrame, batch_col: str = "batch_year") -> DataFrame:
    """Rows of the first batch that delivered each row key, all copies kept.

    ``rows`` are area-filtered lake rows. Rows with equal keys lie on one day, so
    only days that more than one batch delivered are compared; a scan of the dates
    finds them first (one value per calendar day reaches the driver). Trips of
    all other days pass without a shuffle. Of the compared days, the first batch
    per key is a partially aggregated ``min``, joined back on (key, batch); a hot key
    is split across tasks by AQE's skew-join handling.
    """
    keyed = rows.select("*", *key_parts())
    names = ["_k1", "_k2", "_k3"]
    day = F.to_date("_k1")
    batches = keyed.groupBy(day.alias("day")).agg(F.min(batch_col).alias("first"), F.max(batch_col).alias("last"))
    again = [r[0] for r in batches.where("first < last").select("day").collect()]
    if not again:
        return rows
    # Rows without any time are compared whenever two batches have some.
    compared = F.coalesce(day.isin([d for d in again if d]), F.lit(None in again))
    some = keyed.where(compared)
    first = some.groupBy(*names).agg(F.min(batch_col).alias("_first"))
    first = first.select(*[F.col(n).alias(f"_f{n}") for n in names], "_first")
    cond = [F.col(n).eqNullSafe(F.col(f"_f{n}")) for n in names] + [F.col(batch_col) == F.col("_first")]
    # ``first`` has one row per key, so an inner join keeps each matching row
    # once; unlike a semi-join it is not pushed below the union of the feeds,
    # which would compute the per-key table once per feed.
    kept = some.join(first, cond, "inner")
    return keyed.where(~compared).select(*rows.columns).unionAll(kept.select(*rows.columns))


def fact_rows(lake_rows: DataFrame) -> DataFrame:
    """The fact table after loading every batch of ``lake_rows`` once, ascending."""
    return stage(first_deliveries(lake_rows)).select(*FACT_COLUMNS)


def dedupe_fact_rows(lake_rows: DataFrame) -> DataFrame:
    """The fact table of the dedupe load: one row per distinct key."""
    return dedupe_staged(stage(first_deliveries(lake_rows))).select(*FACT_COLUMNS)
