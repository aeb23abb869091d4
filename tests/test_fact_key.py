"""The fact derivation agrees with loading by the MD5 row key, collisions included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tripkit.operators.fact import dedupe_repeated, dedupe_staged, fact_rows, repeated_keys, stage
from tripkit.schemas import LAKE


def _rows(n: int, seed: int) -> list[tuple]:
    """Made-up lake rows: few distinct times and latitudes, many NULL times."""
    rnd = random.Random(seed)
    times = [dt.datetime(2019, 12, 31, 23, 0) + dt.timedelta(minutes=17 * i, microseconds=i) for i in range(6)] + [None]
    lats = [40.7, 40.71, 40.750001]
    out = []
    for _ in range(n):
        s, e = rnd.choice(times), rnd.choice(times)
        year = s.year if s else None
        month = s.month if s else None
        out.append(
            (rnd.choice([2019, 2020, 2021]), rnd.choice([None, 300]), s, e, rnd.choice(["A", "B"]), rnd.choice(lats),
             -73.9, "C", 40.7, -73.9, None, None, None, year, month, None, None)
        )
    # Keys that collide only through the missing separator: (NULL, X) and (X, NULL).
    x = times[2]
    out.append((2019, 1, None, x, "P", 40.7, -73.9, "Q", 40.7, -73.9, None, None, None, None, None, None, None))
    out.append((2020, 2, x, None, "P", 40.7, -73.9, "Q", 40.7, -73.9, None, None, None, x.year, x.month, None, None))
    return out


def _by_md5(lake_rows):
    """Reference: keep rows whose batch is the smallest among rows with the same MD5 key."""
    staged = stage(lake_rows, keep=("batch_year",))
    first = staged.groupBy("unique_row_id").agg(F.min("batch_year").alias("first"))
    kept = staged.join(first, "unique_row_id").filter(F.col("batch_year") == F.col("first")).drop("first", "batch_year")
    return kept


def test_cheap_key_matches_md5_key(spark):
    lake_rows = spark.createDataFrame(_rows(400, 11), LAKE)
    got = Counter(map(tuple, fact_rows(lake_rows).collect()))
    want = Counter(map(tuple, _by_md5(lake_rows).collect()))
    assert got == want
    # The separator-free collision is one key: only the 2019 row survives.
    assert sum(1 for r in got if r[4] == "P") == 1


def test_only_rows_with_repeated_keys_move(spark):
    noon = "timestamp'2019-07-01 12:00:00'"
    # Made-up trips: every tenth has the key of one other, 100 all have the same key.
    starts = f"CASE WHEN id >= 900 THEN {noon} WHEN id % 10 = 1 THEN {noon} + make_interval(0, 0, 0, 0, 0, 0, id - 1) ELSE {noon} + make_interval(0, 0, 0, 0, 0, 0, id) END"
    trips = spark.range(1000, numPartitions=4).selectExpr(f"{starts} AS started_at", f"{noon} AS ended_at", "40.7D AS start_lat", "id AS birth_year")
    staged = stage(trips)
    at = F.spark_partition_id().alias("partition")
    one_each = dedupe_repeated(staged, repeated_keys(staged))
    assert Counter(map(tuple, one_each.collect())) == Counter(map(tuple, dedupe_staged(staged).collect()))
    lay = {r.birth_year: r.partition for r in staged.select("birth_year", at).collect()}
    single = [r for r in one_each.select("birth_year", at).collect() if 10 < r.birth_year < 900 and r.birth_year % 10 > 1]
    assert len(single) > 700 and all(r.partition == lay[r.birth_year] for r in single)


def test_hot_key_with_skew_handling(spark):
    # Made-up rows: one key holds a third of all rows, delivered in two batches.
    hot = dt.datetime(2019, 7, 1, 8, 0)
    base = ("Hot", 40.75, -73.9, "C", 40.7, -73.9, None, None, None, 2019, 7, None, None)
    rows = [(2019, 60, hot, hot) + base] * 2000 + [(2020, 60, hot, hot) + base] * 1000
    rows += [(2019 + i % 2, 60, hot + dt.timedelta(seconds=i), hot, "S", 40.7, -73.9, "C", 40.7, -73.9,
              None, None, None, 2019, 7, None, None) for i in range(6000)]
    lake_rows = spark.createDataFrame(rows, LAKE)
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = fact_rows(lake_rows.repartition(8))
        hot_rows = got.filter(F.col("start_station_name") == "Hot").count()
        total = got.count()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert hot_rows == 2000
    assert total == 2000 + 6000
