"""Run one tripkit job from the command line (or with ``spark-submit``).

    python -m tripkit plans.dashboard.monthly_trip_volume /data/trip_tables --out /data/reports/monthly

The job is named by its dotted path below ``tripkit`` and called with the
session and the folder holding the trip tables. With ``--out`` the result is
written as Parquet (replacing that folder); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(path: str):
    """The job function at ``tripkit.<path>``."""
    module, _, name = f"tripkit.{path}".rpartition(".")
    try:
        job = getattr(importlib.import_module(module), name, None)
    except ModuleNotFoundError:
        job = None
    if not callable(job):
        raise SystemExit(f"no job named {path!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripkit", description="Run one tripkit job.")
    parser.add_argument("job", help="dotted path below tripkit, e.g. plans.warehouse.load_year")
    parser.add_argument("tables_dir", help="folder holding the trip tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--lake-root", help="lasting lake to extend (load_year)")
    parser.add_argument("--table", help="lasting fact table to extend (load_year)")
    parser.add_argument("--years", type=int, nargs="+", help="batch years to load (load_year)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tripkit {args.job}").getOrCreate()
    options = {name: getattr(args, name) for name in ("lake_root", "table", "years") if getattr(args, name)}
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
