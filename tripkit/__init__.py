"""tripkit: bike-share trip analytics on Apache Spark.

The library turns raw trip feeds (zipped CSV archives, or the parsed trip
tables) into a cleaned Parquet lake, loads the lake into a date-partitioned
fact table with an insert-only merge, and computes heat maps, ridership
reports, data-quality reports, station analytics and streaming views.

Layout:

- ``tripkit.functions``: column expressions (service area, row key, city).
- ``tripkit.operators``: ``DataFrame -> DataFrame`` building blocks.
- ``tripkit.sources``: readers and writers (archives, CSV, lake, fact table).
- ``tripkit.plans``: end-to-end jobs taking ``(spark, tables_dir)``.
- ``tripkit.streaming``: Structured Streaming versions of the jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
