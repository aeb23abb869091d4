"""Dashboard jobs: ridership figures over the loaded trips.

Each job computes one report over the loaded trips. They come from the stored fact
table that the session setting ``spark.tripkit.factTable`` names. Without one, they
are derived from the two trip tables in ``tables_dir``: what loading every batch
year once leaves in the table (see ``tripkit.operators.fact.fact_rows``).

Each ``*_SQL`` constant states the same result in DuckDB SQL over the trip
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import reports
from tripkit.operators.clean import cleaned_trips
from tripkit.operators.fact import fact_rows
from tripkit.operators.figures import dashboard_figures
from tripkit.plans.shared_sql import LOADED_TRIPS_SQL, MONTHLY_VOLUME_CTE
from tripkit.plans.warehouse import load_year
from tripkit.session import read_trip_tables, use_utc
from tripkit.sources.warehouse import read_fact

#: Session setting that names a stored fact table for all reports.
FACT_TABLE = "spark.tripkit.factTable"


def loaded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the session's fact table, or those after every batch year of ``tables_dir`` is loaded once."""
    table = spark.conf.get(FACT_TABLE, None)
    if table:
        use_utc(spark)
        return read_fact(spark, table)
    legacy, modern = read_trip_tables(spark, tables_dir)
    return fact_rows(cleaned_trips(legacy, modern))


def total_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figure: trips loaded over all years."""
    return reports.total_trips(loaded_trips(spark, tables_dir))


TOTAL_TRIPS_SQL = LOADED_TRIPS_SQL + "SELECT CAST(count(*) AS BIGINT) AS trips FROM fact"


def avg_trip_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip minutes per calendar year, over trips reporting a duration."""
    return reports.avg_trip_minutes(loaded_trips(spark, tables_dir))


AVG_TRIP_MINUTES_SQL = LOADED_TRIPS_SQL + """
SELECT year, avg(CAST(tripduration AS DOUBLE) / 60) AS avg_minutes,
       CAST(count(tripduration) AS BIGINT) AS trips_with_duration
FROM fact WHERE year IS NOT NULL GROUP BY year"""


def monthly_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per calendar year and month."""
    return reports.monthly_volume(loaded_trips(spark, tables_dir))


MONTHLY_TRIP_VOLUME_SQL = LOADED_TRIPS_SQL + MONTHLY_VOLUME_CTE + """
SELECT year, month, CAST(trips AS BIGINT) AS trips FROM vol"""


def peak_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's three busiest months."""
    return reports.peak_months(loaded_trips(spark, tables_dir), k=3)


PEAK_MONTHS_SQL = LOADED_TRIPS_SQL + MONTHLY_VOLUME_CTE + """
SELECT year, CAST(rank AS INTEGER) AS rank, month, CAST(trips AS BIGINT) AS trips FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY trips DESC, month) AS rank FROM vol)
WHERE rank <= 3"""


def monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of monthly trips against the previous calendar month."""
    return reports.monthly_change(loaded_trips(spark, tables_dir))


MONTHLY_CHANGE_SQL = LOADED_TRIPS_SQL + MONTHLY_VOLUME_CTE + """
SELECT v.year, v.month, CAST(v.trips AS BIGINT) AS trips, CAST(p.trips AS BIGINT) AS prev_trips,
       CAST(v.trips - p.trips AS DOUBLE) / p.trips AS change
FROM vol v LEFT JOIN vol p ON p.year * 12 + p.month = v.year * 12 + v.month - 1"""


def monthly_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips against the same month a year earlier."""
    return reports.monthly_yoy_change(loaded_trips(spark, tables_dir))


MONTHLY_YOY_CHANGE_SQL = LOADED_TRIPS_SQL + MONTHLY_VOLUME_CTE + """
SELECT v.year, v.month, CAST(v.trips AS BIGINT) AS trips, CAST(p.trips AS BIGINT) AS prev_year_trips,
       CAST(v.trips - p.trips AS DOUBLE) / p.trips AS change
FROM vol v LEFT JOIN vol p ON p.year = v.year - 1 AND p.month = v.month"""


def top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest start stations by exact name."""
    return reports.top_stations(loaded_trips(spark, tables_dir), "start_station_name", k=10)


def _top_station_sql(column: str) -> str:
    return LOADED_TRIPS_SQL + f"""
SELECT CAST(rank AS INTEGER) AS rank, {column}, CAST(trips AS BIGINT) AS trips FROM (
  SELECT {column}, count(*) AS trips,
         row_number() OVER (ORDER BY count(*) DESC, {column}) AS rank
  FROM fact WHERE {column} IS NOT NULL GROUP BY {column})
WHERE rank <= 10"""


TOP_START_STATIONS_SQL = _top_station_sql("start_station_name")


def top_end_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest end stations by exact name."""
    return reports.top_stations(loaded_trips(spark, tables_dir), "end_station_name", k=10)


TOP_END_STATIONS_SQL = _top_station_sql("end_station_name")


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most travelled routes."""
    return reports.top_routes(loaded_trips(spark, tables_dir), k=10)


TOP_ROUTES_SQL = LOADED_TRIPS_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, start_station_name, end_station_name, CAST(trips AS BIGINT) AS trips FROM (
  SELECT start_station_name, end_station_name, count(*) AS trips,
         row_number() OVER (ORDER BY count(*) DESC, start_station_name, end_station_name) AS rank
  FROM fact WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
  GROUP BY start_station_name, end_station_name)
WHERE rank <= 10"""


def top_stations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest start stations of every month."""
    return reports.top_stations_per_month(loaded_trips(spark, tables_dir), k=5)


TOP_STATIONS_PER_MONTH_SQL = LOADED_TRIPS_SQL + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, start_station_name, CAST(trips AS BIGINT) AS trips FROM (
  SELECT year, month, start_station_name, count(*) AS trips,
         row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, start_station_name) AS rank
  FROM fact WHERE year IS NOT NULL AND month IS NOT NULL AND start_station_name IS NOT NULL
  GROUP BY year, month, start_station_name)
WHERE rank <= 5"""


def usertype_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, each legacy user type's share of trips."""
    return reports.share_by(loaded_trips(spark, tables_dir), "usertype")


def _share_sql(column: str) -> str:
    return LOADED_TRIPS_SQL + f"""
SELECT year, {column}, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM fact WHERE year IS NOT NULL AND {column} IS NOT NULL GROUP BY year, {column}"""


USERTYPE_SHARE_SQL = _share_sql("usertype")


def member_casual_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, member versus casual share of modern-layout trips."""
    return reports.share_by(loaded_trips(spark, tables_dir), "member_casual")


MEMBER_CASUAL_SHARE_SQL = _share_sql("member_casual")


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, male, female and unspecified shares and the male-to-female ratio."""
    return reports.gender_share(loaded_trips(spark, tables_dir))


GENDER_SHARE_SQL = LOADED_TRIPS_SQL + """
SELECT year, male, female, unspecified,
       male / (male + female + unspecified) AS male_share,
       female / (male + female + unspecified) AS female_share,
       unspecified / (male + female + unspecified) AS unspecified_share,
       CASE WHEN female = 0 THEN NULL ELSE CAST(male AS DOUBLE) / female END AS ratio
FROM (
  SELECT year,
         CAST(count(*) FILTER (WHERE gender = 1) AS BIGINT) AS male,
         CAST(count(*) FILTER (WHERE gender = 2) AS BIGINT) AS female,
         CAST(count(*) FILTER (WHERE gender NOT IN (1, 2)) AS BIGINT) AS unspecified
  FROM fact WHERE year IS NOT NULL AND gender IS NOT NULL GROUP BY year)"""


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per year and rider age, untrimmed."""
    return reports.age_distribution(loaded_trips(spark, tables_dir))


AGE_DISTRIBUTION_SQL = LOADED_TRIPS_SQL + """
SELECT year, year - birth_year AS age, CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE year IS NOT NULL AND birth_year IS NOT NULL GROUP BY ALL"""


def age_gender_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per year, gender code and rider age."""
    return reports.age_gender_distribution(loaded_trips(spark, tables_dir))


AGE_GENDER_DISTRIBUTION_SQL = LOADED_TRIPS_SQL + """
SELECT year, gender, year - birth_year AS age, CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE year IS NOT NULL AND birth_year IS NOT NULL AND gender IS NOT NULL GROUP BY ALL"""


def station_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: departures, arrivals and net arrivals."""
    return reports.station_flow_balance(loaded_trips(spark, tables_dir))


STATION_FLOW_BALANCE_SQL = LOADED_TRIPS_SQL + """
SELECT year, month, station, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM (
  SELECT year, month, start_station_name AS station, 1 AS d, 0 AS a FROM fact
  UNION ALL
  SELECT year, month, end_station_name, 0, 1 FROM fact)
WHERE year IS NOT NULL AND month IS NOT NULL AND station IS NOT NULL
GROUP BY year, month, station"""


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of trips ending where they started."""
    return reports.round_trip_share(loaded_trips(spark, tables_dir))


ROUND_TRIP_SHARE_SQL = LOADED_TRIPS_SQL + """
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE start_station_name = end_station_name) AS BIGINT) AS round_trips,
       count(*) FILTER (WHERE start_station_name = end_station_name) / count(*) AS share
FROM fact
WHERE year IS NOT NULL AND month IS NOT NULL AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY year, month"""


def daily_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start date."""
    return reports.daily_volume(loaded_trips(spark, tables_dir))


DAILY_TRIP_VOLUME_SQL = LOADED_TRIPS_SQL + """
SELECT start_date, CAST(count(*) AS BIGINT) AS trips FROM fact WHERE start_date IS NOT NULL GROUP BY start_date"""


def member_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member share of modern-layout trips per month."""
    return reports.member_share_by_month(loaded_trips(spark, tables_dir))


MEMBER_SHARE_BY_MONTH_SQL = LOADED_TRIPS_SQL + """
SELECT year, month,
       CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casuals,
       CAST(count(*) FILTER (WHERE member_casual NOT IN ('member', 'casual')) AS BIGINT) AS others,
       count(*) FILTER (WHERE member_casual = 'member') / count(*) AS share
FROM fact WHERE year IS NOT NULL AND month IS NOT NULL AND member_casual IS NOT NULL
GROUP BY year, month"""


def rideable_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and bike type: trips and share."""
    return reports.rideable_type_share(loaded_trips(spark, tables_dir))


RIDEABLE_TYPE_SHARE_SQL = LOADED_TRIPS_SQL + """
SELECT year, month, rideable_type, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM fact WHERE year IS NOT NULL AND month IS NOT NULL AND rideable_type IS NOT NULL
GROUP BY year, month, rideable_type"""


def duration_by_usertype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest trip minutes per year and legacy user type."""
    return reports.duration_by_usertype(loaded_trips(spark, tables_dir))


DURATION_BY_USERTYPE_SQL = LOADED_TRIPS_SQL + """
SELECT year, usertype, CAST(count(*) AS BIGINT) AS trips,
       avg(CAST(tripduration AS DOUBLE) / 60) AS avg_minutes,
       CAST(max(tripduration) AS DOUBLE) / 60 AS max_minutes
FROM fact WHERE year IS NOT NULL AND usertype IS NOT NULL AND tripduration IS NOT NULL
GROUP BY year, usertype"""


def monthly_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct start stations in use each month."""
    return reports.monthly_active_stations(loaded_trips(spark, tables_dir))


MONTHLY_ACTIVE_STATIONS_SQL = LOADED_TRIPS_SQL + """
SELECT year, month, CAST(count(DISTINCT start_station_name) AS BIGINT) AS stations,
       CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE year IS NOT NULL AND month IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY year, month"""


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per year by five-minute duration bucket."""
    return reports.duration_histogram(loaded_trips(spark, tables_dir), bucket_seconds=300)


DURATION_HISTOGRAM_SQL = LOADED_TRIPS_SQL + """
SELECT year, CAST(floor(tripduration / 300) AS BIGINT) AS bucket, CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE year IS NOT NULL AND tripduration IS NOT NULL GROUP BY ALL"""


def refresh_dashboard(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """All dashboard figures from one scan of the stored fact table.

    ``table`` names an existing fact table, from which everything is read. Without it,
    and without one set for the session, all batch years are loaded into a new table first.
    """
    use_utc(spark)
    table = table or spark.conf.get(FACT_TABLE, None)
    return dashboard_figures(read_fact(spark, table) if table else load_year(spark, tables_dir))


REFRESH_DASHBOARD_SQL = LOADED_TRIPS_SQL + """,
shares AS (
  SELECT kind, year, item, count(*) / sum(count(*)) OVER (PARTITION BY kind, year) AS share
  FROM (SELECT 'usertype_share' AS kind, year, usertype AS item FROM fact
        UNION ALL SELECT 'member_casual_share', year, member_casual FROM fact
        UNION ALL SELECT 'gender_share', year, CASE gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unspecified' END
                  FROM fact WHERE gender IS NOT NULL)
  WHERE year IS NOT NULL AND item IS NOT NULL GROUP BY kind, year, item),
genders AS (SELECT year, count(*) FILTER (WHERE gender = 1) AS m, count(*) FILTER (WHERE gender = 2) AS f
            FROM fact WHERE year IS NOT NULL AND gender IS NOT NULL GROUP BY year)
SELECT 'total_trips' AS figure, 'all' AS period, 'all' AS item, CAST(count(*) AS DOUBLE) AS value FROM fact
UNION ALL SELECT 'avg_trip_minutes', CAST(year AS VARCHAR), 'all', avg(CAST(tripduration AS DOUBLE) / 60) FROM fact WHERE year IS NOT NULL GROUP BY year
UNION ALL SELECT 'monthly_trip_volume', printf('%d-%02d', year, month), 'all', count(*) FROM fact WHERE year IS NOT NULL GROUP BY year, month
UNION ALL SELECT * FROM (SELECT 'top_start_stations', 'all', start_station_name, count(*) AS n FROM fact
                         WHERE start_station_name IS NOT NULL GROUP BY start_station_name ORDER BY n DESC, start_station_name LIMIT 10)
UNION ALL SELECT kind, CAST(year AS VARCHAR), item, share FROM shares
UNION ALL SELECT 'gender_share', CAST(g.year AS VARCHAR), i.item, 0 FROM genders g, (VALUES ('male'), ('female'), ('unspecified')) i(item)
          WHERE NOT EXISTS (SELECT 1 FROM shares s WHERE s.kind = 'gender_share' AND s.year = g.year AND s.item = i.item)
UNION ALL SELECT 'gender_share', CAST(year AS VARCHAR), 'ratio', m / nullif(f, 0) FROM genders
UNION ALL SELECT 'age_distribution', CAST(year AS VARCHAR), CAST(year - birth_year AS VARCHAR), count(*) FROM fact
          WHERE year IS NOT NULL AND birth_year IS NOT NULL GROUP BY year, year - birth_year"""
