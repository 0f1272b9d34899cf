"""The hourly dataset that sets train delay beside complaints and rain, and the
reports built on it.

Three inputs are each reduced to one row per hour before they meet: train
hours (moved one hour later), post hours (UTC, not moved) and rain hours. The
joins therefore only ever see hour-grained tables, whose size is bounded by the
length of the history rather than by the volume of raw rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import COMPLAINT_HOUR_THRESHOLD, DELAYED_HOUR_MINUTES
from railpulse.operators import delays, periods, posts, rain, stats
from railpulse.plans.delays import HOURLY_DELAY_SQL as DELAY_SQL
from railpulse.plans.weather import WET_HOURS_SQL, measured_sensor_hours
from railpulse.sources.hourly_csv import read_hourly_csv, write_hourly_csv
from railpulse.sources.tables import read_payload_table, read_table
from railpulse.storage import fresh_folder

METRICS = ("avg_delay", "sum_delay", "n_trains", "n_posts", "n_complaints", "rain_mm")


def train_hours(spark: SparkSession, folder: str) -> DataFrame:
    return delays.hourly_delay(delays.train_hour_delay(read_table(spark, folder, "snapshots")))


def post_hours(spark: SparkSession, folder: str) -> DataFrame:
    return posts.hourly_posts(posts.post_records(read_payload_table(spark, folder, "statuses")))


def rain_hours(spark: SparkSession, folder: str) -> DataFrame:
    sensor_hours = rain.sensor_hour_rain(read_table(spark, folder, "readings"), read_table(spark, folder, "sensors"))
    return rain.hourly_rain(sensor_hours)


def integrate(train: DataFrame, post: DataFrame, rain_h: DataFrame) -> DataFrame:
    """Left-join post and rain hours onto train hours.

    Hours without posts get zero posts, complaints and share; hours without
    rain keep a null; hours with only posts or rain give no row.
    """
    joined = train.join(post, "hour_ts", "left").join(rain_h, "hour_ts", "left")
    return joined.select(
        "hour_ts",
        "avg_delay",
        "sum_delay",
        "n_trains",
        F.coalesce(F.col("n_complaints"), F.lit(0)).cast("long").alias("n_complaints"),
        F.coalesce(F.col("complaint_rate"), F.lit(0.0)).alias("complaint_rate"),
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.col("rain_mm").cast("double").alias("rain_mm"),
    )


def hourly_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly dataset, one row per train hour (computed, not written)."""
    return integrate(train_hours(spark, folder), post_hours(spark, folder), rain_hours(spark, folder))


def hourly_integration(spark: SparkSession, folder: str, csv_path: str | None = None) -> DataFrame:
    """Build the hourly dataset and write it as one CSV file, replacing the previous one.

    The dataset is checkpointed once to the shared folder, then written and
    returned from the checkpoint, so the raw tables are read only once.
    """
    csv_path = csv_path or fresh_folder(spark, "hourly_csv")
    hourly = hourly_dataset(spark, folder).checkpoint(eager=True)
    write_hourly_csv(hourly, csv_path)
    return hourly


def hourly_csv_reload(spark: SparkSession, folder: str, csv_path: str | None = None) -> DataFrame:
    """Write the hourly dataset to CSV and read it back into typed rows."""
    csv_path = csv_path or fresh_folder(spark, "hourly_csv")
    write_hourly_csv(hourly_dataset(spark, folder), csv_path)
    return read_hourly_csv(spark, csv_path)


def hours_without_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with posts or rain but no train hour, which the hourly dataset leaves out."""
    post = post_hours(spark, folder).select("hour_ts", "n_posts", "n_complaints")
    rain_h = rain_hours(spark, folder)
    either = post.join(rain_h, "hour_ts", "full_outer")
    missing = either.join(train_hours(spark, folder).select("hour_ts"), "hour_ts", "left_anti")
    return missing.select(
        "hour_ts",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce(F.col("n_complaints"), F.lit(0)).cast("long").alias("n_complaints"),
        F.col("rain_mm").cast("double").alias("rain_mm"),
    )


def hourly_metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long-format hourly series behind the line charts: one row per hour and metric."""
    hourly = hourly_dataset(spark, folder)
    wide = hourly.select("hour_ts", *[F.col(m).cast("double").alias(m) for m in METRICS])
    long = wide.unpivot("hour_ts", list(METRICS), "metric", "value")
    return long.filter(F.col("value").isNotNull()).select(
        "hour_ts", F.to_date("hour_ts").alias("day"), "metric", "value"
    )


def complaint_delay_pairs(spark: SparkSession, folder: str, threshold: int = COMPLAINT_HOUR_THRESHOLD) -> DataFrame:
    """Delay and complaints of hours with more than ``threshold`` complaints."""
    hourly = hourly_dataset(spark, folder)
    return hourly.filter(F.col("n_complaints") > threshold).select("hour_ts", "avg_delay", "n_complaints")


def delay_by_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay and complaints of the train hours with each amount of rain; every hour weighs the same.

    Unlike in the hourly dataset, readings without a measurement don't count as rain.
    """
    readings = rain.measured(read_table(spark, folder, "readings"))
    rain_h = rain.hourly_rain(rain.sensor_hour_rain(readings, read_table(spark, folder, "sensors")))
    hourly = integrate(train_hours(spark, folder), post_hours(spark, folder), rain_h)
    return hourly.groupBy("rain_mm").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("avg_delay").alias("avg_delay"),
        F.avg("n_complaints").alias("avg_complaints"),
    )


def complaint_delay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of hourly complaints with delay, trains and rain."""
    return stats.correlations(hourly_dataset(spark, folder))


def complaint_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of hourly complaints on delay, trains and rain."""
    return stats.linear_model(spark, hourly_dataset(spark, folder))


def daily_complaint_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's punctuality beside that day's posts and complaints."""
    days = delays.daily_punctuality(delays.train_day_delay(read_table(spark, folder, "snapshots")), keep_clean_days=True)
    per_day = posts.daily_post_counts(posts.post_records(read_payload_table(spark, folder, "statuses")))
    joined = days.join(per_day, "day", "left")
    return joined.select(
        "day",
        "n_trains",
        "n_delayed",
        "pct_delayed",
        "pct_cancelled",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce(F.col("n_complaints"), F.lit(0)).cast("long").alias("n_complaints"),
    )


def rain_during_delay(spark: SparkSession, folder: str, minutes: float = DELAYED_HOUR_MINUTES) -> DataFrame:
    """Where it rained while trains ran late: delayed periods beside the wet periods that overlap them."""
    return periods.rain_during_delay(train_hours(spark, folder), measured_sensor_hours(spark, folder), minutes)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.


def _hourly_parts_sql() -> str:
    from railpulse.plans.delays import HOURLY_DELAY_SQL
    from railpulse.plans.posts import HOURLY_POSTS_SQL
    from railpulse.plans.weather import HOURLY_RAIN_SQL

    return f"""hourly_delay AS ({HOURLY_DELAY_SQL}),
hourly_posts AS ({HOURLY_POSTS_SQL}),
hourly_rain AS ({HOURLY_RAIN_SQL})"""


HOURLY_INTEGRATION_SQL = f"""
WITH {_hourly_parts_sql()}
SELECT d.hour_ts, d.avg_delay, d.sum_delay, d.n_trains,
       CAST(coalesce(p.n_complaints, 0) AS BIGINT) AS n_complaints,
       coalesce(p.complaint_rate, 0.0) AS complaint_rate,
       CAST(coalesce(p.n_posts, 0) AS BIGINT) AS n_posts,
       r.rain_mm
FROM hourly_delay d
LEFT JOIN hourly_posts p ON p.hour_ts = d.hour_ts
LEFT JOIN hourly_rain r ON r.hour_ts = d.hour_ts
"""

HOURS_WITHOUT_TRAINS_SQL = f"""
WITH {_hourly_parts_sql()}
SELECT coalesce(p.hour_ts, r.hour_ts) AS hour_ts,
       CAST(coalesce(p.n_posts, 0) AS BIGINT) AS n_posts,
       CAST(coalesce(p.n_complaints, 0) AS BIGINT) AS n_complaints,
       r.rain_mm
FROM hourly_posts p FULL OUTER JOIN hourly_rain r ON p.hour_ts = r.hour_ts
WHERE coalesce(p.hour_ts, r.hour_ts) NOT IN (SELECT hour_ts FROM hourly_delay)
"""

HOURLY_METRIC_SERIES_SQL = f"""
WITH hourly AS ({HOURLY_INTEGRATION_SQL}),
long AS (
  SELECT hour_ts, 'avg_delay' AS metric, CAST(avg_delay AS DOUBLE) AS value FROM hourly
  UNION ALL SELECT hour_ts, 'sum_delay', CAST(sum_delay AS DOUBLE) FROM hourly
  UNION ALL SELECT hour_ts, 'n_trains', CAST(n_trains AS DOUBLE) FROM hourly
  UNION ALL SELECT hour_ts, 'n_posts', CAST(n_posts AS DOUBLE) FROM hourly
  UNION ALL SELECT hour_ts, 'n_complaints', CAST(n_complaints AS DOUBLE) FROM hourly
  UNION ALL SELECT hour_ts, 'rain_mm', CAST(rain_mm AS DOUBLE) FROM hourly)
SELECT hour_ts, CAST(hour_ts AS DATE) AS day, metric, value FROM long WHERE value IS NOT NULL
"""

COMPLAINT_DELAY_PAIRS_SQL = f"""
WITH hourly AS ({HOURLY_INTEGRATION_SQL})
SELECT hour_ts, avg_delay, n_complaints FROM hourly WHERE n_complaints > 4
"""

DELAY_BY_RAIN_SQL = f"""
WITH all_readings AS (SELECT * FROM readings),
hourly AS (
  WITH readings AS (SELECT sensor_id, measured_at, nullif(rain_mm, -999) AS rain_mm FROM all_readings)
  {HOURLY_INTEGRATION_SQL.strip().replace("WITH ", ", ", 1)})
SELECT rain_mm, count(*) AS n_hours, avg(avg_delay) AS avg_delay, avg(n_complaints) AS avg_complaints
FROM hourly GROUP BY rain_mm
"""

COMPLAINT_DELAY_CORRELATION_SQL = f"""
WITH hourly AS ({HOURLY_INTEGRATION_SQL}),
pairs AS (
  SELECT 'avg_delay' AS x, CAST(avg_delay AS DOUBLE) AS xv, CAST(n_complaints AS DOUBLE) AS yv FROM hourly
  UNION ALL SELECT 'n_trains', CAST(n_trains AS DOUBLE), CAST(n_complaints AS DOUBLE) FROM hourly
  UNION ALL SELECT 'rain_mm', CAST(rain_mm AS DOUBLE), CAST(n_complaints AS DOUBLE) FROM hourly)
SELECT x, 'n_complaints' AS y,
       CAST(count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) >= 2
             AND var_pop(xv) FILTER (WHERE yv IS NOT NULL) > 0
             AND var_pop(yv) FILTER (WHERE xv IS NOT NULL) > 0
            THEN corr(xv, yv) END AS r
FROM pairs GROUP BY x
"""

def _daily_complaint_sql() -> str:
    from railpulse.plans.delays import DAILY_PUNCTUALITY_ALL_DAYS_SQL
    from railpulse.plans.posts import POST_RECORDS_SQL

    return f"""
WITH days AS ({DAILY_PUNCTUALITY_ALL_DAYS_SQL}),
post_records AS ({POST_RECORDS_SQL}),
per_day AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS n_posts, sum(complaint) AS n_complaints
  FROM post_records GROUP BY 1)
SELECT d.day, d.n_trains, d.n_delayed, d.pct_delayed, d.pct_cancelled,
       CAST(coalesce(p.n_posts, 0) AS BIGINT) AS n_posts,
       CAST(coalesce(p.n_complaints, 0) AS BIGINT) AS n_complaints
FROM days d LEFT JOIN per_day p ON p.day = d.day
"""


DAILY_COMPLAINT_PUNCTUALITY_SQL = _daily_complaint_sql()

RAIN_DURING_DELAY_SQL = f"""
WITH delayed AS (
  SELECT hour_ts, hour_ts - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour_ts) AS run
  FROM ({DELAY_SQL}) WHERE avg_delay >= 5),
delays AS (SELECT *, min(hour_ts) OVER w AS delay_start, count(*) OVER w AS delay_hours FROM delayed WINDOW w AS (PARTITION BY run)),
wet AS (
  SELECT *, min(hour_ts) OVER w AS rain_start, count(*) OVER w AS rain_hours
  FROM ({WET_HOURS_SQL}) WINDOW w AS (PARTITION BY sensor_id, run))
SELECT delay_start, delay_hours, sensor_id, province, rain_start, rain_hours, count(*) AS overlap_hours
FROM delays JOIN wet USING (hour_ts) GROUP BY ALL
"""
