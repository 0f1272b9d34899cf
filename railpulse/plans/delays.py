"""Jobs over the snapshot history: hourly and daily delay, punctuality reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import delays as ops
from railpulse.operators import history
from railpulse.sources.tables import read_table
from railpulse.storage import append_at_once, ensure_folder, fresh_folder, read_appended


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshots")


def train_hour_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay of each train in each clock hour, rounded to whole minutes."""
    return ops.train_hour_delay(snapshots(spark, folder))


def hourly_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per train hour: mean and sum of per-train delays and trains, one hour later."""
    return ops.hourly_delay(ops.train_hour_delay(snapshots(spark, folder)))


def integration_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days covered by the hourly dataset (its rows are the train hours)."""
    return hourly_delay(spark, folder).select(F.to_date("hour_ts").alias("day")).distinct()


def rolling_hourly_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour mean of the hourly average delay."""
    return ops.rolling_hourly_delay(hourly_delay(spark, folder))


def train_day_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and train: mean and maximum delay and the delayed flag."""
    return ops.train_day_delay(snapshots(spark, folder))


def daily_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Daily on-time, delayed and cancelled counts and shares, days with delays only."""
    return ops.daily_punctuality(train_day_delay(spark, folder))


def daily_punctuality_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily punctuality report for every day with snapshots."""
    return ops.daily_punctuality(train_day_delay(spark, folder), keep_clean_days=True)


def daily_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile delay per day."""
    return ops.daily_delay_quantiles(snapshots(spark, folder))


def daily_distinct_trains_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trains per day."""
    return ops.daily_distinct_trains_approx(snapshots(spark, folder))


def chronic_late_trains(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty trains delayed on the most days."""
    return ops.chronic_late_trains(train_day_delay(spark, folder))


def train_day_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each train's delay through the day, with its largest rise between two observations."""
    return ops.train_day_progress(snapshots(spark, folder))


def hourly_delay_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's mean delay against what is usual for its weekday and time of day."""
    return ops.hourly_delay_excess(hourly_delay(spark, folder))


def train_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected hourly delay of each train in the latest week, beside the actual one."""
    return ops.train_delay_forecast(train_hour_delay(spark, folder))


def delay_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Delay by train, day and weekday with all subtotals in one table."""
    return ops.delay_rollup(snapshots(spark, folder))


def missing_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Trains that were probably cancelled on a day: they ran a week before and a week after."""
    return ops.missing_trains(snapshots(spark, folder))


def summarise_new_days(snapshots: DataFrame, table: str, before: dt.date | None = None) -> DataFrame:
    """Add to ``table`` a summary of each day that has none yet; return all summaries.

    Only those days are read, which costs one date per stored day on the driver.
    Days from ``before`` on are left to a later run: give today's date while its
    reports still come in. Run one load at a time.
    """
    spark = snapshots.sparkSession
    known = read_appended(spark, ensure_folder(spark, table), history.DAY_SUMMARIES)
    new = snapshots.filter(history.outside_days(F.col("observed_at"), [row.day for row in known.select("day").collect()]))
    if before is not None:
        new = new.filter(F.col("observed_at") < F.lit(before).cast("timestamp_ntz"))
    append_at_once(history.day_summaries(new), table)
    return read_appended(spark, table, history.DAY_SUMMARIES)


def delay_sketch_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Weekly median and 90th-percentile delay, from stored summaries of the days.

    Called again with the same ``table``, it reads only days that are new.
    """
    summaries = summarise_new_days(snapshots(spark, folder), table or fresh_folder(spark, "delay_summaries"))
    return history.weekly_quantiles(summaries)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
# Means are rounded half away from zero in integer arithmetic:
# round(s / n, p) = sign(s) * floor((2 * 10^p * |s| + n) / (2 * n)) / 10^p.

TRAIN_HOUR_DELAY_SQL = """
SELECT hour, train_no,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS BIGINT) AS delay
FROM (SELECT date_trunc('hour', observed_at) AS hour, train_no,
             CAST(sum(delay_min) AS BIGINT) AS s, count(delay_min) AS n
      FROM snapshots GROUP BY 1, 2) t
"""

HOURLY_DELAY_SQL = f"""
WITH train_hour AS ({TRAIN_HOUR_DELAY_SQL})
SELECT hour + INTERVAL 1 HOUR AS hour_ts,
       CASE WHEN count(delay) > 0 THEN
         CAST(sign(sum(delay)) * ((200 * abs(sum(delay)) + count(delay)) // (2 * count(delay))) AS DOUBLE) / 100
       END AS avg_delay,
       CAST(sum(delay) AS BIGINT) AS sum_delay,
       CAST(count(*) AS BIGINT) AS n_trains
FROM train_hour GROUP BY hour
"""

INTEGRATION_DAYS_SQL = f"""
WITH hourly_delay AS ({HOURLY_DELAY_SQL})
SELECT DISTINCT CAST(hour_ts AS DATE) AS day FROM hourly_delay
"""

ROLLING_HOURLY_DELAY_SQL = f"""
WITH hourly_delay AS ({HOURLY_DELAY_SQL})
SELECT hour_ts, avg_delay,
       CAST(count(avg_delay) OVER w AS BIGINT) AS n_hours,
       avg(avg_delay) OVER w AS rolling_avg_delay
FROM hourly_delay
WINDOW w AS (ORDER BY hour_ts RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""

TRAIN_DAY_DELAY_SQL = """
SELECT CAST(observed_at AS DATE) AS day, train_no,
       CAST(avg(delay_min) AS DOUBLE) AS avg_delay,
       CAST(max(delay_min) AS INT) AS max_delay,
       coalesce(avg(delay_min) >= 5 OR max(delay_min) >= 10, false) AS delayed
FROM snapshots GROUP BY 1, 2
"""


def _punctuality_sql(keep_clean_days: bool) -> str:
    having = "" if keep_clean_days else "HAVING count(*) FILTER (WHERE delayed) > 0"
    return f"""
WITH train_day AS ({TRAIN_DAY_DELAY_SQL}),
per_day AS (
  SELECT day, count(*) AS n_trains, count(*) FILTER (WHERE delayed) AS n_delayed
  FROM train_day GROUP BY day {having}),
counted AS (
  SELECT day, dayname(day) AS weekday, CAST(n_trains AS BIGINT) AS n_trains,
         CAST(n_delayed AS BIGINT) AS n_delayed,
         CAST(greatest(CASE dayofweek(day) WHEN 0 THEN 1899 WHEN 6 THEN 2280 ELSE 2520 END - n_trains, 0)
              AS BIGINT) AS n_cancelled,
         CAST(n_trains - n_delayed AS BIGINT) AS n_on_time
  FROM per_day)
SELECT *,
       100.0 * n_on_time / (n_on_time + n_delayed + n_cancelled) AS pct_on_time,
       100.0 * n_delayed / (n_on_time + n_delayed + n_cancelled) AS pct_delayed,
       100.0 * n_cancelled / (n_on_time + n_delayed + n_cancelled) AS pct_cancelled
FROM counted
"""


DAILY_PUNCTUALITY_SQL = _punctuality_sql(False)
DAILY_PUNCTUALITY_ALL_DAYS_SQL = _punctuality_sql(True)

CHRONIC_LATE_TRAINS_SQL = f"""
WITH train_day AS ({TRAIN_DAY_DELAY_SQL}),
per_train AS (
  SELECT train_no, CAST(count(*) FILTER (WHERE delayed) AS BIGINT) AS n_delayed_days,
         CAST(count(*) AS BIGINT) AS n_days
  FROM train_day GROUP BY train_no HAVING count(*) FILTER (WHERE delayed) > 0)
SELECT train_no, n_delayed_days, n_days,
       CAST(row_number() OVER (ORDER BY n_delayed_days DESC, train_no) AS INT) AS rank
FROM per_train
QUALIFY row_number() OVER (ORDER BY n_delayed_days DESC, train_no) <= 20
"""

TRAIN_DAY_PROGRESS_SQL = """
WITH seen AS (
  SELECT CAST(observed_at AS DATE) AS day, train_no, observed_at, max(delay_min) AS delay_min
  FROM snapshots WHERE delay_min IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, delay_min - lag(delay_min) OVER (PARTITION BY day, train_no ORDER BY observed_at) AS rise FROM seen)
SELECT day, train_no, count(*) AS n_observations,
       first(delay_min ORDER BY observed_at) AS first_delay, last(delay_min ORDER BY observed_at) AS last_delay,
       max(rise) AS largest_rise,
       first(observed_at ORDER BY rise DESC, observed_at) FILTER (WHERE rise IS NOT NULL) AS rise_at
FROM steps GROUP BY ALL
"""

HOURLY_DELAY_EXCESS_SQL = f"""
WITH hours AS (
  SELECT hour_ts, avg_delay, CAST(avg_delay AS DECIMAL(18, 3)) AS exact, dayofweek(hour_ts) AS d, hour(hour_ts) AS h
  FROM ({HOURLY_DELAY_SQL}) WHERE avg_delay IS NOT NULL),
ranked AS (
  SELECT d, h, exact, row_number() OVER (PARTITION BY d, h ORDER BY exact) AS i, count(*) OVER (PARTITION BY d, h) AS n
  FROM hours),
usual AS (
  SELECT d, h, any_value(n) AS n_alike, sum(exact) / count(*) AS usual_delay
  FROM ranked WHERE 2 * i BETWEEN n AND n + 2 GROUP BY d, h)
SELECT hour_ts, avg_delay, n_alike, usual_delay, exact - usual_delay AS excess_delay FROM hours JOIN usual USING (d, h)
"""

DAILY_DISTINCT_TRAINS_SQL = """
SELECT CAST(observed_at AS DATE) AS day, CAST(count(DISTINCT train_no) AS BIGINT) AS n_trains_est
FROM snapshots GROUP BY 1
"""

DELAY_ROLLUP_SQL = """
SELECT train_no, day, weekday, count(delay_min) AS n_reports, avg(delay_min) AS avg_delay, max(delay_min) AS max_delay
FROM (SELECT train_no, delay_min, CAST(observed_at AS DATE) AS day, dayname(observed_at) AS weekday FROM snapshots)
GROUP BY GROUPING SETS ((train_no, day, weekday), (train_no, weekday), (train_no), (day, weekday), (weekday), ())
HAVING count(*) > 0
"""

MISSING_TRAINS_SQL = """
WITH ran AS (SELECT DISTINCT train_no, CAST(observed_at AS DATE) AS day FROM snapshots),
possible AS (SELECT d.day, t.train_no FROM (SELECT DISTINCT day FROM ran) d, (SELECT DISTINCT train_no FROM ran) t)
SELECT p.day, p.train_no, max(r.day) FILTER (WHERE r.day < p.day) AS last_seen, min(r.day) FILTER (WHERE r.day > p.day) AS next_seen
FROM possible p JOIN ran r ON r.train_no = p.train_no GROUP BY p.day, p.train_no
HAVING bool_or(r.day = p.day - 7) AND bool_or(r.day = p.day + 7) AND NOT bool_or(r.day = p.day)
"""
