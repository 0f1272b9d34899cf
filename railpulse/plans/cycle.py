"""The whole cycle on what has landed: store new snapshots and readings, then build the hourly dataset from them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import boards, delays, rain
from railpulse.plans import trains, weather
from railpulse.plans.hourly import HOURLY_INTEGRATION_SQL, integrate, post_hours
from railpulse.schemas import READINGS
from railpulse.sources.hourly_csv import write_hourly_csv
from railpulse.sources.tables import read_table
from railpulse.storage import fresh_folder, read_appended

log = logging.getLogger(__name__)


def collect_and_integrate(
    spark: SparkSession,
    folder: str,
    snapshots_table: str,
    readings_table: str,
    csv_path: str | None = None,
    rejected_report: str | None = None,
) -> DataFrame:
    """Update both stored tables from what landed in ``folder``, write the hourly dataset as CSV and return it.

    Rows of accepted polls replace what the snapshot table held for them; rejected
    polls are reported and change nothing. Readings that can't be loaded are left
    out as a whole, with a warning, and the run goes on with the stored ones.
    Running it again changes neither the tables nor the result.
    """
    snapshots, checks = trains.landed_run(spark, folder)
    rejected = boards.rejected_polls(checks).checkpoint(eager=True)
    rejected.write.mode("overwrite").parquet(rejected_report or fresh_folder(spark, "rejected_polls"))
    accepted = checks.select("poll_ts").distinct().join(rejected.select("poll_ts"), "poll_ts", "left_anti")
    trains.write_snapshots(snapshots, accepted, snapshots_table)

    sensors = read_table(spark, folder, "sensors")
    try:
        weather.load_new_readings(spark, read_table(spark, folder, "weather_export"), sensors, readings_table)
    except weather.UnparsableReadingTime as failure:
        log.warning("no new readings: %s", failure)

    train = delays.hourly_delay(delays.train_hour_delay(trains.read_snapshot_table(spark, snapshots_table)))
    wet = rain.hourly_rain(rain.sensor_hour_rain(read_appended(spark, readings_table, READINGS), sensors))
    hourly = integrate(train, post_hours(spark, folder), wet).checkpoint(eager=True)
    write_hourly_csv(hourly, csv_path or fresh_folder(spark, "hourly_csv"))
    return hourly


# Reference SQL (DuckDB dialect): the hourly dataset over the tables as the cycle leaves them.
COLLECT_AND_INTEGRATE_SQL = f"""
WITH new_snapshots AS ({trains.TRAIN_SNAPSHOT_ETL_SQL}),
new_readings AS ({weather.WEATHER_INCREMENTAL_ETL_SQL}),
replaced AS (WITH {trains.FIRST_BOARDS_SQL} SELECT poll_ts FROM accepted),
snapshots AS (
  SELECT * FROM main.snapshots WHERE observed_at NOT IN (SELECT poll_ts FROM replaced)
  UNION ALL BY NAME SELECT * FROM new_snapshots),
readings AS (SELECT * FROM main.readings UNION ALL BY NAME SELECT * FROM new_readings)
SELECT * FROM ({HOURLY_INTEGRATION_SQL})
"""
