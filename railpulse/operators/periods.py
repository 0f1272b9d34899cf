"""Unbroken periods of hours, and where periods of two kinds overlap.

Rows come at hour grain, so a period of one sensor or of the whole service is as
long as its history in hours, however many raw readings or snapshots there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(ts: Column) -> Column:
    """Clock hours since 1970, without any time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def with_periods(hours: DataFrame, hour: str, *keys: str) -> DataFrame:
    """Add ``period_start`` and ``period_hours`` to distinct hours: the longest run of successive hours that each lies in.

    Within a run, the number of the hour and that of the row rise together.
    """
    order = Window.partitionBy(*keys).orderBy(hour)
    rows = hours.withColumn("run", hour_number(F.col(hour)) - F.row_number().over(order))
    whole = Window.partitionBy(*keys, "run")
    rows = rows.withColumn("period_start", F.min(hour).over(whole)).withColumn("period_hours", F.count(F.lit(1)).over(whole))
    return rows.drop("run")


def wet_hours(sensor_hours: DataFrame) -> DataFrame:
    """Sensor hours with rain, each with the wet period that it lies in."""
    return with_periods(sensor_hours.filter(F.col("rain_mm") > 0), "hour_ts", "sensor_id")


def rain_episodes(sensor_hours: DataFrame) -> DataFrame:
    """Each sensor's unbroken wet periods with their length, exact amount and wettest hour.

    A dry hour, one without a measurement and a missing one each end a period.
    """
    episodes = wet_hours(sensor_hours).groupBy("sensor_id", "province", F.col("period_start").alias("first_hour")).agg(
        F.max("hour_ts").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("rain_mm").cast("decimal(38,6)").alias("rain_mm"),
        F.max("rain_mm").alias("peak_mm"),
    )
    return episodes


def delayed_hours(hourly_delay: DataFrame, minutes: float) -> DataFrame:
    """Train hours with a mean delay of ``minutes`` or more, each with the delayed period that it lies in."""
    return with_periods(hourly_delay.filter(F.col("avg_delay") >= minutes).select("hour_ts"), "hour_ts")


def rain_during_delay(hourly_delay: DataFrame, sensor_hours: DataFrame, minutes: float) -> DataFrame:
    """Each delayed period beside the wet periods that share hours with it.

    Both sides meet hour by hour, so an hour's rows are joined wherever they are
    and no period is compared with all others.
    """
    delayed = delayed_hours(hourly_delay, minutes).select(
        "hour_ts", F.col("period_start").alias("delay_start"), F.col("period_hours").alias("delay_hours")
    )
    wet = wet_hours(sensor_hours).select(
        "hour_ts", "sensor_id", "province", F.col("period_start").alias("rain_start"), F.col("period_hours").alias("rain_hours")
    )
    keys = ["delay_start", "delay_hours", "sensor_id", "province", "rain_start", "rain_hours"]
    return wet.join(delayed, "hour_ts").groupBy(*keys).agg(F.count(F.lit(1)).alias("overlap_hours"))
