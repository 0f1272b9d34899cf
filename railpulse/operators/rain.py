"""Rain: sensor-hour totals, hourly means, and loading new readings from the export.

Readings are summed per sensor and hour before they meet the sensor table, so
the join sees one row per sensor-hour instead of one per ten-minute reading.
The sensor table is a fixed register; the planner's size check decides whether
it is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.config import NO_MEASUREMENT, RAIN_OPERATOR_ID
from railpulse.functions import hour_floor, parse_export_time
from railpulse.functions.numeric import round_half_away_exact
from railpulse.functions.timefns import export_time_is_valid

MICRO = 10 ** 6  # stored rain has six decimal places


def _unscaled(total: Column) -> Column:
    """A decimal with six places as a whole number of millionths."""
    return (total * F.lit(MICRO)).cast("decimal(38,0)")


def mean_to_one_place(total: Column, count: Column) -> Column:
    """Exact mean of six-place decimals, rounded half away from zero to one place."""
    return round_half_away_exact(_unscaled(total), count * F.lit(MICRO), 1)


def measured(readings: DataFrame) -> DataFrame:
    """The readings with null in place of the value that means "no measurement"."""
    return readings.withColumn("rain_mm", F.when(F.col("rain_mm") != NO_MEASUREMENT, F.col("rain_mm")))


def sensor_hour_rain(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Rain summed per registered sensor and clock hour, with the sensor's province.

    The sum is exact and covers non-null values (null when all are null); repeated
    rows and sentinel values add like any other. Unregistered sensors are dropped.
    """
    per_hour = readings.groupBy(hour_floor(F.col("measured_at")).alias("hour_ts"), "sensor_id").agg(
        F.sum("rain_mm").alias("rain_mm")
    )
    joined = per_hour.join(sensors.select("sensor_id", "province"), "sensor_id", "inner")
    return joined.select(
        "hour_ts", "sensor_id", "province", F.col("rain_mm").cast("decimal(28,6)").alias("rain_mm")
    )


def hourly_rain(sensor_hours: DataFrame) -> DataFrame:
    """Per clock hour: unweighted mean of the sensors' hourly rain, to one decimal.

    Sensors with no value in the hour are absent, not zero.
    """
    valued = sensor_hours.filter(F.col("rain_mm").isNotNull())
    grouped = valued.groupBy("hour_ts").agg(F.sum("rain_mm").alias("t"), F.count(F.lit(1)).alias("n"))
    return grouped.select("hour_ts", mean_to_one_place(F.col("t"), F.col("n")).alias("rain_mm"))


def hourly_rain_as_written(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Hourly rain as the stored rain query computes it: a mean over sensor reading
    times (groups of sensor and exact time) rather than over sensor hours.
    """
    registered = readings.join(sensors.select("sensor_id"), "sensor_id", "left_semi")
    per_time = registered.groupBy("measured_at", "sensor_id").agg(F.sum("rain_mm").alias("v"))
    valued = per_time.filter(F.col("v").isNotNull())
    grouped = valued.groupBy(hour_floor(F.col("measured_at")).alias("hour_ts")).agg(
        F.sum("v").alias("t"), F.count(F.lit(1)).alias("n")
    )
    return grouped.select("hour_ts", mean_to_one_place(F.col("t"), F.col("n")).alias("rain_mm"))


def province_hour_rain(sensor_hours: DataFrame) -> DataFrame:
    """Per province and clock hour: unweighted mean sensor rain (one decimal) and the
    number of sensors with a value; a null province is its own group.
    """
    valued = sensor_hours.filter(F.col("rain_mm").isNotNull())
    grouped = valued.groupBy("hour_ts", "province").agg(
        F.sum("rain_mm").alias("t"), F.count(F.lit(1)).alias("n")
    )
    return grouped.select(
        "hour_ts",
        "province",
        mean_to_one_place(F.col("t"), F.col("n")).alias("rain_mm"),
        F.col("n").cast("long").alias("n_sensors"),
    )


def weighted_hourly_rain(sensor_hours: DataFrame) -> DataFrame:
    """Hourly rain as a spatially balanced mean: every province weighs the same, and
    within a province every sensor weighs the same.

    A plain mean over sensors lets provinces with dense networks dominate; this
    mean of province means does not. Returns hour_ts, rain_mm (one decimal,
    rounded half away from zero from the exact double mean), n_sensors, n_provinces.
    """
    valued = sensor_hours.filter(F.col("rain_mm").isNotNull())
    prov = valued.groupBy("hour_ts", "province").agg(
        (F.sum("rain_mm").cast("double") / F.count(F.lit(1))).alias("prov_mean"),
        F.count(F.lit(1)).alias("n"),
    )
    grouped = prov.groupBy("hour_ts").agg(
        F.avg("prov_mean").alias("m"),
        F.sum("n").alias("n_sensors"),
        F.count(F.lit(1)).alias("n_provinces"),
    )
    return grouped.select(
        "hour_ts",
        F.round(F.col("m"), 1).alias("rain_mm"),
        F.col("n_sensors").cast("long").alias("n_sensors"),
        F.col("n_provinces").cast("long").alias("n_provinces"),
    )


def high_water_mark(readings: DataFrame) -> DataFrame:
    """One row: the latest stored reading time over all sensors (null when empty)."""
    return readings.agg(F.max("measured_at").alias("mark"))


def rain_export_rows(export: DataFrame, sensors: DataFrame, rain_id: int = RAIN_OPERATOR_ID) -> DataFrame:
    """Export rows that are rain measures of registered sensors, with their parsed time.

    ``time_ok`` is false for text that is not a real date-time in the export format.
    """
    rain = export.filter(F.col("operator_id") == rain_id).join(
        sensors.select("sensor_id"), "sensor_id", "left_semi"
    )
    return rain.select(
        "sensor_id",
        parse_export_time(F.col("reading_time")).alias("measured_at"),
        F.col("reading_value").cast("decimal(18,6)").alias("rain_mm"),
        export_time_is_valid(F.col("reading_time")).alias("time_ok"),
    )


def late_rain_readings(export: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Rain values the mark-based load loses: at or before the mark, never stored.

    One row per (sensor, time) with the largest value when repeated rows disagree.
    """
    mark = readings.select(F.max("measured_at")).scalar()
    candidates = rain_export_rows(export, sensors).filter(
        F.col("time_ok") & mark.isNotNull() & (F.col("measured_at") <= mark)
    )
    per_key = candidates.groupBy("sensor_id", "measured_at").agg(F.max("rain_mm").alias("rain_mm"))
    stored = readings.select("sensor_id", "measured_at")
    return per_key.join(stored, ["sensor_id", "measured_at"], "left_anti")


def missing_readings(export: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Export rain values whose (sensor, time) key the readings table lacks.

    One row per key, the largest value when repeated export rows disagree.
    Stored keys are never touched.
    """
    candidates = rain_export_rows(export, sensors).filter(F.col("time_ok"))
    per_key = candidates.groupBy("sensor_id", "measured_at").agg(F.max("rain_mm").alias("rain_mm"))
    stored = readings.select("sensor_id", "measured_at")
    return per_key.join(stored, ["sensor_id", "measured_at"], "left_anti")


def export_unparsed_times(export: DataFrame, sensors: DataFrame, rain_id: int = RAIN_OPERATOR_ID) -> DataFrame:
    """Export rows whose time text is not a valid export date-time, repeats kept.

    ``rain_row`` tells whether the row would have been loaded as rain.
    """
    bad = export.filter(~export_time_is_valid(F.col("reading_time")))
    registered = sensors.select("sensor_id", F.lit(True).alias("registered")).dropDuplicates(["sensor_id"])
    joined = bad.join(registered, "sensor_id", "left")
    return joined.select(
        "sensor_id",
        "reading_time",
        "operator_id",
        F.coalesce((F.col("operator_id") == rain_id) & F.col("registered"), F.lit(False)).alias("rain_row"),
    )


def sensor_health(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Per registered sensor: how far it lags behind the latest reading of all, and its unusable rows.

    Repeats are counted per time first, which is also what crosses the shuffle.
    A sensor without readings has zero counts, no last time and no lag.
    """
    mark = readings.select(F.max("measured_at")).scalar()
    per_time = readings.groupBy("sensor_id", "measured_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rain_mm").isNull()).alias("n_null"),
        F.count_if(F.col("rain_mm") == NO_MEASUREMENT).alias("n_sentinel"),
    )
    per_sensor = per_time.groupBy("sensor_id").agg(
        F.sum("n").alias("n_readings"),
        F.max("measured_at").alias("last_measured_at"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_sentinel").alias("n_sentinel"),
        F.sum(F.col("n") - 1).alias("n_repeated"),
    )
    lag = (mark - F.col("last_measured_at")).cast("interval day to minute").cast("interval minute").cast("long")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n_readings", "n_null", "n_sentinel", "n_repeated")}
    return sensors.join(per_sensor, "sensor_id", "left").select(
        "sensor_id",
        "province",
        counts["n_readings"],
        "last_measured_at",
        lag.alias("lag_minutes"),
        counts["n_null"],
        counts["n_sentinel"],
        counts["n_repeated"],
    )
