"""Delay quantiles over a long history, from one small stored summary per day."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.config import DELAY_SKETCH_SIZE

DAY_SUMMARIES = "day date, n long, sketch binary"


def day_summaries(snapshots: DataFrame, size: int = DELAY_SKETCH_SIZE) -> DataFrame:
    """Per day the number of reported delays and a quantile sketch of them.

    Sketches are built where the rows are read and merged after the shuffle, so a
    day of any size travels as a few kilobytes. A day on which no delay was
    reported has a summary too, with n = 0, and so counts as read.
    """
    days = snapshots.filter(F.col("observed_at").isNotNull()).groupBy(F.to_date("observed_at").alias("day"))
    return days.agg(F.count("delay_min").alias("n"), F.kll_sketch_agg_bigint("delay_min", size).alias("sketch"))


def outside_days(ts: Column, days: list[dt.date]) -> Column:
    """True for times on none of ``days``.

    Runs of successive days become one range each, which the scan can skip by the
    minimum and maximum of its row groups.
    """
    runs: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if runs and runs[-1][1] == day:
            runs[-1][1] = day + dt.timedelta(days=1)
        else:
            runs.append([day, day + dt.timedelta(days=1)])
    outside = F.lit(True)
    for first, end in runs:
        outside &= (ts < F.lit(first).cast("timestamp_ntz")) | (ts >= F.lit(end).cast("timestamp_ntz"))
    return outside


def weekly_quantiles(summaries: DataFrame, size: int = DELAY_SKETCH_SIZE) -> DataFrame:
    """Per week from Monday: number of delays, median and 90th percentile, from day summaries alone.

    Both are delays that occurred. Weeks without a reported delay give no row.
    """
    weeks = summaries.filter("n > 0").groupBy(F.to_date(F.trunc("day", "week")).alias("week"))
    merged = weeks.agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", F.lit(size)).alias("sketch"))
    quantile = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int") for q in (0.5, 0.9)]
    return merged.select("week", "n", quantile[0].alias("p50"), quantile[1].alias("p90"))
