"""Train delay aggregates: per train and hour, per hour, per train and day, per day.

Every aggregate is a ``groupBy`` that Spark plans as a partial (map-side)
aggregate followed by a final one, so hot keys are combined before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import (
    DELAYED_MAX_MINUTES,
    DELAYED_MEAN_MINUTES,
    EXPECTED_TRAINS_SATURDAY,
    EXPECTED_TRAINS_SUNDAY,
    EXPECTED_TRAINS_WEEKDAY,
    FORECAST_DAYS,
    FORECAST_PRIOR_HOURS,
    TRAIN_HOUR_SHIFT_HOURS,
)
from railpulse.functions import hour_floor, round_half_away, shift_hours


def train_hour_delay(snapshots: DataFrame) -> DataFrame:
    """Mean delay of each train in each clock hour, rounded half away from zero.

    Repeated rows count each time; the mean is over non-null delays and is null
    when all are null. Columns: hour, train_no, delay (bigint).
    """
    grouped = snapshots.groupBy(hour_floor(F.col("observed_at")).alias("hour"), "train_no").agg(
        F.sum("delay_min").alias("s"), F.count("delay_min").alias("n")
    )
    return grouped.select(
        "hour", "train_no", round_half_away(F.col("s"), F.col("n"), 0).cast("long").alias("delay")
    )


def hourly_delay(train_hours: DataFrame, shift: int = TRAIN_HOUR_SHIFT_HOURS) -> DataFrame:
    """Per train hour: mean (2 places, half away from zero) and sum of the per-train
    delays and the number of trains, reported ``shift`` hours later.

    Trains whose delay is null count in ``n_trains`` but not in the mean or sum.
    """
    grouped = train_hours.groupBy("hour").agg(
        F.sum("delay").alias("sum_delay"),
        F.count("delay").alias("n_valued"),
        F.count(F.lit(1)).alias("n_trains"),
    )
    return grouped.select(
        shift_hours(F.col("hour"), shift).alias("hour_ts"),
        round_half_away(F.col("sum_delay"), F.col("n_valued"), 2).alias("avg_delay"),
        F.col("sum_delay").cast("long").alias("sum_delay"),
        F.col("n_trains").cast("long").alias("n_trains"),
    )


def delayed_flag(avg_delay, max_delay, mean_minutes=DELAYED_MEAN_MINUTES, max_minutes=DELAYED_MAX_MINUTES):
    """A train-day is delayed when its mean or maximum delay reaches its threshold."""
    return F.coalesce((avg_delay >= mean_minutes) | (max_delay >= max_minutes), F.lit(False))


def train_day_delay(
    snapshots: DataFrame,
    mean_minutes: float = DELAYED_MEAN_MINUTES,
    max_minutes: int = DELAYED_MAX_MINUTES,
) -> DataFrame:
    """Per calendar day and train: unrounded mean and maximum delay, and the delayed flag.

    A train whose delays are all null is not delayed.
    """
    grouped = snapshots.groupBy(F.to_date("observed_at").alias("day"), "train_no").agg(
        F.avg("delay_min").alias("avg_delay"), F.max("delay_min").alias("max_delay")
    )
    return grouped.select(
        "day",
        "train_no",
        F.col("avg_delay").cast("double").alias("avg_delay"),
        F.col("max_delay").cast("int").alias("max_delay"),
        delayed_flag(F.col("avg_delay"), F.col("max_delay"), mean_minutes, max_minutes).alias("delayed"),
    )


def expected_trains(
    day,
    sunday: int = EXPECTED_TRAINS_SUNDAY,
    saturday: int = EXPECTED_TRAINS_SATURDAY,
    weekday: int = EXPECTED_TRAINS_WEEKDAY,
):
    """Scheduled trains for a date: one figure for Sundays, one for Saturdays, one otherwise."""
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 1, F.lit(sunday)).when(dow == 7, F.lit(saturday)).otherwise(F.lit(weekday))


def daily_punctuality(
    train_days: DataFrame,
    keep_clean_days: bool = False,
    sunday: int = EXPECTED_TRAINS_SUNDAY,
    saturday: int = EXPECTED_TRAINS_SATURDAY,
    weekday: int = EXPECTED_TRAINS_WEEKDAY,
) -> DataFrame:
    """Daily counts and shares of on-time, delayed and estimated cancelled trains.

    Input is ``train_day_delay``. Cancellations are the expected trains of the
    weekday minus the trains seen, at least zero; the three shares are unrounded
    percentages of their total. By default only days with a delayed train give a
    row; ``keep_clean_days`` keeps every day.
    """
    per_day = train_days.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_trains"),
        F.count_if(F.col("delayed")).alias("n_delayed"),
    )
    if not keep_clean_days:
        per_day = per_day.filter(F.col("n_delayed") > 0)
    expected = expected_trains(F.col("day"), sunday, saturday, weekday)
    counted = per_day.select(
        "day",
        F.date_format("day", "EEEE").alias("weekday"),
        F.col("n_trains").cast("long").alias("n_trains"),
        F.col("n_delayed").cast("long").alias("n_delayed"),
        F.greatest(expected - F.col("n_trains"), F.lit(0)).cast("long").alias("n_cancelled"),
        (F.col("n_trains") - F.col("n_delayed")).cast("long").alias("n_on_time"),
    )
    total = F.col("n_on_time") + F.col("n_delayed") + F.col("n_cancelled")

    def share(c):
        return (F.try_divide(F.col(c).cast("double"), total.cast("double")) * 100.0).alias(
            "pct_" + c[2:]
        )

    return counted.select("*", share("n_on_time"), share("n_delayed"), share("n_cancelled"))


def rolling_hourly_delay(hourly: DataFrame, window_hours: int = 24) -> DataFrame:
    """Trailing ``window_hours`` mean of the hourly average delay, measured in time.

    Each hour's value is spread to the hours whose trailing range contains it
    (its own hour and the next ``window_hours - 1``), summed per target hour and
    joined back. Missing hours are not filled and do not count. This keeps the
    work partitioned by hour instead of pulling the series into one window task.
    """
    valued = hourly.filter(F.col("avg_delay").isNotNull()).select("hour_ts", "avg_delay")
    spread = valued.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(window_hours - 1)),
                lambda k: shift_hours_expr(F.col("hour_ts"), k),
            )
        ).alias("hour_ts"),
        "avg_delay",
    )
    sums = spread.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("avg_delay").alias("total")
    )
    joined = hourly.select("hour_ts", "avg_delay").join(sums, "hour_ts", "left")
    return joined.select(
        "hour_ts",
        "avg_delay",
        F.coalesce(F.col("n_hours"), F.lit(0)).cast("long").alias("n_hours"),
        F.try_divide(F.col("total"), F.col("n_hours").cast("double")).alias("rolling_avg_delay"),
    )


def shift_hours_expr(ts, hours_col):
    """``ts`` plus a whole number of hours given as a column."""
    return ts + F.make_dt_interval(F.lit(0), hours_col, F.lit(0), F.lit(0))


def daily_delay_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile delay per day over all snapshot rows.

    ``percentile_approx`` is a mergeable sketch, so each day is summarised with
    partial aggregates; its rank error is at most n / accuracy.
    """
    valued = snapshots.filter(F.col("delay_min").isNotNull())
    grouped = valued.groupBy(F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_min", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select(
        "day",
        F.col("n").cast("long").alias("n"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def daily_distinct_trains_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trains per day with a HyperLogLog++ sketch (``rsd`` relative sd)."""
    grouped = snapshots.groupBy(F.to_date("observed_at").alias("day")).agg(
        F.approx_count_distinct("train_no", rsd).alias("n_trains_est")
    )
    return grouped.select("day", F.col("n_trains_est").cast("long").alias("n_trains_est"))


def chronic_late_trains(train_days: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` trains delayed on the most days; ties go to the smaller train number.

    Days are counted per train with a partial aggregate; the top-k is taken with
    a bounded per-partition heap (``orderBy`` + ``limit``), so no stage holds
    more than ``top`` candidate rows per partition.
    """
    per_train = train_days.groupBy("train_no").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("delayed")).alias("n_delayed_days")
    )
    best = (
        per_train.filter(F.col("n_delayed_days") > 0)
        .orderBy(F.col("n_delayed_days").desc(), F.col("train_no").asc())
        .limit(top)
    )
    ranked = best.select(
        "train_no",
        F.col("n_delayed_days").cast("long").alias("n_delayed_days"),
        F.col("n_days").cast("long").alias("n_days"),
        F.row_number()
        .over(Window.orderBy(F.col("n_delayed_days").desc(), F.col("train_no").asc()))
        .cast("int")
        .alias("rank"),
    )
    return ranked


def train_day_progress(snapshots: DataFrame) -> DataFrame:
    """Each train's day from its first to its last reported delay, with its largest rise between two observations.

    Rows of one train and time are one observation, with their largest delay.
    ``rise_at`` is when the delay had risen, the earliest time on ties; both are
    null for a single observation.
    """
    seen = snapshots.where(F.col("delay_min").isNotNull())
    seen = seen.groupBy("train_no", "observed_at").agg(F.max("delay_min").alias("delay_min"))
    seen = seen.withColumn("day", F.to_date("observed_at"))
    before = F.lag("delay_min").over(Window.partitionBy("day", "train_no").orderBy("observed_at"))
    seen = seen.withColumn("fall", before - F.col("delay_min"))
    rise = F.min(F.when(F.col("fall").isNotNull(), F.struct("fall", "observed_at")))
    per_day = seen.groupBy("day", "train_no").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.min_by("delay_min", "observed_at").alias("first_delay"),
        F.max_by("delay_min", "observed_at").alias("last_delay"),
        rise.alias("rise"),
    )
    return per_day.select(
        "day",
        "train_no",
        "n_observations",
        "first_delay",
        "last_delay",
        (-F.col("rise.fall")).alias("largest_rise"),
        F.col("rise.observed_at").alias("rise_at"),
    )


def hourly_delay_excess(hours: DataFrame) -> DataFrame:
    """Each hour's mean delay against the median of all hours of the same weekday and time of day.

    Delays have two places, so they are compared in whole thousandths and the
    results are exact. A group holds one row a week.
    """
    alike = Window.partitionBy(F.weekday("hour_ts"), F.hour("hour_ts"))
    rows = hours.where(F.col("avg_delay").isNotNull()).select(
        "hour_ts", "avg_delay", (F.round(F.col("avg_delay") * 100).cast("long") * 10).alias("own")
    )
    rows = rows.select(
        "*", F.count(F.lit(1)).over(alike).alias("n_alike"), F.median("own").over(alike).cast("long").alias("usual")
    )
    return rows.select(
        "hour_ts",
        "avg_delay",
        "n_alike",
        (F.col("usual") / 1000.0).alias("usual_delay"),
        ((F.col("own") - F.col("usual")) / 1000.0).alias("excess_delay"),
    )


def train_delay_forecast(
    train_hours: DataFrame, test_days: int = FORECAST_DAYS, prior_hours: int = FORECAST_PRIOR_HOURS
) -> DataFrame:
    """Predict each train's hourly delay on the latest days from all days before them.

    A train is expected to be as late as it was on average. That mean is drawn
    towards the mean of all trains as if the train had ``prior_hours`` more hours
    at it, so a train with little history, or none, gets nearly or just the
    overall mean. Without earlier days there are no rows.
    """
    valued = train_hours.where(F.col("delay").isNotNull())
    last_day = valued.select(F.max(F.to_date("hour"))).scalar()
    is_test = F.to_date("hour") > F.date_sub(last_day, test_days)
    history = valued.where(~is_test)
    overall = history.select(F.avg("delay")).scalar()
    known = history.groupBy("train_no").agg(F.sum("delay").alias("total"), F.count(F.lit(1)).alias("n"))
    total, n = F.coalesce("total", F.lit(0)), F.coalesce("n", F.lit(0))
    rows = valued.where(is_test).join(known, "train_no", "left").withColumn("overall", overall)
    predicted = (total + prior_hours * F.col("overall")) / (n + prior_hours)
    return rows.where(F.col("overall").isNotNull()).select("hour", "train_no", "delay", predicted.alias("predicted"))


def delay_rollup(snapshots: DataFrame) -> DataFrame:
    """Delay by train, day and weekday with all subtotals; null stands for all values of a column.

    Reports are summed per train and day once, and every level is built from these
    sums, so the six levels cost one pass over the history.
    """
    days = snapshots.groupBy("train_no", F.to_date("observed_at").alias("day")).agg(
        F.sum("delay_min").alias("s"), F.count("delay_min").alias("n"), F.max("delay_min").alias("most")
    )
    days = days.withColumn("weekday", F.date_format("day", "EEEE"))
    train, day, weekday = F.col("train_no"), F.col("day"), F.col("weekday")
    levels = [[train, day, weekday], [train, weekday], [train], [day, weekday], [weekday], []]
    grouped = days.groupingSets(levels, train, day, weekday).agg(
        F.sum("s").alias("s"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_reports"), F.max("most").alias("max_delay")
    )
    mean = F.when(F.col("n_reports") > 0, F.col("s") / F.col("n_reports")).alias("avg_delay")
    return grouped.select("train_no", "day", "weekday", "n_reports", mean, "max_delay")


def missing_trains(snapshots: DataFrame) -> DataFrame:
    """Trains that did not run on a day but did seven days before and after it, with the nearest days on which they ran.

    Only gaps between two days of a train are looked at, and only those short
    enough for both weeks to lie outside. Days without any snapshot give nothing.
    """
    ran = snapshots.select("train_no", F.to_date("observed_at").alias("day")).distinct()
    order = Window.partitionBy("train_no").orderBy("day")
    gaps = ran.select("train_no", F.col("day").alias("last_seen"), F.lead("day").over(order).alias("next_seen"))
    length = F.datediff("next_seen", "last_seen")
    gaps = gaps.filter((length > 1) & (length <= 14))
    missing = gaps.select("*", F.explode(F.sequence(F.date_add("last_seen", 1), F.date_sub("next_seen", 1))).alias("day"))
    for days in (-7, 7):
        week = ran.select("train_no", F.date_add("day", -days).alias("day"))
        missing = missing.join(week, ["train_no", "day"], "left_semi")
    return missing.join(ran.select("day").distinct(), "day", "left_semi").select("day", "train_no", "last_seen", "next_seen")
