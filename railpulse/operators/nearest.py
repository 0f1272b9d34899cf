"""As-of join: each post beside the last poll before it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import TRAIN_HOUR_SHIFT_HOURS
from railpulse.functions import hour_floor, shift_hours


def poll_delays(snapshots: DataFrame) -> DataFrame:
    """Per poll: its number of trains and the mean of all its reported delays.

    Reports are first summed per train, so that repeated rows count in the mean but not as trains.
    """
    trains = snapshots.groupBy("observed_at", "train_no").agg(F.sum("delay_min").alias("s"), F.count("delay_min").alias("n"))
    polls = trains.groupBy("observed_at").agg(F.count("train_no").alias("n_trains"), F.sum("s").alias("s"), F.sum("n").alias("n"))
    return polls.select("observed_at", "n_trains", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_delay"))


def last_polls(times: DataFrame, polls: DataFrame, shift: int = TRAIN_HOUR_SHIFT_HOURS) -> DataFrame:
    """The latest poll at or before each distinct ``created_at``, polls counting ``shift`` hours later.

    Times and polls are put in order hour by hour: an hour has at most one time
    for each of its seconds. An hour that begins before its first poll takes the
    last one of an earlier hour, which needs a table of one row per hour only.
    """
    poll = F.struct("observed_at", "n_trains", "avg_delay")
    polls = polls.select(shift_hours(F.col("observed_at"), shift).alias("ts"), poll.alias("poll"))
    times = times.select(F.col("created_at").alias("ts")).distinct()
    events = times.withColumn("poll", F.lit(None).cast(polls.schema["poll"].dataType)).unionByName(polls).withColumn("hour", hour_floor(F.col("ts")))
    # A poll at the very time of a post comes first.
    within = Window.partitionBy("hour").orderBy("ts", F.col("poll").isNull())
    events = events.withColumn("last", F.last("poll", ignorenulls=True).over(within))
    hours = events.groupBy("hour").agg(F.max("poll").alias("poll"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.last("poll", ignorenulls=True).over(before).alias("earlier"))
    found = events.filter(F.col("poll").isNull()).join(hours, "hour")
    return found.select(F.col("ts").alias("created_at"), F.coalesce("last", "earlier").alias("poll"))


def post_nearest_delay(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each complaint among ``posts`` beside the trains and mean delay of the last poll before it.

    Complaints without an earlier poll or a time keep their row, with nulls.
    """
    complaints = posts.filter(F.col("complaint") == 1).select("post_id", "created_at")
    polls = last_polls(complaints.filter(F.col("created_at").isNotNull()), poll_delays(snapshots))
    joined = complaints.join(polls, "created_at", "left")
    return joined.select("post_id", "created_at", "poll.observed_at", "poll.n_trains", "poll.avg_delay")
