"""Complaints matched with the polls around them while both arrive, to see which of the two comes first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import MATCH_MINUTES, TRAIN_HOUR_SHIFT_HOURS
from railpulse.functions import shift_hours, utc_instant
from railpulse.operators.nearest import poll_delays
from railpulse.operators.posts import post_records
from railpulse.plans.posts import POST_RECORDS_SQL
from railpulse.schemas import SNAPSHOTS
from railpulse.sources.tables import read_table
from railpulse.storage import ensure_folder, fresh_folder, table_files
from railpulse.streaming.posts import read_status_stream

MATCHES = "post_id string, created_at timestamp_ntz, observed_at timestamp_ntz"
#: Posts and snapshots may arrive this much later than the latest ones; until then the state holds what they may match.
LATENESS = "30 days"


def poll_matches(posts: DataFrame, snapshots: DataFrame, minutes: int = MATCH_MINUTES) -> DataFrame:
    """Each complaint with every poll at most ``minutes`` before or after it, polls counting an hour later.

    Both sides meet in periods of ``minutes``: a complaint is in its own, a poll
    also in the ones beside it. On streams, the state holds a few small rows for
    each complaint and poll until both sides are LATENESS further on.
    """

    def period(at):
        return F.floor(F.unix_seconds(at) / (60 * minutes))

    complaints = posts.filter((F.col("complaint") == 1) & F.col("created_at").isNotNull())
    complaints = complaints.select("post_id", "created_at", utc_instant(F.col("created_at")).alias("posted"))
    complaints = complaints.withWatermark("posted", LATENESS).withColumn("period", period(F.col("posted")))
    moved = utc_instant(shift_hours(F.col("observed_at"), TRAIN_HOUR_SHIFT_HOURS))
    polls = snapshots.filter(F.col("observed_at").isNotNull()).select("observed_at", moved.alias("polled"))
    polls = polls.withWatermark("polled", LATENESS).dropDuplicates(["observed_at", "polled"])
    own = period(F.col("polled"))
    polls = polls.select("observed_at", "polled", F.explode(F.array(own - 1, own, own + 1)).alias("near"))
    apart = F.expr(f"INTERVAL {minutes} MINUTES")
    close = (F.col("polled") >= F.col("posted") - apart) & (F.col("polled") <= F.col("posted") + apart)
    return complaints.join(polls, (F.col("period") == F.col("near")) & close).select("post_id", "created_at", "observed_at")


def start_poll_matches(
    spark: SparkSession,
    statuses: str,
    snapshots: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start matching the statuses and snapshots that land in two folders; matches are appended to ``table``.

    The sink commits each micro-batch as a whole, so a stopped query goes on
    without lost or repeated matches.
    """
    reader = spark.readStream.schema(SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = post_records(read_status_stream(spark, statuses, max_files_per_trigger))
    writer = poll_matches(posts, reader.parquet(snapshots)).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", table)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_poll_matches(spark: SparkSession, table: str, snapshots: DataFrame) -> DataFrame:
    """All matches so far, with the number of trains and the mean delay of each poll.

    These come from ``snapshots`` only now, as a poll's trains may arrive in several files.
    Polls are few, but each has many matches, so the matches stay where they are.
    """
    matches = spark.read.schema(MATCHES).parquet(ensure_folder(spark, table))
    return matches.join(F.broadcast(poll_delays(snapshots)), "observed_at").select("post_id", "created_at", "observed_at", "n_trains", "avg_delay")


def post_poll_match_stream(spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume the statuses and snapshots of ``folder`` as streams and return the matches.

    Called again with the same ``table`` and ``checkpoint``, it goes on where it stopped.
    """
    table = table or fresh_folder(spark, "poll_matches")
    checkpoint = checkpoint or fresh_folder(spark, "poll_matches_checkpoint")
    start_poll_matches(spark, table_files(folder, "statuses"), table_files(folder, "snapshots"), table, checkpoint).awaitTermination()
    return read_poll_matches(spark, table, read_table(spark, folder, "snapshots"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

POST_POLL_MATCH_SQL = f"""
WITH complaints AS (SELECT post_id, created_at FROM ({POST_RECORDS_SQL}) WHERE complaint = 1),
polls AS (
  SELECT observed_at, observed_at + INTERVAL 1 HOUR AS moved, count(DISTINCT train_no) AS n_trains, avg(delay_min) AS avg_delay
  FROM snapshots GROUP BY observed_at)
SELECT post_id, created_at, observed_at, n_trains, avg_delay
FROM complaints JOIN polls ON created_at BETWEEN moved - INTERVAL 30 MINUTE AND moved + INTERVAL 30 MINUTE
"""
