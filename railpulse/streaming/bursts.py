"""Complaint bursts: runs of complaints under one hashtag with short gaps, kept current as posts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import BURST_GAP_MINUTES
from railpulse.operators.posts import post_records
from railpulse.storage import fresh_folder, latest_version, table_files
from railpulse.streaming.posts import VERSION, read_status_stream, write_versions

BURSTS = "tag string, first_at timestamp_ntz, last_at timestamp_ntz, n_complaints long"


def complaint_bursts(posts: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Bursts of complaints, on a table or a stream of post records.

    A complaint belongs to each of its distinct lower-cased tags, or to the group
    without a tag. Neighbours of a burst are at most ``gap_minutes`` apart.
    """
    complaints = posts.filter((F.col("complaint") == 1) & F.col("created_at").isNotNull())
    tags = F.array_distinct(F.transform(F.array_compact("hashtags"), F.lower))
    tagged = complaints.select("created_at", F.explode_outer(tags).alias("tag"))
    burst = F.session_window("created_at", f"{gap_minutes} minutes")
    found = tagged.groupBy("tag", burst).agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("n_complaints")
    )
    return found.select("tag", "first_at", "last_at", "n_complaints")


def start_complaint_bursts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the live bursts: session windows whose state holds a small row per burst.

    No watermark is set, so a post that arrives days late still counts at its own
    time and may join two bursts into one. Every micro-batch writes all bursts into
    its own folder of ``table``, which ``read_complaint_bursts`` reads; the
    checkpoint lets a stopped query go on without loss or double counting.
    """
    bursts = complaint_bursts(post_records(read_status_stream(spark, source, max_files_per_trigger)))
    writer = bursts.writeStream.outputMode("complete").foreachBatch(write_versions(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_complaint_bursts(spark: SparkSession, table: str) -> DataFrame:
    """The bursts after the last complete micro-batch; no rows before the first."""
    latest = latest_version(spark, table, VERSION)
    return spark.createDataFrame([], BURSTS) if latest is None else spark.read.schema(BURSTS).parquet(latest)


def complaint_bursts_stream(spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume the landed statuses of ``folder`` as a stream and return the bursts."""
    table = table or fresh_folder(spark, "complaint_bursts")
    checkpoint = checkpoint or fresh_folder(spark, "complaint_bursts_checkpoint")
    start_complaint_bursts(spark, table_files(folder, "statuses"), table, checkpoint).awaitTermination()
    return read_complaint_bursts(spark, table)
