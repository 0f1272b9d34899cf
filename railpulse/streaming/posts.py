"""Post stream: append tracked posts to the posts table and keep hourly counts current.

Both queries read landed statuses as a file stream with a declared schema and
keep their progress in a checkpoint folder, so a stopped or failed query
resumes where it left off with no row lost or repeated.
"""

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators.posts import hourly_post_counts, post_records, with_complaint_rate
from railpulse.schemas import STATUS_DOCUMENT, STATUSES
from railpulse.sources.tables import read_table
from railpulse.storage import fresh_folder, latest_version, table_files

HOURLY_COUNTS = "hour_ts timestamp_ntz, n_posts long, n_complaints long"
VERSION = "batch_id="


def read_status_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, documents: bool = False
) -> DataFrame:
    """Landed statuses in folder ``source`` as a streaming DataFrame.

    They are Parquet files or, with ``documents``, nested JSON documents, one a line.
    """
    reader = spark.readStream.schema(STATUS_DOCUMENT if documents else STATUSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source).withColumnRenamed("user", "author") if documents else reader.parquet(source)


def start_post_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    documents: bool = False,
):
    """Start the ingestion query: tracked posts, cleaned and flagged, appended to ``table``.

    Each row is handled on its own (no state, no shuffle). The Parquet sink
    commits each micro-batch through its metadata log, so readers of ``table``
    see every committed row exactly once, also after a restart.
    """
    posts = post_records(read_status_stream(spark, source, max_files_per_trigger, documents))
    writer = (
        posts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_posts(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Ingest the landed statuses of ``folder`` into a posts table; return the table."""
    table = table or fresh_folder(spark, "posts")
    checkpoint = checkpoint or fresh_folder(spark, "posts_checkpoint")
    query = start_post_ingest(spark, table_files(folder, "statuses"), table, checkpoint)
    query.awaitTermination()
    return spark.read.schema(post_records(read_table(spark, folder, "statuses")).schema).parquet(table)


def ingest_json_posts(
    spark: SparkSession, documents: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Ingest the JSON documents in folder ``documents`` into a posts table; return the table.

    Called again with the same ``table`` and ``checkpoint``, it takes in only new files.
    """
    table = table or fresh_folder(spark, "json_posts")
    checkpoint = checkpoint or fresh_folder(spark, "json_posts_checkpoint")
    query = start_post_ingest(spark, documents, table, checkpoint, documents=True)
    query.awaitTermination()
    return spark.read.schema(post_records(spark.createDataFrame([], STATUSES)).schema).parquet(table)


def write_versions(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch rewrites its own folder, so replays are idempotent.
        # One small row per clock hour makes one file.
        batch.repartition(1).write.mode("overwrite").parquet(f"{table}/{VERSION}{batch_id}")

    return write


def start_hourly_posts_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the live hourly counts: a stateful aggregation in complete mode.

    No watermark is set, so posts that arrive hours or days late still update
    their own hour; the state holds one small row per clock hour. Every
    micro-batch writes all hours into its own folder of ``table``, and
    ``read_hourly_posts_table`` reads the last one; older ones may be deleted.
    """
    counts = hourly_post_counts(post_records(read_status_stream(spark, source, max_files_per_trigger)))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_versions(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_posts_table(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly post counts: the last completely written version, or no rows before the first."""
    latest = latest_version(spark, table, VERSION)
    if latest is None:
        return with_complaint_rate(spark.createDataFrame([], HOURLY_COUNTS))
    return with_complaint_rate(spark.read.schema(HOURLY_COUNTS).parquet(latest))


def hourly_posts_stream(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Consume the landed statuses of ``folder`` as a stream and return the hourly counts."""
    table = table or fresh_folder(spark, "hourly_posts")
    checkpoint = checkpoint or fresh_folder(spark, "hourly_posts_checkpoint")
    query = start_hourly_posts_stream(spark, table_files(folder, "statuses"), table, checkpoint)
    query.awaitTermination()
    return read_hourly_posts_table(spark, table)
