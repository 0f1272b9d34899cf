"""Snapshot stream: keep the snapshot table current as board responses land.

Each micro-batch lands its raw responses (idempotently, by batch id), then
re-judges every poll the batch touched on all responses landed for it so far,
and replaces those polls' partitions of the snapshot table. A poll whose
responses span several micro-batches is therefore always judged on everything
seen, and replays or restarts neither duplicate nor lose rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.boards import board_rows, polled_boards, snapshots_from_rows, station_poll_list
from railpulse.plans.trains import read_snapshot_table, write_snapshots
from railpulse.schemas import RESPONSES
from railpulse.sources.tables import read_table
from railpulse.storage import fresh_folder, table_files


def _process_polls(poll_stations: DataFrame, landing: str, table: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch = batch.withColumn("poll_day", F.to_date("poll_ts")).withColumn("batch_id", F.lit(batch_id))
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("poll_day", "batch_id")
            .parquet(landing)
        )
        landed = spark.read.schema(batch.schema).parquet(landing)
        touched = landed.filter(F.col("batch_id") == batch_id)
        polls = touched.select("poll_day", "poll_ts").distinct()
        landed = landed.join(polls, ["poll_day", "poll_ts"], "left_semi")
        responses = landed.select(*[f.name for f in RESPONSES.fields])
        # Bodies are parsed once per batch; the write below reads the parsed rows several times.
        rows = board_rows(polled_boards(responses, poll_stations)).checkpoint(eager=True)
        snapshots, _ = snapshots_from_rows(rows)
        write_snapshots(snapshots, polls.select("poll_ts"), table)

    return process


def start_snapshot_stream(
    spark: SparkSession,
    source: str,
    poll_stations: DataFrame,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the snapshot stream over landed response files in folder ``source``."""
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_process_polls(poll_stations, landing, table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def snapshot_stream_polls(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    landing: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the landed responses of ``folder`` into a snapshot table; return its rows.

    Called again with the same ``table``, ``landing`` and ``checkpoint``, it
    goes on where it stopped.
    """
    table = table or fresh_folder(spark, "stream_snapshots")
    landing = landing or fresh_folder(spark, "landed_responses")
    checkpoint = checkpoint or fresh_folder(spark, "snapshot_stream_checkpoint")
    stations = station_poll_list(read_table(spark, folder, "region_stations"), read_table(spark, folder, "stations"))
    source = table_files(folder, "responses")
    start_snapshot_stream(spark, source, stations, landing, table, checkpoint).awaitTermination()
    return read_snapshot_table(spark, table)
