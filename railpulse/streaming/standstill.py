"""Standstill alerts: trains whose delay grows from poll to poll, found while polls come in."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.config import STANDSTILL_POLLS
from railpulse.functions import utc_instant
from railpulse.schemas import SNAPSHOTS
from railpulse.storage import ensure_folder, fresh_folder, table_files

ALERT = "struct<observed_at: timestamp_ntz, delay_min: int, rise: int>"
JUDGED = f"day date, train_no long, alerts array<{ALERT}>, batch_id long"


def train_days(snapshots: DataFrame) -> DataFrame:
    """Per day and train its distinct reports (poll and delay); the row without a train holds the day's polls.

    On a stream, Spark keeps these in its state store and drops a day once a poll
    of a later day has come in. A row without a train number only shows that its
    poll took place.
    """
    # Times count as UTC, so that windows are calendar days in any session zone.
    rows = snapshots.withColumn("event", utc_instant(F.col("observed_at"))).withWatermark("event", "0 seconds")
    report = F.struct("train_no", "delay_min")
    poll = F.struct(F.lit(None).cast("long").alias("train_no"), F.lit(None).cast("int").alias("delay_min"))
    both = F.when(F.col("delay_min").isNull() | F.col("train_no").isNull(), F.array(poll)).otherwise(F.array(poll, report))
    rows = rows.select("event", "observed_at", F.explode(both).alias("r"))
    days = rows.groupBy(F.window("event", "1 day"), F.col("r.train_no").alias("train_no"))
    return days.agg(
        F.to_date(F.min("observed_at")).alias("day"), F.collect_set(F.struct("observed_at", "r.delay_min")).alias("reports")
    ).select("day", "train_no", "reports")


def growing_delays(days: DataFrame, polls_in_a_row: int = STANDSTILL_POLLS) -> DataFrame:
    """Per day and train with enough reports, its alerts: delays that grew over so many successive polls.

    A train's delay in a poll is its largest there. A poll without one ends the growth.
    """
    polls = days.filter(F.col("train_no").isNull()).select("day", F.explode("reports.observed_at").alias("observed_at"))
    polls = polls.withColumn("number", F.row_number().over(Window.partitionBy("day").orderBy("observed_at")))
    trains = days.filter(F.col("train_no").isNotNull() & (F.size("reports") >= polls_in_a_row))
    delays = trains.select("day", "train_no", F.explode("reports").alias("r")).groupBy("day", "train_no", "r.observed_at")
    delays = delays.agg(F.max("r.delay_min").alias("delay_min")).join(polls, ["day", "observed_at"])
    by_poll = Window.partitionBy("day", "train_no").orderBy("number")
    grew = F.lit(True)
    for back in range(1, polls_in_a_row):
        later, earlier = (F.lag("delay_min", n).over(by_poll) for n in (back - 1, back))
        grew &= (later > earlier) & (F.lag("number", back).over(by_poll) == F.col("number") - back)
    first = F.lag("delay_min", polls_in_a_row - 1).over(by_poll)
    alert = F.struct("observed_at", "delay_min", (F.col("delay_min") - first).alias("rise"))
    judged = delays.select("day", "train_no", F.when(grew, alert).alias("alert"))
    return judged.groupBy("day", "train_no").agg(F.collect_list("alert").cast(f"array<{ALERT}>").alias("alerts"))


def _write_alerts(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The state is read once; the polls and the trains of the batch both come from it.
        alerts = growing_delays(batch.checkpoint(eager=True))
        # A replayed micro-batch rewrites its own folder.
        alerts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def start_standstill_alerts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the alerts over snapshot files that land in folder ``source`` in order of time.

    A micro-batch judges the trains it reports on by all their polls of that day,
    and ``read_standstill_alerts`` takes the last judgement of each. So a poll may
    be split over files, and a stopped query neither loses nor repeats an alert.
    """
    reader = spark.readStream.schema(SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    days = train_days(reader.parquet(source))
    writer = days.writeStream.outputMode("update").foreachBatch(_write_alerts(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_standstill_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts so far, one row for each train and poll."""
    judged = spark.read.schema(JUDGED).parquet(ensure_folder(spark, table))
    last = judged.groupBy("day", "train_no").agg(F.max_by("alerts", "batch_id").alias("alerts"))
    return last.select("train_no", F.explode("alerts").alias("a")).select("train_no", "a.*")


def standstill_alerts(spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume the snapshots of ``folder`` as a stream and return the alerts.

    Called again with the same ``table`` and ``checkpoint``, it goes on where it stopped.
    """
    table = table or fresh_folder(spark, "standstill_alerts")
    checkpoint = checkpoint or fresh_folder(spark, "standstill_checkpoint")
    start_standstill_alerts(spark, table_files(folder, "snapshots"), table, checkpoint).awaitTermination()
    return read_standstill_alerts(spark, table)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

STANDSTILL_ALERTS_SQL = """
WITH polls AS (
  SELECT observed_at, row_number() OVER (PARTITION BY CAST(observed_at AS DATE) ORDER BY observed_at) AS number
  FROM (SELECT DISTINCT observed_at FROM snapshots)),
delays AS (
  SELECT train_no, observed_at, CAST(observed_at AS DATE) AS day, number, max(delay_min) AS delay_min
  FROM snapshots JOIN polls USING (observed_at) WHERE delay_min IS NOT NULL GROUP BY ALL)
SELECT c.train_no, c.observed_at, c.delay_min, c.delay_min - a.delay_min AS rise
FROM delays a
JOIN delays b ON b.train_no = a.train_no AND b.day = a.day AND b.number = a.number + 1 AND b.delay_min > a.delay_min
JOIN delays c ON c.train_no = a.train_no AND c.day = a.day AND c.number = a.number + 2 AND c.delay_min > b.delay_min
"""
