"""Streams equal their batch jobs across stops and restarts; sinks round-trip.

All rows here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.operators import posts
from railpulse.plans.posts import upsert_posts
from railpulse.plans.trains import read_snapshot_table, write_snapshots
from railpulse.sources.hourly_csv import read_hourly_csv, write_hourly_csv
from railpulse.streaming.posts import read_hourly_posts_table, start_hourly_posts_stream, start_post_ingest

T = dt.datetime


def _status(i, text, hour, late_hours=0):
    created = T(2024, 1, 8, hour, i % 60)
    return (
        str(i),
        text,
        created.strftime("%a %b %d %H:%M:%S +0000 %Y"),
        ("name", "screen"),
        None if i % 4 == 0 else {"hashtags": [{"text": "Railario"}, {"text": "RAILARIO"}]},
        "it",
        created + dt.timedelta(hours=late_hours, seconds=i),
    )


def _status_files(spark, folder):
    batches = [
        [_status(i, f"Railario ritardo {i}", 9) for i in range(5)] + [_status(5, "nothing here", 9)],
        [_status(i, f"#railario ok {i}", 10) for i in range(6, 10)] + [_status(2, "Railario ritardo 2", 9)],
        [_status(i, "Railario\tguasto\n", 9, late_hours=30) for i in range(10, 13)],
    ]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.STATUSES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{n}")
    return batches


def _land(spark, src, dst_folder, n):
    spark.read.parquet(f"{src}/part{n}").write.mode("append").parquet(dst_folder)


def test_post_ingest_resumes_without_loss_or_repeats(spark, scratch):
    _status_files(spark, scratch + "/src")
    landing, table, ckpt = scratch + "/landing", scratch + "/posts", scratch + "/ckpt"
    _land(spark, scratch + "/src", landing, 0)
    start_post_ingest(spark, landing, table, ckpt).awaitTermination()
    start_post_ingest(spark, landing, table, ckpt).awaitTermination()  # a rerun with nothing new
    _land(spark, scratch + "/src", landing, 1)
    _land(spark, scratch + "/src", landing, 2)
    start_post_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    want = sorted(tuple(r) for r in posts.post_records(spark.read.schema(schemas.STATUSES).parquet(landing)).collect())
    assert got == want and len(got) == 13


def test_hourly_stream_counts_late_rows_in_their_hour(spark, scratch):
    _status_files(spark, scratch + "/src")
    landing, table, ckpt = scratch + "/landing", scratch + "/hourly", scratch + "/ckpt"
    _land(spark, scratch + "/src", landing, 0)
    start_hourly_posts_stream(spark, landing, table, ckpt).awaitTermination()
    _land(spark, scratch + "/src", landing, 1)
    start_hourly_posts_stream(spark, landing, table, ckpt).awaitTermination()
    _land(spark, scratch + "/src", landing, 2)
    start_hourly_posts_stream(spark, landing, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_hourly_posts_table(spark, table).collect())
    batch = posts.hourly_posts(posts.post_records(spark.read.schema(schemas.STATUSES).parquet(landing)))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert dict((r[0], r[1]) for r in got)[T(2024, 1, 8, 9)] == 9


def _board(trains):
    return json.dumps([{"numeroTreno": n, "codOrigine": "O", "ritardo": d, "codiceCliente": c} for n, d, c in trains])


def test_snapshot_table_rerun_replaces_a_poll(spark, scratch):
    p = T(2024, 1, 8, 8, 0, 1)
    rows = spark.createDataFrame([(1, "O", 3, p), (2, "O", 4, p)], schemas.SNAPSHOTS)
    polls = rows.select(F.col("observed_at").alias("poll_ts")).distinct()
    write_snapshots(rows, polls, scratch + "/t")
    write_snapshots(rows, polls, scratch + "/t")
    assert read_snapshot_table(spark, scratch + "/t").count() == 2
    write_snapshots(rows.limit(0), polls, scratch + "/t")
    assert read_snapshot_table(spark, scratch + "/t").count() == 0


def test_hourly_csv_round_trip(spark, scratch):
    rows = [(T(2024, 1, 8, 9), 3.33, 10, 4, 2, 0.67, 3, 0.8), (T(2024, 1, 8, 10), None, None, 1, 0, 0.0, 0, None),
            (T(2024, 1, 7, 23), -0.5, -1, 2, 5, 1.0, 5, 12.3)]
    hourly = spark.createDataFrame(rows, schemas.HOURLY).repartition(3)
    path = scratch + "/hourly.csv"
    write_hourly_csv(hourly, path)
    write_hourly_csv(hourly, path)
    back = sorted(tuple(r) for r in read_hourly_csv(spark, path).collect())
    assert back == sorted(rows)
    lines = spark.read.text(path).collect()
    assert len(lines) == 4 and lines[0].value.startswith(",hour_ts,avg_delay")
    assert lines[1].value.startswith("0,2024-01-07 23:00:00,")
    assert lines[2].value == "1,2024-01-08 09:00:00,3.33,10,4,2,0.67,3,0.8"
    assert lines[3].value == "2,2024-01-08 10:00:00,,,1,0,0.0,0,"


def test_upsert_posts_keeps_earliest_and_ignores_redeliveries(spark, scratch):
    def row(pid, text, received):
        return (pid, text, "u", "s", [], 0, T(2024, 1, 8, 9), received)

    schema = "post_id string, text string, user_name string, user_screen_name string, hashtags array<string>, " \
             "complaint int, created_at timestamp_ntz, received_at timestamp_ntz"
    first = spark.createDataFrame([row("1", "a", T(2024, 1, 8, 9, 1)), row("1", "b", T(2024, 1, 8, 9, 0)),
                                   row("2", "c", T(2024, 1, 8, 9, 5))], schema)
    table = scratch + "/posts"
    upsert_posts(spark, first, table)
    later = spark.createDataFrame([row("1", "z", T(2024, 1, 9)), row("3", "d", T(2024, 1, 9))], schema)
    got = {r.post_id: r.text for r in upsert_posts(spark, later, table).collect()}
    assert got == {"1": "b", "2": "c", "3": "d"}
    assert upsert_posts(spark, later, table).count() == 3


def test_export_csv_is_read_by_header_name(spark, scratch):
    from railpulse.sources.files import read_weather_export_csv

    path = scratch + "/export.csv"
    with open(path, "w") as out:
        out.write("Stato,Valore,idOperatore,Data,IdSensore\nVA,0.2,4,08/01/2024 09:00:00 AM,1\n,1.5,1,n/d,2\n")
    got = [tuple(r) for r in read_weather_export_csv(spark, path).orderBy("sensor_id").collect()]
    assert got == [(1, "08/01/2024 09:00:00 AM", 0.2, "VA", 4), (2, "n/d", 1.5, None, 1)]
