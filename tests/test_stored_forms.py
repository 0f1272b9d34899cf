"""Streams on tables stored as folders, the snapshot table, and the exact forms of times and bodies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.functions.timefns import board_request_time, parse_export_time
from railpulse.plans import posts, trains
from railpulse.sources.payloads import board_array, is_json_object
from railpulse.streaming.posts import hourly_posts_stream, stream_ingest_posts
from railpulse.streaming.snapshots import snapshot_stream_polls
from tests.conftest import data_root


@pytest.fixture(scope="module")
def parts_folder(spark, tmp_path_factory):
    """The smallest data folder with its two stream sources stored as several part files."""
    source, folder = os.path.join(data_root(), "sf0.001"), tmp_path_factory.mktemp("parts")
    for name in ("region_stations", "stations", "statuses", "responses"):
        rows = spark.read.schema(schemas.TABLES[name]).parquet(f"{source}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


def test_streams_read_folders_of_part_files(spark, parts_folder):
    assert same(stream_ingest_posts(spark, parts_folder), posts.post_records(spark, parts_folder))
    assert same(hourly_posts_stream(spark, parts_folder), posts.hourly_posts(spark, parts_folder))
    got = snapshot_stream_polls(spark, parts_folder)
    assert not got.isEmpty() and same(got, trains.train_snapshot_etl(spark, parts_folder))


def test_snapshot_etl_returns_its_own_polls_and_stores_only_trains(spark, parts_folder, scratch):
    table = scratch + "/snapshots"
    old = spark.createDataFrame([(5, "O", 1, dt.datetime(2020, 1, 1, 8))], schemas.SNAPSHOTS)
    trains.write_snapshots(old, old.select(F.col("observed_at").alias("poll_ts")), table)
    rows = trains.train_snapshot_etl(spark, parts_folder, table)
    stored = spark.read.parquet(table)
    assert stored.where("train_no IS NULL").isEmpty()
    assert stored.count() == rows.count() + 1 and rows.where("train_no = 5 AND year(observed_at) = 2020").isEmpty()


def test_empty_responses_give_empty_snapshots(spark, parts_folder, scratch):
    for name in ("region_stations", "stations"):
        spark.read.parquet(f"{parts_folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{scratch}/responses.parquet")
    rows = trains.train_snapshot_etl(spark, scratch, scratch + "/table")
    assert rows.isEmpty() and rows.columns == [f.name for f in schemas.SNAPSHOTS.fields]
    assert trains.read_snapshot_table(spark, scratch + "/table").isEmpty()


def test_request_time_ignores_gaps_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        row = spark.range(1).select(board_request_time(F.expr("timestamp_ntz'2024-03-31 02:05:59'")).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == "Sun Mar 31 2024 02:05"


def test_bodies_must_be_one_value(spark):
    bodies = ['[{"numeroTreno": 1}]', "[1,2]", "[] ", '[{"numeroTreno": 1}] tail', "[] []", '{"a": 1}', '{"a": 1} tail', "[{", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, b string")
    found = rows.select(F.size(board_array(F.col("b"))).alias("n"), is_json_object(F.col("b")).alias("o")).collect()
    assert [None if r.n in (None, -1) else r.n for r in found] == [1, 0, 0, None, None, None, None, None, None]
    assert [r.o for r in found] == [False] * 5 + [True] + [False] * 3


def test_export_times_have_one_form(spark):
    texts = ["31/03/2024 02:05:00 AM", "31/03/2024 02:05:00 am", "31/03/2024 02:05:00 AM\n", "31/02/2024 02:05:00 AM"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    assert [r.t is not None for r in rows.select(parse_export_time(F.col("t")).alias("t")).collect()] == [True, False, False, False]
