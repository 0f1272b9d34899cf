"""Periods, as-of joins, bursts and disruptions on small made-up rows, worked by hand or by a plain version."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.operators import delays, nearest, network, periods
from railpulse.plans.trains import read_snapshot_table
from railpulse.storage import append_at_once, read_appended
from railpulse.streaming.bursts import complaint_bursts, read_complaint_bursts, start_complaint_bursts
from railpulse.streaming.snapshots import start_snapshot_stream

T = dt.datetime


def test_rain_episodes_end_at_dry_and_missing_hours_but_not_at_midnight(spark):
    hours = [(T(2024, 1, 1, 22), 2), (T(2024, 1, 1, 23), 1), (T(2024, 1, 2, 0), 4), (T(2024, 1, 2, 1), 0), (T(2024, 1, 2, 2), 3), (T(2024, 1, 2, 4), 5)]
    rows = spark.createDataFrame([(h, 7, "MI", mm) for h, mm in hours], "hour_ts timestamp_ntz, sensor_id long, province string, rain_mm int")
    rows = rows.withColumn("rain_mm", F.col("rain_mm").cast("decimal(28,6)"))
    got = periods.rain_episodes(rows).orderBy("first_hour").collect()
    assert [(r.first_hour, r.last_hour, r.n_hours, int(r.rain_mm), int(r.peak_mm)) for r in got] == [
        (T(2024, 1, 1, 22), T(2024, 1, 2, 0), 3, 7, 4),
        (T(2024, 1, 2, 2), T(2024, 1, 2, 2), 1, 3, 3),
        (T(2024, 1, 2, 4), T(2024, 1, 2, 4), 1, 5, 5),
    ]
    late = spark.createDataFrame([(T(2024, 1, 1, 23), 5.0), (T(2024, 1, 2, 0), 9.0), (T(2024, 1, 2, 2), 4.9), (T(2024, 1, 2, 3), 6.0)], "hour_ts timestamp_ntz, avg_delay double")
    both = periods.rain_during_delay(late, rows, 5).collect()
    assert [(r.delay_start, r.delay_hours, r.rain_start, r.rain_hours, r.overlap_hours) for r in both] == [(T(2024, 1, 1, 23), 2, T(2024, 1, 1, 22), 3, 2)]


def test_complaints_find_the_last_poll_however_long_before(spark):
    polls = [(1, 4, T(2024, 1, 1, 8, 0)), (1, 6, T(2024, 1, 1, 8, 0)), (2, None, T(2024, 1, 1, 8, 0)), (3, None, T(2024, 1, 1, 8, 10))]
    snapshots = spark.createDataFrame([(t, "A", d, at) for t, d, at in polls], schemas.SNAPSHOTS)
    posts = [("a", T(2024, 1, 1, 8, 59, 59)), ("b", T(2024, 1, 1, 9, 0)), ("c", T(2024, 1, 1, 9, 9)), ("d", T(2024, 1, 5, 3)), ("d", T(2024, 1, 5, 3)), ("e", None)]
    complaints = spark.createDataFrame([(*p, 1) for p in posts] + [("f", T(2024, 1, 1, 9), 0)], "post_id string, created_at timestamp_ntz, complaint int")
    got = sorted((r.post_id, r.observed_at and r.observed_at.minute, r.n_trains, r.avg_delay) for r in nearest.post_nearest_delay(complaints, snapshots).collect())
    assert got == [("a", None, None, None), ("b", 0, 2, 5.0), ("c", 0, 2, 5.0), ("d", 10, 1, None), ("d", 10, 1, None), ("e", None, None, None)]


def test_missing_trains_need_both_weeks(spark):
    days = {1: [1, 8, 15], 2: [1, 7, 15], 3: [2, 15], 4: range(1, 16)}
    rows = [(t, "A", 1, T(2024, 1, d, 8)) for t, own in days.items() for d in own]
    got = delays.missing_trains(spark.createDataFrame(rows + rows[:3], schemas.SNAPSHOTS)).collect()
    assert [(r.train_no, r.day.day, r.last_seen.day, r.next_seen.day) for r in got] == [(2, 8, 7, 15)]


def test_legs_of_the_latest_response_only(spark):
    def body(*stops):
        return json.dumps({"idOrigine": "A", "fermate": [{"id": i, "ritardoArrivo": d} for i, d in stops]})

    at = T(2024, 1, 1, 8)
    rows = [
        (1, at, "detail", None, 9, "A", 200, body(("A", 0), ("B", 50))),
        (2, at, "detail", None, 9, "A", 200, body(("A", 0), ("B", 3), (None, 4), ("C", 9), ("D", 7), ("E", None))),
        (3, at, "detail", None, 8, "A", 200, body(("A", 1), ("B", 2))),
        (4, at, "detail", None, 7, "A", 200, json.dumps({"idOrigine": "A"})),
        (5, at, "detail", None, 6, "A", 200, "[]"),
    ]
    got = network.leg_delay_gain(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 2, 2.0), ("C", "D", 1, -2.0)]


def test_disruptions_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = []
    for i in range(140):
        poll = T(2024, 1, 1, 6) + dt.timedelta(minutes=rng.choice([0, 10, 20, 31, 60, 61, 95]) + 1440 * rng.randint(0, 2))
        station = rng.choice(["S1", "S2", "S3", "S4", "S5", "S6", "S7", None])
        rows.append((1000 - i, poll, station, rng.choice([*range(1, 25), None]), rng.choice([3, 9, 10, 15, 40, None])))
    rows += rows[:5]
    late = [r for r in rows if r[2] and r[3] and (r[4] or 0) >= 10]
    group = list(range(len(late)))
    for _ in late:
        for i, a in enumerate(late):
            for j, b in enumerate(late):
                if a[1:3] == b[1:3] or (a[3] == b[3] and abs(a[1] - b[1]) <= dt.timedelta(minutes=30)):
                    group[i] = group[j] = min(group[i], group[j])
    members = defaultdict(list)
    for g, row in zip(group, late):
        members[g].append(row)
    want = [
        (min(m[0] for m in own), min(m[1] for m in own), max(m[1] for m in own), len({m[2] for m in own}), len({m[3] for m in own}), max(m[4] for m in own))
        for own in members.values()
    ]
    entries = spark.createDataFrame(rows, "response_id long, poll_ts timestamp_ntz, station_id string, train_no long, delay_min int")
    assert sorted(map(tuple, network.delay_spread(entries).collect())) == sorted(want)


def _status(i, at, *tags):
    return (str(i), "Railario ritardo", at.strftime("%a %b %d %H:%M:%S +0000 %Y"), ("n", "s"), {"hashtags": [{"text": t} for t in tags]}, "it", at)


def test_bursts_join_when_a_late_post_fills_the_gap_after_a_restart(spark, scratch):
    day = T(2024, 1, 8)
    batches = [
        [_status(1, day.replace(hour=9), "Linea1", "LINEA1"), _status(2, day.replace(hour=9, minute=20), "linea1"), _status(3, day.replace(hour=9))],
        [_status(4, day.replace(hour=9, minute=10), "linea1", None), _status(5, day.replace(hour=9, minute=30, second=1), "linea1")],
    ]
    landing, table, state = f"{scratch}/in", f"{scratch}/bursts", f"{scratch}/state"
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schemas.STATUSES).coalesce(1).write.mode("append").parquet(landing)
        start_complaint_bursts(spark, landing, table, state).awaitTermination()
        seen.append(sorted((r.tag or "", r.first_at.minute, r.last_at.minute, r.n_complaints) for r in read_complaint_bursts(spark, table).collect()))
    assert seen == [[("", 0, 0, 1), ("linea1", 0, 0, 1), ("linea1", 20, 20, 1)], [("", 0, 0, 1), ("linea1", 0, 20, 3), ("linea1", 30, 30, 1)]]


def test_snapshot_stream_starts_with_an_empty_file(spark, scratch):
    board = json.dumps([{"numeroTreno": 5, "codOrigine": "A", "ritardo": 3, "codiceCliente": 63}])
    stations = spark.createDataFrame([("S1", "One")], schemas.STATIONS)
    paths = [f"{scratch}/{name}" for name in ("in", "landed", "table", "state")]

    def run(rows):
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(paths[0])
        start_snapshot_stream(spark, paths[0], stations, *paths[1:]).awaitTermination()
        return [tuple(r) for r in read_snapshot_table(spark, paths[2]).collect()]

    assert run([]) == []
    poll = T(2024, 1, 8, 9)
    assert run([(1, poll, "departures", "S1", None, None, 200, board)]) == [(5, "A", 3, poll)]


def test_appends_by_many_tasks_appear_at_once(spark, scratch):
    table = f"{scratch}/numbers"
    spark.range(10).write.parquet(table)
    append_at_once(spark.range(10, 500, numPartitions=6), table)
    append_at_once(spark.range(0), table)
    spark.range(999).write.parquet(f"{table}/_load-unfinished")
    got = read_appended(spark, table, "id long")
    assert sorted(r.id for r in got.collect()) == list(range(500)) and len(got.inputFiles()) > 6
