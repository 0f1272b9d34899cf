"""Feeds as they are delivered, appends that are interrupted, and hand-worked reports. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from railpulse import schemas
from railpulse.operators import delays, lookups, rain
from railpulse.streaming.posts import ingest_json_posts

T = dt.datetime


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_json_posts_resume_and_keep_every_character(spark, tmp_path):
    def document(i, text, **more):
        user = {"screen_name": "s", "name": 'N "q"', "id": 7}
        return json.dumps({"user": user, "text": text, "created_at": "Mon Jan 08 09:05:00 +0000 2024", "id_str": str(i)} | more)

    folder, table, progress = tmp_path / "documents", str(tmp_path / "posts"), str(tmp_path / "progress")
    folder.mkdir()
    odd = 'Railario\tè "tardi" \\ 😀\nsempre'
    first = [document(1, odd, entities={"hashtags": [{"text": "a"}]}), document(2, "nothing"), document(3, None)]
    (folder / "1.json").write_text("\n".join(first))
    ingest_json_posts(spark, str(folder), table, progress)
    (folder / "2.json").write_text(document(1, odd, extra=[1]))
    found = ingest_json_posts(spark, str(folder), table, progress).collect()
    assert [r.post_id for r in found] == ["1", "1"]
    assert {r.text for r in found} == {'Railario è "tardi" \\ 😀sempre'} and {r.user_name for r in found} == {'N "q"'}
    assert sorted((r.hashtags or []) for r in found) == [[], ["a"]]


def test_progress_of_a_day(spark):
    day = [(8, 1), (9, 4), (9, 3), (10, 2), (11, 5), (12, None)]
    seen = [(7, "O", d, T(2024, 1, 8, h)) for h, d in day] + [(8, None, 3, T(2024, 1, 8, 8))]
    found = rows(delays.train_day_progress(spark.createDataFrame(seen, schemas.SNAPSHOTS)))
    assert found == [
        (dt.date(2024, 1, 8), 7, 4, 1, 5, 3, T(2024, 1, 8, 9)),
        (dt.date(2024, 1, 8), 8, 1, 3, 3, None, None),
    ]


def test_excess_is_exact(spark):
    hours = [(T(2024, 1, 1, 8), 3.2), (T(2024, 1, 8, 8), 3.3), (T(2024, 1, 15, 8), 3.4), (T(2024, 1, 22, 8), 3.31), (T(2024, 1, 2, 8), 1.1), (T(2024, 1, 3, 8), None)]
    found = rows(delays.hourly_delay_excess(spark.createDataFrame(hours, "hour_ts timestamp_ntz, avg_delay double")))
    assert [(r[2], r[3], r[4]) for r in found] == [(4, 3.305, -0.105), (4, 3.305, 0.095), (1, 1.1, 0.0), (4, 3.305, 0.005), (4, 3.305, -0.005)]


def test_forecast_uses_only_earlier_days(spark):
    def forecast(late):
        hours = [(T(2024, 1, d, 8), 1, 10) for d in range(1, 11)] + [(T(2024, 1, 1, 9), 2, 0)] * 10
        hours += [(T(2024, 1, 17, 8), n, late) for n in (1, 2, 3)] + [(T(2024, 1, 17, 8), 4, None)]
        return rows(delays.train_delay_forecast(spark.createDataFrame(hours, "hour timestamp_ntz, train_no long, delay long")))

    assert [r[3] for r in forecast(0)] == [7.5, 2.5, 5.0] == [r[3] for r in forecast(90)]
    only_new = spark.createDataFrame([(T(2024, 1, 17, 8), 1, 3)], "hour timestamp_ntz, train_no long, delay long")
    assert delays.train_delay_forecast(only_new).isEmpty()


def test_sensor_health_counts_lag_and_unusable_rows(spark):
    sensors = spark.createDataFrame([(1, "MI"), (2, None), (3, "BG")], schemas.SENSORS)
    times = [(1, 9, None), (1, 9, -999), (1, 10, 1), (2, 11, 0), (9, 12, 0)]
    readings = spark.createDataFrame([(s, T(2024, 3, 31, h), v if v is None else Decimal(v)) for s, h, v in times], schemas.READINGS)
    assert rows(rain.sensor_health(sensors, readings)) == [
        (1, "MI", 3, T(2024, 3, 31, 10), 120, 1, 1, 1),
        (2, None, 1, T(2024, 3, 31, 11), 60, 0, 0, 0),
        (3, "BG", 0, None, None, 0, 0, 0),
    ]


def test_late_rain_is_at_or_before_the_mark_and_never_stored(spark):
    sensors = spark.createDataFrame([(1, "MI"), (2, "MI")], schemas.SENSORS)
    readings = spark.createDataFrame([(1, T(2024, 1, 8, 10), Decimal(0))], schemas.READINGS)
    export = [(s, f"08/01/2024 {h}:00:00 AM", v, "VA", k) for s, h, v, k in [(1, 10, 1.0, 4), (2, 10, 1.0, 4), (2, 10, 2.0, 4), (2, 11, 3.0, 4), (2, 9, 1.0, 1), (3, 9, 1.0, 4)]]
    found = rain.late_rain_readings(spark.createDataFrame(export, schemas.WEATHER_EXPORT), sensors, readings)
    assert rows(found) == [(2, T(2024, 1, 8, 10), Decimal(2))]


def test_delay_refresh_takes_the_latest_usable_detail(spark):
    def detail(i, hour, delay, status=200, origin="O"):
        body = json.dumps({"idOrigine": origin, "ritardo": delay})
        return (i, T(2024, 1, 9, hour), "detail", None, 1, "X", status, body)

    history = [(1, "O", 3, T(2024, 1, 8, 8)), (1, "O", 4, T(2024, 1, 8, 9)), (1, "P", 5, T(2024, 1, 8, 9)), (2, "O", 6, T(2024, 1, 8, 9)), (2, None, 7, T(2024, 1, 8, 9))]
    landed = [detail(1, 8, 10), detail(3, 9, 12), detail(2, 9, 11), detail(4, 10, 99, status=500), detail(5, 10, 99, origin="Q")]
    found = lookups.delay_refresh(spark.createDataFrame(history, schemas.SNAPSHOTS), spark.createDataFrame(landed, schemas.RESPONSES))
    assert rows(found) == [(1, "O", 12, True), (1, "P", 5, False), (2, "O", 6, False)]
