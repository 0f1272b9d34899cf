"""Reports and lookups with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from railpulse import schemas
from railpulse.operators import posts, rain, stats
from railpulse.plans import delays, hourly, trains
from railpulse.sources import payloads

T = dt.datetime
DAY = dt.date(2024, 1, 8)


def at(hour, minute=0):
    return T(2024, 1, 8, hour, minute)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def status(i, text, hour, received=12):
    return (str(i), text, f"Mon Jan 08 {hour:02}:30:00 +0000 2024", ("n", "s"), {"hashtags": []}, "it", at(received))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One Monday: two trains, eleven posts and two rain sensors."""
    late, fine = "Railario in ritardo", "Railario tutto ok"
    tables = {
        "snapshots": ([(1, "O", 30, at(8, 10)), (2, "O", 0, at(8, 20)), (1, "O", 40, at(9, 5)), (2, "O", None, at(23, 10))], schemas.SNAPSHOTS),
        "statuses": (
            [status(i, late, 9) for i in range(5)] + [status(5, fine, 9)] + [status(i, late, 10) for i in range(6, 10)] + [status(10, fine, 12)],
            schemas.STATUSES,
        ),
        "readings": (
            [(s, at(h, m), Decimal(v)) for s, h, m, v in [(1, 9, 0, "0.2"), (1, 9, 10, "0.4"), (2, 9, 0, "1"), (1, 13, 0, "0.5")]],
            schemas.READINGS,
        ),
        "sensors": ([(1, "MI"), (2, "BG")], schemas.SENSORS),
    }
    path = str(tmp_path_factory.mktemp("monday"))
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_days_follow_the_reported_hour(spark, folder):
    assert rows(delays.integration_days(spark, folder)) == [(DAY,), (dt.date(2024, 1, 9),)]


def test_hours_with_posts_or_rain_alone(spark, folder):
    assert rows(hourly.hours_without_trains(spark, folder)) == [(at(12), 1, 0, None), (at(13), 0, 0, 0.5)]


def test_series_leave_out_missing_values(spark, folder):
    found = {}
    for hour, day, metric, value in rows(hourly.hourly_metric_series(spark, folder)):
        assert day == hour.date()
        found.setdefault(hour, {})[metric] = value
    assert found == {
        at(9): {"avg_delay": 15, "sum_delay": 30, "n_trains": 2, "n_posts": 6, "n_complaints": 5, "rain_mm": 0.8},
        at(10): {"avg_delay": 40, "sum_delay": 40, "n_trains": 1, "n_posts": 4, "n_complaints": 4},
        T(2024, 1, 9): {"n_trains": 1, "n_posts": 0, "n_complaints": 0},
    }


def test_pairs_need_more_than_four_complaints(spark, folder):
    assert rows(hourly.complaint_delay_pairs(spark, folder)) == [(at(9), 15.0, 5)]


def test_complaints_beside_the_punctuality_of_the_day(spark, folder):
    [found] = rows(hourly.daily_complaint_punctuality(spark, folder))
    assert found == (DAY, 2, 1, pytest.approx(100 / 2520), pytest.approx(251800 / 2520), 11, 9)


def test_correlation_needs_two_rows_and_some_spread(spark):
    values = [(1.0, 7, None, 6), (2.0, 7, None, 4), (3.0, 7, 0.5, 2), (None, 7, None, 90)]
    table = spark.createDataFrame(values, "avg_delay double, n_trains long, rain_mm double, n_complaints long")
    found = {r.x: (r.n, r.r) for r in stats.correlations(table).collect()}
    assert found == {"avg_delay": (3, pytest.approx(-1)), "n_trains": (4, None), "rain_mm": (1, None)}


def test_province_rain_rounds_half_up_and_skips_silent_sensors(spark):
    hours = [(1, "MI", "0.2"), (2, "MI", "0.3"), (3, "MI", None), (4, None, "1"), (5, "BG", None)]
    hours = [(at(9), s, p, v and Decimal(v)) for s, p, v in hours]
    table = spark.createDataFrame(hours, "hour_ts timestamp_ntz, sensor_id long, province string, rain_mm decimal(28,6)")
    found = {r.province: (float(r.rain_mm), r.n_sensors) for r in rain.province_hour_rain(table).collect()}
    assert found == {"MI": (0.3, 2), None: (1.0, 1)}


def test_mark_is_the_latest_time_of_all_sensors(spark):
    readings = spark.createDataFrame([(1, at(9), None), (2, at(11), Decimal(0)), (1, at(10), Decimal(0))], schemas.READINGS)
    assert rows(rain.high_water_mark(readings)) == [(at(11),)]
    assert rows(rain.high_water_mark(readings.limit(0))) == [(None,)]


def test_unparsed_times_tell_rain_of_registered_sensors(spark):
    export = [(1, "", 4), (1, "", 4), (1, "2024-01-08T09:00:00", 2), (3, "n/d", 4), (1, "08/01/2024 09:00:00 AM", 4)]
    export = spark.createDataFrame([(s, t, 1.0, "VA", k) for s, t, k in export], schemas.WEATHER_EXPORT)
    found = rows(rain.export_unparsed_times(export, spark.createDataFrame([(1, "MI"), (1, "MI")], schemas.SENSORS)))
    assert found == [(1, "", 4, True), (1, "", 4, True), (1, "2024-01-08T09:00:00", 2, False), (3, "n/d", 4, False)]


def test_detail_records_keep_both_origins(spark):
    body = {"categoria": "R ", "numeroTreno": 6, "origine": "A", "destinazione": "B", "idOrigine": "P", "idDestinazione": "D"}
    body |= {"ritardo": -2, "compOrarioPartenza": "08:00", "compOrarioPartenzaZeroEffettivo": None, "fermate": [{"id": 1}]}
    landed = [(1, 200, json.dumps(body)), (2, 204, None), (3, 200, "[]"), (4, 200, json.dumps(body)[:-5]), (5, 500, json.dumps(body))]
    landed = [(i, at(8), "detail", None, 5, "O", code, text) for i, code, text in landed]
    found = rows(payloads.train_detail_records(spark.createDataFrame(landed, schemas.RESPONSES)))
    assert found == [(1, at(8), 5, "O", "R ", 6, "A", "B", "P", "D", -2, "08:00", None)]


def test_repeated_posts_and_their_versions(spark):
    sent = [status(1, "a", 9, 12), status(1, "a", 9, 14), status(1, "b", 9, 13), status(2, "a", 9), status(3, None, 9), status(3, None, 9)]
    found = rows(posts.repeated_post_ids(spark.createDataFrame(sent, schemas.STATUSES)))
    assert found == [("1", 3, 2, at(12), at(14)), ("3", 2, 1, at(12), at(12))]


def test_posts_without_an_id_are_one_group(spark):
    sent = spark.createDataFrame([status(1, "a", 9, 12), status(1, "b", 9, 14)], schemas.STATUSES)
    found = posts.repeated_post_ids(sent.withColumn("id_str", sent["id_str"].substr(9, 1)).replace("", None, ["id_str"]))
    assert rows(found) == [(None, 2, 2, at(12), at(14))]


def test_hashtags_count_once_per_post(spark):
    tagged = [(at(9), ["A", "a", "b"]), (at(23), ["a", None]), (at(9), None), (None, ["a"]), (at(9) + dt.timedelta(days=1), ["B"])]
    found = rows(posts.hashtag_daily_counts(spark.createDataFrame(tagged, "created_at timestamp_ntz, hashtags array<string>")))
    assert found == [(DAY, "a", 2), (DAY, "b", 1), (dt.date(2024, 1, 9), "b", 1)]
