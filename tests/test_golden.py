"""Hand-worked cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.functions import round_binary_half_even, round_half_away
from railpulse.functions.numeric import round_half_away_exact
from railpulse.functions.timefns import parse_export_time, parse_post_time
from railpulse.operators import delays, lookups, posts
from railpulse.sources import payloads

T = dt.datetime


def test_round_half_away_is_exact(spark):
    rows = [(10, 3, 2, 3.33), (667, 200, 2, 3.34), (5, 2, 0, 3.0), (-5, 2, 0, -3.0), (-1, 3, 2, -0.33),
            (1, 0, 2, None), (None, 4, 1, None), (25, 100, 1, 0.3), (7, 7, 2, 1.0)]
    df = spark.createDataFrame(rows, "n long, d long, p int, want double")
    for fn in (round_half_away, round_half_away_exact):
        for p in (0, 1, 2):
            got = df.filter(F.col("p") == p).select(fn(F.col("n"), F.col("d"), p).alias("g"), "want").collect()
            for r in got:
                assert r.g == r.want


def test_round_binary_half_even_follows_the_double(spark):
    df = spark.createDataFrame([(1, 8, 0.12), (1, 40, 0.03), (3, 40, 0.07), (2, 3, 0.67), (0, 5, 0.0)], "a long, b long, want double")
    got = df.select(round_binary_half_even(F.col("a") / F.col("b"), 2).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_post_time_applies_offset_and_rejects_junk(spark):
    df = spark.createDataFrame(
        [("Mon Jan 08 09:05:00 +0000 2024",), ("Mon Jan 08 09:05:00 +0100 2024",), ("Mon Jan 08 23:30:00 -0130 2024",), ("Mon Jan 8 23:30:00 -0130 2024",),
         ("not a time",), (None,), ("Wed Feb 31 10:00:00 +0000 2024",)],
        "s string",
    )
    got = [r.t for r in df.select(parse_post_time(F.col("s")).alias("t")).collect()]
    assert got == [T(2024, 1, 8, 9, 5), T(2024, 1, 8, 8, 5), T(2024, 1, 9, 1, 0), None, None, None, None]


def test_export_time_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.createDataFrame([("31/03/2024 02:30:00 AM",), ("31/03/2024 12:10:00 PM",)], "s string")
        got = [r.t for r in df.select(parse_export_time(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [T(2024, 3, 31, 2, 30), T(2024, 3, 31, 12, 10)]


def test_export_time_format(spark):
    texts = ["08/01/2024 09:00:00 AM", "9/1/2024 12:00:00 AM", "13/01/2024 01:10:00 PM", "31/02/2024 09:00:00 AM",
             "2024-03-28T10:00:00", "", "13/01/2024 13:10:00 PM", "08/01/24 09:00:00 AM", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_export_time(F.col("s")).alias("t")).collect()]
    assert got == [T(2024, 1, 8, 9), T(2024, 1, 9, 0), T(2024, 1, 13, 13, 10), None, None, None, None, None, None]


def _board(entries):
    return json.dumps([
        {"categoria": "R ", "numeroTreno": n, "codOrigine": o, "origine": "A", "destinazione": "B",
         "ritardo": d, "codiceCliente": c, "extra": [1, 2]}
        for n, o, d, c in entries
    ])


P1, P2, P3 = T(2024, 1, 8, 8, 0, 1, 5), T(2024, 1, 8, 8, 10, 2), T(2024, 1, 8, 8, 20, 3)


def _responses(spark):
    rows = [
        # Poll 1: one station's departures carry every case; its arrivals add nothing.
        (1, P1, "departures", "S1", None, None, 200, _board([
            (100, None, 3, 63), (200, "S1", 0, 63), (300, "S1", 7, 1), (100, "S9", 5, 63),
            (200, "S1", 2, None), (400, "S2", None, 63), (400, "S2", None, 63), (None, "S5", 1, 63)])),
        (2, P1, "arrivals", "S1", None, None, 200, "[]"),
        # A later copy of the same board is ignored, even though it failed.
        (3, P1, "departures", "S1", None, None, 500, None),
        # A station that is not on the poll list does not count.
        (4, P1, "departures", "SX", None, None, 403, None),
        # Poll 2: a truncated body rejects the whole poll.
        (5, P2, "departures", "S1", None, None, 200, _board([(500, "S1", 4, 63)])),
        (6, P2, "arrivals", "S2", None, None, 200, '[{"numeroTreno": 5'),
        # Poll 3: a lone object is not a board; the poll is rejected.
        (7, P3, "departures", "S2", None, None, 200, '{"numeroTreno": 7}'),
        # Poll 3, arrivals of S1: first in station order, so it decides the origin.
        (8, P3, "arrivals", "S1", None, None, 200, _board([(600, "S7", 1, 63)])),
    ]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_board_entries_positions_and_text(spark):
    got = payloads.board_entries(_responses(spark)).filter(F.col("response_id") == 1).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 9))
    assert got[0].category == "R " and got[0].origin_id is None and got[7].train_no is None


def test_response_outcomes(spark):
    got = {r.response_id: (r.outcome, r.body_ok) for r in payloads.response_outcomes(_responses(spark)).collect()}
    assert got[1] == ("ok", True) and got[2] == ("ok", True) and got[3] == ("error", False)
    assert got[4] == ("blocked", False) and got[6] == ("ok", False) and got[7] == ("ok", False)


def _detail(origin, delay=4):
    return json.dumps({"categoria": "R", "numeroTreno": 1, "origine": "A", "destinazione": "B", "idOrigine": origin,
                       "idDestinazione": "D", "ritardo": delay, "compOrarioPartenza": "08:00",
                       "compOrarioPartenzaZeroEffettivo": "08:02", "fermate": [{"id": "x"}]})


def test_detail_lookup_chain(spark):
    # One poll per case of the lookup chain; train numbers tell the cases apart.
    poll = T(2024, 2, 1, 10, 0)
    board = _board([(1, "A", 0, 63), (2, None, 0, 63), (3, None, 0, 63), (4, "A", 0, 63), (5, "A", 0, 63),
                    (6, "A", 0, 63), (7, "A", 0, 63), (8, "A", 0, 63)])
    rows = [
        (1, poll, "departures", "S1", None, None, 200, board),
        (10, poll, "detail", None, 1, "A", 200, _detail("A")),
        (20, poll, "origin", None, 2, None, 200, '{"codLocOrig": "O2"}'),
        (21, poll, "detail", None, 2, "O2", 200, _detail("O2")),
        (30, poll, "origin", None, 3, None, 204, None),
        (40, poll, "detail", None, 4, "A", 204, None),
        (41, poll, "origin", None, 4, None, 200, '{"codLocOrig": "O4"}'),
        (42, poll, "detail", None, 4, "O4", 200, _detail("O4", 9)),
        (50, poll, "detail", None, 5, "A", 204, None),
        (51, poll, "origin", None, 5, None, 200, '{"codLocOrig": "O5"}'),
        (52, poll, "detail", None, 5, "O5", 204, None),
        (60, poll, "detail", None, 6, "A", 204, None),
        (61, poll, "origin", None, 6, None, 204, None),
        (70, poll, "detail", None, 7, "A", 403, None),
        (80, poll, "detail", None, 8, "A", 500, None),
        (81, poll, "detail", None, 8, "A", 200, _detail("A")),
    ]
    responses = spark.createDataFrame(rows, schemas.RESPONSES)
    rows = lookups.lookup_rows(responses)
    entries = lookups.looked_up_entries(rows)
    details = lookups.train_detail_lookup(entries, rows)
    got = {r.train_no: (r.outcome, r.resolved_origin, r.delay_min) for r in details.collect()}
    assert got == {
        1: ("ok", "A", 4),
        2: ("ok", "O2", 4),
        3: ("not_found", None, None),
        4: ("ok", "O4", 9),
        5: ("not_found", "O5", None),
        6: ("not_found", None, None),
        7: ("blocked", "A", None),
        8: ("error", "A", None),
    }
    enriched = lookups.enriched_board_trains(entries, details)
    assert sorted(r.train_no for r in enriched.collect()) == [1, 2, 4]


def _snapshots(spark):
    rows = [(100, None, 2, T(2024, 1, 8, 8, 0)), (100, None, 3, T(2024, 1, 8, 8, 10)),
            (101, None, -2, T(2024, 1, 8, 8, 0)), (101, None, -3, T(2024, 1, 8, 8, 10)),
            (102, None, 10, T(2024, 1, 8, 8, 50)), (103, None, None, T(2024, 1, 8, 8, 20)),
            (100, None, 4, T(2024, 1, 8, 9, 0)), (104, None, 0, T(2024, 1, 8, 23, 50)),
            (100, None, 5, T(2024, 1, 13, 12, 0)), (100, None, 1, T(2024, 1, 14, 12, 0))]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def _statuses(spark):
    def st(i, text, when):
        return (str(i), text, when, ("n", "s"), {"hashtags": [{"text": "Railario"}]}, "it", T(2024, 1, 8, 12))

    rows = [
        st(1, "Railario\tin RITARDO", "Mon Jan 08 09:05:00 +0000 2024"),
        st(2, "railario tutto ok", "Mon Jan 08 09:30:00 +0000 2024"),
        st(3, "confermo, #Railario puntuale", "Mon Jan 08 09:59:59 +0000 2024"),
        st(4, "Railario gua\nsto", "Mon Jan 08 11:00:00 +0000 2024"),
        st(5, "bus in ritardo", "Mon Jan 08 09:10:00 +0000 2024"),
        st(6, "Railariofan fermo", "Mon Jan 08 09:15:00 +0000 2024"),
        st(7, None, "Mon Jan 08 09:15:00 +0000 2024"),
    ]
    return spark.createDataFrame(rows, schemas.STATUSES)


def _sensors(spark):
    return spark.createDataFrame([(1, "MI"), (2, "BG")], schemas.SENSORS)


def _export(spark):
    rows = [(1, "08/01/2024 08:50:00 AM", 9.0, "VA", 4), (1, "08/01/2024 09:00:00 AM", 0.2, "VA", 4),
            (1, "08/01/2024 09:10:00 AM", 0.4, "NV", 4), (2, "08/01/2024 09:00:00 AM", 1.0, "VA", 4),
            (2, "09/01/2024 12:00:00 AM", 0.6, "VA", 4), (2, "13/01/2024 01:10:00 PM", 0.0, "VA", 4),
            (1, "08/01/2024 09:20:00 AM", 7.0, "VA", 1), (3, "08/01/2024 09:00:00 AM", 5.0, "VA", 4),
            (3, "n/d", 5.0, "VA", 4), (1, "2024-01-08T09:00:00", 5.0, "VA", 2)]
    return spark.createDataFrame(rows, schemas.WEATHER_EXPORT)


def _stored_readings(spark, path):
    rows = [(1, T(2024, 1, 8, 8, 50), Decimal("0.0"))]
    spark.createDataFrame(rows, schemas.READINGS).write.parquet(path)


def test_post_records_tracking_and_complaints(spark):
    got = {r.post_id: (r.text, r.complaint) for r in posts.post_records(_statuses(spark)).collect()}
    assert got == {"1": ("Railario in RITARDO", 1), "2": ("railario tutto ok", 0),
                   "3": ("confermo, #Railario puntuale", 1), "4": ("Railario guasto", 1)}


def test_daily_punctuality_golden(spark):
    days = delays.train_day_delay(_snapshots(spark))
    got = {r.day: r for r in delays.daily_punctuality(days).collect()}
    assert set(got) == {dt.date(2024, 1, 8), dt.date(2024, 1, 13)}
    mon = got[dt.date(2024, 1, 8)]
    assert (mon.weekday, mon.n_trains, mon.n_delayed, mon.n_cancelled, mon.n_on_time) == ("Monday", 5, 1, 2515, 4)
    assert round(mon.pct_on_time, 4) == 0.1587 and round(mon.pct_cancelled, 4) == 99.8016
    sat = got[dt.date(2024, 1, 13)]
    assert (sat.weekday, sat.n_cancelled, sat.n_on_time) == ("Saturday", 2279, 0)
    every = {r.day: r for r in delays.daily_punctuality(days, keep_clean_days=True).collect()}
    assert every[dt.date(2024, 1, 14)].n_cancelled == 1898 and every[dt.date(2024, 1, 14)].pct_delayed == 0.0


def test_rolling_mean_is_measured_in_time(spark):
    rows = [(T(2024, 1, 1, 0), 1.0), (T(2024, 1, 1, 1), None), (T(2024, 1, 1, 23), 3.0), (T(2024, 1, 2, 0), 5.0),
            (T(2024, 1, 3, 0), 7.0)]
    hourly = spark.createDataFrame(rows, "hour_ts timestamp_ntz, avg_delay double")
    got = {r.hour_ts: (r.n_hours, r.rolling_avg_delay) for r in delays.rolling_hourly_delay(hourly).collect()}
    assert got[T(2024, 1, 1, 1)] == (1, 1.0)
    assert got[T(2024, 1, 1, 23)] == (2, 2.0)
    assert got[T(2024, 1, 2, 0)] == (2, 4.0)
    assert got[T(2024, 1, 3, 0)] == (1, 7.0)


def test_chronic_late_trains_ties_go_to_smaller_number(spark):
    rows = [(dt.date(2024, 1, d), n, 6.0, 6, n != 9) for d in (1, 2) for n in (5, 3, 9)]
    days = spark.createDataFrame(rows, "day date, train_no long, avg_delay double, max_delay int, delayed boolean")
    got = [tuple(r) for r in delays.chronic_late_trains(days, top=2).collect()]
    assert got == [(3, 2, 2, 1), (5, 2, 2, 2)]
