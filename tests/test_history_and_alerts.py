"""Stored delay summaries, standstill alerts, matches of two streams and station names in posts. All rows here are made up for the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.operators import history, mentions
from railpulse.plans.delays import summarise_new_days
from railpulse.streaming.matches import MATCHES, read_poll_matches, start_poll_matches
from railpulse.streaming.standstill import read_standstill_alerts, start_standstill_alerts

T = dt.datetime


def _snapshots(spark, rows):
    return spark.createDataFrame([(train, "O", delay, at) for train, delay, at in rows], schemas.SNAPSHOTS)


def _exact(delays, q):
    return sorted(delays)[math.ceil(q * len(delays)) - 1]


def test_weekly_quantiles_of_few_reports_are_exact(spark, scratch):
    monday = T(2024, 1, 8, 7)
    first = [7, -2, 30, 4, 4, 9, 11]
    rows = [(i, d, monday + dt.timedelta(days=i)) for i, d in enumerate(first)] + [(1, None, monday), (2, 5, T(2024, 1, 7, 23, 59))]
    summaries = summarise_new_days(_snapshots(spark, rows), scratch + "/days")
    got = {tuple(r) for r in history.weekly_quantiles(summaries).collect()}
    assert got == {(dt.date(2024, 1, 8), 7, _exact(first, 0.5), _exact(first, 0.9)), (dt.date(2024, 1, 1), 1, 5, 5)}


def test_weekly_quantiles_of_many_reports_are_close(spark, scratch):
    draw = random.Random(3)
    delays = [int(draw.expovariate(0.1)) * draw.choice((1, 1, 50)) for _ in range(40_000)]
    rows = [(i, d, T(2024, 1, 8 + i % 7, 12)) for i, d in enumerate(delays)]
    [week] = history.weekly_quantiles(summarise_new_days(_snapshots(spark, rows), scratch + "/days")).collect()
    assert week.n == len(delays)
    for value, q in ((week.p50, 0.5), (week.p90, 0.9)):
        first, last = sum(d < value for d in delays) + 1, sum(d <= value for d in delays)
        assert first - 0.01 * len(delays) <= q * len(delays) <= last + 0.01 * len(delays) and first <= last


def test_stored_days_are_not_read_again(spark, scratch):
    days = [T(2024, 1, d, 8) for d in (8, 9, 11)]
    table = scratch + "/days"
    summarise_new_days(_snapshots(spark, [(1, 3, d) for d in days[:2]]), table)
    # Old days have changed, which a later run must not see; the last day is still open.
    later = _snapshots(spark, [(1, 99, days[0]), (1, None, T(2024, 1, 10, 8)), (1, 5, days[2]), (1, 7, T(2024, 1, 12))])
    for _ in range(2):
        summaries = summarise_new_days(later, table, before=dt.date(2024, 1, 12))
        assert sorted((r.day.day, r.n) for r in summaries.collect()) == [(8, 1), (9, 1), (10, 0), (11, 1)]
    assert [tuple(r)[1:] for r in history.weekly_quantiles(summaries).collect()] == [(3, 3, 5)]
    assert history.weekly_quantiles(summarise_new_days(later.limit(0), scratch + "/none")).count() == 0


def test_alerts_survive_restarts_and_polls_split_over_files(spark, scratch):
    p = [T(2024, 1, 8, 8, 10 * i, 1) for i in range(6)]
    night = [T(2024, 1, 8, 23, 50), T(2024, 1, 9), T(2024, 1, 9, 0, 10)]
    files = [
        [],
        [(1, 1, p[0]), (2, 5, p[0]), (3, 1, p[0]), (1, 2, p[1]), (1, 2, p[1]), (2, 6, p[1]), (3, None, p[1])],
        [(1, 4, p[2]), (3, 2, p[2]), (2, 7, p[2])],
        # The rest of that poll: train 2 turns out later; then train 1 grows on and train 2 doesn't.
        [(2, 9, p[2]), (1, 5, p[3]), (2, 9, p[3]), (3, 3, p[3])],
        [(3, 4, p[4]), (None, 50, p[5]), (4, 1, night[0])],
        [(4, 2, night[1]), (4, 3, night[2])],
    ]
    source, table, ckpt = scratch + "/in", scratch + "/alerts", scratch + "/ckpt"
    for rows in files:
        _snapshots(spark, rows).coalesce(1).write.mode("append").parquet(source)
        start_standstill_alerts(spark, source, table, ckpt).awaitTermination()
        start_standstill_alerts(spark, source, table, ckpt).awaitTermination()  # nothing new
        if rows == files[2]:
            assert (2, p[2], 7, 2) in {tuple(r) for r in read_standstill_alerts(spark, table).collect()}
    got = sorted(tuple(r) for r in read_standstill_alerts(spark, table).collect())
    assert got == [(1, p[2], 4, 3), (1, p[3], 5, 3), (2, p[2], 9, 4), (3, p[4], 4, 2)]


def test_matches_are_whole_whichever_side_arrives_first(spark, scratch):
    def at(minute, day=8):
        return T(2024, 1, day, 9) + dt.timedelta(minutes=minute)

    def post(name, time, text="RailArio: treno fermo"):
        return {"id_str": name, "text": text, "created_at": time.strftime("%a %b %d %H:%M:%S +0000 %Y")}

    # Polls count an hour later: at 9:00 and 9:10, and two days on at 9:00.
    polls = [at(-60), at(-50), at(-60, 10)]
    steps = [
        ([post("before", at(-30)), post("too early", at(-31)), post("between", at(5)), post("praise", at(5), "RailArio: bravi")], []),
        ([], [(1, 4, polls[0]), (1, 4, polls[0])]),
        ([post("after", at(40))], [(2, 8, polls[0]), (3, None, polls[1])]),
        ([], [(1, 9, polls[2])]),
        ([post("late", at(0)), post("late", at(0)), post("too late", at(41))], []),
    ]
    inputs, table, ckpt = [scratch + "/statuses", scratch + "/snapshots"], scratch + "/matches", scratch + "/ckpt"
    for posts, reports in steps:
        spark.createDataFrame(posts, schemas.STATUSES).coalesce(1).write.mode("append").parquet(inputs[0])
        _snapshots(spark, reports).coalesce(1).write.mode("append").parquet(inputs[1])
        for _ in range(2):  # the second time there is nothing new
            start_poll_matches(spark, *inputs, table, ckpt).awaitTermination()
    got = read_poll_matches(spark, table, spark.read.parquet(inputs[1])).collect()
    near = {"before": polls[:1], "between": polls[:2], "after": polls[1:2], "late": 2 * polls[:2]}
    assert sorted((r.post_id, r.observed_at) for r in got) == sorted((name, p) for name, every in near.items() for p in every)
    assert {(r.observed_at, r.n_trains, r.avg_delay) for r in got} == {(polls[0], 2, 16 / 3), (polls[1], 1, None)}


def test_matches_are_not_shuffled_to_add_the_delays_of_polls(spark, scratch):
    poll = T(2024, 1, 8, 8)
    spark.createDataFrame([("a", T(2024, 1, 8, 9, 5), poll), ("b", T(2024, 1, 8, 9), poll)], MATCHES).write.parquet(scratch + "/matches")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        got = read_poll_matches(spark, scratch + "/matches", _snapshots(spark, [(1, 4, poll), (2, 8, poll)]))
        assert sorted((r.post_id, r.n_trains, r.avg_delay) for r in got.collect()) == [("a", 2, 6.0), ("b", 2, 6.0)]
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_names_inside_longer_names_do_not_count(spark):
    names = ["valrino", "valrino nord", "nord est", "s. pietro (fs)", "là"]
    cases = {
        "Ritardo a VALRINO NORD": ["valrino nord"],
        "Valrino, poi Valrino Nord e valrino": ["valrino", "valrino nord"],
        "valrino nord est": ["valrino nord", "nord est"],
        "Valrinox _valrino valrino9": [],
        "fermo a S. Pietro (FS)! s_ pietro (fs)": ["s. pietro (fs)"],
        "di LÀ dal fiume": ["là"],
        "": [],
        "x " * 50_000 + "valrino": ["valrino"],
    }
    rows = spark.createDataFrame([(text,) for text in cases] + [(None,)], "text string")
    got = {r.text: r.names for r in rows.select("text", mentions.named(F.col("text"), names).alias("names")).collect()}
    assert {text: sorted(found) for text, found in got.items() if text is not None} == {t: sorted(n) for t, n in cases.items()}
    assert not got[None]
    assert rows.select(mentions.named(F.col("text"), []).alias("n")).filter(F.size("n") > 0).count() == 0
