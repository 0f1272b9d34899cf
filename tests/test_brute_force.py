"""Jobs without exact reference SQL, checked against brute-force computations on the sf0.01 tables."""

import math
import os

import duckdb
import numpy as np
import pytest

from railpulse.plans import delays, hourly, posts
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_daily_quantiles_meet_the_rank_bound(spark, folder):
    got = {r.day: r for r in delays.daily_delay_quantiles(spark, folder).collect()}
    con = duck(folder)
    per_day = con.sql(
        "SELECT CAST(observed_at AS DATE) AS day, list_sort(list(delay_min)) AS v "
        "FROM snapshots WHERE delay_min IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(per_day) == len(got)
    for day, values in per_day:
        n = len(values)
        r = got[day]
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = values.index(value) + 1, n - values[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_train_estimate_within_five_percent(spark, folder):
    got = {r.day: r.n_trains_est for r in delays.daily_distinct_trains_approx(spark, folder).collect()}
    exact = dict(duck(folder).sql(
        "SELECT CAST(observed_at AS DATE), count(DISTINCT train_no) FROM snapshots GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_linear_model_matches_numpy_least_squares(spark, folder):
    rows = hourly.hourly_dataset(spark, folder).filter("avg_delay IS NOT NULL AND rain_mm IS NOT NULL").collect()
    x = np.array([[1.0, r.avg_delay, r.n_trains, r.rain_mm] for r in rows])
    y = np.array([float(r.n_complaints) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r for r in hourly.complaint_model(spark, folder).collect()}
    for term, b in zip(["intercept", "avg_delay", "n_trains", "rain_mm"], beta):
        assert math.isclose(got[term].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)
        assert got[term].n_rows == len(rows)
        assert math.isclose(got[term].r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_unique_posts_keep_the_earliest_delivery(spark, folder, scratch):
    got = {r.post_id: r for r in posts.unique_posts(spark, folder, table=scratch + "/posts").collect()}
    records = posts.post_records(spark, folder).collect()
    statuses = duckdb.sql(
        f"SELECT id_str, received_at FROM read_parquet('{folder}/statuses.parquet')").fetchall()
    assert set(got) == {r.post_id for r in records}
    earliest = {}
    for pid, received in statuses:
        if pid in got:
            earliest[pid] = min(earliest.get(pid, received), received)
    for pid, row in got.items():
        assert row.received_at == earliest[pid]
