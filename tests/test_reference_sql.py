"""Each job against its DuckDB reference SQL on the sf0.01 tables and the odd tables."""

import os

import pytest

from railpulse.plans import hourly
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.normpath(root)), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {name}")
    return path


@pytest.mark.parametrize("zone", ["Europe/Rome", "America/New_York"])
def test_hourly_integration_does_not_depend_on_session_zone(spark, zone):
    path = _folder("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got_df = hourly.hourly_dataset(spark, path)
        columns = got_df.columns
        got = rows_of_spark(got_df, columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = rows_of_duck(duck(path), hourly.HOURLY_INTEGRATION_SQL, columns)
    assert_same_rows(got, want, 1)
