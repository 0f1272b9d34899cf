"""Exact rounding agrees with decimal arithmetic on random sums and counts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railpulse.functions import round_half_away
from railpulse.functions.numeric import round_half_away_exact

pairs = st.lists(
    st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40
)


def _expected(n, d, places):
    q = Decimal(abs(n)) / Decimal(d)
    r = q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(-r if n < 0 else r)


@settings(max_examples=15, deadline=None)
@given(pairs, st.sampled_from([0, 1, 2]))
def test_round_half_away_matches_decimal(spark, rows, places):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(
        "n", "d",
        round_half_away(F.col("n"), F.col("d"), places).alias("a"),
        round_half_away_exact(F.col("n"), F.col("d"), places).alias("b"),
    ).collect()
    for r in got:
        want = _expected(r.n, r.d, places)
        assert r.a == want and r.b == want
