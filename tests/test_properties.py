"""Property checks: the distributed previous close equals a brute-force scan,
and results do not depend on row order or partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barflow.operators.changes import with_price_changes
from barflow.operators.summary import summarize
from barflow.schemas import BAR

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 4, 23, 58, tzinfo=UTC)

prices = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.25, 2.00126, 99.99]))
bar = st.tuples(
    st.sampled_from(["A", "B", "0005.HK"]),
    st.one_of(st.none(), st.integers(0, 3 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m))),
    prices,
    prices,
    prices,
    prices,
    st.one_of(st.none(), st.integers(0, 3)),
)


def brute_prev_close(rows):
    """For each row index, the close of the preceding row of its ticker in bar order."""

    def key(i):
        t, ts, o, h, lo, c, v = rows[i]
        parts = (ts, v, c, o, h, lo)
        return tuple((x is not None, x if x is not None else 0) for x in parts)

    out = {}
    for ticker in {r[0] for r in rows}:
        idx = sorted((i for i, r in enumerate(rows) if r[0] == ticker), key=key)
        for n, i in enumerate(idx):
            out[i] = None if n == 0 else rows[idx[n - 1]][5]
    return out


def _sig(r):
    return (r.ticker, r.ts, r.open, r.high, r.low, r.close, r.volume)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40))
def test_prev_close_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, BAR).withColumnRenamed("timestamp", "ts").repartition(3)
    got = sorted(
        ((_sig(r), r.prev_close) for r in with_price_changes(df).collect()),
        key=lambda x: repr(x),
    )
    want_prev = brute_prev_close(rows)
    keyed = [
        ((t, ts.replace(tzinfo=None) if ts else None, o, h, lo, c, v), want_prev[i])
        for i, (t, ts, o, h, lo, c, v) in enumerate(rows)
    ]
    # Rows equal in every bar column are interchangeable; compare as multisets.
    assert got == sorted(keyed, key=lambda x: repr(x))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40), st.integers(1, 5))
def test_summary_ignores_order_and_partitioning(spark, rows, parts):
    a = spark.createDataFrame(rows, BAR).coalesce(1)
    b = spark.createDataFrame(list(reversed(rows)), BAR).repartition(parts)
    assert sorted(map(tuple, summarize(a).collect()), key=repr) == sorted(map(tuple, summarize(b).collect()), key=repr)
