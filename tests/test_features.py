"""Per-visitor fold features on a hand-sized session table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spendcast.operators import features as FE
from spendcast.operators import folds as FO

# (id, date, visitNumber, channel, revenue, purpose)
SESSIONS = [
    ("001", "2017-06-04", 1, "Direct", 999, "one day before history starts"),
    ("001", "2017-06-05", 2, "Social", 30, "first day of history"),
    ("001", "2018-01-05", 5, "Direct", 0, "ties the mode"),
    ("001", "2018-03-01", 6, "Direct", 150, "first target day"),
    ("001", "2018-03-31", 7, "Direct", 150, "last target day with an equal amount"),
    ("002", "2018-01-20", 1, "Referral", 0, "sets the recency anchor"),
    ("002", "2018-01-20", 2, "Referral", 50, "second session on one day"),
    ("002", "2018-02-10", 3, "Direct", 777, "in the gap"),
    ("003", "2017-12-01", 1, "Direct", 10, "history but not in the cohort"),
    ("003", "2018-03-10", 2, "Direct", 500, "target but not in the cohort"),
    ("004", "2018-01-10", 1, "Social", 0, "one-row group"),
]


@pytest.fixture(scope="module")
def sessions(spark):
    df = spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), n, c, r) for i, d, n, c, r, _ in SESSIONS],
        "fullVisitorId string, date date, visitNumber bigint, channelGrouping string, totals_transactionRevenue bigint",
    )
    return df


def window_rows(spark, sessions):
    calendar = spark.createDataFrame(
        [(1, dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2018, 3, 1), dt.date(2018, 3, 31))],
        "fold int, feature_start date, feature_end date, target_start date, target_end date",
    )
    return FO.observe_windows(FO.daily_counts(sessions), calendar).collect()


def test_observed_bounds_set_history_and_anchor(spark, sessions):
    (w,) = window_rows(spark, sessions)
    assert w["first_seen"] == dt.date(2018, 1, 5)
    assert w["last_seen"] == dt.date(2018, 1, 20)
    assert w["history_start"] == dt.date(2017, 6, 5)


def test_fold_features_match_hand_computed_rows(spark, sessions):
    windows = FO.windows_frame(spark, window_rows(spark, sessions))
    out = FE.fold_features(sessions, windows, numerics=["totals_transactionRevenue"], factors=["channelGrouping"])
    got = {r["fullVisitorId"]: r.asDict() for r in out.collect()}
    assert sorted(got) == ["001", "002", "004"]
    expected = {
        "001": (30, 15.0, "Direct", 5, 15, 2, math.log1p(300)),
        "002": (50, 25.0, "Referral", 2, 0, 2, 0.0),
        "004": (0, 0.0, "Social", 1, 10, 1, 0.0),
    }
    for vid, (s, m, mode, nv, rec, freq, target) in expected.items():
        r = got[vid]
        assert r["totals_transactionRevenue_sum"] == s
        assert r["totals_transactionRevenue_mean"] == pytest.approx(m)
        assert r["channelGrouping_mode"] == mode
        assert (r["num_visits"], r["recency"], r["frequency"]) == (nv, rec, freq)
        assert r["target"] == pytest.approx(target, abs=1e-5)
    assert got["001"]["target"] == pytest.approx(5.70711, abs=1e-5)


def test_features_do_not_depend_on_partitioning(spark, sessions):
    windows = FO.windows_frame(spark, window_rows(spark, sessions))
    kwargs = dict(numerics=["totals_transactionRevenue"], factors=["channelGrouping"])
    a = FE.fold_features(sessions.repartition(1), windows, **kwargs).collect()
    b = FE.fold_features(sessions.repartition(7, "date"), windows, **kwargs).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_gap_and_target_rows_never_change_features(spark, sessions):
    windows = FO.windows_frame(spark, window_rows(spark, sessions))
    kwargs = dict(numerics=["totals_transactionRevenue"], factors=["channelGrouping"])
    full = FE.fold_features(sessions, windows, **kwargs).drop("target")
    trimmed_sessions = sessions.where(~F.col("date").between("2018-02-01", "2018-03-31"))
    trimmed = FE.fold_features(trimmed_sessions, windows, **kwargs).drop("target")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, trimmed.collect()))


def test_calendar_of_the_rolling_folds(spark):
    latest = spark.createDataFrame([(dt.date(2001, 8, 1),)], "date date")
    rows = FO.fold_calendar(latest).orderBy("fold").collect()
    assert [(r["feature_start"], r["feature_end"], r["target_start"], r["target_end"]) for r in rows[:2]] == [
        (dt.date(2000, 10, 15), dt.date(2001, 3, 31), dt.date(2001, 5, 17), dt.date(2001, 7, 17)),
        (dt.date(2000, 8, 16), dt.date(2001, 1, 30), dt.date(2001, 3, 18), dt.date(2001, 5, 18)),
    ]
    assert len(rows) == 6


def test_trailing_month_buckets_are_cumulative(spark, sessions):
    windows = FO.windows_frame(spark, window_rows(spark, sessions))
    extra = sessions.withColumns({"totals_hits": F.lit(1).cast("bigint"), "totals_pageviews": F.lit(None).cast("bigint")})
    out = FE.fold_measures(extra, windows, FE.trailing_month_aggs(3), with_target=False).collect()
    got = {r["fullVisitorId"]: r for r in out}
    assert got["002"]["m1_totals_hits_sum"] == 2
    assert got["002"]["m1_totals_pageviews_sum"] == 0
    assert got["001"]["m1_totals_hits_sum"] == 1
    assert got["004"]["m1_totals_hits_sum"] == 1
