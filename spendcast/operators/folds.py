"""Rolling time folds: the calendar, observed window bounds, and fold tagging.

A fold is a feature window, an unused gap and a target window, laid out
backwards from the latest session date. The calendar has one row per fold, so
its size is fixed by `num_folds`, never by the data; it is the only table
that is broadcast, and the only one that reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root


@dataclass(frozen=True)
class FoldSpec:
    """Shape of the rolling folds; the defaults are the forecast's settings."""

    num_folds: int = 6
    feature_days: int = 168      # feature window length, both ends included
    gap_days: int = 46           # unused days between feature and target window
    target_days: int = 62        # target window length, both ends included
    step_months: int = 2         # how far each older fold moves back
    end_offset_days: int = 15    # newest target window ends this long before the latest date
    history_months: int = 7      # earlier sessions of the cohort added to the features


WINDOW_COLUMNS = ["fold", "feature_start", "feature_end", "target_start", "target_end"]


def calendar_from_latest(latest: Column, spec: FoldSpec = FoldSpec()) -> list[Column]:
    """Expressions for one fold row given `fold` (1 = newest) and the latest date.

    target_end is latest - offset for the newest fold, otherwise
    (latest - offset - step * i months) + 1 day; the other bounds follow by
    fixed day counts. Month arithmetic clips to the end of shorter months.
    """
    i = F.col("fold") - 1
    base = F.date_sub(latest, spec.end_offset_days)
    target_end = F.when(i == 0, base).otherwise(F.date_add(F.add_months(base, -spec.step_months * i), 1))
    target_start = F.date_sub(target_end, spec.target_days - 1)
    feature_end = F.date_sub(target_start, spec.gap_days + 1)
    feature_start = F.date_sub(feature_end, spec.feature_days - 1)
    return [
        F.col("fold").cast("int").alias("fold"),
        feature_start.alias("feature_start"),
        feature_end.alias("feature_end"),
        target_start.alias("target_start"),
        target_end.alias("target_end"),
    ]


def daily_counts(sessions: DataFrame, date_col: str = "date") -> DataFrame:
    """Session rows per date: the whole table shrunk to one row per day.

    Partial aggregation collapses every task's rows to its distinct dates
    before the shuffle, so the output has about one row per calendar day.
    """
    return sessions.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def fold_calendar(sessions: DataFrame, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """The folds as a table: fold, feature_start, feature_end, target_start, target_end."""
    latest = sessions.agg(F.max("date").alias("latest"))
    folds = latest.select("latest", F.explode(F.sequence(F.lit(1), F.lit(spec.num_folds))).alias("fold"))
    return folds.where(F.col("latest").isNotNull()).select(*calendar_from_latest(F.col("latest"), spec))


def observe_windows(daily: DataFrame, calendar: DataFrame, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """Calendar rows plus what their windows hold, from a table of daily counts.

    first_seen and last_seen are the earliest and latest session dates inside
    the feature window; history_start is first_seen minus history_months.
    feature_rows and target_rows count the session rows in each window. Folds
    without sessions keep their row, with NULL bounds and zero counts.
    """
    d = daily.alias("d")
    c = calendar.alias("c")
    in_feature = F.col("d.date").between(F.col("c.feature_start"), F.col("c.feature_end"))
    in_target = F.col("d.date").between(F.col("c.target_start"), F.col("c.target_end"))
    hits = d.join(F.broadcast(c), in_feature | in_target, "inner").groupBy(F.col("c.fold").alias("fold")).agg(
        F.min(F.when(in_feature, F.col("d.date"))).alias("first_seen"),
        F.max(F.when(in_feature, F.col("d.date"))).alias("last_seen"),
        F.sum(F.when(in_feature, F.col("d.rows"))).alias("feature_rows"),
        F.sum(F.when(in_target, F.col("d.rows"))).alias("target_rows"),
    )
    return calendar.join(hits, "fold", "left").select(
        *WINDOW_COLUMNS,
        "first_seen",
        "last_seen",
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
    ).withColumn("history_start", F.add_months("first_seen", -spec.history_months)).orderBy("fold")


def daily_table(sessions: DataFrame) -> DataFrame:
    """Daily counts written to the shared checkpoint folder.

    The calendar and the observed bounds both read it, so the sessions are
    scanned once; the table has one row per calendar day, whatever the data size.
    """
    checkpoint_root(sessions.sparkSession)
    return daily_counts(sessions).checkpoint(eager=True)


def fold_windows(sessions: DataFrame, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """The rolling folds with their observed bounds and row counts."""
    daily = daily_table(sessions)
    return observe_windows(daily, fold_calendar(daily, spec), spec)


def forecast_calendar(spark: SparkSession, end_date, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """One window row (fold 0) for a forecast period ending on `end_date`.

    The target period is the last target_days days up to end_date; the
    feature window ends gap_days + 1 days before it starts.
    """
    end = F.lit(end_date).cast("date")
    target_start = F.date_sub(end, spec.target_days - 1)
    feature_end = F.date_sub(target_start, spec.gap_days + 1)
    return spark.range(1).select(
        F.lit(0).alias("fold"),
        F.date_sub(feature_end, spec.feature_days - 1).alias("feature_start"),
        feature_end.alias("feature_end"),
        target_start.alias("target_start"),
        end.alias("target_end"),
    )


def forecast_windows(sessions: DataFrame, end_date, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """The forecast window with its observed bounds."""
    return observe_windows(daily_table(sessions), forecast_calendar(sessions.sparkSession, end_date, spec), spec)


def collect_windows(sessions: DataFrame, spec: FoldSpec = FoldSpec()) -> list[Row]:
    """The fold windows on the driver: at most num_folds small rows."""
    return fold_windows(sessions, spec).collect()


def windows_frame(spark: SparkSession, windows: list[Row]) -> DataFrame:
    """Literal table of collected fold windows, for broadcasting into range joins."""
    schema = (
        "fold int, feature_start date, feature_end date, target_start date, target_end date, "
        "first_seen date, last_seen date, feature_rows bigint, target_rows bigint, history_start date"
    )
    cols = ["fold", "feature_start", "feature_end", "target_start", "target_end",
            "first_seen", "last_seen", "feature_rows", "target_rows", "history_start"]
    return spark.createDataFrame([tuple(w[c] for c in cols) for w in windows], schema)


def date_span_filter(windows: list[Row], lo_field: str, hi_field: str, date_col: str = "date") -> Column:
    """Literal overall date range of some windows, so scans can skip data early."""
    los = [w[lo_field] for w in windows if w[lo_field] is not None]
    his = [w[hi_field] for w in windows if w[hi_field] is not None]
    if not los or not his:
        return F.lit(False)
    return F.col(date_col).between(F.lit(min(los)), F.lit(max(his)))


def assign_time_folds(sessions: DataFrame, windows: DataFrame) -> DataFrame:
    """Each session row once per (fold, role) whose window contains its date.

    The fold table is tiny and broadcast; each session is compared with every
    fold locally, so no session row is shuffled.
    """
    w = F.broadcast(windows.select(*WINDOW_COLUMNS)).alias("w")
    s = sessions.alias("s")
    in_feature = F.col("s.date").between(F.col("w.feature_start"), F.col("w.feature_end"))
    in_target = F.col("s.date").between(F.col("w.target_start"), F.col("w.target_end"))
    tagged = s.join(w, in_feature | in_target, "inner")
    roles = F.filter(
        F.array(F.when(in_feature, F.lit("feature")), F.when(in_target, F.lit("target"))),
        lambda r: r.isNotNull(),
    )
    return tagged.select(F.col("w.fold").alias("fold"), F.explode(roles).alias("role"), "s.*")


def filter_date_window(sessions: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Sessions dated from start to end, both included; NULL dates left out."""
    return sessions.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
