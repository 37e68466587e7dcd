"""Fold and feature jobs over a folder of export tables.

Each job cleans the exports lazily (see plans.sessions.clean_sessions), cuts
the rolling folds, and computes its output with broadcast range joins against
the fold table and grouped aggregates keyed by (fold, visitor). Fold bounds
are the only values brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.dates import calendar_features as calendar_cols
from spendcast.functions.dates import date_text_between
from spendcast.functions.dates import day_of_week as weekday
from spendcast.functions.dates import months_to_end as bucket
from spendcast.operators import aggregate as A
from spendcast.operators import encode as EN
from spendcast.operators import features as FE
from spendcast.operators import folds as FO
from spendcast.operators import hits as H
from spendcast.operators import screening as SC
from spendcast.operators.clean import clean_sessions as clean_sessions_of
from spendcast.plans.sessions import clean_sessions, parsed_exports
from spendcast.schema import CLEAN_SCHEMA
from spendcast.session import work_path, written
from spendcast.sources.exports import exports_in

KEY = FE.KEY
FORECAST_END = "2026-01-01"


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sessions(spark, data_dir)


def session_table(spark: SparkSession, data_dir: str, numerics: list[str] = FE.FEATURE_NUMERICS) -> DataFrame:
    """The columns that features are made of, written once.

    Jobs over folds read the sessions at least twice, to find the windows and to fill them.
    From here each cell is parsed once, and date filters reach the scan.
    """
    columns = dict.fromkeys([KEY, "visitId", "visitNumber", "date", *numerics, *FE.FEATURE_FACTORS])
    return written(clean_sessions(spark, data_dir).select(*columns), "sessions")


def _windows(spark: SparkSession, sessions: DataFrame, folds: list[int] | None = None,
             spec: FO.FoldSpec = FO.FoldSpec()) -> tuple[list[Row], DataFrame]:
    rows = FO.collect_windows(sessions, spec)
    if folds is not None:
        rows = [r for r in rows if r["fold"] in folds]
    return rows, FO.windows_frame(spark, rows)


def _pruned(sessions: DataFrame, rows: list[Row], with_target: bool = True) -> DataFrame:
    """Sessions restricted to the overall span of the used windows (a literal filter)."""
    hi_field = "target_end" if with_target else "feature_end"
    return sessions.where(FO.date_span_filter(rows, "history_start", hi_field))


def fold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six rolling folds laid out backwards from the latest session date."""
    return FO.fold_calendar(FO.daily_table(_sessions(spark, data_dir)))


def assign_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row once per fold and role whose window contains it."""
    sessions = session_table(spark, data_dir)
    _, windows = _windows(spark, sessions)
    return FO.assign_time_folds(sessions.select(KEY, "visitId", "date"), windows).select(
        "fold", "role", KEY, "visitId", "date"
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fold window, with the row count and date span of all sessions."""
    sessions = _sessions(spark, data_dir)
    daily = FO.daily_table(sessions)
    windows = FO.observe_windows(daily, FO.fold_calendar(daily))
    span = daily.agg(
        F.sum("rows").cast("bigint").alias("total_rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return windows.select(
        "fold",
        "feature_rows",
        "target_rows",
        span.select("total_rows").scalar().alias("total_rows"),
        span.select("first_date").scalar().alias("first_date"),
        span.select("last_date").scalar().alias("last_date"),
    )


def filter_date_window(spark: SparkSession, data_dir: str, start: str = "2024-11-29",
                       end: str = "2025-05-15") -> DataFrame:
    """Sessions dated inside [start, end]; the bounds reach the scan of the exports' date text."""
    raw = exports_in(spark, data_dir).where(date_text_between("date", start, end))
    return FO.filter_date_window(clean_sessions_of(raw), start, end).select(
        KEY, "visitId", "visitNumber", "date", "totals_transactionRevenue"
    )


def _fold_one(spark: SparkSession, data_dir: str):
    sessions = session_table(spark, data_dir)
    rows, windows = _windows(spark, sessions, folds=[1])
    return sessions, rows, windows


def cohort_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors with a session in fold 1's feature window."""
    sessions, rows, windows = _fold_one(spark, data_dir)
    return FE.cohort_ids(sessions.where(FO.date_span_filter(rows, "feature_start", "feature_end")), windows).select(KEY)


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1 cohort's sessions from seven months before first_seen up to it."""
    sessions, rows, windows = _fold_one(spark, data_dir)
    return FE.cohort_history(_pruned(sessions, rows, with_target=False), windows).select(KEY, "visitId", "date")


def _fold_one_measures(spark: SparkSession, data_dir: str, aggs, cohort_only: bool = True,
                       with_target: bool = True) -> DataFrame:
    sessions, rows, windows = _fold_one(spark, data_dir)
    return FE.fold_measures(_pruned(sessions, rows, with_target), windows, aggs, cohort_only, with_target).drop("fold")


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """One target per fold 1 cohort visitor, 0 when they did not come back or spend."""
    return _fold_one_measures(spark, data_dir, [FE.target_agg()])


def non_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1 cohort visitors without a session in the target window."""
    df = _fold_one_measures(spark, data_dir, [F.count_if(F.col(FE.IN_TARGET)).alias("_back")])
    return df.where(F.col("_back") == 0).select(KEY)


def log_revenue_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue sum and ln(1 + sum) of every visitor seen in fold 1's target window."""
    sessions, rows, windows = _fold_one(spark, data_dir)
    return FE.target_window_rows(sessions.where(FO.date_span_filter(rows, "target_start", "target_end")), windows).select(
        KEY, "revenue_sum", "target"
    )


def paying_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with revenue of each fold 1 cohort visitor; NULL when none."""
    return _fold_one_measures(spark, data_dir, [FE.paying_visits_agg()], with_target=False)


def modal_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent weekday of each fold 1 cohort visitor."""
    return _fold_one_measures(spark, data_dir, [FE.modal_weekday_agg()], with_target=False)


def num_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest visit counter of each fold 1 cohort visitor."""
    return _fold_one_measures(spark, data_dir, [F.max(F.when(F.col(FE.IN_USED), F.col("visitNumber"))).alias("num_visits")],
                              with_target=False)


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each fold 1 cohort visitor's last used date to the window's last date."""
    agg = F.datediff(F.max("_anchor"), F.max(F.when(F.col(FE.IN_USED), F.col("date")))).cast("int").alias("recency")
    return _fold_one_measures(spark, data_dir, [agg], with_target=False)


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated sessions of each fold 1 cohort visitor in window and history."""
    return _fold_one_measures(spark, data_dir, [F.count(F.when(F.col(FE.IN_USED), F.col("date"))).alias("frequency")],
                              with_target=False)


def trailing_month_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative last-1, 2 and 3 month aggregates of each fold 1 cohort visitor."""
    return _fold_one_measures(spark, data_dir, FE.trailing_month_aggs(3), with_target=False)


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1 cohort with paying visits, modal weekday and target revenue blocks left-joined."""
    sessions, rows, windows = _fold_one(spark, data_dir)
    used = _pruned(sessions, rows, with_target=False)
    cohort = FE.cohort_ids(sessions.where(FO.date_span_filter(rows, "feature_start", "feature_end")), windows)
    paying = FE.fold_measures(used, windows, [FE.paying_visits_agg()], with_target=False)
    weekday_block = FE.fold_measures(used, windows, [FE.modal_weekday_agg()], with_target=False)
    target = FE.target_window_rows(sessions.where(FO.date_span_filter(rows, "target_start", "target_end")), windows)
    joined = FE.join_feature_blocks(cohort, [paying, weekday_block, target.select("fold", KEY, "revenue_sum")],
                                    ["fold", KEY])
    return joined.select(KEY, "num_paying_visits", "date_Dayofweek_mode", "revenue_sum")


def fold_features(spark: SparkSession, sessions: DataFrame, spec: FO.FoldSpec = FO.FoldSpec()) -> DataFrame:
    """Labelled feature rows of all folds, as a lazy DataFrame."""
    rows, windows = _windows(spark, sessions, spec=spec)
    return FE.fold_features(_pruned(sessions, rows, with_target=True), windows, with_target=True)


def scoring_features(spark: SparkSession, sessions: DataFrame, end_date: str = FORECAST_END,
                     spec: FO.FoldSpec = FO.FoldSpec()) -> DataFrame:
    """Unlabelled feature rows for the forecast period ending on end_date."""
    rows = FO.forecast_windows(sessions, end_date, spec).collect()
    windows = FO.windows_frame(spark, rows)
    feats = FE.fold_features(_pruned(sessions, rows, with_target=False), windows, with_target=False)
    return feats.drop("fold")


def write_keyed(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a feature table sorted by its key inside each file and read it back."""
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.sortWithinPartitions(*(partition_by or []), KEY).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def build_fold_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Flagship: labelled feature rows per fold and cohort visitor, written by fold."""
    feats = fold_features(spark, session_table(spark, data_dir))
    return write_keyed(feats, out_path or work_path(spark, "fold_features"), ["fold"])


def build_scoring_features(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           end_date: str = FORECAST_END) -> DataFrame:
    """Unlabelled feature rows of the visitors to forecast, written sorted by visitor."""
    feats = scoring_features(spark, session_table(spark, data_dir), end_date)
    return write_keyed(feats, out_path or work_path(spark, "scoring_features"))


def build_hit_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Features from the page hits per fold and cohort visitor, written by fold to join the feature table."""
    parsed = parsed_exports(spark, data_dir).where(F.col("reason").isNull())
    sessions = written(H.hit_summaries(parsed.select(KEY, F.col("_date").alias("date"), "hits")), "hits")
    rows, windows = _windows(spark, sessions)
    feats = H.hit_features(_pruned(sessions, rows, with_target=False), windows)
    return write_keyed(feats, out_path or work_path(spark, "hit_features"), ["fold"])


def fold_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's windows, cohort size, paying visitors and window row counts."""
    sessions = session_table(spark, data_dir)
    rows, windows = _windows(spark, sessions)
    feats = FE.fold_features(_pruned(sessions, rows), windows, True, numerics=[], factors=[], stats=())
    sizes = feats.groupBy("fold").agg(F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("target") > 0).alias("paying"))
    return windows.join(sizes, "fold", "left").select(
        *FO.WINDOW_COLUMNS,
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce("paying", F.lit(0)).cast("bigint").alias("paying"),
        "feature_rows", "target_rows",
    )


def approx_cohort_sizes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per fold's feature and target window (HyperLogLog++)."""
    sessions = session_table(spark, data_dir)
    _, windows = _windows(spark, sessions)
    tagged = FO.assign_time_folds(sessions.select(KEY, "date"), windows)
    est = tagged.groupBy("fold").agg(
        F.approx_count_distinct(F.when(F.col("role") == "feature", F.col(KEY)), rsd).cast("double").alias("feature_visitors"),
        F.approx_count_distinct(F.when(F.col("role") == "target", F.col(KEY)), rsd).cast("double").alias("target_visitors"),
    )
    return windows.select("fold").join(est, "fold", "left").select(
        "fold",
        F.coalesce("feature_visitors", F.lit(0.0)).alias("feature_visitors"),
        F.coalesce("target_visitors", F.lit(0.0)).alias("target_visitors"),
    )


# Session-level summaries over all clean sessions.

def aggregate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine statistics of hits and time on site per visitor."""
    stats = ("mean", "sum", "min", "max", "std", "var", "median", "count", "nunique")
    return A.aggregate_numeric(_sessions(spark, data_dir), [KEY], ["totals_hits", "totals_timeOnSite"], stats)


def aggregate_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent operating system, country, channel and city per visitor."""
    cols = ["device_operatingSystem", "geoNetwork_country", "channelGrouping", "geoNetwork_city"]
    return A.aggregate_mode(_sessions(spark, data_dir), [KEY], cols)


def aggregate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and modes per (country, channel), prefixed cc_."""
    return A.aggregate_entities(
        _sessions(spark, data_dir), ["geoNetwork_country", "channelGrouping"], ("mean", "sum"),
        factors=["device_operatingSystem"], numerics=["totals_hits", "totals_transactionRevenue"], label="cc",
    )


def aggregate_std_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of hits per visitor, 0 for a single value."""
    hits = F.col("totals_hits")
    return _sessions(spark, data_dir).groupBy(KEY).agg(
        F.count(hits).alias("n"), A.std_zero(hits).alias("totals_hits_std")
    )


def visitor_lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's span, visits, paying visits, revenue and favourite country and channel."""
    rev = F.col("totals_transactionRevenue")
    return _sessions(spark, data_dir).groupBy(KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("date").alias("active_days"),
        F.count_if(rev > 0).alias("paying_sessions"),
        F.coalesce(F.sum(rev), F.lit(0)).cast("bigint").alias("revenue_sum"),
        F.log1p(F.coalesce(F.sum(rev), F.lit(0)).cast("double")).alias("log_revenue"),
        A.mode_of(F.col("geoNetwork_country")).alias("country_mode"),
        A.mode_of(F.col("channelGrouping")).alias("channel_mode"),
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime revenue of paying visitors."""
    per_visitor = _sessions(spark, data_dir).groupBy(KEY).agg(
        F.coalesce(F.sum("totals_transactionRevenue"), F.lit(0)).alias("revenue_sum")
    ).where(F.col("revenue_sum") > 0)
    q = F.percentile_approx(F.col("revenue_sum").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return per_visitor.agg(F.count(F.lit(1)).alias("n_paying"), q.alias("q")).select(
        "n_paying", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def months_to_end(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Month bucket of each session counted back from the latest session date."""
    sessions = _sessions(spark, data_dir)
    latest = sessions.agg(F.max("date")).scalar()
    return sessions.select(KEY, "visitId", "date", bucket(F.col("date"), latest, months).alias("months_to_end"))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number (Monday = 0) of each distinct session date."""
    dates = FO.daily_counts(_sessions(spark, data_dir)).select("date")
    return dates.select("date", weekday(F.col("date")).alias("date_Dayofweek"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes and period flags of each distinct session date."""
    dates = FO.daily_counts(_sessions(spark, data_dir)).select("date")
    return dates.select("date", *calendar_cols(F.col("date")))


# Encodings of the scoring features' modal levels.

MODE_COLUMNS = ["device_operatingSystem_mode", "geoNetwork_country_mode", "channelGrouping_mode"]


def label_encode_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features' modes as codes in order of first appearance by visitor id."""
    feats = scoring_features(spark, session_table(spark, data_dir)).select(KEY, *MODE_COLUMNS)
    return EN.label_encode(feats, MODE_COLUMNS, [KEY]).select(KEY, *MODE_COLUMNS)


def dummy_encode_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features' modes as 0/1 indicator columns, first sorted level left out."""
    feats = scoring_features(spark, session_table(spark, data_dir)).select(KEY, *MODE_COLUMNS)
    return EN.dummy_encode(feats, MODE_COLUMNS)


def encode_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 2 (training), fold 1 (validation) and scoring rows encoded together."""
    sessions = session_table(spark, data_dir)
    folds = fold_features(spark, sessions).where(F.col("fold").isin(1, 2))
    train_valid = folds.select(F.when(F.col("fold") == 2, 1).otherwise(0).cast("int").alias("split"), KEY, *MODE_COLUMNS)
    scoring = scoring_features(spark, sessions).select(F.lit(-1).cast("int").alias("split"), KEY, *MODE_COLUMNS)
    rows = train_valid.unionByName(scoring)
    coded = EN.label_encode(rows, MODE_COLUMNS, [(-F.col("split")).alias("neg_split"), F.col(KEY)])
    return coded.select("split", KEY, *MODE_COLUMNS)


def order_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each scoring visitor in id text order."""
    feats = scoring_features(spark, session_table(spark, data_dir)).select(KEY)
    return EN.row_positions(feats, [KEY], "position").select(KEY, "position")


def revenue_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sessions, paying sessions, visitors and revenue per channel and country.

    The data behind the targets, tracked over time: a drop in one channel's
    paying sessions shows up here before it shows up in model errors. On the
    written clean table the month filter prunes whole partitions.
    """
    rev = F.col("totals_transactionRevenue")
    sessions = _sessions(spark, data_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    return sessions.groupBy("month", "channelGrouping", "geoNetwork_country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(rev > 0).alias("paying_sessions"),
        F.count_distinct(KEY).alias("visitors"),
        F.coalesce(F.sum(rev), F.lit(0)).cast("bigint").alias("revenue_sum"),
    )


CANDIDATE_TYPES = ("bigint", "boolean")


def screen_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from every numeric session column, with the reason to drop each or its correlation with the target."""
    numerics = [f.name for f in CLEAN_SCHEMA.fields if f.dataType.simpleString() in CANDIDATE_TYPES]
    sessions = session_table(spark, data_dir, numerics)
    rows, windows = _windows(spark, sessions)
    feats = FE.fold_features(_pruned(sessions, rows), windows, numerics=numerics)
    return SC.screen_features(feats, [c for c in feats.columns if c not in ("fold", KEY, "target")])


def feature_drift_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feature of every training fold differs from the rows to forecast."""
    sessions = session_table(spark, data_dir)
    training = write_keyed(fold_features(spark, sessions), work_path(spark, "fold_features"), ["fold"])
    scoring = write_keyed(scoring_features(spark, sessions), work_path(spark, "scoring_features"))
    folds = [row["fold"] for row in FO.fold_calendar(FO.daily_table(sessions)).select("fold").collect()]
    if not folds:
        return spark.createDataFrame([], "fold int, feature string, train_mean double, scoring_mean double, "
                                         "train_null_share double, scoring_null_share double, level_shift double")
    return SC.feature_drift(training, scoring, folds, [c for c in scoring.columns if c != KEY])
