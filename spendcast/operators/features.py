"""Per-visitor feature rows for every fold in one pass.

A session row is tagged with each fold whose used span (history start to
feature end) or target window holds its date, by a range join against the
broadcast fold table. One `groupBy(fold, visitor)` then computes every
feature and the target with conditional aggregates:

* used rows: dated from history_start to feature_end. Inside a cohort
  visitor's group these are exactly the window sessions plus the earlier
  history, because all window rows lie on or after first_seen;
* cohort: groups with at least one row inside the feature window itself;
* target: ln(1 + revenue summed over the target window), 0 without sessions.

This replaces a chain of distinct, semi join, several group passes and outer
joins with one shuffle keyed by (fold, visitor).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendcast.functions.dates import day_of_week, months_to_end
from spendcast.operators.aggregate import mode_aggs, numeric_aggs

KEY = "fullVisitorId"
REVENUE = "totals_transactionRevenue"

# Numeric session columns summarised per visitor (flags count as 1/0), and the
# categorical ones summarised by their most frequent level.
FEATURE_NUMERICS = [
    "totals_hits",
    "totals_pageviews",
    "totals_bounces",
    "totals_newVisits",
    "totals_timeOnSite",
    "totals_sessionQualityDim",
    "totals_transactions",
    "totals_transactionRevenue",
    "totals_totalTransactionRevenue",
    "trafficSource_adwordsClickInfo_page",
    "customDimensions_index",
    "device_isMobile",
    "trafficSource_isTrueDirect",
    "trafficSource_adwordsClickInfo_isVideoAd",
]
FEATURE_FACTORS = ["device_operatingSystem", "geoNetwork_country", "channelGrouping"]
FEATURE_STATS = ("mean", "sum")

# Names of the per-row fold flags added by tag_fold_rows.
IN_WINDOW = "_in_window"
IN_USED = "_in_used"
IN_TARGET = "_in_target"


def tag_fold_rows(sessions: DataFrame, windows: DataFrame, with_target: bool = True) -> DataFrame:
    """Sessions joined to every fold whose used span or target window holds them.

    `windows` must carry fold, feature_start, feature_end, target_start,
    target_end, history_start and last_seen; it has one row per fold and is
    broadcast, so session rows are never shuffled for the join.
    """
    w = F.broadcast(windows).alias("w")
    s = sessions.alias("s")
    used = F.col("s.date").between(F.col("w.history_start"), F.col("w.feature_end"))
    window = F.col("s.date").between(F.col("w.feature_start"), F.col("w.feature_end"))
    target = F.col("s.date").between(F.col("w.target_start"), F.col("w.target_end"))
    cond = (used | target) if with_target else used
    return s.join(w, cond, "inner").select(
        "s.*",
        F.col("w.fold").alias("fold"),
        F.col("w.last_seen").alias("_anchor"),
        window.alias("_in_window"),
        used.alias("_in_used"),
        target.alias("_in_target"),
    )


def core_feature_aggs(tagged: DataFrame, numerics: Sequence[str] = FEATURE_NUMERICS,
                      factors: Sequence[str] = FEATURE_FACTORS, stats: Sequence[str] = FEATURE_STATS) -> list[Column]:
    """Statistics, modes, num_visits, recency and frequency over used rows."""
    used_date = F.when(F.col(IN_USED), F.col("date"))
    return [
        *numeric_aggs(tagged, numerics, stats, condition=F.col(IN_USED)),
        *mode_aggs(factors, condition=F.col(IN_USED)),
        F.max(F.when(F.col(IN_USED), F.col("visitNumber"))).alias("num_visits"),
        F.datediff(F.max(F.col("_anchor")), F.max(used_date)).cast("int").alias("recency"),
        F.count(used_date).alias("frequency"),
    ]


def target_agg(revenue: str = REVENUE) -> Column:
    """ln(1 + target-window revenue); 0 for a visitor without target sessions."""
    return F.coalesce(F.log1p(F.sum(F.when(F.col(IN_TARGET), F.col(revenue)))), F.lit(0.0)).alias("target")


def cohort_filter() -> Column:
    return F.count_if(F.col(IN_WINDOW)) > 0


def fold_features(sessions: DataFrame, windows: DataFrame, with_target: bool = True,
                  extra_aggs: Sequence[Column] = (), numerics: Sequence[str] = FEATURE_NUMERICS,
                  factors: Sequence[str] = FEATURE_FACTORS, stats: Sequence[str] = FEATURE_STATS) -> DataFrame:
    """One feature row per fold and cohort visitor (and a target when asked)."""
    tagged = tag_fold_rows(sessions, windows, with_target)
    aggs = [*core_feature_aggs(tagged, numerics, factors, stats), *extra_aggs]
    if with_target:
        aggs.append(target_agg())
    grouped = tagged.groupBy("fold", KEY).agg(*aggs, cohort_filter().alias("_cohort"))
    return grouped.where("_cohort").drop("_cohort")


def fold_measures(sessions: DataFrame, windows: DataFrame, aggs: Sequence[Column],
                  cohort_only: bool = True, with_target: bool = True) -> DataFrame:
    """Any per (fold, visitor) measures over the tagged rows, cohort visitors by default."""
    tagged = tag_fold_rows(sessions, windows, with_target)
    grouped = tagged.groupBy("fold", KEY).agg(*aggs, cohort_filter().alias("_cohort"))
    if cohort_only:
        grouped = grouped.where("_cohort")
    return grouped.drop("_cohort")


def paying_visits_agg(revenue: str = REVENUE) -> Column:
    """Used rows with revenue above 0; NULL rather than 0 for visitors without."""
    return F.nullif(F.count_if(F.col(IN_USED) & (F.col(revenue) > 0)), F.lit(0)).cast("bigint").alias("num_paying_visits")


def modal_weekday_agg() -> Column:
    """Most frequent weekday (Monday = 0) of used rows, ties to the smallest."""
    return F.mode(F.when(F.col(IN_USED), day_of_week(F.col("date"))), deterministic=True).cast("int").alias(
        "date_Dayofweek_mode"
    )


def trailing_month_aggs(months: int = 3, sums: Sequence[str] = ("totals_hits", "totals_pageviews"),
                        means: Sequence[str] = ("totals_hits",)) -> list[Column]:
    """m<k>_ aggregates over used rows at most k months before the window's last date.

    Buckets are cumulative (bucket <= k). A visitor with no row in the span
    gets NULL in all m<k>_ columns; otherwise a sum of only NULL values is 0.
    """
    bucket = months_to_end(F.col("date"), F.col("_anchor"), months)
    out = []
    for k in range(1, months + 1):
        inside = F.col(IN_USED) & bucket.isNotNull() & (bucket <= k)
        present = F.count_if(inside) > 0
        for name in dict.fromkeys([*sums, *means]):
            if name in sums:
                out.append(
                    F.when(present, F.coalesce(F.sum(F.when(inside, F.col(name))), F.lit(0))).cast("bigint")
                    .alias(f"m{k}_{name}_sum")
                )
            if name in means:
                out.append(F.avg(F.when(inside, F.col(name))).alias(f"m{k}_{name}_mean"))
    return out


def target_window_rows(sessions: DataFrame, windows: DataFrame) -> DataFrame:
    """Per (fold, visitor) with a target-window session: revenue sum and target."""
    w = F.broadcast(windows).alias("w")
    s = sessions.alias("s")
    cond = F.col("s.date").between(F.col("w.target_start"), F.col("w.target_end"))
    joined = s.join(w, cond, "inner")
    return joined.groupBy(F.col("w.fold").alias("fold"), F.col(f"s.{KEY}").alias(KEY)).agg(
        F.coalesce(F.sum(F.col(f"s.{REVENUE}")), F.lit(0)).cast("bigint").alias("revenue_sum")
    ).withColumn("target", F.log1p(F.col("revenue_sum").cast("double")))


def cohort_ids(sessions: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct (fold, visitor) with a session inside the fold's feature window."""
    w = F.broadcast(windows).alias("w")
    s = sessions.alias("s")
    cond = F.col("s.date").between(F.col("w.feature_start"), F.col("w.feature_end"))
    return s.join(w, cond, "inner").select(F.col("w.fold").alias("fold"), F.col(f"s.{KEY}").alias(KEY)).distinct()


def cohort_history(sessions: DataFrame, windows: DataFrame) -> DataFrame:
    """Earlier session rows of each fold's cohort, from history_start up to first_seen.

    A semi join against the cohort keeps the rows themselves; adaptive
    execution splits a very large visitor's partition if one exists.
    """
    w = F.broadcast(windows).alias("w")
    s = sessions.alias("s")
    cond = (F.col("s.date") >= F.col("w.history_start")) & (F.col("s.date") < F.col("w.first_seen"))
    earlier = s.join(w, cond, "inner").select("s.*", F.col("w.fold").alias("fold"))
    return earlier.join(cohort_ids(sessions, windows), ["fold", KEY], "left_semi")


def join_feature_blocks(left: DataFrame, blocks: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join blocks that hold at most one row per key; rows never multiply."""
    out = left
    for block in blocks:
        out = out.join(block, list(keys), "left")
    return out


# Features from totals that can be added up in any order.

TOTALS_KEY = [KEY, "date", *FEATURE_FACTORS]


def session_totals(sessions: DataFrame, numerics: Sequence[str] = FEATURE_NUMERICS) -> DataFrame:
    """Sessions added up by visitor, day and levels: everything that the features need, as sums, counts and maxima."""
    types = dict(sessions.dtypes)
    values = {c: F.col(c).cast("int") if types[c] == "boolean" else F.col(c) for c in numerics}
    return sessions.groupBy(*TOTALS_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.max("visitNumber").alias("visitNumber"),
        *[F.sum(value).cast("bigint").alias(f"{c}_sum") for c, value in values.items()],
        *[F.count(value).alias(f"{c}_count") for c, value in values.items()])


def features_from_totals(totals: DataFrame, window: Row, history_months: int,
                         numerics: Sequence[str] = FEATURE_NUMERICS) -> DataFrame:
    """The rows of fold_features for one fold, from session_totals instead of sessions.

    The first and last date seen in the feature window, on which history and
    recency hang, come from the totals as well.
    """
    in_window = F.col("date").between(F.lit(window["feature_start"]), F.lit(window["feature_end"]))
    seen = totals.where(in_window).agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if seen["first"] is None:
        seen = {"first": window["feature_start"], "last": window["feature_end"]}
    history_start = F.add_months(F.lit(seen["first"]), -history_months)
    tagged = totals.withColumns({
        IN_WINDOW: in_window, IN_USED: F.col("date").between(history_start, F.lit(window["feature_end"])),
        IN_TARGET: F.col("date").between(F.lit(window["target_start"]), F.lit(window["target_end"]))})
    used = tagged.where(IN_USED)

    def added(name: str) -> Column:
        return F.sum(F.when(F.col(IN_USED), F.col(name)))

    stats = []
    for c in numerics:
        stats += [F.try_divide(added(f"{c}_sum"), added(f"{c}_count")).alias(f"{c}_mean"),
                  F.coalesce(added(f"{c}_sum"), F.lit(0)).cast("bigint").alias(f"{c}_sum")]
    revenue = F.sum(F.when(F.col(IN_TARGET), F.col(f"{REVENUE}_sum")))
    measures = tagged.groupBy(KEY).agg(
        *stats, F.max(F.when(F.col(IN_USED), F.col("visitNumber"))).alias("num_visits"),
        F.datediff(F.lit(seen["last"]), F.max(F.when(F.col(IN_USED), F.col("date")))).cast("int").alias("recency"),
        added("rows").cast("bigint").alias("frequency"), F.coalesce(F.log1p(revenue), F.lit(0.0)).alias("target"),
        F.bool_or(IN_WINDOW).alias("_cohort")).where("_cohort").drop("_cohort")

    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in FEATURE_FACTORS]))
    counts = used.select(KEY, "rows", levels.alias("_l")).where("_l.level IS NOT NULL").groupBy(
        KEY, "_l.factor", "_l.level").agg(F.sum("rows").alias("n"))
    modes = counts.groupBy(KEY).agg(*[
        F.min(F.when(F.col("factor") == c, F.struct(-F.col("n"), "level")))["level"].alias(f"{c}_mode") for c in FEATURE_FACTORS])
    joined = measures.join(modes, KEY, "left").withColumn("fold", F.lit(window["fold"]).cast("int"))
    names = [f"{c}_{stat}" for c in numerics for stat in FEATURE_STATS] + [f"{c}_mode" for c in FEATURE_FACTORS]
    return joined.select("fold", KEY, *names, "num_visits", "recency", "frequency", "target")
