"""Whole visits and whole visitors: sessions put together again, and cohorts followed by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import written

KEY = "fullVisitorId"
SESSION_KEY = [KEY, "visitId", "visitStartTime", "visitNumber"]
MERGED_SUMS = ["totals_hits", "totals_pageviews", "totals_timeOnSite", "totals_transactions", "totals_transactionRevenue"]


def merge_split_sessions(sessions: DataFrame, keys: Sequence[str] = SESSION_KEY,
                         sums: Sequence[str] = MERGED_SUMS) -> DataFrame:
    """One row per session: exports repeat rows, and cut sessions in two at midnight.

    Rows that are equal in every column count once. The rest are parts of the
    session whose keys they share: their counters add up, and the part with the
    earliest date (the smallest text among several) gives the channel.

    Whole rows are compared by a digest, so only the digest and the merged
    columns are shuffled. Copies meet in the tasks' own aggregation first.
    """
    digest = F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).alias("_row")
    parts = sessions.select(*keys, "date", "channelGrouping", *sums, digest).distinct()
    first = F.min(F.struct("date", F.col("channelGrouping").isNull(), "channelGrouping"))["channelGrouping"]
    return parts.groupBy(*keys).agg(
        F.min("date").alias("date"), F.count("*").alias("parts"), first.alias("channelGrouping"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums])


def cohort_lifetime_value(sessions: DataFrame, revenue: str = "totals_transactionRevenue") -> DataFrame:
    """Visitors by the month of their first session, followed month by month up to the latest session of all.

    Returns per cohort_month and months_since: visitors (the cohort's size), active and
    paying visitors of that month, revenue_sum, and value_per_visitor, the
    cohort's revenue so far over its size. Months without sessions have their row too.

    Sessions shrink to one row per visitor and month before anything is compared, so a very
    active visitor is at most one row a month. The rest works on one row per pair of months.
    """
    monthly = sessions.where(F.col("date").isNotNull()).groupBy(KEY, F.trunc("date", "month").alias("month")).agg(
        F.coalesce(F.sum(revenue), F.lit(0)).alias("spent"), (F.count_if(F.col(revenue) > 0) > 0).alias("paid"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy(KEY)))
    seen = placed.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active"), F.count_if("paid").alias("paying"), F.sum("spent").alias("revenue_sum"))
    # Every cohort has sessions in its first month, so each cohort is in `seen` with month = cohort_month.
    last = F.max("month").over(Window.partitionBy())
    grid = seen.withColumn("last", last).where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("visitors"),
        F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return grid.join(seen, ["cohort_month", "month"], "left").fillna(0, ["active", "paying", "revenue_sum"]).select(
        "cohort_month", since.cast("int").alias("months_since"), "visitors", "active", "paying",
        F.col("revenue_sum").cast("bigint").alias("revenue_sum"),
        (F.sum("revenue_sum").over(so_far) / F.col("visitors")).cast("double").alias("value_per_visitor"))


DAY_SECONDS = 86_400
VISIT_ORDER = ["visitStartTime", "visitNumber", "visitId"]


def attribute_revenue(sessions: DataFrame, revenue: str = "totals_transactionRevenue", direct: str = "Direct") -> DataFrame:
    """Credit every purchase to channels by four rules, from merged sessions.

    own: the purchase's session. last_touch: the visitor's latest session up to the
    purchase that did not come directly, or `direct` without one. first_touch: the visitor's first
    session. shared: equal parts for all sessions up to the purchase. All channels of
    the sessions are returned, those without credit with 0.

    A visitor may hold much of the table, so no task orders all their sessions. They are
    ordered within each day, and what earlier and later days add comes from one row per
    visitor and day. A session's shared credit is the sum of revenue / position over
    the purchases from it on.
    """
    spent = F.when(F.col(revenue) > 0, F.col(revenue)).otherwise(0).cast("bigint")
    day = F.coalesce(F.floor(F.col("visitStartTime") / DAY_SECONDS), F.lit(-(1 << 40))).cast("bigint")
    sessions = sessions.select(KEY, *VISIT_ORDER, "channelGrouping", spent.alias("spent"), day.alias("day"))
    buyers = sessions.where("spent > 0").select(KEY).distinct()
    visits = sessions.join(buyers, KEY, "left_semi")

    channel, at = F.struct("channelGrouping"), F.struct(*VISIT_ORDER)
    touch = F.when(~F.col("channelGrouping").eqNullSafe(direct), channel)
    all_days = Window.partitionBy(KEY).orderBy("day")
    earlier = all_days.rowsBetween(Window.unboundedPreceding, -1)
    days = visits.groupBy(KEY, "day").agg(
        F.count("*").alias("n"), F.min_by(channel, at).alias("first"), F.max_by(touch, F.when(touch.isNotNull(), at)).alias("last")
    ).select(KEY, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.first("first").over(all_days).alias("first"),
             F.last("last", ignorenulls=True).over(earlier).alias("last_before"))

    within = Window.partitionBy(KEY, "day").orderBy(*VISIT_ORDER)
    placed = visits.join(days, [KEY, "day"]).withColumns({
        "last": F.coalesce(F.last(touch, ignorenulls=True).over(within), "last_before", F.struct(F.lit(direct).alias("channelGrouping"))),
        "part": F.col("spent") / (F.col("before") + F.row_number().over(within))})
    from_here = within.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    placed = written(placed.select(KEY, "day", "channelGrouping", "spent", "first", "last", "part",
                                   F.sum("part").over(from_here).alias("same_day")), "touches")

    later = Window.partitionBy(KEY).orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    shared = placed.groupBy(KEY, "day", "channelGrouping").agg(
        F.count("*").alias("n"), F.sum("part").alias("part"), F.sum("same_day").alias("same_day")
    ).withColumn("credit", F.col("same_day") + F.col("n") * F.coalesce(F.sum("part").over(later), F.lit(0.0)))

    credits = [
        sessions.groupBy("channelGrouping").agg(F.count_if(F.col("spent") > 0).alias("purchases"), F.sum("spent").alias("own_revenue")),
        placed.groupBy("last.channelGrouping").agg(F.sum("spent").alias("last_touch_revenue")),
        placed.groupBy("first.channelGrouping").agg(F.sum("spent").alias("first_touch_revenue")),
        shared.groupBy("channelGrouping").agg(F.sum("credit").alias("shared_revenue"))]
    names = ["purchases", "own_revenue", "last_touch_revenue", "first_touch_revenue", "shared_revenue"]
    stacked = credits[0]
    for part in credits[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy("channelGrouping").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
