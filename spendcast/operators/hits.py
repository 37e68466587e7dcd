"""Visitor features from the page hits inside each session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.json_cells import END
from spendcast.operators.features import IN_USED, KEY, fold_measures, tag_fold_rows

HIT = "struct<isInteraction: string, page: struct<pagePath: string>, eCommerceAction: struct<action_type: string>>"
ACTIONS = {"detail_views": "2", "basket_adds": "3", "checkouts": "5", "purchases": "6"}  # codes of the shop steps


def hit_summaries(sessions: DataFrame, hits: str = "hits") -> DataFrame:
    """One row per session with what its hits cell holds: counts, its different page paths and the first hit's path.

    A cell that is not exactly one JSON array of objects is unread and counts no hits. Of each
    hit only the three fields that the features need are parsed.
    """
    cell = F.from_json(
        F.concat(F.lit("["), hits, F.lit(f',[{{"isInteraction":"{END}"}}]]')), f"array<array<{HIT}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = sessions.withColumn("_cell", F.explode(F.array(cell)))
    read = F.coalesce((F.size("_cell") == 2) & (F.get(F.get("_cell", F.lit(1)), F.lit(0))["isInteraction"] == END)
                      & F.forall(F.get("_cell", F.lit(0)), lambda hit: hit.isNotNull()), F.lit(False))
    parsed = parsed.withColumn("_hits", F.when(read, F.get("_cell", F.lit(0))))

    def counted(field: str, value: str) -> Column:
        return F.coalesce(F.size(F.filter(f"_hits.{field}", lambda found: found == value)), F.lit(0))

    paths = F.array_distinct(F.array_compact(F.col("_hits.page.pagePath")))
    return parsed.select(
        KEY, "date", F.col("_hits").isNull().alias("unread"), F.coalesce(F.size("_hits"), F.lit(0)).alias("hits_read"),
        counted("isInteraction", "true").alias("interactions"),
        *[counted("eCommerceAction.action_type", code).alias(name) for name, code in ACTIONS.items()],
        paths.alias("paths"), F.get("_hits", F.lit(0))["page"]["pagePath"].alias("landing"))


def hit_features(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """Hit counts, different pages and the most frequent landing page per fold and cohort visitor.

    Paths are counted per visitor and path before they meet, so a visitor with a large share
    of the sessions is spread over their paths.
    """
    counts = ["hits_read", "interactions", *ACTIONS]
    totals = fold_measures(summaries, windows, [
        F.count_if(F.col(IN_USED) & F.col("unread")).alias("unread_sessions"),
        *[F.sum(F.when(F.col(IN_USED), F.col(c)).otherwise(0)).cast("bigint").alias(c) for c in counts]], with_target=False)
    used = tag_fold_rows(summaries, windows, with_target=False)
    seen = used.select("fold", KEY, "landing", F.explode("paths").alias("path")).groupBy("fold", KEY, "path").agg(
        F.count_if(F.col("path") == F.col("landing")).alias("landings"))
    pages = seen.groupBy("fold", KEY).agg(
        F.count("*").alias("distinct_pages"),
        F.min(F.when(F.col("landings") > 0, F.struct(-F.col("landings"), "path")))["path"].alias("landing_page_mode"))
    return totals.join(pages, ["fold", KEY], "left").fillna(0, ["distinct_pages"])
