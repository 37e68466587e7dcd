"""Reports on feature tables: which features to keep, and how they shift between folds.

Feature columns are turned into rows first, so that one grouped aggregate
covers all of them, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.ensemble import pearson

# Parts of names that mark features made from identifiers and clocks.
IDENTIFIERS = ["visitNumber", "fullVisitorId", "visitId", "visitStartTime"]


def feature_rows(features: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and feature: the kept columns, feature, value (exact, as text) and number (NULL for text)."""
    types = dict(features.dtypes)
    cells = [F.struct(
        F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"),
        (F.lit(None) if types[name] == "string" else F.col(name)).cast("double").alias("number")) for name in names]
    return features.select(*keep, F.explode(F.array(*cells)).alias("_cell")).select(*keep, "_cell.*")


def screen_features(features: DataFrame, names: Sequence[str], target: str = "target",
                    banned: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Per fold and feature, why a model should not use it, or how it goes with the target.

    dropped_for is 'name' if the name contains a banned part, else 'constant'
    if the fold holds a single value (NULL counts as one), else NULL.
    target_correlation is that of kept numeric features over the visitors that
    have them; NULL for fewer than two of them or if either side is constant.
    """
    rows = feature_rows(features, names, ["fold", target])
    seen = F.col("number").isNotNull()
    on = F.when(seen, F.col(target))
    spread = (F.min("number") < F.max("number")) & (F.min(on) < F.max(on))
    constant = (F.count("value") == 0) | ((F.count("value") == F.count("*")) & (F.min("value") == F.max("value")))
    by_name = F.lit(False)
    for part in banned:
        by_name = by_name | F.contains(F.col("feature"), F.lit(part))
    return rows.groupBy("fold", "feature").agg(
        constant.alias("_constant"), F.when(spread, pearson(F.col("number"), on)).alias("_correlation"),
    ).withColumn("dropped_for", F.when(by_name, "name").when(F.col("_constant"), "constant")).select(
        "fold", "feature", "dropped_for", F.when(F.col("dropped_for").isNull(), F.col("_correlation")).alias("target_correlation"))


def feature_drift(training: DataFrame, scoring: DataFrame, folds: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Per fold and feature, how its training rows differ from the rows to score.

    Means and shares of missing values of either side, and for text features
    level_shift: half the summed differences between the levels' shares (NULL
    is a level), from 0 for equal mixes to 1 for nothing in common. A side
    without rows gives NULL. folds lists the folds to report.
    """
    types = dict(scoring.dtypes)
    texts = [name for name in names if types[name] == "string"]

    def summary(rows: DataFrame, keys: list[str], side: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.avg("number").alias(f"{side}_mean"), (F.count_if(F.col("value").isNull()) / F.count("*")).alias(f"{side}_null_share"))

    def shares(table: DataFrame, keys: list[str], sign: int) -> DataFrame:
        counts = feature_rows(table, texts, keys).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))
        sizes = table.groupBy(*keys).agg(F.count("*").alias("size")) if keys else table.agg(F.count("*").alias("size"))
        joined = counts.join(sizes, keys) if keys else counts.withColumn("size", sizes.scalar())
        return joined.withColumn("share", sign * F.col("n") / F.col("size"))

    def each(values: Sequence) -> Column:
        return F.explode(F.array(*[F.lit(value) for value in values]))

    grid = training.sparkSession.range(1).select(each(folds).alias("fold")).select("fold", each(names).alias("feature"))
    train = summary(feature_rows(training, names, ["fold"]), ["fold", "feature"], "train")
    score = summary(feature_rows(scoring, names, []), ["feature"], "scoring")
    columns = ["fold", "feature", "value", "share"]
    scored = shares(scoring, [], -1).withColumn("fold", each(folds)).select(*columns)
    shift = shares(training, ["fold"], 1).select(*columns).unionByName(scored).groupBy("fold", "feature", "value").agg(
        F.abs(F.sum("share")).alias("apart")).groupBy("fold", "feature").agg((F.sum("apart") / 2).alias("level_shift"))
    both = F.col("train_null_share").isNotNull() & F.col("scoring_null_share").isNotNull()
    return grid.join(train, ["fold", "feature"], "left").join(score, "feature", "left").join(
        shift, ["fold", "feature"], "left").select(
        "fold", "feature", "train_mean", "scoring_mean", "train_null_share", "scoring_null_share",
        F.when(both, F.col("level_shift")).alias("level_shift"))
