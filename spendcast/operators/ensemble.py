"""Combining model predictions: clipping, fold averages, model matrices, blends,
stacking folds, error metrics and feature rankings.

Predictions are always matched by key (fold and visitor, or visitor), never by
row position. Model matrices put one model per column with conditional
aggregates over a known model list, which is a pivot without the extra pass
to find the pivot values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.encode import row_positions

KEY = "fullVisitorId"
SCORE = "predictedLogRevenue"


def clip(c: Column) -> Column:
    """Negative scores become 0.0; NULL stays NULL."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip_predictions(df: DataFrame, col: str = SCORE) -> DataFrame:
    return df.withColumn(col, clip(F.col(col)))


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one of each group of rows that are copies of each other by key."""
    return df.dropDuplicates(list(keys))


def average_fold_predictions(forecasts: DataFrame, col: str = SCORE) -> DataFrame:
    """Per (model, visitor): mean over the folds of the score clipped at 0.

    Clipping comes before averaging; a NULL fold score makes the mean NULL.
    """
    score = F.col(col)
    return forecasts.groupBy("model", KEY).agg(
        F.when(F.count(score) == F.count(F.lit(1)), F.avg(clip(score))).alias(col)
    )


def model_matrix(df: DataFrame, keys: Sequence[str], models: Sequence[str], value: str,
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key of any model and one column per listed model (its value, NULL if absent)."""
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col("model") == m, F.col(value))).alias(m) for m in models], *extra
    )


def oof_matrix(oof: DataFrame, models: Sequence[str]) -> DataFrame:
    """Out-of-fold predictions side by side per (fold, visitor), with the target.

    Copies count once; target is `real` of the first model by name
    that has the key.
    """
    rows = dedupe_copies(oof, ["model", "fold", KEY])
    first_real = F.min_by(F.col("real"), F.col("model")).alias("target")
    return model_matrix(rows, ["fold", KEY], models, "pred", [first_real])


def scoring_matrix(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Fold-averaged forecasts side by side per visitor; every visitor of forecasts appears."""
    averaged = average_fold_predictions(forecasts)
    visitors = forecasts.select(KEY).distinct()
    matrix = model_matrix(averaged, [KEY], models, SCORE)
    return visitors.join(matrix, KEY, "left")


def kfold_of(seed: int, k: int, parts: Sequence[Column]) -> Column:
    """Fold number in 0..k-1 from the first 8 hex digits of md5('<seed>:<part>:...')."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % k).cast("int")


def assign_kfold(df: DataFrame, seed: int = 42, k: int = 5, keys: Sequence[str] = ("fold", KEY)) -> DataFrame:
    """Seeded hash split of the rows into k parts; stable under any partitioning."""
    return df.withColumn("kfold", kfold_of(seed, k, [F.col(c) for c in keys]))


def blend(averaged: DataFrame, weights: Mapping[str, float] | None = None, col: str = SCORE) -> DataFrame:
    """Weighted sum of the models' forecasts per visitor, in log space.

    Without weights every model present gets the same weight (a plain mean).
    The result is NULL when a used model has no forecast or a NULL one.
    """
    score = F.col(col)
    if weights is None:
        n_models = averaged.select(F.count_distinct("model")).scalar()
        return averaged.groupBy(KEY).agg(
            F.when(F.count(score) == n_models, F.avg(score)).alias(col)
        )
    used = averaged.where(F.col("model").isin(list(weights)))
    weight = F.lit(None).cast("double")
    for m, w in weights.items():
        weight = F.when(F.col("model") == m, F.lit(float(w))).otherwise(weight)
    blended = used.groupBy(KEY).agg(
        F.when(F.count(score) == len(weights), F.sum(weight * score)).alias(col)
    )
    visitors = averaged.select(KEY).distinct()
    return visitors.join(blended, KEY, "left")


def lowest_error_weights(products: np.ndarray, with_real: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """Weights w >= 0 that sum to 1 with the lowest w'Pw - 2 w'r, for the mean products P and r.

    Accelerated projected gradient steps. They end when the bound on what any
    other weights could gain is below tolerance times the error's scale.
    """
    models = len(with_real)
    weights = ahead = np.full(models, 1 / models)
    step = 1 / (2 * max(np.linalg.eigvalsh(products)[-1], np.finfo(float).tiny))
    pace = 1.0
    for _ in range(100_000):
        slope = 2 * (products @ weights - with_real)
        if slope @ weights - slope.min() <= tolerance * abs(products).max():
            break
        moved = ahead - step * 2 * (products @ ahead - with_real)
        falling = np.sort(moved)[::-1]
        excess = (np.cumsum(falling) - 1) / np.arange(1, models + 1)
        moved = np.maximum(moved - excess[np.flatnonzero(falling > excess)[-1]], 0)
        if (ahead - moved) @ (moved - weights) > 0:
            pace = 1.0
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = moved + (pace - 1) / following * (moved - weights), moved, following
    return weights


def fit_blend_weights(oof: DataFrame) -> tuple[dict[str, float], int, float | None, float | None]:
    """Blend weights with the lowest out-of-fold error: weights by model, rows used, and the RMSE with them and with equal ones.

    Negative predictions count as 0; a key counts if every model has a prediction for it. The rows
    shrink to the summed products between models in one aggregate, so only a
    table of models by models reaches the driver. Without a usable row the weights are equal.
    """
    models = [row["model"] for row in oof.select("model").distinct().orderBy("model").collect()]
    if not models:
        return {}, 0, None, None
    rows = oof_matrix(oof, models)
    sides = [clip(F.col(f"`{model}`")) for model in models] + [F.col("target")]
    usable = F.lit(True)
    for side in sides:
        usable = usable & side.isNotNull()
    pairs = [(i, j) for i in range(len(sides)) for j in range(i + 1)]
    found = rows.where(usable).agg(F.count("*"), *[F.avg(sides[i] * sides[j]) for i, j in pairs]).first()
    equal = np.full(len(models), 1 / len(models))
    if not found[0]:
        return dict(zip(models, equal.tolist())), 0, None, None
    products = np.zeros((len(sides), len(sides)))
    for (i, j), value in zip(pairs, found[1:]):
        products[i, j] = products[j, i] = value
    weights = lowest_error_weights(products[:-1, :-1], products[:-1, -1])

    def error(used: np.ndarray) -> float:
        apart = np.append(used, -1.0)
        return float(np.sqrt(max(apart @ products @ apart, 0.0)))

    return dict(zip(models, weights.tolist())), found[0], error(weights), error(equal)


def squared_error(pred: Column, real: Column) -> Column:
    return F.pow(pred - real, 2)


def rmse(pred: Column, real: Column) -> Column:
    return F.sqrt(F.avg(squared_error(pred, real)))


def scored_oof(oof: DataFrame) -> DataFrame:
    """OOF rows used for error metrics: copies once, NULL predictions skipped."""
    return dedupe_copies(oof, ["model", "fold", KEY]).where(F.col("pred").isNotNull())


def rmse_by_fold(oof: DataFrame, model: str) -> DataFrame:
    """RMSE per fold and pooled over all rows (fold NULL), with row counts."""
    rows = scored_oof(oof.where(F.col("model") == model))
    return rows.rollup("fold").agg(
        F.count(F.lit(1)).alias("n"), rmse(F.col("pred"), F.col("real")).alias("rmse")
    )


def clipping_effect(oof: DataFrame) -> DataFrame:
    """Pooled RMSE of each model before and after clipping negative predictions."""
    rows = scored_oof(oof)
    pred, real = F.col("pred"), F.col("real")
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), rmse(pred, real).alias("rmse_before"), rmse(clip(pred), real).alias("rmse_after")
    ).withColumn("gain", F.col("rmse_before") - F.col("rmse_after"))


def rank_base_models(oof: DataFrame) -> DataFrame:
    """Models ranked by pooled RMSE, with the clipped RMSE and the worst fold."""
    rows = scored_oof(oof)
    pred, real = F.col("pred"), F.col("real")
    per_fold = rows.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(squared_error(pred, real)).alias("se"),
        F.sum(squared_error(clip(pred), real)).alias("se_clipped"),
    )
    per_model = per_fold.groupBy("model").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sqrt(F.sum("se") / F.sum("n")).alias("rmse"),
        F.sqrt(F.sum("se_clipped") / F.sum("n")).alias("rmse_clipped"),
        F.max_by(F.col("fold"), F.struct(F.sqrt(F.col("se") / F.col("n")), -F.col("fold"))).cast("int").alias("worst_fold"),
    )
    return per_model.withColumn("rank", F.row_number().over(Window.orderBy("rmse", "model")).cast("int"))


def revenue_capture_curve(oof: DataFrame) -> DataFrame:
    """Share of the later revenue that the visitors with the highest predictions bring, percent by percent.

    Per model and fold, visitors are ranked by prediction (ties by id). Percent p holds the
    ranks up to p % of them; revenue_share counts it and all lower percents.

    A model's fold may hold much of the table, so ranks come from positions in one sort over
    all tasks, less where the model's fold starts.
    """
    group = ["model", "fold"]
    rows = scored_oof(oof).select(*group, KEY, "pred", "real")
    placed = row_positions(rows, [*group, F.desc("pred"), KEY], "position")
    sizes = placed.groupBy(*group).agg(F.count("*").alias("n"), F.min("position").alias("start"))
    ranked = placed.join(sizes, group).withColumn(
        "percent", F.expr("cast((100 * (position - start + 1) + n - 1) div n AS int)"))
    percents = ranked.groupBy(*group, "percent").agg(
        F.count("*").alias("visitors"), F.count_if(F.col("real") > 0).alias("buyers"), F.avg("pred").alias("mean_pred"),
        F.avg("real").alias("mean_real"), F.sum(F.expm1("real")).alias("revenue"))
    by_percent = Window.partitionBy(*group).orderBy("percent")
    total = F.sum("revenue").over(by_percent.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    so_far = F.sum("revenue").over(by_percent.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return percents.withColumn("revenue_share", F.try_divide(so_far, total))


def pearson(x: Column, y: Column) -> Column:
    """Sample covariance over the product of sample deviations; NULL, never an
    error, for fewer than two pairs or a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def prediction_correlation(blended: DataFrame, averaged: DataFrame, col: str = SCORE) -> DataFrame:
    """Pearson correlation of the blend with each model's forecast, over complete pairs."""
    b = blended.select(KEY, F.col(col).alias("_blend"))
    pairs = averaged.join(b, KEY, "left")
    both = F.col(col).isNotNull() & F.col("_blend").isNotNull()
    x, y = F.when(both, F.col("_blend")), F.when(both, F.col(col))
    return pairs.groupBy("model").agg(F.count_if(both).alias("n"), pearson(x, y).alias("correlation"))


def top_features(importances: DataFrame, model: str, k: int = 50, folds: Sequence[int] = (1, 2, 3, 4, 5),
                 measure: str = "splits") -> DataFrame:
    """Features with the highest mean importance over the folds, with their per-fold rows.

    A fold without a row counts 0. Ties go to the smaller feature name.
    """
    rows = dedupe_copies(importances.where(F.col("model") == model), ["model", "fold", "feature"])
    in_folds = F.col("fold").isin(list(folds))
    means = rows.groupBy("feature").agg(
        (F.coalesce(F.sum(F.when(in_folds, F.col(measure))), F.lit(0)) / F.lit(len(folds))).alias(f"mean_{measure}")
    )
    ranked = means.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(f"mean_{measure}"), F.asc("feature"))).cast("int")
    ).where(F.col("rank") <= k)
    return rows.join(F.broadcast(ranked), "feature").select(
        "feature", "fold", "splits", "gain", f"mean_{measure}", "rank"
    )


def format_score(c: Column, decimals: int = 8) -> Column:
    """Fixed-point text of the exact value of a double: no exponent, ties to the even last digit, NULL stays NULL.

    Spark's own formatting rounds the shortest text of the double instead, which is wrong near ties.
    """
    @F.pandas_udf("string")
    def fixed(scores: pd.Series) -> pd.Series:
        return scores.map(lambda score: f"{score + 0.0:.{decimals}f}", na_action="ignore")

    return fixed(c)
