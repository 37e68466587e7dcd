"""Model jobs: walk-forward boosted trees on the fold features, stacking of base
model predictions, and the whole forecast from raw exports to a written blend.

Training tables are one row per visitor and fold, far smaller than the
session data they summarise; they are written once and read back, so each fit
starts from a short, cached lineage. Only fitted models, chosen round counts
and error metrics reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import encode as EN
from spendcast.operators import ensemble as E
from spendcast.operators import model as M
from spendcast.plans import ensembles as PE
from spendcast.plans import features as PF
from spendcast.plans import sessions as PS
from spendcast.session import checkpoint_root, work_path
from spendcast.sources.clean_table import reload_clean_sessions
from spendcast.sources.predictions import write_submission

KEY = "fullVisitorId"
NON_FEATURES = {"fold", KEY, "target", "split"}
MODES = PF.MODE_COLUMNS


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def side_by_side(fit: Callable, parts: Iterable[int]) -> list:
    """Results of independent fits, whose small jobs share the cluster."""
    parts = list(parts)
    with ThreadPoolExecutor(len(parts)) as pool:
        return list(pool.map(fit, parts))


@dataclass
class WalkForward:
    oof: DataFrame
    scores: DataFrame
    importances: DataFrame
    best_rounds: dict[int, int]


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in NON_FEATURES]


def encoded_splits(train: DataFrame, valid: DataFrame, scoring: DataFrame | None) -> DataFrame:
    """Training (1), validation (0) and scoring (-1) rows with the modes coded together."""
    parts = [train.withColumn("split", F.lit(1)), valid.withColumn("split", F.lit(0))]
    if scoring is not None:
        parts.append(scoring.withColumn("split", F.lit(-1)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    coded = EN.label_encode(rows, MODES, [(-F.col("split")).alias("neg_split"), F.col(KEY)])
    return coded.checkpoint(eager=True)


def fit_fold(folds: DataFrame, train_fold: int, valid_fold: int, scoring: DataFrame | None,
             spec: M.BoostSpec = M.BoostSpec()):
    """Train on one fold, stop early on the next newer one; return the fitted trees and coded rows."""
    train = folds.where(F.col("fold") == train_fold)
    valid = folds.where(F.col("fold") == valid_fold)
    coded = encoded_splits(train, valid, scoring)
    names = feature_columns(folds.drop("fold"))
    fitted = M.fit_early_stopped(coded.where("split = 1"), coded.where("split = 0"), names, "target", spec)
    return fitted, coded


def walk_forward(folds: DataFrame, scoring: DataFrame | None, n_models: int = 5,
                 spec: M.BoostSpec = M.BoostSpec()) -> WalkForward:
    """Model k trains on fold k+1 and validates on fold k, for k = 1..n_models."""

    def fit(k: int):
        fitted, coded = fit_fold(folds, k + 1, k, scoring, spec)
        return fitted, coded, M.split_importances(fitted)

    fits = side_by_side(fit, range(1, n_models + 1))
    oofs, scores, imps, rounds = [], [], [], {}
    for k, (fitted, coded, importances) in enumerate(fits, start=1):
        rounds[k] = fitted.best_round
        fold = F.lit(k).cast("int")
        oofs.append(M.predict(fitted, coded.where("split = 0"), [KEY, F.col("target").alias("real")]).withColumn("fold", fold))
        if scoring is not None:
            scores.append(M.predict(fitted, coded.where("split = -1"), [KEY]).withColumn("fold", fold))
        imps.append(importances.withColumn("fold", fold))
    return WalkForward(
        oof=union(oofs).select("fold", KEY, "pred", "real"),
        scores=union(scores).select("fold", KEY, F.col("pred").alias(E.SCORE)) if scores else None,
        importances=union(imps).select("fold", "feature", "splits", "gain"),
        best_rounds=rounds,
    )


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    folds = PF.build_fold_features(spark, data_dir)
    scoring = PF.build_scoring_features(spark, data_dir)
    return folds, scoring


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 2 trains, fold 1 stops the rounds; unclipped predictions for fold 1."""
    folds = PF.build_fold_features(spark, data_dir)
    fitted, coded = fit_fold(folds, 2, 1, None)
    preds = M.predict(fitted, coded.where("split = 0"), [KEY, F.col("target").alias("real")])
    return preds.select(KEY, "pred", "real", F.lit(fitted.best_round).cast("int").alias("best_round"))


def backtest(folds: DataFrame, replayed: Iterable[int] = (1, 2, 3), spec: M.BoostSpec = M.BoostSpec()) -> DataFrame | None:
    """Forecasts of past folds by models that only saw what was known on their day.

    Fold k is forecast by a model trained on fold k + 3 and stopped on fold k + 2, whose target windows
    both close before fold k's feature window does. Folds that lack one of the three are left out;
    None if all are. train_mean is the mean target of the training fold, the plainest forecast.
    """
    means = {row["fold"]: row["mean"] for row in folds.groupBy("fold").agg(F.avg("target").alias("mean")).collect()}
    replayed = [k for k in replayed if {k, k + 2, k + 3} <= means.keys()]
    if not replayed:
        return None

    def fit(k: int) -> DataFrame:
        fitted, coded = fit_fold(folds, k + 3, k + 2, folds.where(F.col("fold") == k), spec)
        scored = M.predict(fitted, coded.where("split = -1"), ["fold", KEY, F.col("target").alias("real")])
        return scored.withColumns({"pred": E.clip(F.col("pred")), "train_mean": F.lit(means[k + 3])})

    return union(side_by_side(fit, replayed))


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """RMSE of a backtest per fold and pooled (fold NULL), beside always forecasting 0 and the training mean."""
    real = F.col("real")
    return forecasts.rollup("fold").agg(
        F.count("*").alias("n"), E.rmse(F.col("pred"), real).alias("rmse"), E.rmse(F.lit(0.0), real).alias("rmse_of_zero"),
        E.rmse(F.col("train_mean"), real).alias("rmse_of_train_mean"))


def backtest_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the forecasts of folds 1 to 3 as they could have been made; rows and error report are written."""
    base = out_dir or work_path(spark, "backtest")
    forecasts = backtest(PF.build_fold_features(spark, data_dir))
    if forecasts is None:
        forecasts = spark.createDataFrame([], f"fold int, {KEY} string, real double, pred double, train_mean double")
    forecasts = _write_back(forecasts, f"{base}/forecasts")
    _write_back(backtest_errors(forecasts), f"{base}/rmse")
    return forecasts.select("fold", KEY, "pred", "real")


def _write_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def walk_forward_oof(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold predictions of the five walk-forward models, written with fold and id."""
    base = out_dir or work_path(spark, "walk_forward")
    wf = walk_forward(PF.build_fold_features(spark, data_dir), None)
    return _write_back(wf.oof, f"{base}/oof")


def feature_importances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split counts and gains of each walk-forward model's features, written as a table."""
    base = out_dir or work_path(spark, "walk_forward")
    wf = walk_forward(PF.build_fold_features(spark, data_dir), None)
    return _write_back(wf.importances, f"{base}/importances")


def train_and_score(folds: DataFrame, scoring: DataFrame, base: str, spec: M.BoostSpec = M.BoostSpec()) -> dict:
    """Walk forward, then write OOF rows, RMSE report, importances and submission."""
    wf = walk_forward(folds, scoring, spec=spec)
    oof = _write_back(wf.oof, f"{base}/oof")
    report = E.rmse_by_fold(oof.withColumn("model", F.lit("walk_forward")), "walk_forward")
    _write_back(report, f"{base}/rmse")
    _write_back(wf.importances, f"{base}/importances")
    scores = _write_back(wf.scores, f"{base}/fold_scores")
    averaged = scores.groupBy(KEY).agg(F.avg(E.clip(F.col(E.SCORE))).alias(E.SCORE))
    submission = write_submission(averaged, f"{base}/submission")
    return {"oof": oof, "scores": scores, "averaged": averaged, "submission": submission, "rounds": wf.best_rounds}


def walk_forward_train_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five walk-forward models; each scoring visitor's mean clipped forecast."""
    folds, scoring = _features(spark, data_dir)
    out = train_and_score(folds, scoring, out_dir or work_path(spark, "walk_forward"))
    return out["averaged"]


# Stacking of base model predictions.

def stacking_rows(oof: DataFrame, models=PE.BASE_MODELS) -> tuple[DataFrame, list[str]]:
    """OOF matrix with kfold parts; model columns with one non-null value are left out."""
    from spendcast.operators.clean import constant_columns

    matrix = E.assign_kfold(E.oof_matrix(oof, models))
    constant = constant_columns(matrix.select(*models), null_counts=False)
    inputs = [m for m in models if m not in constant]
    return matrix, inputs


def stack_on(matrix: DataFrame, scoring: DataFrame, inputs: list[str], k: int = 5,
             spec: M.BoostSpec = M.BoostSpec()):
    """One second-level model per held-out kfold part.

    Returns the out-of-fold predictions (each row scored by the model that did
    not train on its part) and the mean clipped forecast of the k models.
    """

    def fit(part: int):
        held_out = F.col("kfold") == part
        return M.fit_early_stopped(matrix.where(~held_out), matrix.where(held_out), inputs, "target", spec)

    fits = side_by_side(fit, range(k))
    oofs = [M.predict(f, matrix.where(F.col("kfold") == p), ["fold", KEY, "kfold", F.col("target").alias("real")])
            for p, f in enumerate(fits)]
    scores = [M.predict(f, scoring, [KEY]) for f in fits]
    stacked_oof = union(oofs).select("fold", KEY, "kfold", "pred", "real")
    stacked_scores = union(scores).groupBy(KEY).agg(F.avg(E.clip(F.col("pred"))).alias(E.SCORE))
    return stacked_oof, stacked_scores


def stack(oof: DataFrame, forecasts: DataFrame, k: int = 5, spec: M.BoostSpec = M.BoostSpec()):
    """Second-level trees on the base models' OOF predictions."""
    checkpoint_root(oof.sparkSession)
    matrix, inputs = stacking_rows(oof)
    matrix = matrix.checkpoint(eager=True)
    scoring = E.scoring_matrix(forecasts, PE.BASE_MODELS).checkpoint(eager=True)
    return stack_on(matrix, scoring, inputs, k, spec)


def stacked_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-level out-of-fold predictions, one per stacking row."""
    stacked_oof, _ = stack(PE.oof_preds(spark, data_dir), PE.forecasts(spark, data_dir))
    return _write_back(stacked_oof, work_path(spark, "stacked_oof"))


def stack_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stacked forecast per visitor; writes the OOF RMSE report and the submission."""
    base = out_dir or work_path(spark, "stacking")
    stacked_oof, stacked_scores = stack(PE.oof_preds(spark, data_dir), PE.forecasts(spark, data_dir))
    oof = _write_back(stacked_oof, f"{base}/oof")
    _write_back(E.clipping_effect(oof.withColumn("model", F.lit("stacked"))), f"{base}/rmse")
    scores = _write_back(stacked_scores, f"{base}/scores")
    write_submission(scores, f"{base}/submission")
    return scores


# The whole forecast.

VARIANTS = {
    "gbt_base": lambda cols: cols,
    "gbt_means": lambda cols: [c for c in cols if not c.endswith("_sum")],
}


def forecast_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the exports, build folds, train base models, stack them and blend.

    Two base model variants (all features; means without sums) are trained
    walking forward; their OOF predictions feed the stacking model and their
    fold-averaged forecasts the equal-weight blend, which is written.
    """
    base = out_dir or work_path(spark, "forecast")
    PS.prepare_and_write(PS.exports_in(spark, data_dir), f"{base}/clean", f"{base}/quarantine", f"{base}/stage")
    sessions = reload_clean_sessions(spark, f"{base}/clean")
    folds = PF.write_keyed(PF.fold_features(spark, sessions), f"{base}/fold_features", ["fold"])
    scoring = PF.write_keyed(PF.scoring_features(spark, sessions), f"{base}/scoring_features")
    oofs, fold_scores = [], []
    for name, pick in VARIANTS.items():
        keep = pick(feature_columns(folds))
        out = train_and_score(folds.select("fold", KEY, "target", *keep), scoring.select(KEY, *keep), f"{base}/{name}")
        oofs.append(out["oof"].withColumn("model", F.lit(name)))
        fold_scores.append(out["scores"].withColumn("model", F.lit(name)))
    oof = oofs[0].unionByName(oofs[1])
    scores = fold_scores[0].unionByName(fold_scores[1])
    stacked_oof, stacked = stack_variants(oof, scores, list(VARIANTS))
    _write_back(stacked_oof, f"{base}/stacked_oof")
    write_submission(stacked, f"{base}/stacked_submission")
    blend = E.blend(E.average_fold_predictions(scores))
    return write_submission(blend, f"{base}/blend_submission")


def stack_variants(oof: DataFrame, scores: DataFrame, models: list[str], k: int = 5,
                   spec: M.BoostSpec = M.BoostSpec()):
    """Second-level trees on this run's own base model variants."""
    matrix = E.assign_kfold(E.oof_matrix(oof, models)).checkpoint(eager=True)
    scoring = E.scoring_matrix(scores, models).checkpoint(eager=True)
    return stack_on(matrix, scoring, models, k, spec)
