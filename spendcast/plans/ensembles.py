"""Jobs over stored model outputs: error reports, model matrices, blends and
submission files. Each takes the Spark session and the folder holding the
oof_preds, forecasts and importances tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import ensemble as E
from spendcast.session import work_path
from spendcast.sources.exports import table_path
from spendcast.sources.predictions import (
    FORECAST_SCHEMA,
    IMPORTANCE_SCHEMA,
    OOF_SCHEMA,
    read_submissions,
    read_table,
    write_submission as write_submission_file,
)

# The base models whose predictions are stacked, in name order.
BASE_MODELS = ["gbt_base_v1", "gbt_base_v2", "gbt_calendar_v1", "gbt_dummy_v1", "gbt_recent_v1"]
# Weights of the second blend: the older base model gets 1/16, three others 5/16 each.
BLEND_WEIGHTS = {"gbt_base_v1": 1 / 16, "gbt_base_v2": 5 / 16, "gbt_recent_v1": 5 / 16, "gbt_calendar_v1": 5 / 16}


def oof_preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "oof_preds"), OOF_SCHEMA)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "forecasts"), FORECAST_SCHEMA)


def importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "importances"), IMPORTANCE_SCHEMA)


def rmse_by_fold(spark: SparkSession, data_dir: str, model: str = "gbt_base_v1") -> DataFrame:
    """One model's out-of-fold RMSE per fold and pooled."""
    return E.rmse_by_fold(oof_preds(spark, data_dir), model).select("fold", "n", "rmse")


def clipping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's pooled RMSE before and after clipping."""
    return E.clipping_effect(oof_preds(spark, data_dir)).select("model", "n", "rmse_before", "rmse_after", "gain")


def rank_base_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by pooled out-of-fold RMSE."""
    return E.rank_base_models(oof_preds(spark, data_dir)).select(
        "model", "n", "rmse", "rmse_clipped", "worst_fold", "rank"
    )


def revenue_capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of later revenue the top percents of visitors by forecast bring, to size a campaign's audience."""
    return E.revenue_capture_curve(oof_preds(spark, data_dir))


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast scores with negatives set to zero."""
    return E.clip_predictions(forecasts(spark, data_dir)).select("model", "fold", E.KEY, E.SCORE)


def average_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and visitor, the mean of the clipped fold scores."""
    return E.average_fold_predictions(forecasts(spark, data_dir)).select("model", E.KEY, E.SCORE)


def oof_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base models' out-of-fold predictions side by side, with the target."""
    return E.oof_matrix(oof_preds(spark, data_dir), BASE_MODELS).select("fold", E.KEY, *BASE_MODELS, "target")


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base models' fold-averaged forecasts side by side per visitor."""
    return E.scoring_matrix(forecasts(spark, data_dir), BASE_MODELS).select(E.KEY, *BASE_MODELS)


def assign_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded five-part hash split of the stacking rows."""
    keys = oof_preds(spark, data_dir).select("fold", E.KEY).distinct()
    return E.assign_kfold(keys).select("fold", E.KEY, "kfold")


def top_features(spark: SparkSession, data_dir: str, model: str = "gbt_base_v1", k: int = 50) -> DataFrame:
    """The k features one model uses most, with their per-fold rows."""
    return E.top_features(importances(spark, data_dir), model, k)


def blended(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    return E.blend(E.average_fold_predictions(forecasts(spark, data_dir)), weights)


def blend_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Equal-weight blend of all models' forecasts, written with its correlation report."""
    base = out_dir or work_path(spark, "blend")
    blend = blended(spark, data_dir)
    report = E.prediction_correlation(blend, E.average_fold_predictions(forecasts(spark, data_dir)))
    report.write.mode("errorifexists").parquet(f"{base}/correlation")
    write_submission_file(blend, f"{base}/submission")
    return blend


def blend_weighted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fixed-weight blend of four models' forecasts, written as a submission."""
    blend = blended(spark, data_dir, BLEND_WEIGHTS)
    write_submission_file(blend, f"{out_dir or work_path(spark, 'blend_weighted')}/submission")
    return blend


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the equal-weight blend with each model's forecast."""
    averaged = E.average_fold_predictions(forecasts(spark, data_dir))
    return E.prediction_correlation(E.blend(averaged), averaged).select("model", "n", "correlation")


def write_submission(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the equal-weight blend as a submission CSV and read it back."""
    return write_submission_file(blended(spark, data_dir), out_path or work_path(spark, "submission"))


def fit_blend_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend weights with the lowest out-of-fold error; the forecasts blended with them are written."""
    weights, n, error, equal_error = E.fit_blend_weights(oof_preds(spark, data_dir))
    blend = blended(spark, data_dir, weights)
    write_submission_file(blend, f"{out_dir or work_path(spark, 'blend_fitted')}/submission")
    return spark.createDataFrame(
        [(model, weight, n, error, equal_error) for model, weight in weights.items()],
        "model string, weight double, n bigint, blend_rmse double, equal_rmse double")


def blend_prediction_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Blend the submissions in a folder, one per model, by visitor.

    Returns each submission's rows with the visitor's blend. The blend is also
    written as a submission, beside its correlation with each model.
    """
    base = out_dir or work_path(spark, "blend_files")
    submissions = read_submissions(spark, folder)
    blend = E.blend(submissions)
    E.prediction_correlation(blend, submissions).write.mode("errorifexists").parquet(f"{base}/correlation")
    write_submission_file(blend, f"{base}/submission")
    return submissions.join(blend.withColumnRenamed(E.SCORE, "blend"), E.KEY).select("model", E.KEY, E.SCORE, "blend")
