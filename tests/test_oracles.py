"""Each job against its reference SQL, on the sf0.01 tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from spendcast.plans import ensembles, features, sessions
from spendcast.plans.oracles import oracle_queries

from .compare import assert_same, duckdb_over

JOBS = {
    "prepare_sessions": sessions.prepare_sessions,
    "fill_missing_values": sessions.fill_missing_values,
    "cast_counters": sessions.cast_counters,
    "flags_to_factors": sessions.flags_to_factors,
    "union_exports": sessions.union_exports,
    "parse_session_date": sessions.parse_session_date,
    "join_feature_blocks": features.join_feature_blocks,
    "quarantine_bad_sessions": sessions.quarantine_bad_sessions,
    "non_returning_visitors": features.non_returning_visitors,
    "log_revenue_target": features.log_revenue_target,
    "fold_calendar": features.fold_calendar,
    "assign_time_folds": features.assign_time_folds,
    "fold_summary": features.fold_summary,
    "build_fold_features": features.build_fold_features,
    "build_scoring_features": features.build_scoring_features,
    "cohort_ids": features.cohort_ids,
    "cohort_history": features.cohort_history,
    "paying_visits": features.paying_visits,
    "modal_weekday": features.modal_weekday,
    "num_visits": features.num_visits,
    "recency": features.recency,
    "frequency": features.frequency,
    "order_by_visitor": features.order_by_visitor,
    "label_encode_factors": features.label_encode_factors,
    "encode_splits": features.encode_splits,
    "attach_target": features.attach_target,
    "filter_date_window": features.filter_date_window,
    "visitor_lifetime_profile": features.visitor_lifetime_profile,
    "revenue_by_channel_month": features.revenue_by_channel_month,
    "rmse_by_fold": ensembles.rmse_by_fold,
    "clipping_effect": ensembles.clipping_effect,
    "average_fold_predictions": ensembles.average_fold_predictions,
    "blend_predictions": ensembles.blend_predictions,
    "oof_matrix": ensembles.oof_matrix,
    "assign_kfold": ensembles.assign_kfold,
    "aggregate_numeric": features.aggregate_numeric,
    "aggregate_mode": features.aggregate_mode,
    "aggregate_entities": features.aggregate_entities,
    "trailing_month_aggregates": features.trailing_month_aggregates,
    "aggregate_std_zero": features.aggregate_std_zero,
    "calendar_features": features.calendar_features,
    "day_of_week": features.day_of_week,
    "months_to_end": features.months_to_end,
    "rank_base_models": ensembles.rank_base_models,
    "top_features": ensembles.top_features,
    "clip_predictions": ensembles.clip_predictions,
    "scoring_matrix": ensembles.scoring_matrix,
    "blend_weighted": ensembles.blend_weighted,
    "merge_split_sessions": sessions.merge_split_sessions,
    "attribute_revenue_to_channels": sessions.attribute_revenue_to_channels,
    "build_hit_features": features.build_hit_features,
    "revenue_capture_curve": ensembles.revenue_capture_curve,
    "cohort_lifetime_value": sessions.cohort_lifetime_value,
    "screen_model_features": features.screen_model_features,
    "feature_drift_by_fold": features.feature_drift_by_fold,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = JOBS[name](spark, path)
    # Revenue credited in fractions adds up to ten digits before the point.
    assert_same(df, duckdb_over(path), oracle_queries()[name], places=2 if name == "attribute_revenue_to_channels" else 6)


def test_every_row_is_clean_or_quarantined_once(spark, sf001):
    from spendcast.sources.exports import exports_in

    raw = exports_in(spark, sf001).count()
    clean = sessions.clean_sessions(spark, sf001).count()
    bad = sessions.quarantine_bad_sessions(spark, sf001).count()
    assert clean + bad == raw and bad > 0
