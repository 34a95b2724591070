"""Each job with a fixed answer equals its DuckDB reference SQL, on the
regular tables and on the small copy with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from bayesrisk.plans import decisions, feed, models, structure, training_feed
from bayesrisk.plans.oracles import ORACLE_SQL
from bayesrisk.streaming import jobs as streaming
from table_rows import duck, rows_of

JOBS = {
    "null_profile": feed.null_profile_job,
    "class_balance": feed.class_balance_job,
    "detect_column_roles": feed.detect_column_roles_job,
    "select_numeric_features": feed.select_numeric_features_job,
    "filter_fraud_rows": feed.filter_fraud_rows_job,
    "impute_mode": feed.impute_mode_job,
    "impute_median": feed.impute_median_job,
    "unseen_categories": feed.unseen_categories_job,
    "union_labelled_applications": feed.union_labelled_applications_job,
    "one_hot_vocabulary": feed.one_hot_vocabulary_job,
    "minmax_ranges": feed.minmax_ranges_job,
    "quantile_bin_edges": feed.quantile_bin_edges_job,
    "quantile_bins": feed.quantile_bins_job,
    "transform_new_data_numeric": feed.transform_new_data_numeric_job,
    "rebin_incoming_by_own_quantiles": feed.rebin_incoming_by_own_quantiles_job,
    "load_incoming_applications": feed.load_incoming_applications_job,
    "family_counts": models.family_counts_job,
    "cpt_mle": models.cpt_mle_job,
    "cpt_bayes_bdeu": models.cpt_bayes_bdeu_job,
    "cpt_bayes_k2": models.cpt_bayes_k2_job,
    "state_domains": models.state_domains_job,
    "clean_evidence": models.clean_evidence_job,
    "posterior": models.posterior_job,
    "classify_mle": models.classify_mle_job,
    "adjust_probability": models.adjust_probability_job,
    "score_cases": models.score_cases_job,
    "confusion_matrix": models.confusion_matrix_job,
    "classification_metrics": models.classification_metrics_job,
    "roc_auc": models.roc_auc_job,
    "roc_curve": models.roc_curve_job,
    "posterior_label_with_children": models.posterior_label_with_children_job,
    "posterior_partial": models.posterior_partial_job,
    "reload_model_and_score": models.reload_model_and_score_job,
    "write_scored_predictions": models.write_scored_predictions_job,
    "save_model_tables": models.save_model_tables_job,
    "evaluate_saved_model": models.evaluate_saved_model_job,
    "compare_models": models.compare_models_job,
    "score_bdeu": structure.score_bdeu_job,
    "score_bic": structure.score_bic_job,
    "load_applications": feed.load_applications_job,
    "export_prepared_csv": feed.export_prepared_csv_job,
    "minmax_scale": feed.minmax_scale_job,
    "one_hot_drop_first": feed.one_hot_drop_first_job,
    "covariance_matrix": feed.covariance_matrix_job,
    "score_new_applications_numeric": feed.score_new_applications_numeric_job,
    "evaluate_incoming_numeric": feed.evaluate_incoming_numeric_job,
    "score_incoming_end_to_end": feed.score_incoming_end_to_end_job,
    "stream_bin_incoming": streaming.stream_bin_incoming_job,
    "stream_score_cases": streaming.stream_score_cases_job,
    "stream_null_profile": streaming.stream_null_profile_job,
    "stream_outcome_balance": streaming.stream_outcome_balance_job,
    "stream_family_counts": streaming.stream_family_counts_job,
    "device_risk_profile": feed.device_risk_profile_job,
    "incoming_drift": feed.incoming_drift_job,
    "activity_before_application": training_feed.activity_before_application_job,
    "build_training_feed": training_feed.build_training_feed_job,
    "choose_prior": decisions.choose_prior_job,
    "cheapest_thresholds": decisions.cheapest_thresholds_job,
}

# Large sums (structure scores) agree to about 1e-11 relative, not to 9 places.
PLACES = {"score_bdeu": 6, "score_bic": 6}


def test_every_reference_query_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_small, name):
    got = JOBS[name](spark, sf_small)
    expected = duck(sf_small).execute(ORACLE_SQL[name]).fetchall()
    places = PLACES.get(name, 9)
    assert rows_of(got.collect(), places) == rows_of(expected, places)


@pytest.mark.parametrize("name", ["null_profile", "impute_mode", "impute_median", "quantile_bins",
                                  "family_counts", "cpt_bayes_bdeu", "score_cases", "roc_auc",
                                  "detect_column_roles", "unseen_categories", "score_bdeu",
                                  "posterior_partial", "one_hot_drop_first", "score_incoming_end_to_end",
                                  "device_risk_profile", "activity_before_application",
                                  "build_training_feed", "choose_prior", "cheapest_thresholds"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir)
    expected = duck(odd_dir).execute(ORACLE_SQL[name]).fetchall()
    places = PLACES.get(name, 9)
    assert rows_of(got.collect(), places) == rows_of(expected, places)
