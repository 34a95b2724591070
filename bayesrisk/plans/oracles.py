"""DuckDB reference SQL of the queries whose answer is fixed, by query name.

Each statement runs over the input tables registered as DuckDB views under
their own names.  The SQL lives beside the job it checks; this module only
collects it.
"""

from bayesrisk.plans import decisions, feed, models, training_feed

ORACLE_SQL: dict[str, str] = {
    "null_profile": feed.NULL_PROFILE_SQL,
    "class_balance": feed.CLASS_BALANCE_SQL,
    "detect_column_roles": feed.DETECT_COLUMN_ROLES_SQL,
    "select_numeric_features": feed.SELECT_NUMERIC_FEATURES_SQL,
    "filter_fraud_rows": feed.FILTER_FRAUD_ROWS_SQL,
    "impute_mode": feed.IMPUTE_MODE_SQL,
    "impute_median": feed.IMPUTE_MEDIAN_SQL,
    "unseen_categories": feed.UNSEEN_CATEGORIES_SQL,
    "union_labelled_applications": feed.UNION_LABELLED_APPLICATIONS_SQL,
    "one_hot_vocabulary": feed.ONE_HOT_VOCABULARY_SQL,
    "minmax_ranges": feed.MINMAX_RANGES_SQL,
    "quantile_bin_edges": feed.QUANTILE_BIN_EDGES_SQL,
    "quantile_bins": feed.QUANTILE_BINS_SQL,
    "transform_new_data_numeric": feed.TRANSFORM_NEW_DATA_NUMERIC_SQL,
    "rebin_incoming_by_own_quantiles": feed.REBIN_INCOMING_BY_OWN_QUANTILES_SQL,
    "load_incoming_applications": feed.LOAD_INCOMING_APPLICATIONS_SQL,
    "family_counts": models.FAMILY_COUNTS_SQL,
    "cpt_mle": models.CPT_MLE_SQL,
    "cpt_bayes_bdeu": models.CPT_BAYES_BDEU_SQL,
    "cpt_bayes_k2": models.CPT_BAYES_K2_SQL,
    "state_domains": models.STATE_DOMAINS_SQL,
    "clean_evidence": models.CLEAN_EVIDENCE_SQL,
    "posterior": models.POSTERIOR_SQL,
    "classify_mle": models.CLASSIFY_MLE_SQL,
    "adjust_probability": models.ADJUST_PROBABILITY_SQL,
    "score_cases": models.SCORE_CASES_SQL,
    "confusion_matrix": models.CONFUSION_MATRIX_SQL,
    "classification_metrics": models.CLASSIFICATION_METRICS_SQL,
    "roc_auc": models.ROC_AUC_SQL,
    "roc_curve": models.ROC_CURVE_SQL,
    "posterior_label_with_children": models.POSTERIOR_LABEL_WITH_CHILDREN_SQL,
    "posterior_partial": models.POSTERIOR_PARTIAL_SQL,
    "reload_model_and_score": models.RELOAD_MODEL_AND_SCORE_SQL,
    "write_scored_predictions": models.WRITE_SCORED_PREDICTIONS_SQL,
    "save_model_tables": models.SAVE_MODEL_TABLES_SQL,
    "evaluate_saved_model": models.EVALUATE_SAVED_MODEL_SQL,
    "compare_models": models.COMPARE_MODELS_SQL,
    "score_bdeu": models.SCORE_BDEU_SQL,
    "score_bic": models.SCORE_BIC_SQL,
    "load_applications": feed.LOAD_APPLICATIONS_SQL,
    "export_prepared_csv": feed.EXPORT_PREPARED_CSV_SQL,
    "minmax_scale": feed.MINMAX_SCALE_SQL,
    "one_hot_drop_first": feed.ONE_HOT_DROP_FIRST_SQL,
    "covariance_matrix": feed.COVARIANCE_MATRIX_SQL,
    "score_new_applications_numeric": feed.SCORE_NEW_APPLICATIONS_NUMERIC_SQL,
    "evaluate_incoming_numeric": feed.EVALUATE_INCOMING_NUMERIC_SQL,
    "score_incoming_end_to_end": feed.SCORE_INCOMING_END_TO_END_SQL,
    "device_risk_profile": feed.DEVICE_RISK_PROFILE_SQL,
    "incoming_drift": feed.INCOMING_DRIFT_SQL,
    "activity_before_application": training_feed.ACTIVITY_BEFORE_APPLICATION_SQL,
    "build_training_feed": training_feed.BUILD_TRAINING_FEED_SQL,
    "choose_prior": decisions.CHOOSE_PRIOR_SQL,
    "cheapest_thresholds": decisions.CHEAPEST_THRESHOLDS_SQL,
    # A stream's final result equals the batch result over the whole table.
    "stream_bin_incoming": feed.TRANSFORM_NEW_DATA_NUMERIC_SQL,
    "stream_score_cases": models.SCORE_CASES_SQL,
    "stream_null_profile": feed.NULL_PROFILE_INCOMING_SQL,
    "stream_outcome_balance": feed.CLASS_BALANCE_INCOMING_SQL,
    "stream_family_counts": models.FAMILY_COUNTS_SQL,
}
