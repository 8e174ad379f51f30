"""Each query against its reference SQL run by DuckDB over the same tables."""

import pytest

from compare import diff, duck_connection
from conftest import data_dir
from featurelab.plans import applicants, applications, audits, core_gpa, course_input, demographics, grades, labels, leakage, model_input, point_in_time, school_history, subjects
from featurelab.plans.reference_sql import load_reference_sql

QUERIES = {
    "outcome_labels": labels.run_outcome_labels,
    "outcome_labels_current": labels.run_outcome_labels_current,
    "ungraded_cohort_rows": labels.run_ungraded_cohort_rows,
    "label_summary_by_period": labels.run_label_summary_by_period,
    "term_gpa_upsert": grades.run_term_gpa_upsert,
    "grade_change_log": grades.run_grade_change_log,
    "late_grade_rows": grades.run_late_grade_rows,
    "term_sequence": grades.run_term_sequence,
    "term_gpa_completeness": grades.run_term_gpa_completeness,
    "person_id_conflicts": grades.run_person_id_conflicts,
    "demographic_features": demographics.run_demographic_features,
    "demographic_changes": demographics.run_demographic_changes,
    "cohort_demographics": demographics.run_cohort_demographics,
    "core_school_choice": core_gpa.run_core_school_choice,
    "core_gpa_feature": core_gpa.run_core_gpa_feature,
    "entering_cohort": school_history.run_entering_cohort,
    "latest_high_school": school_history.run_latest_high_school,
    "first_term_history": school_history.run_first_term_history,
    "school_cohort_stats": school_history.run_school_cohort_stats,
    "school_prior_mean": school_history.run_school_prior_mean,
    "cluster_prior_mean": school_history.run_cluster_prior_mean,
    "nation_prior_mean": school_history.run_nation_prior_mean,
    "school_prior_stats_unfiltered": school_history.run_school_prior_stats_unfiltered,
    "school_period_spine": school_history.run_school_period_spine,
    "school_gpa_asof": school_history.run_school_gpa_asof,
    "cluster_gpa_asof": school_history.run_cluster_gpa_asof,
    "nation_gpa_asof": school_history.run_nation_gpa_asof,
    "school_history_features": school_history.run_school_history_features,
    "school_baseline_all_periods": school_history.run_school_baseline_all_periods,
    "school_baseline_drift": school_history.run_school_baseline_drift,
    "fallback_level_mix": school_history.run_fallback_level_mix,
    "school_feeder_report": school_history.run_school_feeder_report,
    "schools_without_cluster": school_history.run_schools_without_cluster,
    "model_input": model_input.run_model_input,
    "model_input_with_aid": model_input.run_model_input_with_aid,
    "course_model_input": course_input.run_course_model_input,
    "applicant_model_input": applicants.run_applicant_model_input,
    "subject_gpa_features": subjects.run_subject_gpa_features,
    "feature_leakage_audit": leakage.run_feature_leakage_audit,
    "point_in_time_model_input": point_in_time.run_point_in_time_model_input,
    "hs_admit_rate": applications.run_hs_admit_rate,
    "zip_income": applications.run_zip_income,
    "aid_year_join": model_input.run_aid_year_join,
    "auto_key_join": model_input.run_auto_key_join,
    "feature_key_check": model_input.run_feature_key_check,
    "feature_null_rates": model_input.run_feature_null_rates,
    "feature_means_by_period": model_input.run_feature_means_by_period,
    "refresh_plan": audits.run_refresh_plan,
    "stale_by_age": audits.run_stale_by_age,
    "stale_by_period": audits.run_stale_by_period,
    "date_to_term": audits.run_date_to_term,
    "calendar_check": audits.run_calendar_check,
    "duplicate_row_report": audits.run_duplicate_row_report,
    "gpa_text_quarantine": audits.run_gpa_text_quarantine,
    "orphan_school_codes": audits.run_orphan_school_codes,
    "multi_cluster_schools": audits.run_multi_cluster_schools,
}

SQL = load_reference_sql()


def test_every_reference_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    d = data_dir(request.param)
    return d, duck_connection(d)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, dataset, name):
    d, con = dataset
    ok, msg = diff(QUERIES[name](spark, d), con, SQL[name])
    assert ok, msg
