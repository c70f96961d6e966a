"""Patient profiling, cleaning, dashboard and statistics jobs against DuckDB statements."""

import pytest

from granary.plans import patients as p
from oracle import same_rows

CASES = [
    (p.readmission_rate_by_risk, p.READMISSION_RATE_BY_RISK_SQL),
    (p.admissions_by_type, p.ADMISSIONS_BY_TYPE_SQL),
    (p.mean_charge_kpi, p.MEAN_CHARGE_KPI_SQL),
    (p.charge_by_age_band, p.CHARGE_BY_AGE_BAND_SQL),
    (p.readmission_by_service_with_reference, p.READMISSION_BY_SERVICE_WITH_REFERENCE_SQL),
    (p.patient_dashboard, p.PATIENT_DASHBOARD_SQL),
    (p.first_patient_rows, p.FIRST_PATIENT_ROWS_SQL),
    (p.impute_mean_median, p.IMPUTE_MEAN_MEDIAN_SQL),
    (p.impute_mode, p.IMPUTE_MODE_SQL),
    (p.gender_timezone_recode, p.GENDER_TIMEZONE_RECODE_SQL),
    (p.yes_no_booleans, p.YES_NO_BOOLEANS_SQL),
    (p.category_levels, p.CATEGORY_LEVELS_SQL),
    (p.value_frequencies, p.VALUE_FREQUENCIES_SQL),
    (p.describe_measures, p.DESCRIBE_MEASURES_SQL),
    (p.box_summary, p.BOX_SUMMARY_SQL),
    (p.readmit_overweight_crosstab, p.READMIT_OVERWEIGHT_CROSSTAB_SQL),
    (p.readmission_by_postcode, p.READMISSION_BY_POSTCODE_SQL),
    (p.measure_histograms, p.MEASURE_HISTOGRAMS_SQL),
    (p.overweight_gender_margins, p.OVERWEIGHT_GENDER_MARGINS_SQL),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL),
    (p.charge_histogram, p.CHARGE_HISTOGRAM_SQL),
    (p.joint_bins, p.JOINT_BINS_SQL),
    (p.survey_domain_check, p.SURVEY_DOMAIN_CHECK_SQL),
    (p.column_profile, p.COLUMN_PROFILE_SQL),
    (p.patient_null_counts, p.PATIENT_NULL_COUNTS_SQL),
    (p.candidate_key_columns, p.CANDIDATE_KEY_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    same_rows(job(spark, data_dir), sql, data_dir)
