"""Subscriber reports, relational model and request validation against DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F

from granary.plans import churn, medical, serving
from oracle import same_rows

CASES = [
    (churn.internet_income_brackets, churn.INTERNET_INCOME_BRACKETS_SQL),
    (churn.charge_box_by_service, churn.CHARGE_BOX_BY_SERVICE_SQL),
    (churn.churn_mean_by_group, churn.CHURN_MEAN_BY_GROUP_SQL),
    (churn.correlation_with_target, churn.CORRELATION_WITH_TARGET_SQL),
    (medical.patient_rows, medical.PATIENT_ROWS_SQL),
    (medical.patient_child_facts, medical.PATIENT_CHILD_FACTS_SQL),
    (medical.fitness_catalog_load, medical.FITNESS_CATALOG_LOAD_SQL),
    (medical.tracker_links, medical.TRACKER_LINKS_SQL),
    (medical.low_battery_as_text, medical.LOW_BATTERY_AS_TEXT_SQL),
    (medical.low_battery_numeric, medical.LOW_BATTERY_NUMERIC_SQL),
    (medical.tracker_user_counts, medical.TRACKER_USER_COUNTS_SQL),
    (medical.constraint_audit, medical.CONSTRAINT_AUDIT_SQL),
    (medical.constraint_violation_rows, medical.CONSTRAINT_VIOLATION_ROWS_SQL),
    (medical.condition_medication_usage, medical.CONDITION_MEDICATION_USAGE_SQL),
    (medical.medical_records_load, medical.MEDICAL_RECORDS_LOAD_SQL),
    (medical.patient_device_report, medical.PATIENT_DEVICE_REPORT_SQL),
    (serving.delay_request_validation, serving.DELAY_REQUEST_VALIDATION_SQL),
    (serving.delay_request_drift, serving.DELAY_REQUEST_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_writes_linked_tables_and_strict_mode_agrees_with_audit(spark, request, which):
    import os
    import tempfile

    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r[0]: r[1] for r in medical.load_model(spark, data_dir, out).collect()}
    for name, rows in counts.items():
        assert spark.read.parquet(os.path.join(out, name)).count() == rows
    ids = spark.read.parquet(os.path.join(out, "fitness_records")).select("id")
    trackers = spark.read.parquet(os.path.join(out, "trackers"))
    assert trackers.join(ids, trackers["fitness_record_id"] == ids["id"], "left_anti").count() == 0
    audit = sorted(tuple(r) for r in medical.constraint_audit(spark, data_dir).collect())
    written = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "violations")).collect())
    assert written == audit
    strict_out = tempfile.mkdtemp(prefix="strict-")
    if any(r[3] > 0 for r in audit):
        with pytest.raises(ValueError):
            medical.load_model(spark, data_dir, os.path.join(strict_out, "load"), strict=True)
        assert not os.path.exists(os.path.join(strict_out, "load"))
    else:
        strict = {r[0]: r[1] for r in medical.load_model(spark, data_dir, strict_out, strict=True).collect()}
        assert strict == counts


def test_generated_ids_are_dense(spark, data_root):
    """On tables that hold more rows than range partitioning samples."""
    large = os.path.join(data_root, "sf0.1")
    for df in (medical.patient_rows(spark, large),
               *medical.child_tables(medical.child_facts(medical.staging(spark, large))).values()):
        rows, ids, low, high = df.agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
        assert rows == ids == high and low == 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_key_report_has_the_rows_of_the_device_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    report = medical.patient_text_key_report(spark, data_dir).select(
        F.col("patients_name").alias("name"), F.col("patients_date_of_birth").alias("date_of_birth"),
        F.col("conditions_medical_condition").alias("medical_condition"), F.col("medications_medications").alias("medications"),
        F.col("allergies_allergies").alias("allergies"),
        F.col("appointments_last_appointment_date").alias("last_appointment_date"),
        F.concat("fitness_brand_name", F.lit(" "), "fitness_model_name").alias("device_model"))
    same_rows(report, medical.PATIENT_DEVICE_REPORT_SQL, data_dir)


def test_strict_audit_fails_on_a_violation(spark):
    clean = spark.createDataFrame([("patients", "name", "max_50", 0)], medical.AUDIT_SCHEMA)
    assert medical.strict_audit(clean).collect() == clean.collect()
    with pytest.raises(ValueError, match="max_50"):
        medical.strict_audit(clean.withColumn("violations", F.lit(2).cast("bigint")))


def test_child_tables_are_written_with_dense_ids(spark, odd, tmp_path):
    facts = medical.child_facts(medical.staging(spark, odd))
    paths = medical.write_child_tables(facts, str(tmp_path))
    assert len(paths) == 4
    for path, (kind, *_) in zip(paths, medical.CHILD_KINDS):
        ids = sorted(r["id"] for r in spark.read.parquet(path).collect())
        assert ids == list(range(1, facts.where(F.col("kind") == kind).count() + 1))


def test_violating_rows_of_every_kind_add_up_to_the_audit(spark):
    patients = spark.createDataFrame([(1, "Ann", None, "F"), (1, "Ann", None, "female"), (2, "x" * 51, None, None)],
                                     "patient_id bigint, name string, date_of_birth date, gender string")
    facts = spark.createDataFrame([("medication", 9, "m", None), ("allergy", 1, "y" * 60, None), ("allergy", 1, "y" * 60, None),
                                   ("appointment", None, "z" * 300, None)],
                                  "kind string, patient_id bigint, value string, value_date date")
    catalog = spark.createDataFrame([(1, "b" * 30, None, "m", None, None, None)], "id bigint, brand_name string, "
                                    "device_type string, model_name string, color string, display string, strap_material string")
    bridge = spark.createDataFrame([(1, 1), (1, 7), (8, 1)], "patient_id bigint, fitness_record_id bigint")
    rows = [tuple(r) for r in medical.violation_rows(patients, facts, catalog, bridge).collect()]
    assert sorted(rows, key=str) == sorted([
        ("patients", "patient_id", "unique", 1, "1"), ("patients", "patient_id", "unique", 1, "1"),
        ("patients", "gender", "max_5", 1, "female"), ("patients", "name", "max_50", 2, "x" * 51),
        ("medications", "patient_id", "references", 9, "9"), ("allergies", "value", "max_50", 1, "y" * 60),
        ("allergies", "value", "max_50", 1, "y" * 60), ("fitness_records", "brand_name", "max_25", None, "b" * 30),
        ("trackers", "fitness_record_id", "references", 1, "7"), ("trackers", "patient_id", "references", 8, "8")], key=str)
    counts = {tuple(r)[:3]: r.violations for r in medical.audit(patients, facts, catalog, bridge).collect() if r.violations}
    assert counts == {rule: sum(r[:3] == rule for r in rows) for rule in {r[:3] for r in rows}}


def test_medication_usage_by_hand(spark):
    stage = spark.createDataFrame([
        (1, "Flu , Cold", "A,\tB,,"), (1, "Flu", "A"), (2, "Flu", None), (3, None, " A"), (4, "", "b"), (5, "Cold", "B\n")],
        "patient_id bigint, medical_conditions string, medications string")
    rows = {(r.condition, r.medication): tuple(r)[2:] for r in medical.medication_usage(stage).collect()}
    assert rows == {("Flu", "A"): (1, 2, 0.5, pytest.approx(0.5 / 0.4)), ("Flu", "B"): (1, 2, 0.5, pytest.approx(0.5 / 0.4)),
                    ("Cold", "A"): (1, 2, 0.5, pytest.approx(0.5 / 0.4)), ("Cold", "B"): (2, 2, 1.0, pytest.approx(2.5))}
