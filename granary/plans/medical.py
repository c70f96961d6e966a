"""Relational model of medical staging rows and the fitness-device catalogue.

Wide staging rows (one per patient visit record, lists kept as text) are
normalised into a parent patient table, four child tables (conditions,
medications, allergies, appointments), the typed device catalogue and a
bridge table linking patients to devices by tracker model name.  Keys and
lengths are audited instead of enforced, and two reports join everything
back together.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from granary.functions.text import WHITESPACE, label, parse_us_date
from granary.operators.relational import count_longer, sort_key, with_surrogate_key
from granary.session import job_dir
from granary.sources.tables import read_csv, read_table, write_table

STAGING = "medical_records"
CATALOG = "fitness_records_staging"

#: Child kinds: (kind, staging column, child table, value column name in that table).
CHILD_KINDS = [
    ("medical_condition", "medical_conditions", "medical_conditions", "medical_condition"),
    ("medication", "medications", "medications", "medications"),
    ("allergy", "allergies", "allergies", "allergies"),
    ("appointment", "last_appointment_date", "appointments", "last_appointment_date"),
]

#: Ordering that numbers catalogue rows.
CATALOG_ORDER = ["model_name", "brand_name", "color", "selling_price", "original_price", "display", "rating",
                 "strap_material", "average_battery_life", "reviews", "device_type"]
CATALOG_COLUMNS = ["brand_name", "device_type", "model_name", "color", "selling_price", "original_price", "display",
                   "rating", "strap_material", "average_battery_life", "reviews"]
CATALOG_SCHEMA = {"selling_price": "decimal(10,2)", "original_price": "decimal(10,2)", "rating": "decimal(3,1)",
                  "average_battery_life": "int", "reviews": "int"}

#: Declared text lengths of the relational model: (table, column, maximum characters).
LENGTH_RULES = [
    ("patients", "name", 50), ("patients", "gender", 5),
    ("medical_conditions", "value", 100), ("medications", "value", 100), ("allergies", "value", 50),
    ("fitness_records", "brand_name", 25), ("fitness_records", "device_type", 50),
    ("fitness_records", "model_name", 100), ("fitness_records", "color", 50),
    ("fitness_records", "display", 75), ("fitness_records", "strap_material", 100),
]


#: Declared columns of the provider's export; everything but the key is text, dates included.
STAGING_SCHEMA = ("patient_id bigint, name string, date_of_birth string, gender string, medical_conditions string, "
                  "medications string, allergies string, last_appointment_date string, tracker string")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING)


def load_staging(spark: SparkSession, export: str, path: str) -> DataFrame:
    """Fill a new staging table at ``path`` from the provider's CSV export and return it.

    Every text stays as it is, and null and empty text stay apart.  A missing export is an error, and so are
    other columns than the declared ones.
    """
    return spark.read.parquet(write_table(read_csv(spark, export, STAGING_SCHEMA), path))


# ------------------------------------------------------------- normalise

def parse_patients(stage: DataFrame) -> DataFrame:
    """Distinct (patient_id, name, date_of_birth, gender) rows, dates parsed."""
    return stage.select("patient_id", "name", parse_us_date(F.col("date_of_birth")).alias("date_of_birth"),
                        "gender").dropDuplicates()


def patient_table(stage: DataFrame) -> DataFrame:
    """Parent table with dense ids ordered by all four columns, nulls last."""
    rows = parse_patients(stage)
    return with_surrogate_key(rows, ["patient_id", "name", "date_of_birth", "gender"])


def patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patients table."""
    return patient_table(staging(spark, data_dir))


def child_facts(stage: DataFrame) -> DataFrame:
    """One row per staging row and kind whose value is neither null nor empty.

    Values are kept exactly (no trimming or list splitting; ``None`` is a
    real value).  Appointments also carry the parsed date.  A generator over
    the four kinds reads the staging rows once.
    """
    offers = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(col).alias("value"),
                 (parse_us_date(F.col(col)) if kind == "appointment" else F.lit(None).cast("date")).alias("value_date"))
        for kind, col, _, _ in CHILD_KINDS])
    present = F.filter(offers, lambda s: s["value"].isNotNull() & (s["value"] != F.lit("")))
    return stage.select("patient_id", F.inline(present)).select("kind", "patient_id", "value", "value_date")


def patient_child_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions, medications, allergies and appointments as child rows; also written as one table per kind."""
    facts = child_facts(staging(spark, data_dir))
    write_child_tables(facts, job_dir(spark, "patient_child_facts"))
    return facts


def child_rows(facts: DataFrame) -> dict[str, DataFrame]:
    """The rows of each kind in the relational model's shape, without ids.

    Appointments also keep their text as given, which a date that can't be parsed would lose.
    """
    text = {"appointment": [F.col("value").alias("appointment_text")]}
    return {table: facts.where(F.col("kind") == kind).select(
        "patient_id", F.col("value_date" if kind == "appointment" else "value").alias(column), *text.get(kind, []))
        for kind, _, table, column in CHILD_KINDS}


def child_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """One table per kind: its rows with a generated id."""
    return {table: with_surrogate_key(rows, rows.columns) for table, rows in child_rows(facts).items()}


def write_child_tables(facts: DataFrame, out_dir: str) -> list[str]:
    """Write the table of each kind, with its generated ids, under ``out_dir``; returns their paths."""
    return [write_table(df, os.path.join(out_dir, table)) for table, df in child_tables(facts).items()]


def catalog_rows(raw: DataFrame) -> DataFrame:
    """Staging device rows with declared types, repeats kept."""
    return raw.select(*[F.col(c).cast(CATALOG_SCHEMA[c]).alias(c) if c in CATALOG_SCHEMA else F.col(c)
                        for c in CATALOG_COLUMNS])


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_surrogate_key(catalog_rows(read_table(spark, data_dir, CATALOG)), CATALOG_ORDER)


def fitness_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed device catalogue with dense ids."""
    return catalog_table(spark, data_dir)


def links(stage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bridge rows: every staging row paired with each catalogue row of its tracker name.

    Exact name match.  Spark broadcasts the catalogue while it is small, and
    otherwise splits the partition of a popular name.
    """
    names = catalog.select(F.col("id").alias("fitness_record_id"), F.col("model_name").alias("tracker"))
    return stage.where(F.col("tracker").isNotNull()).select("patient_id", "tracker").join(names, "tracker").select("patient_id", "fitness_record_id")


def tracker_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trackers bridge table."""
    return links(staging(spark, data_dir), catalog_table(spark, data_dir))


# ---------------------------------------------------------------- audit

def _counted(df: DataFrame, rules: list[tuple[str, str, str, Column]]) -> DataFrame:
    """One row per rule ``(table, column, rule, count)``, all counted in one pass over ``df``."""
    counts = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"v{i}") for i, (*_, c) in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"v{i}").alias("violations")) for i, (table, column, rule, _) in enumerate(rules)])))


def audit(patients: DataFrame, facts: DataFrame, catalog: DataFrame, bridge: DataFrame) -> DataFrame:
    """Violation counts of keys, references and lengths; nulls never violate.

    Each table is aggregated once for all its rules, and the child rows of
    all kinds look up their patients in one join.
    """
    kinds = {table: kind for kind, _, table, _ in CHILD_KINDS}
    lengths = {table: [(column, limit) for t, column, limit in LENGTH_RULES if t == table] for table, _, _ in LENGTH_RULES}
    # Patients are grouped by id first: that counts repeats and combines the length counts.
    ids = patients.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("rows"), *[count_longer(F.col(c), n).alias(c) for c, n in lengths["patients"]])
    repeated = F.sum(F.when(F.col("patient_id").isNotNull() & (F.col("rows") > 1), F.col("rows")))
    found = [
        _counted(ids, [("patients", "patient_id", "unique", repeated),
                       *[("patients", c, f"max_{n}", F.sum(c)) for c, n in lengths["patients"]]]),
        _counted(catalog, [("fitness_records", c, f"max_{n}", count_longer(F.col(c), n))
                           for c, n in lengths["fitness_records"]]),
        _counted(facts, [(table, c, f"max_{n}", count_longer(F.when(F.col("kind") == kind, F.col(c)), n))
                         for table, kind in kinds.items() for c, n in lengths.get(table, [])])]
    children = facts.select("kind", "patient_id").union(bridge.select(F.lit("tracker"), "patient_id"))
    orphans = (children.where(F.col("patient_id").isNotNull())
               .join(patients.select("patient_id").distinct(), "patient_id", "left_anti"))
    found.append(_counted(orphans, [(table, "patient_id", "references", F.count_if(F.col("kind") == kind))
                                    for table, kind in [*kinds.items(), ("trackers", "tracker")]]))
    devices = catalog.select(F.col("id").alias("fitness_record_id"))
    dangling = bridge.where(F.col("fitness_record_id").isNotNull()).join(devices, "fitness_record_id", "left_anti")
    found.append(_counted(dangling, [("trackers", "fitness_record_id", "references", F.count(F.lit(1)))]))
    return reduce(DataFrame.unionByName, found)


AUDIT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def strict_audit(violations: DataFrame) -> DataFrame:
    """The audit's rows, computed once; any count above zero is an error."""
    rows = violations.collect()  # one row per rule
    bad = [tuple(r) for r in rows if r["violations"] > 0]
    if bad:
        raise ValueError(f"constraint violations: {bad}")
    return violations.sparkSession.createDataFrame(rows, AUDIT_SCHEMA)


def constraint_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Violation counts per rule of the relational model; in strict mode any violation is an error."""
    stage = staging(spark, data_dir)
    catalog = catalog_table(spark, data_dir)
    found = audit(parse_patients(stage), child_facts(stage), catalog, links(stage, catalog))
    return strict_audit(found) if strict else found


def _violating(rows: DataFrame, rules: list[tuple[str, str, str, Column]], patient: str | None) -> DataFrame:
    """One row for each rule ``(table, column, rule, broken)`` that a row breaks, with the column's value as text."""
    found = F.array(*[F.when(broken, F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
        F.col(column).cast("string").alias("value")))
        for table, column, rule, broken in rules])
    who = (F.col(patient) if patient else F.lit(None)).cast("bigint").alias("patient_id")
    return rows.select(who, F.inline(F.array_compact(found))).select("table_name", "column_name", "rule", "patient_id", "value")


def violation_rows(patients: DataFrame, facts: DataFrame, catalog: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every row that breaks a rule of :func:`audit`, once for each such rule, with the offending value.

    Each table is read once for its length rules.  Rows with a repeated patient number are found by a join
    with the repeated numbers, so that one number with very many rows isn't gathered in a task.
    """
    too_long = lambda table, only=F.lit(True): [
        (t, c, f"max_{n}", only & (F.char_length(c) > n)) for t, c, n in LENGTH_RULES if t == table]
    kinds = {table: kind for kind, _, table, _ in CHILD_KINDS}
    always = F.lit(True)
    repeated = patients.groupBy("patient_id").count().where("count > 1").select("patient_id")
    known = patients.select("patient_id").distinct()
    devices = catalog.select(F.col("id").alias("fitness_record_id"))
    missing = lambda rows, keys, key: rows.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return reduce(DataFrame.unionByName, [
        _violating(patients, too_long("patients"), "patient_id"),
        _violating(patients.join(repeated, "patient_id", "left_semi"), [("patients", "patient_id", "unique", always)], "patient_id"),
        _violating(facts, [rule for table, kind in kinds.items() for rule in too_long(table, F.col("kind") == kind)], "patient_id"),
        _violating(missing(facts, known, "patient_id"), [(table, "patient_id", "references", F.col("kind") == kind)
                                                         for table, kind in kinds.items()], "patient_id"),
        _violating(catalog, too_long("fitness_records"), None),
        _violating(missing(bridge, known, "patient_id"), [("trackers", "patient_id", "references", always)], "patient_id"),
        _violating(missing(bridge, devices, "fitness_record_id"), [("trackers", "fitness_record_id", "references", always)],
                   "patient_id")])


def constraint_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to correct at the source before a strict load succeeds."""
    stage = staging(spark, data_dir)
    catalog = catalog_table(spark, data_dir)
    return violation_rows(parse_patients(stage), child_facts(stage), catalog, links(stage, catalog))


LAST_ID_SCHEMA = "table_name string, last_id bigint"


def load_model(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the seven typed tables (plus the violation report and the last ids given) under ``out_dir``.

    In strict mode any violation fails the load before anything is written.
    Parent tables are written first and read back, so the bridge and the
    audit use the stored ids rather than numbering the rows again.  Each
    table is written once; its row count is observed during the write.
    """
    stage = staging(spark, data_dir)
    facts = child_facts(stage)
    checked = None
    if strict:
        checked = constraint_audit(spark, data_dir, strict=True)
    counts = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        # The row count is an observed metric of the write, not a second pass.
        seen = Observation(f"rows_{name}")
        path = write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), os.path.join(out_dir, name))
        counts[name] = seen.get["rows"]
        return spark.read.parquet(path)

    catalog_df = store("fitness_records", catalog_table(spark, data_dir))
    patients_df = store("patients", patient_table(stage))
    for name, df in child_tables(facts).items():
        store(name, df)
    bridge = links(stage, catalog_df)
    store("trackers", with_surrogate_key(bridge, ["patient_id", "fitness_record_id"]))
    violations = checked if checked is not None else audit(patients_df, facts, catalog_df, bridge)
    write_table(violations, os.path.join(out_dir, "violations"))
    order = ["patients", *[t for _, _, t, _ in CHILD_KINDS], "fitness_records", "trackers"]
    # Ids are dense, so a table's last one is its row count; later refreshes number on from there.
    write_table(spark.createDataFrame([(name, counts[name]) for name in order], LAST_ID_SCHEMA).coalesce(1),
                os.path.join(out_dir, "last_ids"))
    return spark.createDataFrame([(name, counts[name]) for name in order], "table_name string, rows bigint")


def medical_records_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load job: seven tables written, one row count per table returned."""
    return load_model(spark, data_dir, job_dir(spark, "medical_records_load"), strict)


# -------------------------------------------------------------- reports

def _children(facts: DataFrame) -> dict[str, DataFrame]:
    return {table: facts.where(F.col("kind") == kind).select(
        "patient_id", (F.col("value_date") if kind == "appointment" else F.col("value")).alias(column))
        for kind, _, table, column in CHILD_KINDS}


def device_report(patients: DataFrame, facts: DataFrame, bridge: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each patient row left-joined to its children, links and devices, sorted by name.

    Rows multiply: a patient yields the product of its matches per child
    table.  Joins are on ``patient_id`` (shuffle joins, adaptive skew
    handling on).
    """
    kids = _children(facts)
    out = patients.select("patient_id", "name", "date_of_birth")
    for table in ("medical_conditions", "medications", "allergies", "appointments"):
        out = out.join(kids[table], "patient_id", "left")
    devices = bridge.join(catalog.select(F.col("id").alias("fitness_record_id"), "brand_name", "model_name"),
                         "fitness_record_id", "left")
    out = out.join(devices, "patient_id", "left")
    return out.select("name", "date_of_birth", "medical_condition", "medications", "allergies",
                      "last_appointment_date",
                      label(F.col("brand_name"), F.col("model_name")).alias("device_model")
                      ).orderBy(*sort_key(["name"]))


def patient_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = staging(spark, data_dir)
    catalog = catalog_table(spark, data_dir)
    return device_report(patient_table(stage), child_facts(stage), links(stage, catalog), catalog)


def patient_text_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the seven tables joined on keys compared as text.

    Casting a key to text on both sides still matches the same pairs, and
    the join stays an equi-join on the cast keys.
    """
    stage = staging(spark, data_dir)
    catalog = catalog_table(spark, data_dir)
    facts = child_facts(stage)
    kids = child_tables(facts)
    bridge = with_surrogate_key(links(stage, catalog), ["patient_id", "fitness_record_id"])

    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(f"`{c}`").alias(f"{prefix}_{c}") for c in df.columns])

    p = prefixed(patient_table(stage), "patients")
    out = p
    for table, prefix in (("medical_conditions", "conditions"), ("medications", "medications"),
                          ("allergies", "allergies"), ("appointments", "appointments")):
        child = prefixed(kids[table].drop("appointment_text"), prefix)
        out = out.join(child, p["patients_patient_id"].cast("string") == child[f"{prefix}_patient_id"].cast("string"),
                       "left")
    t = prefixed(bridge, "trackers")
    fit = prefixed(catalog, "fitness")
    devices = t.join(fit,
                     t["trackers_fitness_record_id"].cast("string") == fit["fitness_id"].cast("string"), "left")
    out = out.join(devices, p["patients_patient_id"].cast("string") == devices["trackers_patient_id"].cast("string"),
                   "left")
    return out.orderBy(F.lower(F.col("patients_name")).asc_nulls_last())


def battery_as_text(catalog: DataFrame) -> DataFrame:
    """Battery life compared as text with '5' (binary order), longest text first."""
    text = F.col("average_battery_life").cast("string")
    return (catalog.where(text < F.lit("5"))
            .select("brand_name", "model_name", "average_battery_life")
            .orderBy(F.char_length(F.col("average_battery_life").cast("string")).desc()))


def low_battery_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return battery_as_text(catalog_rows(read_table(spark, data_dir, CATALOG)))


def low_battery_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with battery life under five days, longest first."""
    return (catalog_rows(read_table(spark, data_dir, CATALOG)).where(F.col("average_battery_life") < 5)
            .select("brand_name", "model_name", "average_battery_life")
            .orderBy(F.col("average_battery_life").desc()))


def tracker_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient links per tracker model name, most used first."""
    users = (staging(spark, data_dir).groupBy(F.col("tracker").alias("model_name"))
             .agg(F.count("patient_id").alias("users")))
    devices = read_table(spark, data_dir, CATALOG).groupBy("model_name").agg(F.count(F.lit(1)).alias("devices"))
    # Each catalogue row with the tracker's name is one link per patient row, as in the bridge table.
    return (users.join(devices, "model_name")
            .select("model_name", (F.col("users") * F.col("devices")).alias("user_count"))
            .where(F.col("user_count") > 0).orderBy(F.desc("user_count")))


# ------------------------------------------------- conditions and medications

def list_items(stage: DataFrame, column: str) -> DataFrame:
    """Distinct ``(patient_id, item)`` of a column of comma-separated lists.

    Items lose surrounding white space; empty ones are left out, and null lists have none.
    """
    items = F.transform(F.split(F.col(column), ","), lambda x: F.btrim(x, F.lit(WHITESPACE)))
    return stage.select("patient_id", F.explode(items).alias("item")).where("item <> ''").distinct()


def medication_usage(stage: DataFrame) -> DataFrame:
    """How many patients with each condition take each medication, and how that compares with all patients.

    A patient has the items of all its rows.  ``share`` is that of the condition's patients, ``lift`` the share
    divided by that of all patients, those without any item included.
    """
    conditions = list_items(stage, "medical_conditions").withColumnRenamed("item", "condition")
    medications = list_items(stage, "medications").withColumnRenamed("item", "medication")
    everyone = stage.select("patient_id").distinct().count()
    pairs = conditions.join(medications, "patient_id").groupBy("condition", "medication").agg(F.count("*").alias("patients"))
    return (pairs.join(conditions.groupBy("condition").agg(F.count("*").alias("condition_patients")), "condition")
            .join(medications.groupBy("medication").agg(F.count("*").alias("takers")), "medication")
            .withColumn("share", F.col("patients") / F.col("condition_patients"))
            .select("condition", "medication", "patients", "condition_patients", "share",
                    (F.col("share") / (F.col("takers") / F.lit(everyone))).alias("lift")))


def condition_medication_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medications taken with each medical condition."""
    return medication_usage(staging(spark, data_dir))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

_WS = "' ' || chr(9) || chr(10) || chr(13)"


def _date_sql(col: str) -> str:
    t = f"trim({col}, {_WS})"
    m, d, y = (f"TRY_CAST(split_part({t}, '/', {i}) AS INTEGER)" for i in (1, 2, 3))
    ok = (f"regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {m} BETWEEN 1 AND 12 "
          f"AND {y} >= 1 AND {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1)))")
    return f"CASE WHEN {ok} THEN make_date({y}, {m}, {d}) END"


_PATIENTS_CTE = f"""
parsed AS (SELECT DISTINCT patient_id, name, {_date_sql('date_of_birth')} AS date_of_birth, gender FROM {STAGING}),
patients AS (SELECT CAST(row_number() OVER (ORDER BY patient_id NULLS LAST, name NULLS LAST,
                                                  date_of_birth NULLS LAST, gender NULLS LAST) AS BIGINT) AS id, *
             FROM parsed)"""

PATIENT_ROWS_SQL = f"WITH {_PATIENTS_CTE} SELECT id, patient_id, name, date_of_birth, gender FROM patients"

_FACTS_CTE = "facts AS (" + " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, patient_id, {col} AS value, "
    + (_date_sql(col) if kind == "appointment" else "CAST(NULL AS DATE)")
    + f" AS value_date FROM {STAGING} WHERE {col} IS NOT NULL AND {col} <> ''"
    for kind, col, _, _ in CHILD_KINDS) + ")"

PATIENT_CHILD_FACTS_SQL = f"WITH {_FACTS_CTE} SELECT kind, patient_id, value, value_date FROM facts"

_CATALOG_CTE = f"""catalog AS (
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' NULLS LAST' for c in CATALOG_ORDER)}) AS BIGINT) AS id,
       brand_name, device_type, model_name, color, CAST(selling_price AS DECIMAL(10,2)) AS selling_price,
       CAST(original_price AS DECIMAL(10,2)) AS original_price, display, CAST(rating AS DECIMAL(3,1)) AS rating,
       strap_material, CAST(average_battery_life AS INTEGER) AS average_battery_life, CAST(reviews AS INTEGER) AS reviews
FROM {CATALOG})"""

FITNESS_CATALOG_LOAD_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog"

_LINKS_CTE = _CATALOG_CTE + f""",
links AS (SELECT s.patient_id, c.id AS fitness_record_id FROM {STAGING} s JOIN catalog c ON s.tracker = c.model_name)"""

TRACKER_LINKS_SQL = f"WITH {_LINKS_CTE} SELECT patient_id, fitness_record_id FROM links"

LOW_BATTERY_AS_TEXT_SQL = f"""
SELECT brand_name, model_name, CAST(average_battery_life AS INTEGER) AS average_battery_life FROM {CATALOG}
WHERE CAST(average_battery_life AS VARCHAR) < '5'"""

LOW_BATTERY_NUMERIC_SQL = f"""
SELECT brand_name, model_name, CAST(average_battery_life AS INTEGER) AS average_battery_life FROM {CATALOG}
WHERE average_battery_life < 5"""

TRACKER_USER_COUNTS_SQL = f"""
SELECT c.model_name, CAST(count(s.patient_id) AS BIGINT) AS user_count
FROM {STAGING} s JOIN {CATALOG} c ON s.tracker = c.model_name
GROUP BY c.model_name HAVING count(s.patient_id) > 0"""

_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_{n}' AS rule, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM "
    + ("patients" if t == "patients" else "catalog" if t == "fitness_records" else
       f"(SELECT * FROM facts WHERE kind = '{dict((tb, k) for k, _, tb, _ in CHILD_KINDS)[t]}')")
    for t, c, n in LENGTH_RULES)

_ORPHAN_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, 'patient_id' AS column_name, 'references' AS rule, "
    f"CAST(count(*) AS BIGINT) AS violations FROM facts f WHERE kind = '{kind}' AND patient_id IS NOT NULL "
    f"AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)"
    for kind, _, table, _ in CHILD_KINDS)

CONSTRAINT_AUDIT_SQL = f"""WITH {_PATIENTS_CTE}, {_FACTS_CTE}, {_LINKS_CTE}
SELECT 'patients' AS table_name, 'patient_id' AS column_name, 'unique' AS rule,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS c FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)
UNION ALL {_LENGTH_SQL}
UNION ALL {_ORPHAN_SQL}
UNION ALL SELECT 'trackers', 'patient_id', 'references', CAST(count(*) AS BIGINT) FROM links
          WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'trackers', 'fitness_record_id', 'references', CAST(count(*) AS BIGINT) FROM links
          WHERE fitness_record_id IS NOT NULL AND fitness_record_id NOT IN (SELECT id FROM catalog)"""

MEDICAL_RECORDS_LOAD_SQL = f"""WITH {_PATIENTS_CTE}, {_FACTS_CTE}, {_LINKS_CTE}
SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM patients
""" + "".join(f"UNION ALL SELECT '{table}', CAST(count(*) AS BIGINT) FROM facts WHERE kind = '{kind}'\n"
              for kind, _, table, _ in CHILD_KINDS) + """UNION ALL SELECT 'fitness_records', CAST(count(*) AS BIGINT) FROM catalog
UNION ALL SELECT 'trackers', CAST(count(*) AS BIGINT) FROM links"""

PATIENT_DEVICE_REPORT_SQL = f"""WITH {_PATIENTS_CTE}, {_FACTS_CTE}, {_LINKS_CTE}
SELECT p.name, p.date_of_birth, mc.value AS medical_condition, md.value AS medications, al.value AS allergies,
       ap.value_date AS last_appointment_date, c.brand_name || ' ' || c.model_name AS device_model
FROM patients p
LEFT JOIN (SELECT * FROM facts WHERE kind = 'medical_condition') mc ON mc.patient_id = p.patient_id
LEFT JOIN (SELECT * FROM facts WHERE kind = 'medication') md ON md.patient_id = p.patient_id
LEFT JOIN (SELECT * FROM facts WHERE kind = 'allergy') al ON al.patient_id = p.patient_id
LEFT JOIN (SELECT * FROM facts WHERE kind = 'appointment') ap ON ap.patient_id = p.patient_id
LEFT JOIN (SELECT l.patient_id, k.brand_name, k.model_name FROM links l LEFT JOIN catalog k ON k.id = l.fitness_record_id) c
       ON c.patient_id = p.patient_id
ORDER BY p.name NULLS LAST"""


def _items_sql(column: str) -> str:
    return (f"(SELECT DISTINCT patient_id, item FROM (SELECT patient_id, trim(unnest(string_split({column}, ',')), {_WS}) AS item "
            f"FROM {STAGING}) WHERE item <> '')")


CONDITION_MEDICATION_USAGE_SQL = f"""
WITH c AS {_items_sql('medical_conditions')}, m AS {_items_sql('medications')},
everyone AS (SELECT count(DISTINCT patient_id) AS n FROM {STAGING}),
pairs AS (SELECT c.item AS condition, m.item AS medication, count(*) AS patients FROM c JOIN m USING (patient_id) GROUP BY ALL),
sizes AS (SELECT *, (SELECT count(*) FROM c WHERE item = condition) AS with_condition,
                 (SELECT count(*) FROM m WHERE item = medication) AS takers FROM pairs)
SELECT condition, medication, CAST(patients AS BIGINT) AS patients, CAST(with_condition AS BIGINT) AS condition_patients,
       patients / with_condition AS share, patients / with_condition / (takers / (SELECT n FROM everyone)) AS lift
FROM sizes"""

_TOO_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_{n}' AS rule, "
    + ("CAST(NULL AS BIGINT)" if t == "fitness_records" else "patient_id")
    + f" AS patient_id, {c} AS value FROM "
    + ("patients" if t == "patients" else "catalog" if t == "fitness_records" else
       f"(SELECT * FROM facts WHERE kind = '{dict((tb, k) for k, _, tb, _ in CHILD_KINDS)[t]}')") + f" WHERE length({c}) > {n}"
    for t, c, n in LENGTH_RULES)

#: References always hold in tables that come from the same staging rows, so only lengths and keys are stated.
CONSTRAINT_VIOLATION_ROWS_SQL = f"""WITH {_PATIENTS_CTE}, {_FACTS_CTE}, {_LINKS_CTE}
SELECT 'patients' AS table_name, 'patient_id' AS column_name, 'unique' AS rule, patient_id, CAST(patient_id AS VARCHAR) AS value
FROM patients WHERE patient_id IN (SELECT patient_id FROM patients GROUP BY patient_id HAVING count(*) > 1)
UNION ALL {_TOO_LONG_SQL}"""
