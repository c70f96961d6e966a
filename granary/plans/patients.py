"""Hospital patient records: profiling, cleaning, dashboard views and statistics.

Each job reads ``patient_admissions`` from a folder of Parquet tables and
returns a DataFrame.  Profiling jobs describe the raw extract; cleaning
fills gaps, recodes labels and turns Yes/No answers into booleans; the
dashboard jobs compute readmission rates and charge summaries; the
statistics jobs test and summarise the measures behind the charts.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.text import currency_label, percent_label, zip_label
from granary.operators import distributions as dist
from granary.operators import quality, reports, stats
from granary.operators.probability import chi2_sf
from granary.operators.quantiles import quantiles_with
from granary.session import job_dir
from granary.sources.tables import read_table, write_table

TABLE = "patient_admissions"

#: Imputation rule per column: median for counts and days, mean for age and income.
IMPUTE_RULES = {"Children": "median", "Initial_days": "median", "Age": "mean", "Income": "mean"}
#: Categorical columns filled with their most frequent value.
MODE_COLUMNS = ["Soft_drink", "Overweight", "Anxiety"]
#: Yes/No answer columns turned into booleans.
YES_NO_COLUMNS = ["ReAdmis", "HighBlood", "Stroke", "Arthritis", "Diabetes", "Hyperlipidemia",
                  "BackPain", "Reflux_esophagitis", "Allergic_rhinitis", "Asthma"]

#: Short gender labels.
GENDER_CODES = {"Female": "F", "Male": "M", "Prefer not to answer": "NP"}

#: Time-zone names mapped to the nine US time-zone labels, grouped by label.
TIMEZONE_GROUPS = {
    "Eastern Daylight Time": ["America/New_York", "America/Detroit", "America/Toronto",
                              "America/Kentucky/Louisville", "America/Indiana/Indianapolis",
                              "America/Indiana/Vincennes", "America/Indiana/Marengo",
                              "America/Indiana/Winamac", "America/Indiana/Vevay"],
    "Central Daylight Time": ["America/Chicago", "America/Menominee", "America/Indiana/Tell_City",
                              "America/Indiana/Knox", "America/North_Dakota/Beulah",
                              "America/North_Dakota/New_Salem"],
    "Mountain Daylight Time": ["America/Denver", "America/Boise"],
    "Mountain Standard Time": ["America/Phoenix"],
    "Pacific Daylight Time": ["America/Los_Angeles"],
    "Alaska Daylight Time": ["America/Anchorage", "America/Nome", "America/Sitka", "America/Yakutat"],
    "Hawaii-Aleutian Standard Time": ["America/Honolulu", "America/Adak"],
    "Atlantic Standard Time": ["America/Puerto_Rico"],
}
TIMEZONE_CODES = {name: label for label, names in TIMEZONE_GROUPS.items() for name in names}

#: Dashboard age bands: half-open [low, high), the last open-ended.
AGE_BANDS = [("18-34", 18, 35), ("35-49", 35, 50), ("50-64", 50, 65), ("65-79", 65, 80), ("80+", 80, None)]

#: Columns of the category report.
CATEGORY_COLUMNS = ["Area", "Timezone", "Education", "Employment", "Marital", "Gender",
                    "Initial_admin", "Complication_risk", "Services"]
#: Columns behind the bar and donut charts.
FREQUENCY_COLUMNS = ["Services", "Initial_admin", "Complication_risk", "Area", "Gender", "Marital",
                     "Timezone", "ReAdmis"]
#: Measures of the correlation heat map.
CORRELATION_COLUMNS = ["Children", "Age", "Income", "VitD_levels", "Doc_visits", "Full_meals_eaten",
                       "VitD_supp", "Initial_days", "TotalCharge", "Additional_charges"]
#: Measures of the box plots.
BOX_COLUMNS = ["Children", "Income", "VitD_levels", "Initial_days", "TotalCharge", "Additional_charges"]
#: Continuous measures with a histogram of their own.
HISTOGRAM_COLUMNS = ["Income", "VitD_levels", "Initial_days", "TotalCharge", "Additional_charges"]
#: The seven measures of the principal component analysis.
PCA_COLUMNS = ["VitD_levels", "Doc_visits", "Full_meals_eaten", "VitD_supp", "TotalCharge",
               "Additional_charges", "Population"]
SURVEY_COLUMNS = [f"Item{i}" for i in range(1, 9)]


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


# --------------------------------------------------------------- profiling

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column, in table order."""
    return quality.profile(patients(spark, data_dir))


def patient_null_counts(spark: SparkSession, data_dir: str, only_nonzero: bool = True) -> DataFrame:
    """Columns with nulls, their null count and share of rows."""
    counted = quality.null_counts(patients(spark, data_dir), only_nonzero=only_nonzero)
    return counted.select("column_name", "null_count",
                          (F.col("null_count") / F.col("rows")).alias("share"))


def candidate_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns repeat a value, and so which can serve as identifiers."""
    return quality.duplicate_columns(patients(spark, data_dir)).drop("position")


def first_patient_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest CaseOrder (a top-k, not a full sort)."""
    cols = ["CaseOrder", "Customer_id", "Interaction", "UID", "City", "State", "Age", "Gender",
            "ReAdmis", "TotalCharge"]
    return patients(spark, data_dir).select(*cols).orderBy("CaseOrder").limit(n)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels, codes and row counts of the categorical columns."""
    return quality.category_levels(patients(spark, data_dir), CATEGORY_COLUMNS)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each value of the charted categorical columns."""
    return reports.value_counts(patients(spark, data_dir), FREQUENCY_COLUMNS)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per column."""
    # The means and deviations ride along in the quantiles' first pass.
    q, moments = quantiles_with(df, cols, [0.25, 0.5, 0.75], extra=[x for i, c in enumerate(cols) for x in (
        F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}"))])
    rows = [(c, q[c]["n"], moments[f"m{i}"], moments[f"s{i}"], q[c]["min"], q[c][0.25], q[c][0.5],
             q[c][0.75], q[c]["max"]) for i, c in enumerate(cols)]
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(rows, "column_name string, count bigint, mean double, std double, min double, "
                                       "p25 double, p50 double, p75 double, max double")


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column."""
    df = patients(spark, data_dir)
    return describe(df, quality.numeric_columns(df))


def survey_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers outside 1 to 8, nulls and rows, per table and item."""
    parts = []
    for table in ("patient_admissions", "subscribers"):
        checked = quality.check_domain(read_table(spark, data_dir, table), SURVEY_COLUMNS, 1, 8)
        parts.append(checked.select(F.lit(table).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- cleaning

def impute_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of Children and Initial_days get the median, Age and Income the mean."""
    filled = quality.impute(patients(spark, data_dir), IMPUTE_RULES)
    return filled.select("CaseOrder", "Children", "Age", "Income", "Initial_days")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of Soft_drink, Overweight and Anxiety get the most frequent value."""
    return quality.impute_mode(patients(spark, data_dir), MODE_COLUMNS).select("CaseOrder", *MODE_COLUMNS)


def recode_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({"Gender": quality.recode(F.col("Gender"), GENDER_CODES),
                           "Timezone": quality.recode(F.col("Timezone"), TIMEZONE_CODES)})


def gender_timezone_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short gender labels and US time-zone names; other values pass through."""
    return recode_labels(patients(spark, data_dir)).select("CaseOrder", "Gender", "Timezone")


def yes_no_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/No answers as booleans."""
    return quality.to_booleans(patients(spark, data_dir), YES_NO_COLUMNS).select("CaseOrder", *YES_NO_COLUMNS)


def clean_patients(df: DataFrame) -> DataFrame:
    """Fill gaps, recode labels and convert Yes/No answers; other columns unchanged."""
    filled = quality.impute_mode(quality.impute(df, IMPUTE_RULES), MODE_COLUMNS)
    return quality.to_booleans(recode_labels(filled), YES_NO_COLUMNS)


def patient_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning job: profile and null report before, cleaned table, nulls after.

    Writes the reports and the cleaned table (all columns) under the job
    folder and returns the cleaned rows read back from it.
    """
    raw = patients(spark, data_dir)
    out = job_dir(spark, "patient_cleaning")
    # One aggregate gives both reports: a column's nulls are its rows minus its non-null values.
    write_table(quality.profile(raw).withColumn("null_count", F.col("rows") - F.col("non_null")),
                os.path.join(out, "profile_before"))
    path = write_table(clean_patients(raw), os.path.join(out, "patients_clean"))
    cleaned = spark.read.parquet(path)
    write_table(quality.null_counts(cleaned), os.path.join(out, "nulls_after"))
    return cleaned.select("CaseOrder", *IMPUTE_RULES_ORDER, *MODE_COLUMNS, "Gender", "Timezone", *YES_NO_COLUMNS)


IMPUTE_RULES_ORDER = ["Children", "Age", "Income", "Initial_days"]


# --------------------------------------------------------------- dashboard

def readmission_rate_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission share overall ('ALL') and per complication risk."""
    return reports.rate(patients(spark, data_dir), "ReAdmis", "Yes", ["Complication_risk"],
                        overall_label="ALL", label_col="risk")


def admissions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null CaseOrder count per initial admission type."""
    return reports.count_by(patients(spark, data_dir), "Initial_admin", "CaseOrder",
                            label="initial_admin", name="admissions")


def mean_charge_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total charge with its count and a currency label."""
    agg = patients(spark, data_dir).agg(F.count("TotalCharge").cast("bigint").alias("n"),
                                        F.avg("TotalCharge").alias("mean_charge"))
    return agg.select("n", "mean_charge", currency_label(F.col("mean_charge")).alias("label"))


def charge_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total charge and row count per age band (null band kept)."""
    banded = reports.mean_by_band(patients(spark, data_dir), "Age", AGE_BANDS, "TotalCharge", label="age_band")
    return banded.select("age_band", "n", F.col("mean").alias("mean_charge"))


def readmission_by_service_with_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per service, the mean of those rates and the pooled rate."""
    out = reports.rate_with_reference(patients(spark, data_dir), "ReAdmis", "Yes", "Services")
    return out.select(F.col("grp").alias("service"), "n", "rate", "mean_of_rates", "pooled_rate")


def dashboard(df: DataFrame, risk_members: list[str] | None = None,
              admin_members: list[str] | None = None) -> DataFrame:
    """All six dashboard views under the shared filters, as one long table.

    The filters are multi-select memberships; ``None`` means all members and
    adds no predicate (so nulls stay).  All views come from one scan and
    a single aggregation over grouping sets.
    """
    if risk_members is not None:
        df = df.where(F.col("Complication_risk").isin(list(risk_members)))
    if admin_members is not None:
        df = df.where(F.col("Initial_admin").isin(list(admin_members)))
    banded = df.select("Complication_risk", "Initial_admin", "Services", "ReAdmis", "CaseOrder", "TotalCharge",
                       reports.band(F.col("Age"), AGE_BANDS).alias("age_band"))
    r, n = reports.rate_expr("ReAdmis", "Yes")
    keys = ["Complication_risk", "Initial_admin", "age_band", "Services"]
    grouped = banded.groupingSets([[], ["Complication_risk"], ["Initial_admin"], ["age_band"], ["Services"]],
                                  *keys).agg(
        F.grouping_id().alias("g"), r.alias("rate"), n.cast("bigint").alias("n_readmis"),
        F.count("CaseOrder").cast("bigint").alias("admissions"),
        F.avg("TotalCharge").alias("mean_charge"), F.count("TotalCharge").cast("bigint").alias("n_charge"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    # grouping_id bits follow the key order: all set -> 15, by risk -> 7, ...
    g_all, g_risk, g_admin, g_band, g_service = 15, 7, 11, 13, 14
    # The grouped table is tiny (one row per group), so a window over all
    # of it places the mean of the service rates beside the overall row.
    grouped = grouped.withColumn(
        "mean_of_rates", F.avg(F.when(F.col("g") == g_service, F.col("rate"))).over(Window.partitionBy()))

    def row(view: str, grp: Column, value: str, n: str) -> Column:
        return F.struct(F.lit(view).alias("view"), grp.cast("string").alias("grp"),
                        F.col(value).cast("double").alias("value"), F.col(n).alias("n"))

    # Each grouped row gives the rows of its own views, so the table is aggregated once.
    rows = (F.when(F.col("g") == g_all, F.array(
                row("readmit_rate", F.lit(None), "rate", "n_readmis"),
                row("mean_charge", F.lit(None), "mean_charge", "n_charge"),
                row("service_reference", F.lit("mean_of_rates"), "mean_of_rates", "n_readmis"),
                row("service_reference", F.lit("pooled"), "rate", "n_readmis")))
            .when(F.col("g") == g_risk, F.array(
                row("readmit_rate_by_risk", F.col("Complication_risk"), "rate", "n_readmis")))
            .when(F.col("g") == g_admin, F.array(row("admissions", F.col("Initial_admin"), "admissions", "admissions")))
            .when(F.col("g") == g_band, F.array(row("charge_by_age_band", F.col("age_band"), "mean_charge", "rows")))
            .when(F.col("g") == g_service, F.array(row("service_rate", F.col("Services"), "rate", "n_readmis"))))
    return grouped.select(F.inline(rows))


def patient_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard with its default (all-member) filters."""
    return dashboard(patients(spark, data_dir))


def readmission_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, readmission rate and mean charge per postcode, with its place on the map and labels for it."""
    mean = lambda c: F.avg(F.nanvl(F.col(c), F.lit(None).cast("double")))
    grouped = patients(spark, data_dir).groupBy("Zip").agg(
        F.count("*").alias("patients"), mean("Lat").alias("latitude"), mean("Lng").alias("longitude"),
        F.count_if(F.col("ReAdmis") == "Yes").alias("readmitted"), mean("TotalCharge").alias("charge"))
    return grouped.select(zip_label(F.col("Zip")).alias("postcode"), "patients", "latitude", "longitude",
                          percent_label(F.col("readmitted") / F.col("patients")).alias("readmission_rate"),
                          currency_label(F.col("charge")).alias("mean_charge"))


# -------------------------------------------------------------- statistics

def readmit_overweight_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled ReAdmis by Overweight counts with expected counts."""
    cells = reports.with_expected(reports.crosstab(patients(spark, data_dir), "ReAdmis", "Overweight"))
    return cells.select(F.col("r").alias("readmis"), F.col("c").alias("overweight"), "n", "expected")


def chi_square(cells: list[tuple]) -> dict:
    """Chi-square independence test of zero-filled cells ``(r, c, n)``.

    At one degree of freedom each |observed - expected| shrinks by
    ``min(0.5, |observed - expected|)`` (Yates' correction).
    """
    rows = sorted({c[0] for c in cells})
    cols = sorted({c[1] for c in cells})
    total = sum(c[2] for c in cells)
    rt = {r: sum(c[2] for c in cells if c[0] == r) for r in rows}
    ct = {k: sum(c[2] for c in cells if c[1] == k) for k in cols}
    dof = (len(rows) - 1) * (len(cols) - 1)
    stat = 0.0
    for r, c, n in cells:
        e = rt[r] * ct[c] / total
        diff = abs(n - e)
        if dof == 1:
            diff -= min(0.5, diff)
        stat += diff * diff / e if e > 0 else 0.0
    return {"statistic": stat, "p_value": chi2_sf(stat, dof) if dof > 0 else None, "dof": dof, "n": total}


def readmit_overweight_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of readmission against overweight status."""
    cells = [tuple(r) for r in reports.crosstab(patients(spark, data_dir), "ReAdmis", "Overweight").collect()]
    res = chi_square(cells)
    return spark.createDataFrame([(res["statistic"], res["p_value"], res["dof"], res["n"])],
                                 "statistic double, p_value double, dof int, n bigint")


def overweight_gender_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overweight by gender counts with 'All' totals."""
    df = patients(spark, data_dir).select(F.col("Overweight").cast("int").cast("string").alias("overweight"),
                                          "Gender")
    return reports.crosstab_margins(df, "overweight", "Gender").select(
        F.col("r").alias("overweight"), F.col("c").alias("gender"), "n")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric measures."""
    pairs = [(x, y) for x in CORRELATION_COLUMNS for y in CORRELATION_COLUMNS]
    return stats.correlation_pairs(patients(spark, data_dir), pairs)


def charge_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of total charge."""
    return dist.histogram(patients(spark, data_dir), "TotalCharge", bins)


def charge_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of total charge with as many bins as its spread and row count call for."""
    df = patients(spark, data_dir)
    return dist.histogram(df, "TotalCharge", dist.automatic_bins(df, "TotalCharge"))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the continuous measures, each with a number of bins taken from its data."""
    return dist.automatic_histograms(patients(spark, data_dir), HISTOGRAM_COLUMNS)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the charted measures."""
    return dist.box_stats(patients(spark, data_dir), BOX_COLUMNS)


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of additional charges, overall and by readmission."""
    return dist.gaussian_kde(patients(spark, data_dir), "Additional_charges", "ReAdmis", points)


def joint_bins(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Binned vitamin D against additional charges, by readmission."""
    out = dist.joint_bins(patients(spark, data_dir), "VitD_levels", "Additional_charges", "ReAdmis", bins)
    return out.withColumnRenamed("ReAdmis", "readmis")


def readmission_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab and test, charge summaries and a correlation in one report.

    Also writes the crosstab, histogram and density tables behind the charts
    under the job folder.
    """
    df = patients(spark, data_dir)
    out = job_dir(spark, "readmission_exploration")
    cells_df = reports.crosstab(df, "ReAdmis", "Overweight")
    cells = [tuple(r) for r in cells_df.collect()]
    test = chi_square(cells)
    spark.createDataFrame(cells, cells_df.schema).write.parquet(os.path.join(out, "crosstab"))
    write_table(dist.histogram(df, "TotalCharge", 20), os.path.join(out, "total_charge_histogram"))
    write_table(dist.gaussian_kde(df, "Additional_charges", "ReAdmis", 200), os.path.join(out, "density"))
    summary = {r["column_name"]: r for r in describe(df, ["TotalCharge", "Additional_charges"]).collect()}
    corr = stats.correlation_pairs(df, [("VitD_levels", "Additional_charges")]).first()
    rows = [("chi_square", k, float(test[k]) if test[k] is not None else None)
            for k in ("statistic", "p_value", "dof", "n")]
    for name, col in (("total_charge", "TotalCharge"), ("additional_charges", "Additional_charges")):
        s = summary[col]
        for measure, key in (("n", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "p25"),
                             ("p50", "p50"), ("p75", "p75"), ("max", "max")):
            rows.append((name, measure, None if s[key] is None else float(s[key])))
    rows += [("vitd_additional_corr", "n", float(corr["n"])), ("vitd_additional_corr", "corr", corr["corr"])]
    return spark.createDataFrame(rows, "analysis string, measure string, value double")


def _pca_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients(spark, data_dir).select("CaseOrder", *PCA_COLUMNS).na.drop(subset=PCA_COLUMNS)


def _pca(spark: SparkSession, data_dir: str):
    df = _pca_input(spark, data_dir)
    m = stats.moments(df, PCA_COLUMNS)
    vals, vecs = stats.pca_from_moments(m, PCA_COLUMNS)
    return df, m, vals, vecs


def patient_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the seven standardised measures on each component."""
    _, _, _, vecs = _pca(spark, data_dir)
    rows = [(v, k + 1, float(vecs[i, k])) for i, v in enumerate(PCA_COLUMNS) for k in range(len(PCA_COLUMNS))]
    return spark.createDataFrame(rows, "variable string, component int, loading double")


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue, share and eigenvalue-above-one flag of each component."""
    _, _, vals, _ = _pca(spark, data_dir)
    total = float(vals.sum())
    rows = [(k + 1, float(v), float(v) / total, bool(v > 1.0)) for k, v in enumerate(vals)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double, kept boolean")


def patient_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component scores per patient: z-scores times loadings, as column arithmetic."""
    df, m, _, vecs = _pca(spark, data_dir)
    sd = [math.sqrt(m.cov[i, i] * m.n / (m.n - 1)) for i in range(len(PCA_COLUMNS))]
    z = [(F.col(c).cast("double") - F.lit(float(m.mean[i]))) / F.lit(sd[i]) for i, c in enumerate(PCA_COLUMNS)]
    scores = []
    for k in range(len(PCA_COLUMNS)):
        expr = None
        for i in range(len(PCA_COLUMNS)):
            term = z[i] * F.lit(float(vecs[i, k]))
            expr = term if expr is None else expr + term
        scores.append(expr.alias(f"PC{k + 1}"))
    return df.select("CaseOrder", *scores)


# ------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

_P = TABLE


def _rate_sql(where: str = "") -> str:
    return (f"CAST(count(ReAdmis) AS BIGINT) AS n, "
            f"CAST(count(*) FILTER (WHERE ReAdmis = 'Yes') AS DOUBLE) / NULLIF(count(ReAdmis), 0) AS rate")


READMISSION_RATE_BY_RISK_SQL = f"""
SELECT 'ALL' AS risk, {_rate_sql()} FROM {_P}
UNION ALL
SELECT Complication_risk, {_rate_sql()} FROM {_P} GROUP BY Complication_risk"""

ADMISSIONS_BY_TYPE_SQL = f"""
SELECT Initial_admin AS initial_admin, CAST(count(CaseOrder) AS BIGINT) AS admissions FROM {_P} GROUP BY Initial_admin"""

MEAN_CHARGE_KPI_SQL = f"""
SELECT CAST(count(TotalCharge) AS BIGINT) AS n, avg(TotalCharge) AS mean_charge,
       '$' || format('{{:,}}', CAST(round(avg(TotalCharge)) AS BIGINT)) AS label
FROM {_P}"""

_BAND_SQL = ("CASE WHEN Age >= 18 AND Age < 35 THEN '18-34' WHEN Age >= 35 AND Age < 50 THEN '35-49' "
             "WHEN Age >= 50 AND Age < 65 THEN '50-64' WHEN Age >= 65 AND Age < 80 THEN '65-79' "
             "WHEN Age >= 80 THEN '80+' END")

CHARGE_BY_AGE_BAND_SQL = f"""
SELECT {_BAND_SQL} AS age_band, CAST(count(*) AS BIGINT) AS n, avg(TotalCharge) AS mean_charge
FROM {_P} GROUP BY 1"""

READMISSION_BY_SERVICE_WITH_REFERENCE_SQL = f"""
WITH g AS (SELECT Services AS service, {_rate_sql()} FROM {_P} GROUP BY Services),
pooled AS (SELECT CAST(count(*) FILTER (WHERE ReAdmis = 'Yes') AS DOUBLE) / NULLIF(count(ReAdmis), 0) AS r FROM {_P})
SELECT service, n, rate, avg(rate) OVER () AS mean_of_rates, (SELECT r FROM pooled) AS pooled_rate FROM g"""

PATIENT_DASHBOARD_SQL = f"""
WITH whole AS (SELECT {_rate_sql()}, avg(TotalCharge) AS mean_charge, CAST(count(TotalCharge) AS BIGINT) AS n_charge
               FROM {_P}),
svc AS (SELECT Services AS grp, {_rate_sql()} FROM {_P} GROUP BY Services)
SELECT 'readmit_rate' AS view, CAST(NULL AS VARCHAR) AS grp, rate AS value, n FROM whole
UNION ALL SELECT 'readmit_rate_by_risk', Complication_risk, CAST(count(*) FILTER (WHERE ReAdmis = 'Yes') AS DOUBLE)
          / NULLIF(count(ReAdmis), 0), CAST(count(ReAdmis) AS BIGINT) FROM {_P} GROUP BY Complication_risk
UNION ALL SELECT 'admissions', Initial_admin, CAST(count(CaseOrder) AS DOUBLE), CAST(count(CaseOrder) AS BIGINT)
          FROM {_P} GROUP BY Initial_admin
UNION ALL SELECT 'mean_charge', NULL, mean_charge, n_charge FROM whole
UNION ALL SELECT 'charge_by_age_band', {_BAND_SQL}, avg(TotalCharge), CAST(count(*) AS BIGINT) FROM {_P} GROUP BY 2
UNION ALL SELECT 'service_rate', grp, rate, n FROM svc
UNION ALL SELECT 'service_reference', 'mean_of_rates', (SELECT avg(rate) FROM svc), (SELECT n FROM whole)
UNION ALL SELECT 'service_reference', 'pooled', rate, n FROM whole"""

FIRST_PATIENT_ROWS_SQL = f"""
SELECT CaseOrder, Customer_id, Interaction, UID, City, State, Age, Gender, ReAdmis, TotalCharge
FROM {_P} ORDER BY CaseOrder LIMIT 10"""

IMPUTE_MEAN_MEDIAN_SQL = f"""
SELECT CaseOrder, coalesce(Children, (SELECT median(Children) FROM {_P})) AS Children,
       coalesce(Age, (SELECT avg(Age) FROM {_P})) AS Age, coalesce(Income, (SELECT avg(Income) FROM {_P})) AS Income,
       coalesce(Initial_days, (SELECT median(Initial_days) FROM {_P})) AS Initial_days
FROM {_P}"""


def _mode_sql(c: str) -> str:
    return f"(SELECT {c} FROM {_P} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


IMPUTE_MODE_SQL = f"""
SELECT CaseOrder, {', '.join(f'coalesce({c}, {_mode_sql(c)}) AS {c}' for c in MODE_COLUMNS)} FROM {_P}"""


def _recode_sql(col: str, mapping: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {cases} ELSE {col} END"


GENDER_TIMEZONE_RECODE_SQL = f"""
SELECT CaseOrder, {_recode_sql('Gender', GENDER_CODES)} AS Gender, {_recode_sql('Timezone', TIMEZONE_CODES)} AS Timezone
FROM {_P}"""


def _bool_sql(c: str) -> str:
    ws = "' ' || chr(9) || chr(10) || chr(13)"
    return f"CASE lower(trim({c}, {ws})) WHEN 'yes' THEN true WHEN 'no' THEN false END"


YES_NO_BOOLEANS_SQL = f"SELECT CaseOrder, {', '.join(f'{_bool_sql(c)} AS {c}' for c in YES_NO_COLUMNS)} FROM {_P}"

CATEGORY_LEVELS_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS rows FROM {_P} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORY_COLUMNS) + """)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code,
       CAST(rows AS BIGINT) AS rows FROM f"""

VALUE_FREQUENCIES_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM {_P} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in FREQUENCY_COLUMNS) + """)
SELECT column_name, value, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM f"""

#: Numeric columns of the patient table, in table order.
PATIENT_NUMERIC_COLUMNS = ["CaseOrder", "Zip", "Lat", "Lng", "Population", "Children", "Age", "Income",
                           "VitD_levels", "Doc_visits", "Full_meals_eaten", "VitD_supp", "Overweight", "Anxiety",
                           "Initial_days", "TotalCharge", "Additional_charges"] + SURVEY_COLUMNS


def _describe_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
        f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max "
        f"FROM {_P}" for c in cols)


DESCRIBE_MEASURES_SQL = _describe_sql(PATIENT_NUMERIC_COLUMNS)

BOX_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       (SELECT CAST(min({c}) AS DOUBLE) FROM {_P} WHERE {c} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       (SELECT CAST(max({c}) AS DOUBLE) FROM {_P} WHERE {c} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM {_P}
         WHERE {c} < q.q1 - 1.5 * (q.q3 - q.q1) OR {c} > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
             quantile_cont({c}, 0.75) AS q3 FROM {_P}) q""" for c in BOX_COLUMNS)

READMIT_OVERWEIGHT_CROSSTAB_SQL = f"""
WITH rows_used AS (SELECT ReAdmis, Overweight FROM {_P} WHERE ReAdmis IS NOT NULL AND Overweight IS NOT NULL),
cells AS (SELECT r.ReAdmis AS readmis, c.Overweight AS overweight,
                 (SELECT count(*) FROM rows_used u WHERE u.ReAdmis = r.ReAdmis AND u.Overweight = c.Overweight) AS n
          FROM (SELECT DISTINCT ReAdmis FROM rows_used) r CROSS JOIN (SELECT DISTINCT Overweight FROM rows_used) c)
SELECT readmis, overweight, CAST(n AS BIGINT) AS n,
       sum(n) OVER (PARTITION BY readmis) * sum(n) OVER (PARTITION BY overweight) / sum(n) OVER () AS expected
FROM cells"""

OVERWEIGHT_GENDER_MARGINS_SQL = f"""
WITH rows_used AS (SELECT CAST(CAST(Overweight AS INTEGER) AS VARCHAR) AS ow, Gender AS g FROM {_P}
                   WHERE Overweight IS NOT NULL AND Gender IS NOT NULL),
cells AS (SELECT o.ow, s.g, (SELECT count(*) FROM rows_used u WHERE u.ow = o.ow AND u.g = s.g) AS n
          FROM (SELECT DISTINCT ow FROM rows_used) o CROSS JOIN (SELECT DISTINCT g FROM rows_used) s)
SELECT CASE WHEN grouping(ow) = 1 THEN 'All' ELSE ow END AS overweight,
       CASE WHEN grouping(g) = 1 THEN 'All' ELSE g END AS gender, CAST(sum(n) AS BIGINT) AS n
FROM cells GROUP BY CUBE (ow, g)"""


def _corr_sql(x: str, y: str, table: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"SELECT '{x}' AS x, '{y}' AS y, CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS n, "
            f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
            + ("1.0" if x == y else f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / "
                                    f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))))")
            + f" END AS corr FROM {table}")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_sql(x, y, _P) for x in CORRELATION_COLUMNS
                                           for y in CORRELATION_COLUMNS)

CHARGE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT min(TotalCharge) AS lo0, max(TotalCharge) AS hi0, count(TotalCharge) AS n FROM {_P}),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
             n FROM b),
binned AS (SELECT least(CAST(floor((TotalCharge - lo) / ((hi - lo) / 20)) AS BIGINT) + 1, 20) AS bin
           FROM {_P}, r WHERE TotalCharge IS NOT NULL)
SELECT CAST(k.bin AS INTEGER) AS bin, lo + (k.bin - 1) * (hi - lo) / 20 AS lower,
       CASE WHEN k.bin = 20 THEN hi ELSE lo + k.bin * (hi - lo) / 20 END AS upper,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = k.bin) AS BIGINT) AS count,
       (SELECT count(*) FROM binned WHERE binned.bin = k.bin) / (n * (hi - lo) / 20) AS density
FROM (SELECT range AS bin FROM range(1, 21)) k, r"""

JOINT_BINS_SQL = f"""
WITH u AS (SELECT ReAdmis, VitD_levels AS x, Additional_charges AS y FROM {_P}
           WHERE VitD_levels IS NOT NULL AND Additional_charges IS NOT NULL),
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM u)
SELECT ReAdmis AS readmis,
       CAST(least(floor((x - xl) / ((xh - xl) / 20)) + 1, 20) AS INTEGER) AS x_bin,
       CAST(least(floor((y - yl) / ((yh - yl) / 20)) + 1, 20) AS INTEGER) AS y_bin,
       CAST(count(*) AS BIGINT) AS count
FROM u, b GROUP BY 1, 2, 3"""

SURVEY_DOMAIN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} < 1 OR {c} > 8) AS BIGINT) AS outside, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in ("patient_admissions", "subscribers") for c in SURVEY_COLUMNS)

#: All columns of the patient table with their stored Spark type names, in table order.
PATIENT_COLUMN_TYPES = [
    ("CaseOrder", "bigint"), ("Customer_id", "string"), ("Interaction", "string"), ("UID", "string"),
    ("City", "string"), ("State", "string"), ("County", "string"), ("Zip", "bigint"), ("Lat", "double"),
    ("Lng", "double"), ("Population", "bigint"), ("Area", "string"), ("Timezone", "string"), ("Job", "string"),
    ("Children", "double"), ("Age", "double"), ("Education", "string"), ("Employment", "string"),
    ("Income", "double"), ("Marital", "string"), ("Gender", "string"), ("ReAdmis", "string"),
    ("VitD_levels", "double"), ("Doc_visits", "bigint"), ("Full_meals_eaten", "bigint"), ("VitD_supp", "bigint"),
    ("Soft_drink", "string"), ("Initial_admin", "string"), ("HighBlood", "string"), ("Stroke", "string"),
    ("Complication_risk", "string"), ("Overweight", "double"), ("Arthritis", "string"), ("Diabetes", "string"),
    ("Hyperlipidemia", "string"), ("BackPain", "string"), ("Anxiety", "double"), ("Allergic_rhinitis", "string"),
    ("Reflux_esophagitis", "string"), ("Asthma", "string"), ("Services", "string"), ("Initial_days", "double"),
    ("TotalCharge", "double"), ("Additional_charges", "double"),
] + [(c, "bigint") for c in SURVEY_COLUMNS]

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {_P}" for i, (c, t) in enumerate(PATIENT_COLUMN_TYPES))

PATIENT_NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"(count(*) - count({c})) / count(*) AS share FROM {_P}" for c, _ in PATIENT_COLUMN_TYPES) + ") WHERE null_count > 0"

CANDIDATE_KEY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count({c}) > count(DISTINCT {c}) OR count(*) - count({c}) >= 2) AS has_repeats, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"NOT (count({c}) > count(DISTINCT {c}) OR count(*) - count({c}) >= 2) AS candidate FROM {_P}"
    for c, _ in PATIENT_COLUMN_TYPES)


READMISSION_BY_POSTCODE_SQL = f"""
SELECT CASE WHEN length(CAST(Zip AS VARCHAR)) < 5 THEN lpad(CAST(Zip AS VARCHAR), 5, '0') ELSE CAST(Zip AS VARCHAR) END AS postcode,
       CAST(count(*) AS BIGINT) AS patients, avg(Lat) AS latitude, avg(Lng) AS longitude,
       printf('%.1f%%', round(100.0 * count(*) FILTER (WHERE ReAdmis = 'Yes') / count(*), 1)) AS readmission_rate,
       '$' || format('{{:,}}', CAST(round(avg(TotalCharge)) AS BIGINT)) AS mean_charge
FROM {_P} GROUP BY Zip"""

MEASURE_HISTOGRAMS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
WITH v AS (SELECT {c} AS v FROM {_P} WHERE {c} IS NOT NULL AND NOT isnan({c})),
s AS (SELECT min(v) AS lo, max(v) - min(v) AS r, count(*) AS n, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v),
b AS (SELECT *, CAST(ceil(greatest(log2(n) + 1, CASE WHEN iqr > 0 THEN r * n ** (1 / 3) / (2 * iqr) ELSE 0 END)) AS BIGINT) AS bins FROM s)
SELECT '{c}' AS column_name, bins, CAST(least(floor(bins * (v - lo) / r) + 1, bins) AS BIGINT) AS bin,
       lo + r * (least(floor(bins * (v - lo) / r) + 1, bins) - 1) / bins AS lower,
       lo + r * least(floor(bins * (v - lo) / r) + 1, bins) / bins AS upper, CAST(count(*) AS BIGINT) AS count
FROM v, b GROUP BY ALL)""" for c in HISTOGRAM_COLUMNS)
