"""Telecom subscribers: churn regression, its diagnostics, and subscriber reports.

The regression follows a prepare / fit / check / prune / refit sequence:
columns are renamed to snake case, categorical answers become indicator
columns (first level dropped), tenure and monthly charge are z-scored with
the population deviation, and churn is regressed linearly on thirteen
predictors.  Every fit is one distributed moments pass; per-row outputs
(fitted values, residuals) are column expressions.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import distributions as dist
from granary.operators import features, reports, stats, validation
from granary.operators.distributions import grouped_box_stats
from granary.operators.probability import chi2_sf
from granary.operators.quality import numeric_columns
from granary.operators.stats import as_float
from granary.session import job_dir
from granary.sources.tables import read_table, write_table

TABLE = "subscribers"

#: Columns of the churn analysis, in the order of the prepared table.
ANALYSED = ["CaseOrder", "Tenure", "MonthlyCharge", "Bandwidth_GB_Year", "Income", "Age", "Children", "Contacts",
            "Outage_sec_perweek", "Item5", "Item6", "Item7", "Item8", "Churn", "Contract", "InternetService", "Gender"]
#: Names of model terms that differ from the stored name in lower case.
TERMS = {"CaseOrder": "case_order", "MonthlyCharge": "monthly_charge", "InternetService": "internet_service",
         "Item5": "options", "Item6": "respectful_response", "Item7": "courteous_exchange", "Item8": "active_listening"}
#: Categorical columns turned into indicators, first level dropped.
DUMMY_COLUMNS = ["contract", "internet_service", "gender", "churn"]
#: Measures z-scored with the population deviation.
SCALED_COLUMNS = ["monthly_charge", "tenure", "bandwidth_gb_year"]

TARGET = "churn_Yes"
PREDICTORS = ["tenure", "monthly_charge", "internet_service_Fiber Optic", "contract_Two Year", "children", "age",
              "income", "outage_sec_perweek", "contacts", "options", "respectful_response",
              "courteous_exchange", "active_listening"]
ALPHA = 0.05


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def prepare(raw: DataFrame) -> DataFrame:
    """Select and name the analysed columns, add indicators, z-score and log-transform."""
    renamed = raw.select(*[F.col(c).alias(TERMS.get(c, c.lower())) for c in ANALYSED])
    encoded = features.dummies(renamed, DUMMY_COLUMNS, drop_first=True)
    scaled = features.standardize(encoded, SCALED_COLUMNS, ddof=0)
    return scaled.withColumn("log_monthly_charge", F.log1p("monthly_charge"))


def churn_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared churn table: the analysed columns under their term names,
    first-level-dropped indicators, population z-scores of monthly charge,
    tenure and bandwidth, and the log (``log1p``) of the scaled charge."""
    return prepare(subscribers(spark, data_dir))


def model_rows(prepared: DataFrame) -> DataFrame:
    """Complete rows for the regression: no null among the variables used."""
    return prepared.select("case_order", TARGET, *PREDICTORS).na.drop(subset=[TARGET] + PREDICTORS)


class ChurnAnalysis:
    """Full and reduced fits over one set of complete rows."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.moments = stats.moments(rows, [TARGET] + PREDICTORS)
        self.full = stats.ols_from_moments(self.moments, TARGET, PREDICTORS)
        table = {r[0]: r for r in self.full.table()}
        self.kept = [x for x in PREDICTORS if table[x][4] is not None and table[x][4] < ALPHA]
        self.reduced = stats.ols_from_moments(self.moments, TARGET, self.kept)

    def fits(self):
        return [("full", self.full), ("reduced", self.reduced)]

    def residuals(self) -> DataFrame:
        parts = []
        for name, fit in self.fits():
            fitted = fit.fitted()
            parts.append(self.rows.select(F.lit(name).alias("model"), F.col("case_order"),
                                          fitted.alias("fitted"), (F.col(TARGET) - fitted).alias("residual")))
        return parts[0].unionByName(parts[1])


def _analysis(spark: SparkSession, data_dir: str) -> ChurnAnalysis:
    return ChurnAnalysis(model_rows(prepare(subscribers(spark, data_dir))))


def churn_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the full linear churn model."""
    return stats.coefficient_table(spark, _analysis(spark, data_dir).full)


def churn_reduced_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table after dropping predictors with p >= 0.05 once."""
    return stats.coefficient_table(spark, _analysis(spark, data_dir).reduced)


def churn_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each predictor."""
    a = _analysis(spark, data_dir)
    return spark.createDataFrame(stats.vif(a.moments, PREDICTORS), "feature string, vif double")


def _diagnostics(a: ChurnAnalysis) -> dict:
    resid = stats.residual_statistics(a.rows, F.col(TARGET) - a.full.fitted(), "case_order")
    return stats.fit_statistics(a.full, resid)


DIAGNOSTIC_SCHEMA = ("n bigint, r2 double, adj_r2 double, f_stat double, f_pvalue double, log_likelihood double, "
                     "aic double, bic double, skew double, kurtosis double, jarque_bera double, jb_pvalue double, "
                     "durbin_watson double, condition_number double")


def churn_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics and residual diagnostics of the full model."""
    d = _diagnostics(_analysis(spark, data_dir))
    names = [f.split()[0] for f in DIAGNOSTIC_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(d[k] for k in names)], DIAGNOSTIC_SCHEMA)


def churn_assumption_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the residuals of both models are normal, of equal variance and independent.

    Normality is tested by the omnibus K², equal variance by regressing the squared residuals on the model's own
    predictors (Breusch-Pagan), and independence by Durbin-Watson in case order, which has no p-value here.
    """
    a = _analysis(spark, data_dir)
    out = []
    for model, fit in a.fits():
        residual = F.col(TARGET) - fit.fitted()
        seen = stats.residual_statistics(a.rows, residual, "case_order")
        out.append((model, "omnibus", stats.omnibus(seen["n"], seen["skew"], seen["kurtosis"]), 2))
        terms = fit.terms[1:]
        spread = stats.ols(a.rows.select(*terms, (residual * residual).alias("squared")), "squared", terms) if terms else None
        out.append((model, "breusch_pagan", as_float(spread.n * spread.r2) if spread else None, len(terms)))
        out.append((model, "durbin_watson", seen["dw_num"] / seen["sse"] if seen["sse"] else None, None))
    rows = [(*r, round(chi2_sf(r[2], r[3]), 6) if r[3] and r[2] is not None else None) for r in out]
    return spark.createDataFrame(rows, "model string, test string, statistic double, dof int, p_value double")


def _round_half_up(x: float, digits: int) -> float:
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP))


def comparison(a: ChurnAnalysis) -> list[tuple]:
    return [(name, fit.k, fit.n, _round_half_up(fit.r2, 3), _round_half_up(fit.adj_r2, 4))
            for name, fit in a.fits()]


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared (3 places) and adjusted R-squared (4 places) of both models."""
    return spark.createDataFrame(comparison(_analysis(spark, data_dir)),
                                 "model string, terms int, n bigint, r2 double, adj_r2 double")


def churn_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual per subscriber under both models."""
    return _analysis(spark, data_dir).residuals()


def residual_trend(spark: SparkSession, data_dir: str, points: int = 50, frac: float = 2.0 / 3.0) -> DataFrame:
    """Local-line trend of residuals on fitted values, per model."""
    scored = _analysis(spark, data_dir).residuals()
    return dist.local_linear_trend(scored, "model", "fitted", "residual", points, frac)


def churn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end job: prepare, fit, check collinearity, prune, refit, compare.

    Writes the prepared table, the collinearity report and the fit
    statistics of both models under the job folder; the prepared table is
    read back so every later pass starts from it rather than from the raw
    scan.
    """
    out = job_dir(spark, "churn_regression")
    path = write_table(prepare(subscribers(spark, data_dir)), os.path.join(out, "prepared"))
    a = ChurnAnalysis(model_rows(spark.read.parquet(path)))
    spark.createDataFrame(stats.vif(a.moments, PREDICTORS), "feature string, vif double") \
        .write.parquet(os.path.join(out, "vif"))
    spark.createDataFrame(comparison(a), "model string, terms int, n bigint, r2 double, adj_r2 double") \
        .write.parquet(os.path.join(out, "fit_statistics"))
    rows = [(name,) + r for name, fit in a.fits() for r in fit.table()]
    return spark.createDataFrame(rows, "model string, term string, coef double, std_err double, t double, "
                                       "p_value double, ci_low double, ci_high double")


FOLDS = 5


def cross_validate(rows: DataFrame, folds: int = FOLDS) -> list[tuple]:
    """Fit both models without each fold in turn and measure how well they predict it.

    ``rows`` are those of :func:`model_rows`, read four times; the case number sets a row's fold.  Every fold prunes its own full
    model.  Rows are (model, fold, train_rows, test_rows, terms, mse, auc), the last three null where
    the full model lacks unique coefficients or p-values.
    """
    rows = rows.withColumn("fold", F.pmod("case_order", F.lit(folds)).cast("int"))
    sums = validation.fold_moments(rows, [TARGET] + PREDICTORS, "fold")
    fits = {}
    for fold, (_, others) in sums.items():
        if not validation.independent(others, PREDICTORS) or others.n <= len(PREDICTORS) + 1:
            continue
        full = stats.ols_from_moments(others, TARGET, PREDICTORS)
        p_values = {r[0]: r[4] for r in full.table()}
        if None not in p_values.values():
            kept = [x for x in PREDICTORS if p_values[x] < ALPHA]
            fits |= {("full", fold): full, ("reduced", fold): stats.ols_from_moments(others, TARGET, kept)}
    auc = {}
    if fits:
        scores = F.array(*[F.struct(F.lit(model).alias("model"), F.coalesce(*[
            F.when(F.col("fold") == fold, fit.fitted()) for (name, fold), fit in fits.items() if name == model]).alias("score"))
            for model in ("full", "reduced")])
        scored = rows.select("fold", TARGET, F.inline(scores)).where("score IS NOT NULL")
        auc = validation.ranking_quality(scored, ["model", "fold"], "score", TARGET)
    out = []
    for model in ("full", "reduced"):
        for fold, (own, others) in sorted(sums.items()):
            fit = fits.get((model, fold))
            out.append((model, fold, others.n, own.n, fit and fit.k, fit and validation.mean_squared_error(fit, own, TARGET),
                        auc.get((model, fold))))
    return out


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the full and the reduced model predict subscribers that they were not fitted on."""
    path = os.path.join(job_dir(spark, "churn_cross_validation"), "rows")
    write_table(model_rows(prepare(subscribers(spark, data_dir))), path)
    return spark.createDataFrame(cross_validate(spark.read.parquet(path)), "model string, fold int, train_rows bigint, "
                                 "test_rows bigint, terms int, mse double, auc double")


# ------------------------------------------------------------ subscriber reports

CHARTED = ["MonthlyCharge", "Tenure", "Bandwidth_GB_Year", "Age", "Income"]
BOX_MEASURES = ["n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"]


def subscriber_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind the charts of the churn study, as one long table.

    Box plots of tenure, of charge by service and of bandwidth by churn, a histogram of the charge, and the
    correlations of five measures; null and NaN are left out.  The binned scatter of tenure against charge and the
    density curves of charge and bandwidth, all by churn, are written under the job folder.
    """
    out = job_dir(spark, "subscriber_exploration")
    measures = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in CHARTED}
    path = write_table(subscribers(spark, data_dir).select("InternetService", "Churn", *[v.alias(c) for c, v in measures.items()]),
                       os.path.join(out, "measures"))
    df = spark.read.parquet(path)
    write_table(dist.joint_bins(df, "Tenure", "MonthlyCharge", "Churn"), os.path.join(out, "tenure_charge_bins"))
    for name, c in (("charge", "MonthlyCharge"), ("bandwidth", "Bandwidth_GB_Year")):
        write_table(dist.gaussian_kde(df, c, "Churn"), os.path.join(out, f"{name}_density"))

    def long(chart: str, rows: DataFrame, grp: str, values: list[str]) -> DataFrame:
        return rows.select(F.lit(chart).alias("chart"), F.col(grp).cast("string").alias("grp"), F.inline(F.array(*[
            F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])))

    correlations = stats.correlation_pairs(df, [(x, y) for x in CHARTED for y in CHARTED])
    return reduce(DataFrame.unionByName, [
        long("tenure", dist.box_stats(df, ["Tenure"]).withColumn("grp", F.lit("all")), "grp", BOX_MEASURES),
        long("charge_by_service", grouped_box_stats(df, "MonthlyCharge", "InternetService"), "grp", BOX_MEASURES),
        long("bandwidth_by_churn", grouped_box_stats(df, "Bandwidth_GB_Year", "Churn"), "grp", BOX_MEASURES),
        long("charge_histogram", dist.histogram(df, "MonthlyCharge", 30), "bin", ["count"]),
        correlations.select(F.lit("correlation").alias("chart"), F.col("x").alias("grp"), F.col("y").alias("measure"),
                            F.col("corr").alias("value"))])


def correlation_with_target(spark: SparkSession, data_dir: str, target: str = "MonthlyCharge") -> DataFrame:
    """Pairwise-complete correlation of every numeric column with the target."""
    df = subscribers(spark, data_dir)
    cols = numeric_columns(df, exclude=("CaseOrder",))
    out = stats.correlation_pairs(df, [(c, target) for c in cols])
    return out.select(F.col("x").alias("column_name"), "n", "corr")


def churn_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly charge of churned and retained subscribers."""
    return (subscribers(spark, data_dir).where(F.col("Churn").isNotNull())
            .groupBy(F.col("Churn").alias("churn"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("MonthlyCharge").alias("mean_monthly_charge")))


def charge_box_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of the monthly charge per internet service."""
    return grouped_box_stats(subscribers(spark, data_dir), "MonthlyCharge", "InternetService")


#: Income class edges and names of the bracket report.
INCOME_EDGES = [20000, 45000, 90000, 150000]
INCOME_CLASSES = ["lower_class", "lower_middle", "middle", "upper_middle", "upper_class"]


def internet_income_brackets(spark: SparkSession, data_dir: str, edges: list[float] | None = None) -> DataFrame:
    """Subscriber counts per internet service and income class."""
    out = reports.bracket_counts(subscribers(spark, data_dir), "InternetService", "Income",
                                 edges or INCOME_EDGES, INCOME_CLASSES)
    return out.withColumnRenamed("InternetService", "internetservice")


# ------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

INTERNET_INCOME_BRACKETS_SQL = f"""
SELECT InternetService AS internetservice,
       CAST(count(*) FILTER (WHERE Income < 20000) AS BIGINT) AS lower_class,
       CAST(count(*) FILTER (WHERE Income >= 20000 AND Income < 45000) AS BIGINT) AS lower_middle,
       CAST(count(*) FILTER (WHERE Income >= 45000 AND Income < 90000) AS BIGINT) AS middle,
       CAST(count(*) FILTER (WHERE Income >= 90000 AND Income < 150000) AS BIGINT) AS upper_middle,
       CAST(count(*) FILTER (WHERE Income >= 150000) AS BIGINT) AS upper_class
FROM {TABLE} GROUP BY InternetService"""

CHARGE_BOX_BY_SERVICE_SQL = f"""
WITH box AS (SELECT InternetService AS grp, CAST(count(*) AS BIGINT) AS n, quantile_cont(MonthlyCharge, 0.25) AS q1,
                    quantile_cont(MonthlyCharge, 0.5) AS median, quantile_cont(MonthlyCharge, 0.75) AS q3
             FROM {TABLE} WHERE MonthlyCharge IS NOT NULL GROUP BY 1)
SELECT grp, n, q1, median, q3, q3 - q1 AS iqr,
       min(MonthlyCharge) FILTER (WHERE MonthlyCharge >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(MonthlyCharge) FILTER (WHERE MonthlyCharge <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       CAST(count(*) FILTER (WHERE MonthlyCharge < q1 - 1.5 * (q3 - q1) OR MonthlyCharge > q3 + 1.5 * (q3 - q1)) AS BIGINT)
           AS outliers
FROM box JOIN {TABLE} ON InternetService IS NOT DISTINCT FROM grp WHERE MonthlyCharge IS NOT NULL
GROUP BY grp, n, q1, median, q3"""

CHURN_MEAN_BY_GROUP_SQL = f"""
SELECT Churn AS churn, CAST(count(*) AS BIGINT) AS n, avg(MonthlyCharge) AS mean_monthly_charge
FROM {TABLE} WHERE Churn IS NOT NULL GROUP BY Churn"""

#: Numeric subscriber columns other than the case number, in table order.
SUBSCRIBER_NUMERIC_COLUMNS = ["Zip", "Lat", "Lng", "Population", "Children", "Age", "Income", "Outage_sec_perweek",
                              "Email", "Contacts", "Yearly_equip_failure", "Tenure", "MonthlyCharge",
                              "Bandwidth_GB_Year"] + [f"Item{i}" for i in range(1, 9)]

CORRELATION_WITH_TARGET_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND MonthlyCharge IS NOT NULL) AS BIGINT)"
    f" AS n, CASE WHEN regr_sxx(MonthlyCharge, {c}) > 0 AND regr_syy(MonthlyCharge, {c}) > 0 THEN "
    + ("1.0" if c == "MonthlyCharge" else
       f"greatest(-1.0, least(1.0, regr_sxy(MonthlyCharge, {c}) / sqrt(regr_sxx(MonthlyCharge, {c}) * "
       f"regr_syy(MonthlyCharge, {c}))))")
    + f" END AS corr FROM {TABLE}" for c in SUBSCRIBER_NUMERIC_COLUMNS)


def _box_sql(chart: str, measure: str, grp: str) -> str:
    """Long box data of a measure for each value of ``grp``."""
    return f"""
SELECT '{chart}' AS chart, grp, unnest(['n', 'q1', 'median', 'q3', 'low_whisker', 'high_whisker', 'outliers']) AS measure,
       unnest([n, q1, median, q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)),
               count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))]::DOUBLE[]) AS value
FROM (SELECT grp, v, count(*) OVER g AS n, quantile_cont(v, 0.25) OVER g AS q1, quantile_cont(v, 0.5) OVER g AS median,
             quantile_cont(v, 0.75) OVER g AS q3
      FROM (SELECT {grp} AS grp, CAST({measure} AS DOUBLE) AS v FROM {TABLE}) WHERE v IS NOT NULL AND NOT isnan(v)
      WINDOW g AS (PARTITION BY grp))
GROUP BY grp, n, q1, median, q3"""


def _charge_histogram_sql(bins: int) -> str:
    return f"""
SELECT 'charge_histogram' AS chart, CAST(k AS VARCHAR) AS grp, 'count' AS measure, CAST(count(v) AS DOUBLE) AS value
FROM range(1, {bins + 1}) AS b(k) LEFT JOIN (
  SELECT v, least(floor((v - min(v) OVER ()) / ((max(v) OVER () - min(v) OVER ()) / {bins})) + 1, {bins}) AS bin
  FROM (SELECT MonthlyCharge AS v FROM {TABLE} WHERE MonthlyCharge IS NOT NULL AND NOT isnan(MonthlyCharge))) ON bin = k
GROUP BY k"""


SUBSCRIBER_EXPLORATION_SQL = " UNION ALL ".join([
    _box_sql("tenure", "Tenure", "'all'"), _box_sql("charge_by_service", "MonthlyCharge", "InternetService"),
    _box_sql("bandwidth_by_churn", "Bandwidth_GB_Year", "Churn"), _charge_histogram_sql(30),
    *[f"SELECT 'correlation', '{x}', '{y}', corr({x}, {y}) FROM {TABLE} WHERE NOT isnan({x}::DOUBLE) AND NOT isnan({y}::DOUBLE)"
      for x in CHARTED for y in CHARTED]])
