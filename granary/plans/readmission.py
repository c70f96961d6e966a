"""What drives readmission: every recorded factor on its own, and a model of several at once."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.logistic import LogisticFit, logistic_fit
from granary.operators.probability import chi2_sf, t_two_sided_p
from granary.plans.patients import CORRELATION_COLUMNS, clean_patients, patients
from granary.session import job_dir
from granary.sources.tables import write_table

CATEGORICAL_FACTORS = ["Area", "Marital", "Gender", "Education", "Employment", "Soft_drink", "Initial_admin", "Complication_risk",
                       "Services", "HighBlood", "Stroke", "Overweight", "Arthritis", "Diabetes", "Hyperlipidemia", "BackPain",
                       "Anxiety", "Allergic_rhinitis", "Reflux_esophagitis", "Asthma"]
NUMERIC_FACTORS = CORRELATION_COLUMNS

#: Predictors of the odds model that the cleaned table has; complication risk adds one for each level above the lowest.
MODEL_COLUMNS = ["Age", "Initial_days", "Overweight", "Anxiety", "HighBlood", "Stroke", "Arthritis", "Diabetes", "Hyperlipidemia",
                 "BackPain", "Allergic_rhinitis", "Reflux_esophagitis", "Asthma"]
RISK_LEVELS = ["High", "Medium"]


# ------------------------------------------------------------ single factors

def factor_sums(df: DataFrame, outcome: Column, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Counts for each level of every categorical factor and moments of every numeric one, in one pass.

    ``outcome`` is 0 or 1.  Null and NaN are missing, and each factor uses the rows where it and the outcome are present.
    """
    number = lambda c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
    text = lambda c: (number(c) if dict(df.dtypes)[c] in ("double", "float") else F.col(f"`{c}`")).cast("string")
    offers = F.array(*[F.struct(F.lit(c).alias("factor"), text(c).alias("level"), F.lit(None).cast("double").alias("x"))
                       for c in categorical],
                     *[F.struct(F.lit(c).alias("factor"), F.lit(None).cast("string").alias("level"), number(c).alias("x"))
                       for c in numeric])
    present = df.select(outcome.alias("y"), F.inline(offers)).where("y IS NOT NULL AND (level IS NOT NULL OR x IS NOT NULL)")
    return present.groupBy("factor", "level").agg(
        F.count("*").alias("n"), F.sum("y").alias("hits"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))


def screen(df: DataFrame, outcome: Column, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Test every factor for association with a 0/1 outcome and rank the factors by strength.

    Categorical factors get a chi-square test, with Yates' correction at one degree of freedom, and numeric ones
    a t test of their correlation.  Both effects lie between 0 and 1.  Only one row per factor reaches the driver.
    """
    sums = factor_sums(df, outcome, categorical, numeric)
    totals = sums.groupBy("factor").agg(F.sum("n").alias("total"), F.sum("hits").alias("all_hits"), F.count("level").alias("levels"))
    expected = F.col("n") * F.col("all_hits") / F.col("total")
    gap = F.abs(F.col("hits") - expected)
    corrected = F.when(F.col("levels") == 2, gap - F.least(F.lit(0.5), gap)).otherwise(gap)
    # Hits and the others of a level miss their expected counts by the same gap.
    weight = F.try_divide(F.lit(1.0), expected) + F.try_divide(F.lit(1.0), F.col("n") - expected)
    found = (sums.join(totals, "factor").groupBy("factor")
             .agg(F.first("total").alias("n"), F.first("all_hits").alias("hits"), F.first("levels").alias("levels"),
                  F.sum(gap * gap * weight).alias("plain"), F.sum(corrected * corrected * weight).alias("statistic"),
                  *[F.max(c).alias(c) for c in ("sxy", "sxx", "syy")], F.bool_or(F.col("low") < F.col("high")).alias("varies"))
             .collect())
    by_factor = {r["factor"]: r.asDict() for r in found}
    rows = [_tested(c, kind, by_factor.get(c)) for kind, cs in (("categorical", categorical), ("numeric", numeric)) for c in cs]
    rows.sort(key=lambda r: (r[6] is None, -(r[6] or 0.0), r[0]))
    return df.sparkSession.createDataFrame(
        [(*r, k) for k, r in enumerate(rows, 1)], "factor string, kind string, n bigint, statistic double, dof bigint, "
                                                  "p_value double, effect double, rank int")


def _tested(factor: str, kind: str, sums: dict | None) -> tuple:
    """Statistic, degrees of freedom, p-value and effect of one factor; null where it or the outcome is constant."""
    n, hits = (int(sums["n"]), sums["hits"]) if sums else (0, 0)
    both = 0 < hits < n
    if kind == "categorical":
        dof = max(0, sums["levels"] - 1) * both if sums else 0
        if not dof:
            return factor, kind, n, None, dof, None, None
        return (factor, kind, n, sums["statistic"], dof, round(chi2_sf(sums["statistic"], dof), 6), math.sqrt(sums["plain"] / n))
    dof = n - 2
    if not (both and sums["varies"] and dof > 0):
        return factor, kind, n, None, dof, None, None
    r = max(-1.0, min(1.0, sums["sxy"] / math.sqrt(sums["sxx"] * sums["syy"])))
    t = r * math.sqrt(dof / (1 - r * r)) if abs(r) < 1 else math.copysign(math.inf, r)
    return factor, kind, n, t, dof, round(t_two_sided_p(t, dof), 6), abs(r)


def readmission_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded patient factor by its association with readmission."""
    df = patients(spark, data_dir)
    readmitted = F.when(F.col("ReAdmis").isNotNull(), (F.col("ReAdmis") == "Yes").cast("double"))
    return screen(df, readmitted, CATEGORICAL_FACTORS, NUMERIC_FACTORS)


# --------------------------------------------------------------- odds model

def model_rows(cleaned: DataFrame) -> DataFrame:
    """Readmission and the predictors of cleaned patients as numbers; incomplete rows are left out."""
    risks = {f"risk_{level}": F.col("Complication_risk") == level for level in RISK_LEVELS}
    columns = {c: F.col(c) for c in ["ReAdmis", *MODEL_COLUMNS]} | risks
    return cleaned.select(*[c.cast("double").alias(name) for name, c in columns.items()]).na.drop()


def save_fit(spark: SparkSession, fit: LogisticFit, path: str) -> str:
    """Store coefficients with the scaling that they need, at a new path."""
    rows = [("intercept", fit.intercept, None, None)] + [
        (term, *map(float, row)) for term, *row in zip(fit.terms, fit.coef, fit.mean, fit.deviation)]
    return write_table(spark.createDataFrame(rows, "term string, coef double, mean double, deviation double").coalesce(1), path)


def readmission_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor by which each predictor changes the odds of readmission, per standard deviation.

    The rows used and the fitted model are stored under the job folder.
    """
    out = job_dir(spark, "readmission_odds_model")
    path = write_table(model_rows(clean_patients(patients(spark, data_dir))), os.path.join(out, "rows"))
    rows = spark.read.parquet(path)
    fit = logistic_fit(rows, "ReAdmis", [c for c in rows.columns if c != "ReAdmis"])
    model = spark.read.parquet(save_fit(spark, fit, os.path.join(out, "model")))
    return model.select("term", F.exp("coef").alias("odds_ratio"))
