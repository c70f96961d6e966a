"""Readmission factors and odds against pandas and numpy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from granary.operators.logistic import logistic_fit
from granary.operators.probability import chi2_sf, t_two_sided_p
from granary.plans import patients, readmission


@pytest.mark.parametrize("which", ["small", "odd"])
def test_factor_screen(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = patients.patients(spark, data_dir).toPandas()
    df = df[df["ReAdmis"].notna()]
    expected = []
    for c in readmission.CATEGORICAL_FACTORS:
        t = pd.crosstab(df[c], df["ReAdmis"] == "Yes").to_numpy(float)
        e, n = np.outer(t.sum(1), t.sum(0)) / t.sum(), t.sum()
        dof, gap = (t.shape[0] - 1) * (t.shape[1] - 1), abs(t - e)
        less = gap - np.minimum(0.5, gap) if dof == 1 else gap
        stat = (less ** 2 / e).sum()
        expected.append((c, "categorical", n, stat, dof, round(chi2_sf(stat, dof), 6), math.sqrt((gap ** 2 / e).sum() / n)))
    for c in readmission.NUMERIC_FACTORS:
        x = df[[c]].assign(y=df["ReAdmis"] == "Yes").dropna().to_numpy(float)
        r, dof = np.corrcoef(x.T)[0, 1], len(x) - 2
        t = r * math.sqrt(dof / (1 - r * r))
        expected.append((c, "numeric", len(x), t, dof, round(t_two_sided_p(t, dof), 6), abs(r)))
    expected.sort(key=lambda r: (-r[6], r[0]))
    rows = readmission.readmission_factor_screen(spark, data_dir).collect()
    assert [r.rank for r in rows] == list(range(1, 31))
    for row, want in zip(rows, expected):
        assert tuple(row)[:3] == want[:3] and row.dof == want[4]
        assert [row.statistic, row.p_value, row.effect] == pytest.approx([want[3], want[5], want[6]], rel=1e-6, abs=2e-6)


def test_constant_and_missing_factors(spark):
    df = spark.createDataFrame([(1.0, "a", "x", 3.0, 1.0, None), (0.0, "b", "x", 3.0, 2.0, None), (1.0, None, "x", 3.0, math.nan, None),
                                (None, "c", "y", 4.0, 9.0, 1.0), (0.0, "b", "x", 3.0, 0.0, None)],
                               "y double, two string, same string, flat double, free double, none double")
    rows = {r.factor: r for r in readmission.screen(df, F.col("y"), ["two", "same"], ["flat", "free", "none"]).collect()}
    assert {c: r.n for c, r in rows.items()} == {"two": 3, "same": 4, "flat": 4, "free": 3, "none": 0}
    assert all(rows[c].effect is rows[c].statistic is rows[c].p_value is None for c in ("same", "flat", "none"))
    assert rows["two"].effect == pytest.approx(1) and rows["free"].effect == pytest.approx(0)


def test_odds_are_the_minimum(spark, small):
    """The objective is convex, so a point without slope is its only minimum."""
    rows = readmission.model_rows(patients.clean_patients(patients.patients(spark, small))).toPandas()
    found = {r.term: math.log(r.odds_ratio) for r in readmission.readmission_odds_model(spark, small).collect()}
    y, x = rows.pop("ReAdmis").to_numpy(), rows.to_numpy()
    assert list(found) == ["intercept", *rows.columns]
    x = (x - x.mean(0)) / x.std(0)
    beta = np.array(list(found.values()))
    p = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    assert abs((p - y).sum()) < 1e-6 and np.abs(x.T @ (p - y) + beta[1:]).max() < 1e-6


def test_separable_rows_and_a_constant(spark):
    rows = spark.createDataFrame([(float(k > 50), float(k), 0.1) for k in range(100)], "y double, x double, same double")
    fit = logistic_fit(rows, "y", ["x", "same"])
    assert fit.coef[0] > 1 and fit.coef[1] == 0
    with pytest.raises(ValueError, match="both outcomes"):
        logistic_fit(rows.where("y = 1"), "y", ["x"])
