"""Statistics jobs against NumPy computations and their stated laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from granary.operators import distributions as dist
from granary.operators import probability, quantiles, stats
from granary.plans import churn, patients


def test_distribution_tails_known_values():
    # Two-sided t p-value for t=2 at 10 degrees of freedom, and its 97.5% quantile.
    assert math.isclose(probability.t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(probability.t_quantile(0.975, 10), 2.228138852, rel_tol=1e-7)
    # Chi-square upper tails and an F upper tail.
    assert math.isclose(probability.chi2_sf(3.841458821, 1), 0.05, rel_tol=1e-7)
    assert math.isclose(probability.chi2_sf(5.991464547, 2), 0.05, rel_tol=1e-7)
    assert math.isclose(probability.f_sf(4.964602743, 1, 10), 0.05, rel_tol=1e-6)


@pytest.fixture(scope="module")
def churn_rows(spark, small):
    return churn.model_rows(churn.prepare(churn.subscribers(spark, small))).toPandas()


def test_ols_matches_least_squares(spark, small, churn_rows):
    x = np.column_stack([np.ones(len(churn_rows))] + [churn_rows[c].to_numpy(float) for c in churn.PREDICTORS])
    y = churn_rows[churn.TARGET].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, k = x.shape
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (resid @ resid) / (n - k))
    got = {r["term"]: r for r in churn.churn_ols(spark, small).collect()}
    for i, term in enumerate(["const"] + churn.PREDICTORS):
        assert math.isclose(got[term]["coef"], beta[i], rel_tol=1e-6, abs_tol=1e-10)
        assert math.isclose(got[term]["std_err"], se[i], rel_tol=1e-6, abs_tol=1e-12)
        t = beta[i] / se[i]
        assert math.isclose(got[term]["p_value"], probability.t_two_sided_p(t, n - k), rel_tol=1e-6, abs_tol=1e-300)


def test_vif_matches_auxiliary_regressions(spark, small, churn_rows):
    got = {r["feature"]: r["vif"] for r in churn.churn_vif(spark, small).collect()}
    for j, name in enumerate(churn.PREDICTORS):
        others = [c for c in churn.PREDICTORS if c != name]
        x = np.column_stack([np.ones(len(churn_rows))] + [churn_rows[c].to_numpy(float) for c in others])
        y = churn_rows[name].to_numpy(float)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
        assert math.isclose(got[name], 1 / (1 - r2), rel_tol=1e-6)
        assert got[name] >= 1


def test_reduced_model_and_comparison(spark, small):
    full = {r["term"]: r for r in churn.churn_ols(spark, small).collect()}
    reduced = {r["term"] for r in churn.churn_reduced_ols(spark, small).collect()}
    assert reduced == {"const"} | {t for t, r in full.items() if t != "const" and r["p_value"] < 0.05}
    comp = {r["model"]: r for r in churn.churn_model_comparison(spark, small).collect()}
    assert comp["reduced"]["r2"] <= comp["full"]["r2"]
    assert comp["full"]["terms"] == 14


def test_residuals_sum_to_zero(spark, small):
    rows = churn.churn_residuals(spark, small).groupBy("model").agg(F.sum("residual").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-6 for r in rows)


def test_one_large_key_leaves_the_parts_even(spark):
    e = np.random.default_rng(3).normal(size=4000)
    rows = spark.createDataFrame([(k if k < 3999 else 10 ** 12, float(x)) for k, x in enumerate(e)], "k long, e double")
    parts = [r["count"] for r in stats.ordered_parts(rows, "k").groupBy("__part").count().collect()]
    assert sum(parts) == 4000 and max(parts) < 4000 * 0.75
    found = stats.residual_statistics(rows, F.col("e"), "k")
    assert found["n"] == 4000 and math.isclose(found["dw_num"], np.sum(np.diff(e) ** 2), rel_tol=1e-9)


def test_diagnostics_durbin_watson_matches_numpy(spark, small, churn_rows):
    x = np.column_stack([np.ones(len(churn_rows))] + [churn_rows[c].to_numpy(float) for c in churn.PREDICTORS])
    y = churn_rows[churn.TARGET].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    order = np.argsort(churn_rows["case_order"].to_numpy())
    e = (y - x @ beta)[order]
    d = churn.churn_ols_diagnostics(spark, small).first()
    assert math.isclose(d["durbin_watson"], np.sum(np.diff(e) ** 2) / np.sum(e ** 2), rel_tol=1e-6)
    m2 = np.mean((e - e.mean()) ** 2)
    assert math.isclose(d["skew"], np.mean((e - e.mean()) ** 3) / m2 ** 1.5, rel_tol=1e-6)
    assert math.isclose(d["kurtosis"], np.mean((e - e.mean()) ** 4) / m2 ** 2, rel_tol=1e-6)
    eig = np.linalg.eigvalsh(x.T @ x)
    assert math.isclose(d["condition_number"], math.sqrt(eig.max() / eig.min()), rel_tol=1e-4)


def test_residual_trend_close_to_direct_local_lines(spark, small):
    scored = churn.churn_residuals(spark, small).toPandas()
    got = churn.residual_trend(spark, small).toPandas()
    for model, part in scored.groupby("model"):
        fx, ry = part["fitted"].to_numpy(), part["residual"].to_numpy()
        k = math.ceil(2 / 3 * len(fx))
        sd = ry.std()
        for _, row in got[got["model"] == model].iterrows():
            d = np.abs(fx - row["x"])
            near = np.argsort(d)[:k]
            dmax = d[near].max()
            w = (1 - (d[near] / dmax) ** 3) ** 3
            xm, ym = np.average(fx[near], weights=w), np.average(ry[near], weights=w)
            slope = np.sum(w * (fx[near] - xm) * (ry[near] - ym)) / np.sum(w * (fx[near] - xm) ** 2)
            assert abs(row["trend"] - (ym + slope * (row["x"] - xm))) <= 0.01 * sd


def test_pca_laws(spark, small):
    loadings = patients.patient_pca_loadings(spark, small).toPandas()
    mat = loadings.pivot(index="variable", columns="component", values="loading").to_numpy()
    assert np.allclose(mat.T @ mat, np.eye(7), atol=1e-9)
    for k in range(7):
        col = mat[:, k]
        assert col[np.argmax(np.abs(col))] > 0
    scree = patients.pca_scree(spark, small).toPandas().sort_values("component")
    scores = patients.patient_pca_scores(spark, small).toPandas()
    n = len(scores)
    for k in range(1, 8):
        s = scores[f"PC{k}"].to_numpy()
        assert abs(s.mean()) < 1e-9
        assert math.isclose(np.sum(s ** 2) / n, scree["eigenvalue"].iloc[k - 1], rel_tol=1e-9)
    assert math.isclose(scree["eigenvalue"].sum(), 7 * (n - 1) / n, rel_tol=1e-9)


def test_chi_square_by_hand(spark, small):
    df = patients.patients(spark, small).select("ReAdmis", "Overweight").na.drop().toPandas()
    table = df.groupby(["ReAdmis", "Overweight"]).size().unstack(fill_value=0).to_numpy(float)
    exp = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    diff = np.abs(table - exp)
    diff -= np.minimum(0.5, diff)
    stat = float(np.sum(diff ** 2 / exp))
    row = patients.readmit_overweight_chi_square(spark, small).first()
    assert math.isclose(row["statistic"], stat, rel_tol=1e-9)
    assert math.isclose(row["p_value"], math.erfc(math.sqrt(stat / 2)), rel_tol=1e-9)
    assert row["dof"] == 1 and row["n"] == len(df)


def test_kde_matches_direct_sum(spark, small):
    got = patients.density_curve(spark, small, points=25).toPandas()
    values = patients.patients(spark, small).select("ReAdmis", "Additional_charges").toPandas()
    for grp, part in got.groupby("grp"):
        v = values["Additional_charges"] if grp == "all" else values.loc[values["ReAdmis"] == grp, "Additional_charges"]
        v = v.dropna().to_numpy()
        h = v.std(ddof=1) * len(v) ** (-0.2)
        for _, r in part.iterrows():
            ref = np.sum(np.exp(-(r["x"] - v) ** 2 / (2 * h * h))) / (len(v) * h * math.sqrt(2 * math.pi))
            assert math.isclose(r["density"], ref, rel_tol=1e-9)


def test_histogram_laws(spark, small):
    h = patients.charge_histogram(spark, small).toPandas()
    n = patients.patients(spark, small).where(F.col("TotalCharge").isNotNull()).count()
    assert h["count"].sum() == n and len(h) == 20
    assert math.isclose(float((h["density"] * (h["upper"] - h["lower"])).sum()), 1.0, rel_tol=1e-9)


def test_quantiles_per_group_match_numpy(spark):
    """Ties, a long tail, nulls, a null group and a group of one value."""
    rng = np.random.default_rng(7)
    groups = {"a": np.concatenate([rng.normal(0, 1, 3000), np.full(1500, 2.0), rng.exponential(50, 500)]),
              "b": np.array([4.0]), None: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    got = {(r["g"], r["p"]): (r["n"], r["quantile"]) for r in quantiles.group_quantiles(df, ["x"], probs, ["g"]).collect()}
    assert len(got) == len(groups) * len(probs)
    for g, values in groups.items():
        for p in probs:
            n, value = got[g, p]
            assert n == len(values) and math.isclose(value, float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_automatic_bins_follow_both_rules(spark, small):
    values = pd.read_parquet(os.path.join(small, "patient_admissions.parquet"))["TotalCharge"].dropna().to_numpy()
    want = max(len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd"))
    got = patients.charge_histogram_auto(spark, small).orderBy("bin").toPandas()
    assert got["count"].tolist() == np.histogram(values, want)[0].tolist()
    constant = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert dist.automatic_bins(constant, "x") == 1


def test_box_summary_laws(spark, small):
    for r in patients.box_summary(spark, small).collect():
        assert r["low_whisker"] >= r["q1"] - 1.5 * r["iqr"] and r["high_whisker"] <= r["q3"] + 1.5 * r["iqr"]
        assert r["q1"] <= r["median"] <= r["q3"]


def test_calibration_nulls_for_constant_labels(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 4.0)], "label double, prediction double")
    row = dist.calibration(df, "label", "prediction").first()
    assert row["slope"] is None and row["intercept"] is None and row["r2"] is None
    assert math.isclose(row["mean_gap"], (1 + 2 + 4) / 3 - 5)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_prepared_churn_table_matches_pandas(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = churn.churn_prepare(spark, data_dir).toPandas().sort_values("case_order").reset_index(drop=True)
    raw = pd.read_parquet(os.path.join(data_dir, "subscribers.parquet"))
    want = raw[churn.ANALYSED].rename(columns=lambda c: churn.TERMS.get(c, c.lower()))
    for c in churn.DUMMY_COLUMNS:
        levels = sorted(want[c].dropna().astype(str).unique(), key=lambda s: s.encode("utf-8"))
        for v in levels[1:]:
            want[f"{c}_{v}"] = (want[c].astype("string") == v).fillna(False).astype(int)
        want = want.drop(columns=[c])
    for c in churn.SCALED_COLUMNS:
        x = want[c].astype(float)
        want[c] = (x - x.mean()) / x.std(ddof=0)
    want["log_monthly_charge"] = np.log1p(want["monthly_charge"].where(want["monthly_charge"] > -1))
    want = want.sort_values("case_order").reset_index(drop=True)
    assert sorted(got.columns) == sorted(want.columns)
    for c in want.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(b):
            np.testing.assert_allclose(a.to_numpy(float), b.to_numpy(float), rtol=1e-9, atol=1e-12, equal_nan=True)
        else:
            assert [None if pd.isna(v) else v for v in a] == [None if pd.isna(v) else v for v in b], c


def _plain_omnibus(e):
    """K² by the published steps, with numpy."""
    n, z = len(e), (e - e.mean()) / e.std()
    g, b = (z ** 3).mean(), (z ** 4).mean()
    y = g * np.sqrt((n + 1) * (n + 3) / 6 / (n - 2))
    beta = 3 * (n ** 2 + 27 * n - 70) * (n + 1) * (n + 3) / (n - 2) / (n + 5) / (n + 7) / (n + 9)
    w2 = -1 + np.sqrt(2 * (beta - 1))
    alpha = np.sqrt(2 / (w2 - 1))
    first = np.log(y / alpha + np.sqrt((y / alpha) ** 2 + 1)) / np.sqrt(0.5 * np.log(w2))
    x = (b - 3 * (n - 1) / (n + 1)) / np.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    s = 6 * (n ** 2 - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / s * (2 / s + np.sqrt(1 + 4 / s ** 2))
    second = (1 - 2 / 9 / a - np.cbrt((1 - 2 / a) / (1 + x * np.sqrt(2 / (a - 4))))) / np.sqrt(2 / 9 / a)
    return first ** 2 + second ** 2


def test_omnibus_of_normal_values_is_chi_square():
    rng = np.random.default_rng(4)
    found = []
    for _ in range(3000):
        e = rng.normal(size=60)
        z = (e - e.mean()) / e.std()
        found.append(stats.omnibus(60, (z ** 3).mean(), (z ** 4).mean()))
    # Of a chi-square variable with 2 degrees of freedom, half lie below 1.386 and a tenth above 4.605.
    assert abs(np.mean(np.array(found) < 1.386) - 0.5) < 0.03 and abs(np.mean(np.array(found) > 4.605) - 0.1) < 0.03
    assert stats.omnibus(7, 0.0, 3.0) is None


def test_assumption_checks(spark, small, churn_rows):
    got = {(r.model, r.test): r for r in churn.churn_assumption_checks(spark, small).collect()}
    assert len(got) == 6
    kept = [r.term for r in churn.churn_reduced_ols(spark, small).collect()][1:]
    rows = churn_rows.sort_values("case_order")
    for model, terms in (("full", churn.PREDICTORS), ("reduced", kept)):
        x, y = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)]), rows[churn.TARGET].to_numpy(float)
        e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        s = e ** 2
        left = s - x @ np.linalg.lstsq(x, s, rcond=None)[0]
        want = {"omnibus": _plain_omnibus(e), "breusch_pagan": len(e) * (1 - left @ left / ((s - s.mean()) ** 2).sum()),
                "durbin_watson": (np.diff(e) ** 2).sum() / s.sum()}
        for test, value in want.items():
            assert got[model, test].statistic == pytest.approx(value, rel=1e-6)
        assert (got[model, "omnibus"].dof, got[model, "breusch_pagan"].dof, got[model, "durbin_watson"].dof) == (2, len(terms), None)
        assert got[model, "breusch_pagan"].p_value == pytest.approx(probability.chi2_sf(want["breusch_pagan"], len(terms)), abs=1e-6)


def test_labels_of_the_map(spark):
    from granary.functions.text import currency_label, percent_label, zip_label
    df = spark.createDataFrame([(601, 0.3665, 5311.5), (98101, 0.0, -1234.4), (1234567, 1.0, -0.2), (None, None, None)],
                               "code long, share double, charge double")
    rows = df.select(zip_label(F.col("code")), percent_label(F.col("share")), currency_label(F.col("charge"))).collect()
    assert [tuple(r) for r in rows] == [("00601", "36.7%", "$5,312"), ("98101", "0.0%", "-$1,234"), ("1234567", "100.0%", "$0"),
                                        (None, None, None)]
