"""Jobs that join several steps, against pandas and numpy."""

import math

import numpy as np
import pytest

from granary.plans import churn, delay_model, patients


@pytest.mark.parametrize("which", ["small", "odd"])
def test_churn_regression(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = churn.churn_prepare(spark, data_dir).toPandas().dropna(subset=[churn.TARGET, *churn.PREDICTORS])
    found = churn.churn_regression(spark, data_dir).collect()
    for model in ("full", "reduced"):
        own = {r.term: r for r in found if r.model == model}
        terms = list(own)[1:]
        x = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)])
        y = rows[churn.TARGET].to_numpy(float)
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        error = y - x @ beta
        deviation = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (error @ error) / (len(y) - len(beta)))
        assert [r.coef for r in own.values()] == pytest.approx(beta, rel=1e-6, abs=1e-9)
        assert [r.std_err for r in own.values()] == pytest.approx(deviation, rel=1e-6)
        if model == "full":
            assert terms == churn.PREDICTORS
            kept = [t for t in terms if own[t].p_value < 0.05]
        else:
            assert terms == kept


@pytest.mark.parametrize("which", ["small", "odd"])
def test_readmission_exploration(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = patients.patients(spark, data_dir).toPandas()
    found = {(r.analysis, r.measure): r.value for r in patients.readmission_exploration(spark, data_dir).collect()}
    known = df[df["ReAdmis"].notna() & df["Overweight"].notna()]
    t = known.groupby(["ReAdmis", "Overweight"]).size().unstack(fill_value=0).to_numpy(float)
    expected = np.outer(t.sum(1), t.sum(0)) / t.sum()
    gap = abs(t - expected)
    assert (found["chi_square", "n"], found["chi_square", "dof"]) == (t.sum(), 1)
    statistic = ((gap - np.minimum(0.5, gap)) ** 2 / expected).sum()
    assert found["chi_square", "statistic"] == pytest.approx(statistic, rel=1e-9)
    assert found["chi_square", "p_value"] == pytest.approx(math.erfc(math.sqrt(statistic / 2)), abs=1e-6)
    for analysis, column in (("total_charge", "TotalCharge"), ("additional_charges", "Additional_charges")):
        v = df[column].dropna().astype(float)
        want = [len(v), v.mean(), v.std(), v.min(), *np.quantile(v, [0.25, 0.5, 0.75]), v.max()]
        assert [found[analysis, m] for m in ("n", "mean", "std", "min", "p25", "p50", "p75", "max")] == pytest.approx(want)
    both = df[["VitD_levels", "Additional_charges"]].dropna().astype(float)
    assert found["vitd_additional_corr", "corr"] == pytest.approx(both.corr().iloc[0, 1])


def test_patient_cleaning(spark, small):
    columns = ["CaseOrder", *patients.IMPUTE_RULES, *patients.MODE_COLUMNS, "Gender", "Timezone", *patients.YES_NO_COLUMNS]
    raw = patients.patients(spark, small).select(*dict.fromkeys(columns)).toPandas().set_index("CaseOrder").sort_index()
    found = patients.patient_cleaning(spark, small).toPandas().set_index("CaseOrder").sort_index()
    assert len(found) == len(raw) and not found[[*patients.IMPUTE_RULES]].isna().any().any()
    for c, rule in patients.IMPUTE_RULES.items():
        want = raw[c].astype(float).fillna(raw[c].astype(float).agg(rule))
        assert found[c].astype(float).to_numpy() == pytest.approx(want.to_numpy())
    answers = {"Yes": True, "No": False}
    for c in patients.YES_NO_COLUMNS:
        text = raw[c].fillna(raw[c].mode()[0]) if c in patients.MODE_COLUMNS else raw[c]
        assert found[c].tolist() == [answers.get(str(v).strip().title()) for v in text]
    assert set(found["Gender"].dropna()) <= {"F", "M", "NP"}


def test_delay_model_evaluation(spark, small):
    frame = delay_model.frames(spark, small).toPandas()
    terms = {r.term: r.coef for r in delay_model.ridge_fit(spark, small).collect()}
    said = (terms["intercept"] + frame["DEST_AIRPORT"].map(lambda c: terms.get(f"dest={c}", 0.0))
            + terms["departure_seconds"] * frame["hour_depart"] + terms["arrival_seconds"] * frame["hour_arrive"])
    error = ((said - frame["departure_delay"].astype(float)) ** 2).groupby(frame["part"])
    for r in delay_model.delay_model_evaluation(spark, small).collect():
        assert r.rows == error.size()[r.part]
        assert [r.mse, r.rmse] == pytest.approx([error.mean()[r.part], math.sqrt(error.mean()[r.part])])
