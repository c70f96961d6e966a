"""Cross-validated churn models and the subscriber report against numpy and DuckDB."""

import numpy as np
import pytest

from granary.operators.validation import ranking_quality
from granary.plans import churn
from oracle import same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_subscriber_exploration(spark, request, which):
    data_dir = request.getfixturevalue(which)
    same_rows(churn.subscriber_exploration(spark, data_dir), churn.SUBSCRIBER_EXPLORATION_SQL, data_dir)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cross_validation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = churn.model_rows(churn.prepare(churn.subscribers(spark, data_dir))).toPandas()
    found = {(r.model, r.fold): r for r in churn.churn_cross_validation(spark, data_dir).collect()}
    assert sum(r.test_rows for r in found.values()) == 2 * len(rows)
    for fold in sorted(set(rows["case_order"] % 5)):
        test = rows["case_order"] % 5 == fold
        kept = churn.PREDICTORS
        for model in ("full", "reduced"):
            x = np.column_stack([np.ones(len(rows)), rows[kept].to_numpy(float)])
            y = rows[churn.TARGET].to_numpy(float)
            beta = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
            said, true = x[test] @ beta, y[test]
            wins = np.sign(np.round(said[true == 1][:, None] - said[true == 0], 12))
            row = found[model, fold]
            assert (row.train_rows, row.test_rows, row.terms) == ((~test).sum(), test.sum(), len(kept) + 1)
            assert row.mse == pytest.approx(((said - true) ** 2).mean(), rel=1e-8)
            assert row.auc == pytest.approx((wins.mean() + 1) / 2, abs=1e-6)
            # Predictors of the reduced model are those whose t exceeds 1.96, or so at this many rows.
            error = y[~test] - x[~test] @ beta
            deviation = np.sqrt(np.diag(np.linalg.inv(x[~test].T @ x[~test])) * (error @ error) / (len(error) - x.shape[1]))
            kept = [c for c, t in zip(kept, abs(beta / deviation)[1:]) if t > 1.963]


def test_a_constant_predictor_leaves_no_measures(spark, tiny):
    rows = churn.model_rows(churn.prepare(churn.subscribers(spark, tiny)))
    found = churn.cross_validate(rows.withColumn("age", rows["age"] * 0 + 0.1))
    assert len(found) == 10 and all(r[4:] == (None, None, None) and r[2] > r[3] > 0 for r in found)


def test_ranking_quality_with_ties(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 0), ("a", 2.0, 1), ("a", 0.0, 0), ("b", 1.0, 1)], "g string, s double, y int")
    assert ranking_quality(df, ["g"], "s", "y") == {("a",): 3.5 / 4, ("b",): None}
