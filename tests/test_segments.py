"""Patient segments against plain k-means in numpy."""

import numpy as np
import pytest

from granary.operators.clusters import cluster_points, nearest
from granary.plans import patients, segments


def lowest_cost(z, k, starts=40):
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        means = z[rng.choice(len(z), k, replace=False)]
        for _ in range(60):
            at = ((z[:, None] - means) ** 2).sum(2).argmin(1)
            means = np.array([z[at == i].mean(0) if (at == i).any() else z[rng.integers(len(z))] for i in range(k)])
        best = min(best, ((z[:, None] - means) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("which", ["small", "odd"])
def test_segments(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = patients.patients(spark, data_dir).select("CaseOrder", "ReAdmis", *patients.PCA_COLUMNS).toPandas().dropna(
        subset=patients.PCA_COLUMNS).sort_values(["CaseOrder", *patients.PCA_COLUMNS])
    measures = df[patients.PCA_COLUMNS].astype(float)
    z = ((measures - measures.mean()) / measures.std()).to_numpy()
    found = segments.patient_segments(spark, data_dir).toPandas()
    assert sorted(found["CaseOrder"]) == sorted(df["CaseOrder"]) and set(found["segment"]) == {1, 2, 3, 4}
    assert (found["distance"] ** 2).sum() <= 1.1 * lowest_cost(z, 4)
    rates = found.groupby("segment")["readmission_rate"].agg(["min", "max"])
    assert (rates["min"] == rates["max"]).all() and rates["min"].is_monotonic_decreasing
    if df["CaseOrder"].is_unique:
        joined = df.assign(**{f"z{i}": z[:, i] for i in range(7)}).merge(found, on="CaseOrder")
        for _, own in joined.groupby("segment"):
            points = own[[f"z{i}" for i in range(7)]].to_numpy()
            assert own["distance"].to_numpy() == pytest.approx(np.sqrt(((points - points.mean(0)) ** 2).sum(1)), abs=1e-6)
            assert own["readmission_rate"].iloc[0] == pytest.approx((own["ReAdmis"] == "Yes").mean())


def test_few_different_rows(spark):
    rows = spark.createDataFrame([(float(x), 0.0) for x in [0] * 500 + [1, 2, 3]], "x double, y double")
    for k in (2, 4, 6):
        groups = rows.select("x", nearest(["x", "y"], cluster_points(rows, ["x", "y"], k)).alias("at")).distinct().collect()
        assert len(groups) == 4 and len({g["at"] for g in groups}) == min(k, 4)
