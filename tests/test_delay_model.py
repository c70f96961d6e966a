"""Delay model: ridge solves against dense NumPy solves, splits, storage round trip."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from granary.operators import features, ridge
from granary.plans import delay_model, flights


def _dense(frame_pdf, vocab, degree):
    """Expanded design matrix exactly as the features job defines it."""
    idx = {c: i for i, c in enumerate(vocab)}
    base = np.zeros((len(frame_pdf), len(vocab) + 2))
    for r, (d, s, a) in enumerate(zip(frame_pdf["DEST_AIRPORT"], frame_pdf["hour_depart"], frame_pdf["hour_arrive"])):
        if d in idx:
            base[r, idx[d]] = 1.0
        base[r, -2], base[r, -1] = s, a
    cols = [np.prod(base[:, list(t)], axis=1) for t in features.monomials(base.shape[1], degree)]
    return np.column_stack(cols)


def _ridge_dense(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ w, w


def _objective(x, y, b, w, alpha):
    return float(np.sum((y - b - x @ w) ** 2) + alpha * np.sum(w ** 2))


@pytest.fixture(scope="module")
def frame(spark, small):
    return delay_model.frames(spark, small).toPandas()


def test_ridge_fit_matches_dense_solve(spark, small, frame):
    train = frame[frame["part"] == "train"]
    vocab = sorted(set(train["DEST_AIRPORT"]))
    x = _dense(train, vocab, 1)
    b, w = _ridge_dense(x, train["departure_delay"].to_numpy(), 1.0)
    got = {r["term"]: r["coef"] for r in delay_model.ridge_fit(spark, small).collect()}
    assert math.isclose(got["intercept"], b, rel_tol=1e-6, abs_tol=1e-6)
    for i, code in enumerate(vocab):
        assert math.isclose(got[f"dest={code}"], w[i], rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(got["departure_seconds"], w[-2], rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(got["arrival_seconds"], w[-1], rel_tol=1e-6, abs_tol=1e-12)


def _synthetic(n=400, cats=("A", "B", "C"), seed=3):
    rng = np.random.default_rng(seed)
    d = rng.choice(list(cats), n)
    s = rng.integers(0, 86400 // 300, n) * 300
    a = (s + rng.integers(1, 40, n) * 300) % 86400
    y = rng.normal(5, 10, n) + (d == "B") * 4 + s / 20000.0
    return pd.DataFrame({"DEST_AIRPORT": d, "hour_depart": s, "hour_arrive": a, "departure_delay": y})


@pytest.mark.parametrize("degree", [1, 2, 3])
def test_reduced_solve_matches_expanded_design(spark, degree):
    pdf = _synthetic()
    df = spark.createDataFrame(pdf.assign(part="train", set="fit"))
    m = ridge.moments(df, "DEST_AIRPORT", delay_model.NUMERICS, "departure_delay", degree, delay_model.SCALES,
                      by=["part", "set"]).toPandas()
    vocab = sorted(set(pdf["DEST_AIRPORT"]))
    design = ridge.Design(vocab, 2, degree, delay_model.SCALES)
    g = ridge.gram(design, m)
    fit = ridge.solve(design, g, 1.0)
    x = _dense(pdf, vocab, degree)
    y = pdf["departure_delay"].to_numpy()
    ours = ridge.objective(fit, g)
    # The expanded problem's objective at our coefficients, evaluated densely.
    coef = fit.coef_per_copy()
    lookup = {}
    for i, (c, e) in enumerate(design.columns):
        lookup[(c, e)] = coef[i]
    w = np.zeros(x.shape[1])
    for j, t in enumerate(features.monomials(len(vocab) + 2, degree)):
        cats = {i for i in t if i < len(vocab)}
        if len(cats) > 1:
            continue
        e = (sum(1 for i in t if i == len(vocab)), sum(1 for i in t if i == len(vocab) + 1))
        w[j] = lookup[(vocab[cats.pop()] if cats else None, e)]
    dense_at_ours = _objective(x, y, fit.intercept, w, 1.0)
    assert math.isclose(ours, dense_at_ours, rel_tol=1e-6)
    if degree == 1:
        b, w_best = _ridge_dense(x, y, 1.0)
        assert ours <= _objective(x, y, b, w_best, 1.0) * (1 + 1e-9)
    else:
        # Any other coefficients do no better: compare with a dense solve in
        # scaled coordinates (exact for this well-conditioned toy problem).
        scale = np.array([np.prod([86400.0] * sum(1 for i in t if i >= len(vocab)))
                          for t in features.monomials(len(vocab) + 2, degree)])
        xs = x / scale
        xm, ym = xs.mean(axis=0), y.mean()
        xc = xs - xm
        v = np.linalg.lstsq(xc.T @ xc + np.diag(1.0 / scale ** 2), xc.T @ (y - ym), rcond=None)[0]
        w_best = v / scale
        best = _objective(x, y, ym - xm @ v, w_best, 1.0)
        assert ours <= best * 1.0001


def test_alpha_zero_is_minimum_norm_least_squares(spark):
    pdf = _synthetic(cats=("A", "B", "C", "D"))
    df = spark.createDataFrame(pdf.assign(part="train", set="fit"))
    m = ridge.moments(df, "DEST_AIRPORT", delay_model.NUMERICS, "departure_delay", 1, delay_model.SCALES,
                      by=["part", "set"]).toPandas()
    vocab = sorted(set(pdf["DEST_AIRPORT"]))
    design = ridge.Design(vocab, 2, 1, delay_model.SCALES)
    fit = ridge.solve(design, ridge.gram(design, m), 0.0)
    x = _dense(pdf, vocab, 1)
    y = pdf["departure_delay"].to_numpy()
    xc = x - x.mean(axis=0)
    w = np.linalg.pinv(xc) @ (y - y.mean())
    got = fit.coef_per_copy()
    order = [design.columns.index((c, (0, 0))) for c in vocab] + [0, 1]
    assert np.allclose(got[order], w, rtol=1e-5, atol=1e-9)


def test_sweep_picks_lowest_validation_error(spark, small):
    rows = delay_model.ridge_alpha_sweep(spark, small).collect()
    assert len(rows) == 20 and sum(r["best"] for r in rows) == 1
    best = min(rows, key=lambda r: (r["validation_mse"], r["alpha"]))
    assert [r for r in rows if r["best"]][0]["alpha"] == best["alpha"]


def test_random_split_ignores_partitioning(spark, small):
    frame = delay_model.frames(spark, small).where(F.col("part") == "train")
    a = features.split_random(frame.repartition(1), delay_model.SLOT_KEY).select(*delay_model.SLOT_KEY, "set")
    b = features.split_random(frame.repartition(7), delay_model.SLOT_KEY).select(*delay_model.SLOT_KEY, "set")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where(F.col("set") == "validation").count() / a.count()
    assert abs(share - 0.3) <= max(0.02, 3 * math.sqrt(0.21 / a.count()))


def test_model_round_trip_predicts_identically(spark, small):
    frame = delay_model.frames(spark, small)
    m = delay_model.slot_moments(frame, 1).toPandas()
    design = ridge.Design(delay_model.vocabulary_from(m), 2, 1, delay_model.SCALES)
    fit = ridge.solve(design, delay_model.grams(design, m)["train"], 1.0)
    path = delay_model.save_model(spark, fit, os.path.join(tempfile.mkdtemp(prefix="model-"), "m"))
    loaded = delay_model.load_model(spark, path)
    test = frame.where(F.col("part") == "test")
    before = sorted(r["prediction"] for r in delay_model.predict(fit, test).collect())
    after = sorted(r["prediction"] for r in delay_model.predict(loaded, test).collect())
    assert np.allclose(before, after, rtol=1e-12)
    with pytest.raises(FileNotFoundError):
        delay_model.load_model(spark, os.path.join(tempfile.mkdtemp(prefix="none-"), "missing"))


def test_training_beats_mean_prediction(spark, small):
    row = delay_model.delay_model_training(spark, small).first()
    frame = delay_model.frames(spark, small).toPandas()
    mean = frame.loc[frame["part"] == "train", "departure_delay"].mean()
    test = frame.loc[frame["part"] == "test", "departure_delay"]
    baseline = math.sqrt(((test - mean) ** 2).mean())
    assert row["test_rmse"] <= 1.05 * baseline


def test_run_log_has_one_row_per_alpha_and_final(spark, small):
    rows = delay_model.training_run_log(spark, small).collect()
    assert len(rows) == 21
    final = [r for r in rows if r["parent"] is None]
    assert len(final) == 1 and final[0]["split"] == "test"
    sweep = [r for r in rows if r["parent"] == final[0]["run"]]
    assert final[0]["alpha"] == min(sweep, key=lambda r: (r["mse"], r["alpha"]))["alpha"]


def _numpy_prediction(fit, dest, hd, ha):
    d = fit.design
    z = [hd / d.scales[0], ha / d.scales[1]]
    out = fit.intercept
    for i, e in enumerate(d.pure):
        out += fit.v[i] * z[0] ** e[0] * z[1] ** e[1]
    if dest in d.index:
        base = len(d.pure) + d.index[dest] * len(d.local)
        for a, e in enumerate(d.local):
            out += fit.v[base + a] * z[0] ** e[0] * z[1] ** e[1]
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_drift_matches_direct_scoring(spark, request, which):
    import duckdb

    from granary.plans import flights
    data_dir = request.getfixturevalue(which)
    got = delay_model.delay_model_drift(spark, data_dir).toPandas()
    origin = flights.busiest_origin(flights.read_flights(spark, data_dir))
    trained = delay_model.train_delay_model(spark, data_dir)
    fit = delay_model.load_model(spark, trained["model_path"])
    period = trained["year"] * 12 + trained["month"]
    path = os.path.join(data_dir, "flights.parquet")
    # Collapse the later months directly: distinct imported rows of the origin,
    # departure placed with the 2400 rollover, one mean per slot and destination.
    sql = f"""
    WITH imported AS ({flights.IMPORTED_FLIGHTS_SQL.replace('FROM flights', f"FROM read_parquet('{path}')")}),
    cleaned AS (SELECT DISTINCT * FROM imported WHERE ORG_AIRPORT = '{origin}'
                AND DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL AND MONTH IS NOT NULL),
    placed AS (SELECT *, (floor(SCHEDULED_DEPARTURE / 100) * 3600 + (SCHEDULED_DEPARTURE % 100) * 60) AS after
               FROM cleaned)
    SELECT YEAR, MONTH, CAST(((after % 86400) + 86400) % 86400 AS INTEGER) AS hd,
           CAST(((floor(SCHEDULED_ARRIVAL / 100) % 24 + 24) % 24) * 3600
                + ((SCHEDULED_ARRIVAL % 100) + 100) % 100 * 60 AS INTEGER) AS ha,
           DEST_AIRPORT AS dest, avg(DEPARTURE_DELAY) AS y, count(*) AS flights
    FROM placed
    WHERE SCHEDULED_ARRIVAL IS NOT NULL AND DEST_AIRPORT IS NOT NULL AND DEPARTURE_DELAY < 60
      AND YEAR * 12 + MONTH > {period}
    GROUP BY ALL"""
    rows = duckdb.sql(sql).df()
    rows["sq"] = [(_numpy_prediction(fit, r.dest, r.hd, r.ha) - r.y) ** 2 for r in rows.itertuples()]
    want = rows.groupby(["YEAR", "MONTH"]).agg(slots=("sq", "size"), flights=("flights", "sum"), mse=("sq", "mean"))
    assert len(got) == len(want)
    assert set(got["origin"]) <= {origin}
    for r in got.itertuples():
        w = want.loc[(r.year, r.month)]
        assert r.slots == w.slots and r.flights == w.flights
        assert math.isclose(r.mse, w.mse, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.rmse, math.sqrt(w.mse), rel_tol=1e-9, abs_tol=1e-9)
        assert r.months_after == r.year * 12 + r.month - period > 0
        assert math.isclose(r.model_test_mse, trained["test_mse"], rel_tol=1e-12)


def test_per_origin_models_match_single_pair_training(spark, small):
    got = delay_model.per_origin_delay_models(spark, small).toPandas()
    assert len(got) > 0
    assert not got.duplicated(["origin", "month"]).any()
    assert (got["train_rows"] >= 50).all() and (got["test_rows"] >= 10).all()
    # Rows of the same pair trained on its own, with the single-pair job.
    for r in got.sort_values(["train_rows", "origin", "month"], ascending=False).head(3).itertuples():
        one = delay_model.train_delay_model(spark, small, origin=r.origin, month=int(r.month))
        assert (one["train_rows"], one["test_rows"], one["year"]) == (r.train_rows, r.test_rows, r.year)
        assert one["best_alpha"] == pytest.approx(r.best_alpha)
        assert one["validation_mse"] == pytest.approx(r.validation_mse, rel=1e-9)
        assert one["test_mse"] == pytest.approx(r.test_mse, rel=1e-9)


def test_several_years_in_a_pair_fail_even_on_days_without_training_rows(spark, small, tmp_path):
    """Made-up flights of one airport; the other year is on the day between training and test rows."""
    days = [(2019, d) for d in (*range(1, 20), *range(24, 31))] + [(2020, 23)]
    rows = [(y, 1, d, 1, "AAA", "BBB", 900 + d, "910", str(d), 1100, "1110", "5") for y, d in days]
    spark.createDataFrame(rows, flights.RAW_SCHEMA).write.parquet(str(tmp_path / "flights.parquet"))
    with pytest.raises(Exception, match="several years"):
        delay_model.per_origin_delay_models(spark, str(tmp_path), min_train=5, min_test=2)


def test_vocabulary_layouts(spark, tmp_path):
    codes = ["ABC", "NA", " x", 'a"b', "é", "\\", ""]
    vocab = spark.createDataFrame([(c, k) for k, c in enumerate(codes)], "airport string, idx int")
    paths = [str(tmp_path / layout) for layout in ("object", "pairs")]
    for path, layout in zip(paths, ("object", "pairs")):
        delay_model.vocabulary_json(vocab, layout).write.text(path)
    (tmp_path / "own.json").write_text('\n [ ["B", 2],\n["A",1] ]\n')
    read = lambda *p: sorted(map(tuple, delay_model.read_vocabulary(spark, *p).collect()))
    assert read(*paths) == sorted((layout, c, k) for layout in ("object", "pairs") for k, c in enumerate(codes))
    assert read(str(tmp_path / "own.json")) == [("pairs", "A", 0), ("pairs", "B", 1)]
    (tmp_path / "bad.json").write_text("{]")
    for path in ("bad.json", "none.json"):
        with pytest.raises(Exception, match="vocabulary|PATH_NOT_FOUND"):
            read(str(tmp_path / path))


@pytest.mark.parametrize("width, degree", [(1, 4), (5, 1), (5, 2), (4, 3), (3, 4)])
def test_polynomial_terms_and_their_order(spark, width, degree):
    rng = np.random.default_rng(width)
    rows = rng.normal(size=(5, width))
    df = spark.createDataFrame([(r.tolist(),) for r in rows], "x array<double>")
    expanded = [r[0] for r in df.select(features.polynomial(F.col("x"), width, degree)).collect()]
    assert np.allclose(expanded, [[np.prod(r[list(t)]) for t in features.monomials(width, degree)] for r in rows])


def test_marginals_hold_the_calibrated_rows(spark, small):
    rows = delay_model.prediction_calibration(spark, small).first()["rows"]
    bins = delay_model.prediction_marginals(spark, small).toPandas()
    assert bins.groupby("series")["count"].sum().to_dict() == {"actual": rows, "predicted": rows}


def test_vocabulary_of_the_training_rows(spark, small):
    codes = {r.DEST_AIRPORT for r in flights.delay_training_frame(spark, small).select("DEST_AIRPORT").collect()}
    rows = delay_model.destination_vocabulary(spark, small).orderBy("idx").collect()
    assert [tuple(r) for r in rows] == [(c, k) for k, c in enumerate(sorted(codes))]


def test_clean_filters_reach_the_scan(spark, small):
    funnel = flights.ObservedFunnel(flights.imported_flights(spark, small), flights.cleaning_steps("MWB", 1))
    plan = funnel.cleaned._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ORIGIN,MWB)" in plan and "EqualTo(MONTH,1)" in plan
