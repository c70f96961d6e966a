"""Departure-delay model: encode, split, sweep penalties, fit, test, save.

The model predicts the mean departure delay of a schedule slot from its
destination (one-hot over a training vocabulary) and its scheduled
departure and arrival seconds, expanded to a polynomial degree, with ridge
regression.  Training data is the collapsed frame of
:mod:`granary.plans.flights`; everything the fits need comes from one grouped
moments pass over it (see :mod:`granary.operators.ridge`), so the 20-penalty
sweep, the refit and the test error cost no further passes over the rows.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import distributions as dist
from granary.operators import features, ridge
from granary.plans import flights
from granary.session import job_dir, shared_dir
from granary.sources.tables import write_table

#: Numeric inputs of the model and the scale each is divided by inside the solve.
NUMERICS = ["hour_depart", "hour_arrive"]
SCALES = [86400.0, 86400.0]
CATEGORY = "DEST_AIRPORT"
LABEL = "departure_delay"
SLOT_KEY = ["hour_depart", "hour_arrive", "DEST_AIRPORT"]
DEFAULT_ALPHA = 1.0
NUM_ALPHAS = 20
ALPHA_STEP = 0.2
VALIDATION_FRACTION = 0.3
SEED = 0


# ----------------------------------------------------------------- frames

def frames(spark: SparkSession, data_dir: str, origin: str | None = None,
           month: int = flights.DEFAULT_MONTH) -> DataFrame:
    """Collapsed train and test rows (column ``part``) of the cleaned flights."""
    return flights.training_frames(flights.cleaned_flights(spark, data_dir, origin, month))


def with_sets(frame: DataFrame) -> DataFrame:
    """Label train rows 'fit' or 'validation' (reproducible key hash); test rows get null."""
    split = features.split_random(frame, SLOT_KEY, VALIDATION_FRACTION, SEED)
    return split.withColumn("set", F.when(F.col("part") == "train", F.col("set")))


def slot_moments(frame: DataFrame, degree: int, by: list[str] | None = None) -> DataFrame:
    """Per (part, set, destination) sums for the ridge solves."""
    return ridge.moments(with_sets(frame), CATEGORY, NUMERICS, LABEL, degree, SCALES,
                         by=(by or []) + ["part", "set"])


def vocabulary_from(moments: pd.DataFrame) -> list[str]:
    """Training destinations in binary (code point) order."""
    codes = {c for c in moments.loc[moments["part"] == "train", "category"] if c is not None}
    return sorted(codes, key=lambda s: s.encode("utf-8"))


def grams(design: ridge.Design, moments: pd.DataFrame) -> dict[str, ridge.Gram]:
    """Gram sums of the fit, validation, train and test rows."""
    out = {}
    for name, mask in (("fit", moments["set"] == "fit"), ("validation", moments["set"] == "validation"),
                       ("test", moments["part"] == "test")):
        out[name] = ridge.gram(design, moments[mask])
    out["train"] = out["fit"] + out["validation"]
    return out


def alphas(num_alphas: int = NUM_ALPHAS) -> list[float]:
    """The sweep grid 0, 0.2, 0.4, ..."""
    return [round(ALPHA_STEP * i, 10) for i in range(num_alphas)]


def sweep(design: ridge.Design, g: dict[str, ridge.Gram], num_alphas: int = NUM_ALPHAS) -> list[tuple]:
    """(alpha, validation_mse) for each alpha, fitted on the fit rows."""
    out = []
    for a in alphas(num_alphas):
        fit = ridge.solve(design, g["fit"], a)
        out.append((a, fit.sse(g["validation"]) / g["validation"].n if g["validation"].n else None))
    return out


def best_alpha(results: list[tuple]) -> tuple[float, float]:
    """Lowest validation error; the smallest alpha wins ties."""
    valid = [(mse, a) for a, mse in results if mse is not None]
    mse, a = min(valid, key=lambda t: (t[0], t[1]))
    return a, mse


def train_pair(moments: pd.DataFrame, degree: int = 1, num_alphas: int = NUM_ALPHAS) -> dict:
    """Sweep, refit at the best alpha on all train rows and test, from moments alone."""
    vocab = vocabulary_from(moments)
    design = ridge.Design(vocab, len(NUMERICS), degree, SCALES)
    g = grams(design, moments)
    results = sweep(design, g, num_alphas)
    a, val_mse = best_alpha(results)
    final = ridge.solve(design, g["train"], a)
    test_mse = final.sse(g["test"]) / g["test"].n if g["test"].n else None
    return {"vocab": vocab, "design": design, "grams": g, "sweep": results, "best_alpha": a,
            "validation_mse": val_mse, "model": final, "test_mse": test_mse,
            "test_rmse": math.sqrt(test_mse) if test_mse is not None else None,
            "train_rows": int(g["train"].n), "test_rows": int(g["test"].n)}


def _moments(spark: SparkSession, data_dir: str, degree: int = 1) -> pd.DataFrame:
    return slot_moments(frames(spark, data_dir), degree).toPandas()


# ------------------------------------------------------------- model store

def term_name(category: str | None, exponents: tuple[int, ...]) -> str:
    parts = [] if category is None else [f"dest={category}"]
    for name, p in zip(("departure_seconds", "arrival_seconds"), exponents):
        if p:
            parts.append(name if p == 1 else f"{name}^{p}")
    return "*".join(parts)


def save_model(spark: SparkSession, fit: ridge.RidgeFit, path: str) -> str:
    """Store coefficients, degree and vocabulary together under ``path``.

    ``coefficients`` holds one row per distinct expanded column (with its
    number of identical copies), ``vocabulary`` the code-to-index JSON
    object, and ``meta`` - written last, so its presence marks a complete
    model - the degree, intercept and counts that loading verifies.
    """
    d = fit.design
    per_copy = fit.coef_per_copy()
    rows = [(term_name(c, e), c, int(e[0]), int(e[1]), float(d.multiplicity[i]), float(per_copy[i]))
            for i, (c, e) in enumerate(d.columns)]
    spark.createDataFrame(rows, "term string, category string, e0 int, e1 int, copies double, coef double") \
        .coalesce(1).write.parquet(os.path.join(path, "coefficients"))
    vocab_json = json.dumps({c: i for i, c in enumerate(d.vocab)})
    spark.createDataFrame([(vocab_json,)], "value string").coalesce(1).write \
        .text(os.path.join(path, "vocabulary"))
    meta = json.dumps({"degree": d.degree, "alpha": fit.alpha, "intercept": fit.intercept,
                       "scales": d.scales, "vocab_size": len(d.vocab), "columns": d.width})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write \
        .text(os.path.join(path, "meta"))
    return path


def vocabulary_json(vocab: DataFrame, layout: str = "object") -> DataFrame:
    """A vocabulary ``(airport, idx)`` as one JSON text ``value``.

    Layout ``object`` is ``{"ABC": 0, ...}``; ``pairs`` is ``[["ABC", 1], ...]``, which counts from 1.
    """
    if layout == "object":
        return vocab.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("airport", "idx")))).alias("value"))
    quoted = F.regexp_replace(F.to_json(F.array("airport")), r"\]\z", ",")
    pairs = F.collect_list(F.concat(quoted, (F.col("idx") + 1).cast("string"), F.lit("]")))
    return vocab.agg(F.concat(F.lit("["), F.array_join(pairs, ","), F.lit("]")).alias("value"))


def read_vocabulary(spark: SparkSession, *paths: str) -> DataFrame:
    """The airports of stored vocabularies as ``(layout, airport, idx)``, counted from 0 in either layout.

    The content tells the layout.  A missing file is an error, and so is one that holds neither.
    """
    text = F.col("value")
    entries = F.map_entries(F.from_json(text, "map<string,int>"))
    pairs = F.transform(F.from_json(text, "array<array<string>>"),
                        lambda x: F.struct(x[0].alias("key"), (x[1].cast("int") - 1).alias("value")))
    layout = F.regexp_extract(text, r"\A\s*([\[{])", 1)
    found = F.when(layout == "{", entries).when(layout == "[", pairs)
    checked = F.coalesce(found, F.raise_error(F.lit("not an airport vocabulary")).cast("array<struct<key:string,value:int>>"))
    files = reduce(DataFrame.unionByName, [spark.read.text(path, wholetext=True) for path in paths])
    return (files.select(F.when(layout == "{", "object").otherwise("pairs").alias("layout"), F.inline(checked))
            .select("layout", F.col("key").alias("airport"), F.col("value").alias("idx")))


def load_model(spark: SparkSession, path: str) -> ridge.RidgeFit:
    """Load a stored model; a missing or partial model is an error."""
    try:
        meta_rows = spark.read.text(os.path.join(path, "meta")).collect()
        vocab = features.collect_vocab(read_vocabulary(spark, os.path.join(path, "vocabulary")))
        coef_rows = spark.read.parquet(os.path.join(path, "coefficients")).collect()
    except Exception as exc:
        raise FileNotFoundError(f"no complete delay model at {path}") from exc
    if len(meta_rows) != 1:
        raise ValueError(f"partial delay model at {path}")
    meta = json.loads(meta_rows[0][0])
    design = ridge.Design(vocab, len(NUMERICS), int(meta["degree"]), [float(s) for s in meta["scales"]])
    if len(vocab) != meta["vocab_size"] or len(coef_rows) != design.width or design.width != meta["columns"]:
        raise ValueError(f"partial delay model at {path}")
    index = {(r["category"], (r["e0"], r["e1"])): r["coef"] for r in coef_rows}
    per_copy = np.array([index[(c, e)] for c, e in design.columns])
    v = per_copy * design.scale * design.multiplicity
    return ridge.RidgeFit(design, float(meta["alpha"]), float(meta["intercept"]), v)


def predict(fit: ridge.RidgeFit, df: DataFrame, category: str = CATEGORY,
            numerics: list[str] = NUMERICS) -> DataFrame:
    return df.withColumn("prediction", ridge.prediction(fit, F.col(category), [F.col(c) for c in numerics]))


# ------------------------------------------------------------------ jobs

def destination_vocabulary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy vocabulary of the default training rows: (airport, idx)."""
    return features.fit_vocab(frames(spark, data_dir).where(F.col("part") == "train"), CATEGORY)


def destination_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training destinations with 0-based alphabetical index; also saved as JSON."""
    vocab = destination_vocabulary_frame(spark, data_dir)
    out = job_dir(spark, "destination_vocabulary")
    path = write_table(vocab, os.path.join(out, "vocabulary_table"))
    stored = spark.read.parquet(path)
    vocabulary_json(stored).write.text(os.path.join(out, "vocabulary"))
    return stored


def _codes(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> list[str]:
    frame = frame if frame is not None else frames(spark, data_dir)
    return features.collect_vocab(features.fit_vocab(frame.where(F.col("part") == "train"), CATEGORY))


def destination_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vector of each collapsed row's destination (zeros when unknown)."""
    frame = frames(spark, data_dir)
    codes = _codes(spark, data_dir, frame)
    return frame.select("part", *SLOT_KEY, features.one_hot(F.col(CATEGORY), codes).alias("indicator"))


def delay_features(spark: SparkSession, data_dir: str, degree: int = 1) -> DataFrame:
    """Model input vector (indicators, departure and arrival seconds) expanded to ``degree``."""
    frame = frames(spark, data_dir)
    codes = _codes(spark, data_dir, frame)
    base = F.concat(features.one_hot(F.col(CATEGORY), codes).cast("array<double>"),
                    F.array(F.col("hour_depart").cast("double"), F.col("hour_arrive").cast("double")))
    return frame.select("part", *SLOT_KEY,
                        features.polynomial(base, len(codes) + 2, degree).alias("features"),
                        F.col(LABEL).alias("label"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows labelled 'fit' or 'validation' by a seeded key hash."""
    train = frames(spark, data_dir).where(F.col("part") == "train")
    return features.split_random(train, SLOT_KEY, VALIDATION_FRACTION, SEED).select(*SLOT_KEY, "set")


def _fit(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA, degree: int = 1):
    m = _moments(spark, data_dir, degree)
    design = ridge.Design(vocabulary_from(m), len(NUMERICS), degree, SCALES)
    g = grams(design, m)
    return design, g, ridge.solve(design, g["train"], alpha)


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Degree-1 ridge coefficients: intercept, one per destination, two for the seconds."""
    design, _, fit = _fit(spark, data_dir, alpha)
    coef = fit.coef_per_copy()
    named = {term_name(c, e): float(coef[i]) for i, (c, e) in enumerate(design.columns)}
    rows = [("intercept", fit.intercept)] + [(f"dest={c}", named[f"dest={c}"]) for c in design.vocab]
    rows += [("departure_seconds", named["departure_seconds"]), ("arrival_seconds", named["arrival_seconds"])]
    return spark.createDataFrame(rows, "term string, coef double")


def ridge_alpha_sweep(spark: SparkSession, data_dir: str, num_alphas: int = NUM_ALPHAS) -> DataFrame:
    """Validation error per penalty and the chosen penalty."""
    result = train_pair(_moments(spark, data_dir), 1, num_alphas)
    best = result["best_alpha"]
    rows = [(a, mse, a == best) for a, mse in result["sweep"]]
    return spark.createDataFrame(rows, "alpha double, validation_mse double, best boolean")


def delay_model_evaluation(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Training and test error of the fixed-penalty model."""
    _, g, fit = _fit(spark, data_dir, alpha)
    rows = []
    for part in ("train", "test"):
        n = g[part].n
        mse = fit.sse(g[part]) / n if n else None
        rows.append((part, int(n), mse, math.sqrt(mse) if mse is not None else None))
    return spark.createDataFrame(rows, "part string, rows bigint, mse double, rmse double")


def high_degree_ridge_fit(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA,
                          degree: int = 3) -> DataFrame:
    """Degree-3 ridge fit: expanded width, objective and training error.

    The expanded design is never built: its redundant columns are folded
    into the reduced exact problem, so the minimiser is exact rather than
    iterative.  The coefficients are saved by term under the job folder.
    """
    design, g, fit = _fit(spark, data_dir, alpha, degree)
    save_model(spark, fit, os.path.join(job_dir(spark, "high_degree_ridge_fit"), "model"))
    terms = ridge.expanded_width(len(design.vocab), len(NUMERICS), degree)
    sse = fit.sse(g["train"])
    return spark.createDataFrame([(terms, sse + fit.penalty(), sse / g["train"].n)],
                                 "terms bigint, objective double, train_mse double")


def model_round_trip(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Save the fixed-penalty model, load it back and predict every test row."""
    frame = frames(spark, data_dir)
    m = slot_moments(frame, 1).toPandas()
    design = ridge.Design(vocabulary_from(m), len(NUMERICS), 1, SCALES)
    fit = ridge.solve(design, grams(design, m)["train"], alpha)
    path = save_model(spark, fit, os.path.join(job_dir(spark, "model_round_trip"), "model"))
    loaded = load_model(spark, path)
    test = frame.where(F.col("part") == "test").select(*SLOT_KEY)
    return predict(loaded, test).select(*SLOT_KEY, "prediction")


def _scored_test_rows(spark: SparkSession, data_dir: str, alpha: float) -> DataFrame:
    frame = frames(spark, data_dir)
    m = slot_moments(frame, 1).toPandas()
    design = ridge.Design(vocabulary_from(m), len(NUMERICS), 1, SCALES)
    return predict(ridge.solve(design, grams(design, m)["train"], alpha), frame.where(F.col("part") == "test"))


def prediction_calibration(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Fitted line, r² and mean gap of predictions against labels on test rows."""
    return dist.calibration(_scored_test_rows(spark, data_dir, alpha), LABEL, "prediction")


def prediction_marginals(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Histograms of actual and predicted delays on test rows, the margins of the calibration plot."""
    scored = _scored_test_rows(spark, data_dir, alpha).select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    return dist.automatic_histograms(scored, ["actual", "predicted"]).withColumnRenamed("column_name", "series")


# ------------------------------------------------------------ training job

def experiment_name(origin: str, month: int) -> str:
    return f"{origin}-{month:02d}"


def log_runs(spark: SparkSession, result: dict, origin: str, month: int, degree: int, log_path: str) -> str:
    """Append one record per sweep alpha and one for the final model.

    The log is partitioned by experiment and only ever appended to.
    Returns the run id of the final record.
    """
    final_run = uuid.uuid4().hex
    exp = experiment_name(origin, month)
    rows = [(exp, uuid.uuid4().hex, final_run, float(a), degree, "validation", mse,
             math.sqrt(mse) if mse is not None else None) for a, mse in result["sweep"]]
    rows.append((exp, final_run, None, float(result["best_alpha"]), degree, "test", result["test_mse"],
                 result["test_rmse"]))
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").partitionBy("experiment").parquet(log_path)
    return final_run


RUN_LOG_SCHEMA = ("experiment string, run string, parent string, alpha double, degree int, split string, "
                  "mse double, rmse double")
TRAINING_SCHEMA = ("origin string, month int, year int, train_rows bigint, test_rows bigint, best_alpha double, "
                   "validation_mse double, test_mse double, test_rmse double")


def train_delay_model(spark: SparkSession, data_dir: str, origin: str | None = None,
                      month: int = flights.DEFAULT_MONTH, num_alphas: int = NUM_ALPHAS, degree: int = 1,
                      out_dir: str | None = None, log_path: str | None = None) -> dict:
    """Import, clean, check the period, collapse, sweep, refit, test, save and log.

    The imported and cleaned tables are written and read back (lineage cuts
    on shared storage); the guard fails before any training.
    """
    origin = flights.resolve_origin(spark, data_dir, origin)
    out_dir = out_dir or job_dir(spark, "delay_model_training")
    imported_path = write_table(flights.imported_flights(spark, data_dir), os.path.join(out_dir, "imported"))
    cleaned_path = write_table(flights.clean_flights(spark.read.parquet(imported_path), origin, month),
                               os.path.join(out_dir, "cleaned"))
    cleaned = spark.read.parquet(cleaned_path)
    period = flights.check_single_period(cleaned).first()
    m = slot_moments(flights.training_frames(cleaned), degree).toPandas()
    result = train_pair(m, degree, num_alphas)
    model_path = save_model(spark, result["model"], os.path.join(out_dir, "model"))
    log_path = log_path or shared_dir(spark, "training_runs")
    final_run = log_runs(spark, result, origin, month, degree, log_path)
    result.update({"origin": origin, "month": period["month"], "year": period["year"], "model_path": model_path,
                   "imported_path": imported_path,
                   "log_path": log_path, "final_run": final_run, "experiment": experiment_name(origin, month)})
    return result


def _training_row(r: dict) -> tuple:
    return (r["origin"], r["month"], r["year"], r["train_rows"], r["test_rows"], float(r["best_alpha"]),
            r["validation_mse"], r["test_mse"], r["test_rmse"])


def delay_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end training job with default parameters; one summary row."""
    return spark.createDataFrame([_training_row(train_delay_model(spark, data_dir))], TRAINING_SCHEMA)


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log records appended by one training run."""
    r = train_delay_model(spark, data_dir)
    log = spark.read.parquet(r["log_path"]).where(F.col("experiment") == r["experiment"])
    mine = log.where((F.col("run") == r["final_run"]) | (F.col("parent") == r["final_run"]))
    return mine.select("experiment", "run", "parent", "alpha", "degree", "split", "mse", "rmse")


# ------------------------------------------------------- per origin and month

def _pair_solver(degree: int, num_alphas: int, min_train: int, min_test: int):
    def solve_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        origin, month = key
        pdf = pdf.where(pd.notnull(pdf), None)
        train = pdf.loc[pdf["part"] == "train", "n"].sum()
        test = pdf.loc[pdf["part"] == "test", "n"].sum()
        if train < min_train or test < min_test:
            return pd.DataFrame(columns=PAIR_COLUMNS)
        years = set(pdf["year_min"]) | set(pdf["year_max"])
        if len(years) != 1:
            raise ValueError(f"{origin} month {month}: several years {sorted(years)}")
        r = train_pair(pdf, degree, num_alphas)
        coef = r["model"].coef_per_copy()
        terms = json.dumps({term_name(c, e): float(coef[i]) for i, (c, e) in enumerate(r["design"].columns)})
        return pd.DataFrame([{
            "origin": origin, "month": int(month), "year": int(years.pop()), "train_rows": r["train_rows"],
            "test_rows": r["test_rows"], "best_alpha": float(r["best_alpha"]),
            "validation_mse": r["validation_mse"], "test_mse": r["test_mse"], "test_rmse": r["test_rmse"],
            "intercept": r["model"].intercept, "vocabulary": json.dumps({c: i for i, c in enumerate(r["vocab"])}),
            "coefficients": terms}])
    return solve_group


PAIR_COLUMNS = ["origin", "month", "year", "train_rows", "test_rows", "best_alpha", "validation_mse", "test_mse",
                "test_rmse", "intercept", "vocabulary", "coefficients"]
PAIR_SCHEMA = TRAINING_SCHEMA + ", intercept double, vocabulary string, coefficients string"


def per_origin_delay_models(spark: SparkSession, data_dir: str, min_train: int = 50, min_test: int = 10,
                            num_alphas: int = NUM_ALPHAS, degree: int = 1) -> DataFrame:
    """One delay model per busy (origin, month) pair, all in one job.

    The cleaning runs once for the whole table (repeats are global, since
    they include the origin and month); the collapsed frame and its moments
    are grouped by pair, and each pair's sweep and fit run in an
    ``applyInPandas`` task over that pair's moments only - a few rows per
    destination, never the flights themselves.  The models are saved as one
    table with a row per pair.
    """
    imported = flights.imported_flights(spark, data_dir)
    cleaned = flights.clean_all_pairs(imported)
    placed = flights.split_by_date(flights.with_departure_clock(cleaned))
    keep = (F.col("SCHEDULED_ARRIVAL").isNotNull() & F.col("DEST_AIRPORT").isNotNull()
            & (F.col("DEPARTURE_DELAY") < flights.LONG_DELAY_MINUTES))
    frame = (placed.where(keep)
             .groupBy("ORG_AIRPORT", "MONTH", F.col("split").alias("part"),
                      F.col("departure_seconds").alias("hour_depart"),
                      F.col("arrival_seconds").alias("hour_arrive"), "DEST_AIRPORT")
             .agg(F.avg("DEPARTURE_DELAY").alias(LABEL)))
    split = with_sets(frame)
    moments = ridge.moments(split, CATEGORY, NUMERICS, LABEL, degree, SCALES,
                            by=["ORG_AIRPORT", "MONTH", "part", "set"])
    # The years of all cleaned rows, those that training leaves out included.  Repeats don't change them.
    years = (imported.where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull())
             .groupBy("ORG_AIRPORT", "MONTH").agg(F.min("YEAR").alias("year_min"), F.max("YEAR").alias("year_max")))
    moments = moments.join(years, ["ORG_AIRPORT", "MONTH"])
    # The moment rows are tiny, so adaptive execution would coalesce them into
    # one task and run every pair's solves one after another; an explicit
    # partition count (which it keeps) spreads the pairs over the cores.
    # Partial aggregation has already collapsed each pair to a few rows per
    # destination, so a dominant airport adds no skew to this shuffle.
    spread_pairs = moments.repartition(spark.sparkContext.defaultParallelism, "ORG_AIRPORT", "MONTH")
    models = (spread_pairs.groupBy("ORG_AIRPORT", "MONTH")
              .applyInPandas(_pair_solver(degree, num_alphas, min_train, min_test), PAIR_SCHEMA))
    # One small row per pair: a flat table, not one folder per pair.
    path = write_table(models, os.path.join(job_dir(spark, "per_origin_delay_models"), "models"))
    stored = spark.read.parquet(path)
    return stored.select("origin", F.col("month").cast("int"), "year", "train_rows", "test_rows", "best_alpha",
                         "validation_mse", "test_mse", "test_rmse")


# ------------------------------------------------------------------ drift

def delay_model_drift(spark: SparkSession, data_dir: str, origin: str | None = None,
                      month: int = flights.DEFAULT_MONTH, degree: int = 1) -> DataFrame:
    """Error of the stored single-month model on each later month of its origin.

    Trains and stores the model with default parameters, loads the stored
    copy, and scores the collapsed rows (one mean delay per schedule slot
    and destination, all days of the month) of every later month of the
    same origin, cleaned as for training.  The error is per collapsed row,
    as the model's own test error is, which sits beside it.  Destinations
    the model never saw get no indicator, as in its test rows.  Scoring is
    a column expression over the collapsed rows and the error one grouped
    aggregate, so no month's rows leave the executors.
    """
    result = train_delay_model(spark, data_dir, origin, month, degree=degree)
    fit = load_model(spark, result["model_path"])
    period = result["year"] * 12 + result["month"]
    # The training run already wrote the imported table: read it rather than parse the raw rows again.
    imported = spark.read.parquet(result["imported_path"]).where(F.col("ORG_AIRPORT") == F.lit(result["origin"]))
    placed = flights.with_departure_clock(flights.clean_all_pairs(imported))
    keep = (F.col("SCHEDULED_ARRIVAL").isNotNull() & F.col("DEST_AIRPORT").isNotNull()
            & (F.col("DEPARTURE_DELAY") < flights.LONG_DELAY_MINUTES)
            & (F.col("YEAR") * 12 + F.col("MONTH") > F.lit(period)))
    frame = (placed.where(keep)
             .groupBy("YEAR", "MONTH", F.col("departure_seconds").alias("hour_depart"),
                      F.col("arrival_seconds").alias("hour_arrive"), "DEST_AIRPORT")
             .agg(F.avg("DEPARTURE_DELAY").alias(LABEL), F.count(F.lit(1)).alias("flights")))
    err = (predict(fit, frame).withColumn("sq", (F.col("prediction") - F.col(LABEL)) ** 2)
           .groupBy("YEAR", "MONTH")
           .agg(F.count(F.lit(1)).cast("bigint").alias("slots"), F.sum("flights").cast("bigint").alias("flights"),
                F.avg("sq").alias("mse")))
    return err.select(
        F.lit(result["origin"]).alias("origin"), F.lit(result["year"]).cast("int").alias("model_year"),
        F.lit(result["month"]).cast("int").alias("model_month"), F.col("YEAR").cast("int").alias("year"),
        F.col("MONTH").cast("int").alias("month"),
        (F.col("YEAR") * 12 + F.col("MONTH") - F.lit(period)).cast("int").alias("months_after"),
        "slots", "flights", "mse", F.sqrt("mse").alias("rmse"),
        F.lit(result["test_mse"]).cast("double").alias("model_test_mse"))
