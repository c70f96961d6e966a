"""Request validation vectors, batch scoring, and exactly-once streaming across restarts."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.operators import features, ridge
from granary.plans import delay_model, serving, streams
from granary.streaming import scoring

VOCAB = ["AUS", "BNA", "CLE", "MSP", "OAK", "PDX", "TPA"]

#: Requests made up for the test: every reason for rejection, the order of the
#: checks, the ends of the day, and white space and letter case.
VECTORS = [
    (1, "TPA", "0000", "2359", None, 0, 86340),
    (2, "  oak\n", "\t0615", "1944 ", None, 22500, 71040),
    (3, None, "0615", "1944", "missing_field", None, None),
    (4, "BNA", None, "1944", "missing_field", None, None),
    (5, "QQQ", "0615", None, "missing_field", None, None),
    (6, "QQQ", "6:15", "1944", "unknown_airport", None, None),
    (7, "   ", "0615", "1944", "unknown_airport", None, None),
    (8, "CLE", "6:15", "3100", "bad_format", None, None),
    (9, "CLE", "02359", "1944", "bad_format", None, None),
    (10, "MSP", "2400", "1944", "bad_hour", None, None),
    (11, "MSP", "2399", "1944", "bad_minute", None, None),
    (12, "PDX", "0615", "", "bad_format", None, None),
    (13, "PDX", "0615", "7777", "bad_hour", None, None),
    (14, "AUS", "0615", "1960", "bad_minute", None, None),
]


def test_validation_vectors(spark):
    rows = [(i, dt.datetime(2024, 7, 1), a, d, r) for i, a, d, r, *_ in VECTORS]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, arrival_airport string, "
                                     "departure_time string, arrival_time string")
    got = {r["request_id"]: r for r in serving.validate(df, VOCAB).collect()}
    for i, airport, _, _, reason, dep, arr in VECTORS:
        assert got[i]["reason"] == reason, (i, got[i])
        assert got[i]["departure_seconds"] == dep and got[i]["arrival_seconds"] == arr
    assert got[1]["airport"] == "TPA" and got[2]["airport"] == "OAK" and got[3]["airport"] is None


def test_one_hot_positions():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("MSP",), ("QQQ",)], "code string")
    got = {r["code"]: r["v"] for r in df.select("code", features.one_hot(F.col("code"), VOCAB).alias("v")).collect()}
    assert got["MSP"] == [0, 0, 0, 1, 0, 0, 0] and got["QQQ"] == [0] * 7


@pytest.fixture(scope="module")
def model(spark, small):
    frame = delay_model.frames(spark, small)
    m = delay_model.slot_moments(frame, 1).toPandas()
    design = ridge.Design(delay_model.vocabulary_from(m), 2, 1, delay_model.SCALES)
    fit = ridge.solve(design, delay_model.grams(design, m)["train"], 1.0)
    path = delay_model.save_model(spark, fit, os.path.join(tempfile.mkdtemp(prefix="model-"), "m"))
    return path, fit


def test_batch_scoring_matches_coefficients(spark, small, model):
    path, fit = model
    out = serving.score_requests(spark, small, path).toPandas()
    coef = dict(zip([delay_model.term_name(c, e) for c, e in fit.design.columns], fit.coef_per_copy()))
    accepted = out[out["reason"].isna()]
    assert len(accepted) > 0
    for _, r in accepted.head(50).iterrows():
        want = (fit.intercept + coef[f"dest={r['airport']}"] + coef["departure_seconds"] * r["departure_seconds"]
                + coef["arrival_seconds"] * r["arrival_seconds"])
        assert abs(r["predicted_delay_minutes"] - round(want, 2)) <= 0.011
    assert out.loc[out["reason"].notna(), "predicted_delay_minutes"].isna().all()
    assert out["request_id"].is_unique


def _land(src, folder, parts, which):
    """Write the chosen slices of the request table as files of a landing folder, in order."""
    import pyarrow.parquet as pq
    table = pq.read_table(src)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for i in which:
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_restart_neither_loses_nor_repeats(spark, small, model):
    path, fit = model
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    src = os.path.join(small, "delay_requests.parquet")
    sink, ck = os.path.join(base, "sink"), os.path.join(base, "ck")
    # First run sees two files, one per micro-batch; the second run sees the rest.
    _land(src, landing, 4, [0, 1])
    scoring.score_stream(spark, landing, fit, sink, ck, max_files=1)
    first = scoring.scored_output(spark, sink).count()
    _land(src, landing, 4, [2, 3])
    scoring.score_stream(spark, landing, fit, sink, ck, max_files=1)
    streamed = scoring.scored_output(spark, sink)
    batch = serving.score_requests(spark, small, path)
    assert first < streamed.count()
    assert streamed.count() == streamed.select("request_id").distinct().count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), "request_id")
    mismatched = joined.where(~F.col("s.predicted_delay_minutes").eqNullSafe(F.col("b.predicted_delay_minutes"))
                              | ~F.col("s.reason").eqNullSafe(F.col("b.reason")))
    assert mismatched.count() == 0


def test_replayed_batch_is_not_counted_twice(spark, small):
    base = tempfile.mkdtemp(prefix="counts-")
    ledger, ck = os.path.join(base, "ledger"), os.path.join(base, "ck")
    src = os.path.join(small, "delay_requests.parquet")
    scoring.count_reasons_stream(spark, src, VOCAB, ledger, ck)
    once = {(r[0], r[1]): r[2] for r in scoring.reason_counts(spark, ledger).collect()}
    # A restart with a fresh checkpoint replays the same input as batch 0.
    scoring.count_reasons_stream(spark, src, VOCAB, ledger, os.path.join(base, "ck2"))
    again = {(r[0], r[1]): r[2] for r in scoring.reason_counts(spark, ledger).collect()}
    assert once == again
    distinct = spark.read.parquet(src).select("request_id").distinct().count()
    assert sum(once.values()) == distinct


def test_scoring_fails_without_its_model(spark, small, tmp_path):
    for job in (serving.delay_scoring_batch, streams.delay_scoring_stream):
        with pytest.raises(FileNotFoundError):
            job(spark, small, str(tmp_path / "none"))
