"""Streaming jobs: continuous scoring and outcome counts of requests, monthly delay counts of arriving flights."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import features
from granary.plans import delay_model, serving
from granary.plans.flights import IMPORTED_FLIGHTS_SQL
from granary.session import job_dir
from granary.sources.tables import table_path
from granary.streaming import flight_feed, scoring


def delay_scoring_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the request table as a stream with the model stored at ``model_path``.

    The model is loaded once (a missing one is an error; without a path the
    default model is trained and stored first), and the stream runs until
    all available input is processed; the scored sink is returned.
    """
    if model_path is None:
        model_path = delay_model.train_delay_model(spark, data_dir)["model_path"]
    fit = delay_model.load_model(spark, model_path)
    out = job_dir(spark, "delay_scoring_stream")
    sink = os.path.join(out, "scored")
    scoring.score_stream(spark, table_path(data_dir, serving.REQUESTS), fit, sink, os.path.join(out, "checkpoint"))
    return scoring.scored_output(spark, sink)


def request_reason_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date counts of accepted and rejected requests, maintained by a stream."""
    vocab = features.collect_vocab(delay_model.destination_vocabulary_frame(spark, data_dir))
    out = job_dir(spark, "request_reason_counts_stream")
    ledger = os.path.join(out, "ledger")
    scoring.count_reasons_stream(spark, table_path(data_dir, serving.REQUESTS), vocab, ledger,
                                 os.path.join(out, "checkpoint"))
    return scoring.reason_counts(spark, ledger)


def flight_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay counts of every airport, kept by a stream over the flight table."""
    out = job_dir(spark, "flight_feed_stream")
    counts = os.path.join(out, "counts")
    flight_feed.count_flights_stream(spark, table_path(data_dir, "flights"), counts, os.path.join(out, "checkpoint"))
    return flight_feed.current_counts(spark, counts)


#: DuckDB SQL over the raw table that states what the stream has counted in the end.
FLIGHT_FEED_SQL = f"""
SELECT ORG_AIRPORT AS origin, YEAR AS year, MONTH AS month, CAST(count(*) AS BIGINT) AS flights, avg(DEPARTURE_DELAY) AS mean_delay,
       CAST(count(*) FILTER (WHERE DEPARTURE_DELAY < 60) AS BIGINT) AS trainable
FROM (SELECT DISTINCT * FROM ({IMPORTED_FLIGHTS_SQL}) WHERE DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL)
GROUP BY ALL"""
