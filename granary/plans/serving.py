"""Delay-prediction requests: validation and batch scoring.

A request names an arrival airport and departure and arrival clock times as
text.  Validation labels each request with its first problem (or accepts
it with parsed seconds); scoring applies a stored delay model to accepted
requests and keeps rejected ones with their reason.  The model is applied
as a column expression (coefficients inlined from the small stored model),
so scoring is a narrow map over the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.clock import strict_hhmm_reason, strict_hhmm_seconds
from granary.functions.text import normalize_code
from granary.operators import features, ridge
from granary.plans import delay_model, flights
from granary.sources.tables import read_table

REQUESTS = "delay_requests"
REQUEST_FIELDS = ["arrival_airport", "departure_time", "arrival_time"]


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with redelivered copies removed (copies share request_id and values)."""
    return read_table(spark, data_dir, REQUESTS).dropDuplicates(["request_id"])


def known(code: Column, vocab: list[str]) -> Column:
    """True when ``code`` is exactly one of the vocabulary codes."""
    lookup = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(lookup, code).isNotNull()


def validate(df: DataFrame, vocab: list[str]) -> DataFrame:
    """Add ``airport``, the first rejection ``reason`` and parsed seconds.

    Checks in order: a missing field; an airport (trimmed, upper-cased) not
    in the vocabulary; then the departure time and the arrival time, each
    for format, hour and minute.  Accepted rows have a null reason.
    """
    airport = normalize_code(F.col("arrival_airport"))
    missing = F.col("arrival_airport").isNull() | F.col("departure_time").isNull() | F.col("arrival_time").isNull()
    reason = (F.when(missing, F.lit("missing_field"))
              .when(~known(airport, vocab), F.lit("unknown_airport"))
              .otherwise(F.coalesce(strict_hhmm_reason(F.col("departure_time")),
                                    strict_hhmm_reason(F.col("arrival_time")))))
    checked = df.withColumns({"airport": airport, "reason": reason})
    return checked.withColumns({
        "departure_seconds": F.when(F.col("reason").isNull(), strict_hhmm_seconds(F.col("departure_time"))),
        "arrival_seconds": F.when(F.col("reason").isNull(), strict_hhmm_seconds(F.col("arrival_time"))),
    })


def score(validated: DataFrame, fit: ridge.RidgeFit) -> DataFrame:
    """Predicted delay to 2 decimals for accepted rows; null for rejected rows."""
    pred = ridge.prediction(fit, F.col("airport"), [F.col("departure_seconds"), F.col("arrival_seconds")])
    return validated.withColumn("predicted_delay_minutes", F.when(F.col("reason").isNull(), F.round(pred, 2)))


def delay_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request with its airport, parsed seconds or rejection reason."""
    vocab = features.collect_vocab(delay_model.destination_vocabulary_frame(spark, data_dir))
    out = validate(requests(spark, data_dir), vocab)
    return out.select("request_id", "received_at", "airport", "departure_seconds", "arrival_seconds", "reason")


def feature_values(airport: str, departure: str, arrival: str) -> Column:
    """The three compared features of a request or flight, as an array of (feature, value)."""
    hour = lambda c: F.floor(F.col(c) / 3600).cast("string")
    return F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in (
        ("airport", F.col(airport)), ("departure_hour", hour(departure)), ("arrival_hour", hour(arrival)))])


def daily_drift(accepted: DataFrame, trained: DataFrame) -> DataFrame:
    """Distance of each day's requests from the training flights, for every feature.

    ``accepted`` has ``day``, ``feature`` and ``value``, a row per request; ``trained`` has each feature's values once,
    with their ``share`` of the training flights.  The distance is half the sum of differences between the shares:
    0 for equal ones, 1 if no value is on both sides.
    """
    day = Window.partitionBy("day", "feature")
    counts = accepted.groupBy("day", "feature", "value").count().withColumn("requests", F.sum("count").over(day))
    share = F.coalesce("share", F.lit(0.0))
    # Values that the day lacks differ by their whole share, together what is left of 1.
    distance = (F.sum(F.abs(F.col("count") / F.col("requests") - share)) + 1 - F.sum(share)) / 2
    return (counts.join(trained, ["feature", "value"], "left").groupBy("day", "feature", "requests")
            .agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), distance)).alias("distance"),
                 F.coalesce(F.sum(F.when(F.col("share").isNull(), F.col("count"))), F.lit(0)).alias("unseen"))
            .select("day", "feature", "requests", "distance", "unseen"))


def delay_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's accepted requests are from the flights that the delay model learned from."""
    frame = flights.delay_training_frame(spark, data_dir)
    feature = Window.partitionBy("feature")
    shares = (frame.select("n", F.inline(feature_values("DEST_AIRPORT", "hour_depart", "hour_arrive")))
              .groupBy("feature", "value").agg(F.sum("n").alias("n"))
              .select("feature", "value", (F.col("n") / F.sum("n").over(feature)).alias("share"))
              .collect())  # the airports of the vocabulary and 24 hours twice
    vocab = sorted(r["value"] for r in shares if r["feature"] == "airport")
    if not vocab:
        raise ValueError("no training flights to compare requests with")
    accepted = validate(requests(spark, data_dir), vocab).where("reason IS NULL").select(
        F.to_date("received_at").alias("day"), F.inline(feature_values("airport", "departure_seconds", "arrival_seconds")))
    return daily_drift(accepted, spark.createDataFrame(shares, "feature string, value string, share double"))


def score_requests(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score the request table with the model stored at ``model_path``."""
    fit = delay_model.load_model(spark, model_path)
    scored = score(validate(requests(spark, data_dir), fit.design.vocab), fit)
    return scored.select("request_id", "airport", "departure_time", "arrival_time", "departure_seconds",
                         "arrival_seconds", "predicted_delay_minutes", "reason")


def delay_scoring_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every request with the model stored at ``model_path``; a missing model is an error.

    Without a path the default model is trained and stored first.
    """
    if model_path is None:
        model_path = delay_model.train_delay_model(spark, data_dir)["model_path"]
    return score_requests(spark, data_dir, model_path)


# ------------------------------------------------------- reference SQL
# DuckDB statement over the raw tables (registered as views under their
# names) that states what delay_request_validation returns.

def _clock_reason_sql(col: str) -> str:
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(13))"
    return (f"CASE WHEN NOT regexp_full_match({t}, '[0-9]{{4}}') THEN 'bad_format' "
            f"WHEN CAST(substr({t}, 1, 2) AS INTEGER) > 23 THEN 'bad_hour' "
            f"WHEN CAST(substr({t}, 3, 2) AS INTEGER) > 59 THEN 'bad_minute' END")


def _clock_seconds_sql(col: str) -> str:
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(13))"
    return f"CAST(substr({t}, 1, 2) AS INTEGER) * 3600 + CAST(substr({t}, 3, 2) AS INTEGER) * 60"


def _validation_sql() -> str:
    ws = "' ' || chr(9) || chr(10) || chr(13)"
    return f"""WITH {flights._PLACED_CTE.strip()},
vocab AS (SELECT DISTINCT DEST_AIRPORT AS code FROM placed
          WHERE day(departure_ts) < 23 AND SCHEDULED_ARRIVAL IS NOT NULL AND DEST_AIRPORT IS NOT NULL
            AND DEPARTURE_DELAY < 60),
req AS (SELECT DISTINCT * FROM {REQUESTS}),
checked AS (
  SELECT request_id, received_at, upper(trim(arrival_airport, {ws})) AS airport,
         CASE WHEN arrival_airport IS NULL OR departure_time IS NULL OR arrival_time IS NULL THEN 'missing_field'
              WHEN upper(trim(arrival_airport, {ws})) NOT IN (SELECT code FROM vocab) THEN 'unknown_airport'
              ELSE coalesce({_clock_reason_sql('departure_time')}, {_clock_reason_sql('arrival_time')}) END AS reason,
         departure_time, arrival_time
  FROM req)
SELECT request_id, received_at, airport,
       CASE WHEN reason IS NULL THEN CAST({_clock_seconds_sql('departure_time')} AS INTEGER) END AS departure_seconds,
       CASE WHEN reason IS NULL THEN CAST({_clock_seconds_sql('arrival_time')} AS INTEGER) END AS arrival_seconds,
       reason
FROM checked"""


DELAY_REQUEST_VALIDATION_SQL = _validation_sql()

DELAY_REQUEST_DRIFT_SQL = f"""
WITH asked AS (
  SELECT CAST(received_at AS DATE) AS day, unnest(['airport', 'departure_hour', 'arrival_hour']) AS feature,
         unnest([airport, CAST(departure_seconds // 3600 AS VARCHAR), CAST(arrival_seconds // 3600 AS VARCHAR)]) AS value
  FROM ({DELAY_REQUEST_VALIDATION_SQL}) WHERE reason IS NULL),
learned AS (
  SELECT n, unnest(['airport', 'departure_hour', 'arrival_hour']) AS feature,
         unnest([DEST_AIRPORT, CAST(hour_depart // 3600 AS VARCHAR), CAST(hour_arrive // 3600 AS VARCHAR)]) AS value
  FROM ({flights.DELAY_TRAINING_FRAME_SQL})),
cells AS (SELECT d.day, v.feature, v.value,
                 (SELECT count(*) FROM asked a WHERE a.day = d.day AND a.feature = v.feature AND a.value = v.value) AS asked,
                 (SELECT coalesce(sum(n), 0) FROM learned l WHERE l.feature = v.feature AND l.value = v.value) AS learned
          FROM (SELECT DISTINCT day FROM asked) d, (SELECT feature, value FROM asked UNION SELECT feature, value FROM learned) v),
shares AS (SELECT *, asked / sum(asked) OVER f AS p, learned / sum(learned) OVER f AS q FROM cells WINDOW f AS (PARTITION BY day, feature))
SELECT day, feature, CAST(sum(asked) AS BIGINT) AS requests, sum(abs(p - q)) / 2 AS distance,
       CAST(coalesce(sum(asked) FILTER (WHERE learned = 0), 0) AS BIGINT) AS unseen
FROM shares GROUP BY day, feature"""
