"""How late each airport was running shortly before a flight's departure."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.relational import dealt_by_row
from granary.plans.flights import IMPORTED_FLIGHTS_SQL, imported_flights, with_departure_clock
from granary.session import job_dir
from granary.sources.tables import write_table

RECENT_HOURS = 3
MICROS = 1_000_000


def placed_flights(imported: DataFrame) -> DataFrame:
    """Cleaned flights of all airports, with the microsecond each was due (``due``) and left (``gone``)."""
    # An airport's day stays in one task, so its departures are counted there before they move on.
    cleaned = dealt_by_row(imported, ["ORG_AIRPORT", "YEAR", "MONTH", "DAY"]).dropDuplicates().where(
        F.col("DEPARTURE_DELAY").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull())
    due = (F.unix_date("departure_date").cast("bigint") * 86400 + F.col("departure_seconds")) * MICROS
    return with_departure_clock(cleaned, with_timestamp=True).select(
        F.col("ORG_AIRPORT").alias("origin"), F.col("DEST_AIRPORT").alias("destination"), F.col("departure_ts").alias("scheduled"),
        F.col("DEPARTURE_DELAY").alias("delay"), due.alias("due"),
        (due + F.round(F.col("DEPARTURE_DELAY") * 60 * MICROS).cast("bigint")).alias("gone"))


def with_recent_delays(flights: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Add the number and mean delay of the other flights that left the same origin in the ``hours`` before a flight was due.

    ``flights`` is read three times, so it should be a stored table of :func:`placed_flights`.  Departures are
    first counted by origin and instant, and time is cut into blocks as long as the span looked back on.  A span
    touches two blocks, so each departure is offered to its own block and the next one.  A task then needs one
    airport's departures of two blocks at a time, however busy the airport is over the years.
    """
    span = hours * 3600 * MICROS
    block = lambda t: F.floor(F.col(t) / span)
    departures = flights.groupBy("origin", "gone").agg(F.count("*").alias("n"), F.sum("delay").alias("total"))
    events = (departures.select("origin", F.explode(F.array(block("gone"), block("gone") + 1)).alias("block"),
                                F.col("gone").alias("at"), "n", "total", F.lit(False).alias("asks"))
              .unionByName(flights.select("origin", "due").distinct().select(
                  "origin", block("due").alias("block"), F.col("due").alias("at"), F.lit(True).alias("asks")), allowMissingColumns=True))
    before = Window.partitionBy("origin", "block").orderBy("at").rangeBetween(-span, -1)
    recent = (events.select(F.col("origin").alias("airport"), "at", "asks", F.sum("n").over(before).alias("n"),
                            F.sum("total").over(before).alias("total")).where("asks").drop("asks"))
    # A flight that left early is among the departures before it was due.
    own = ((F.col("gone") < F.col("due")) & (F.col("gone") >= F.col("due") - span)).cast("int")
    others = F.coalesce("n", F.lit(0)) - own
    # One row per airport and scheduled time: small enough to look up, so that the flights needn't be sorted.
    joined = flights.join(recent.hint("shuffle_hash"), F.col("origin").eqNullSafe(F.col("airport")) & (F.col("due") == F.col("at")))
    return joined.select("origin", "destination", "scheduled", "delay", others.cast("bigint").alias("recent_departures"),
                         F.when(others > 0, (F.col("total") - own * F.col("delay")) / others).alias("recent_mean_delay"))


def recent_delay_features(spark: SparkSession, data_dir: str, hours: int = RECENT_HOURS) -> DataFrame:
    """Every cleaned flight with the recent delays at its origin, known before it was due to leave."""
    path = os.path.join(job_dir(spark, "recent_delay_features"), "flights")
    write_table(placed_flights(imported_flights(spark, data_dir)), path)
    return with_recent_delays(spark.read.parquet(path), hours)


#: DuckDB SQL over the raw table: every flight is compared with all others of its origin.
RECENT_DELAY_FEATURES_SQL = f"""
WITH cleaned AS (SELECT DISTINCT * FROM ({IMPORTED_FLIGHTS_SQL}) WHERE DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL),
placed AS (SELECT row_number() OVER () AS id, ORG_AIRPORT AS origin, DEST_AIRPORT AS destination, DEPARTURE_DELAY AS delay,
                  CAST(make_date(YEAR, MONTH, DAY) AS TIMESTAMP) + to_hours(CAST(floor(SCHEDULED_DEPARTURE / 100) AS BIGINT))
                    + to_minutes(CAST(SCHEDULED_DEPARTURE % 100 AS BIGINT)) AS scheduled
           FROM cleaned),
gone AS (SELECT id, origin, delay, scheduled + to_microseconds(CAST(round(delay * 60000000) AS BIGINT)) AS at FROM placed)
SELECT any_value(p.origin) AS origin, any_value(p.destination) AS destination, any_value(p.scheduled) AS scheduled,
       any_value(p.delay) AS delay, CAST(count(g.id) AS BIGINT) AS recent_departures, avg(g.delay) AS recent_mean_delay
FROM placed p LEFT JOIN gone g
  ON g.origin = p.origin AND g.at < p.scheduled AND g.at >= p.scheduled - INTERVAL {RECENT_HOURS} HOUR AND g.id <> p.id
GROUP BY p.id"""
