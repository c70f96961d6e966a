"""On-time flight records: import, clean, audit and reshape for the delay model.

Raw exports carry clock times and delays as text (``0832``, ``832.0``,
``-3.00``, ``NA``).  The import renames twelve columns to canonical names
and reads numbers from text; the clean keeps one origin airport and month
without repeats or missing delays; the training frame collapses the cleaned
flights to one mean delay per schedule slot and destination.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField,
                               StructType)

from granary.functions import clock
from granary.functions.text import text_to_decimal, whole
from granary.operators.funnel import DEDUPE, ObservedFunnel, funnel, grouped_funnel
from granary.operators.quality import null_counts
from granary.operators.relational import dealt_by_row
from granary.session import job_dir
from granary.sources.tables import conform, read_csv, read_table, table_path, write_csv, write_table

#: Raw export column to canonical name, in output order.
FLIGHT_COLUMNS = {
    "YEAR": "YEAR",
    "MONTH": "MONTH",
    "DAY_OF_MONTH": "DAY",
    "DAY_OF_WEEK": "DAY_OF_WEEK",
    "ORIGIN": "ORG_AIRPORT",
    "DEST": "DEST_AIRPORT",
    "CRS_DEP_TIME": "SCHEDULED_DEPARTURE",
    "DEP_TIME": "DEPARTURE_TIME",
    "DEP_DELAY": "DEPARTURE_DELAY",
    "CRS_ARR_TIME": "SCHEDULED_ARRIVAL",
    "ARR_TIME": "ARRIVAL_TIME",
    "ARR_DELAY": "ARRIVAL_DELAY",
}

#: Canonical columns read as whole numbers (clock values and date parts).
WHOLE_NUMBER_COLUMNS = ["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "SCHEDULED_DEPARTURE",
                        "DEPARTURE_TIME", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME"]
#: Canonical columns read as fractional minutes.
DELAY_COLUMNS = ["DEPARTURE_DELAY", "ARRIVAL_DELAY"]

#: Declared types of the raw export's columns that the import reads; clock times and delays are text.
RAW_SCHEMA = StructType([
    StructField(name, StringType() if name in ("ORIGIN", "DEST", "DEP_TIME", "DEP_DELAY", "ARR_TIME", "ARR_DELAY")
                else IntegerType())
    for name in FLIGHT_COLUMNS])

#: Declared schema of the canonical flight table.
CANONICAL_SCHEMA = StructType([
    StructField(name, DoubleType() if name in DELAY_COLUMNS
                else StringType() if name in ("ORG_AIRPORT", "DEST_AIRPORT") else IntegerType())
    for name in FLIGHT_COLUMNS.values()])

DEFAULT_MONTH = 1
TRAIN_CUTOFF_DAY = 23
LONG_DELAY_MINUTES = 60


# ---------------------------------------------------------------- import

def import_flights(raw: DataFrame) -> DataFrame:
    """Rename to the canonical columns and read numbers from text.

    One row per input row.  Missing expected columns warn and are left out.
    Codes are kept exactly; clock values and date parts become integers
    (a zero fraction is dropped), delays stay fractional.
    """
    renamed, _missing = conform(raw, FLIGHT_COLUMNS)
    types = dict(renamed.dtypes)
    # Text is parsed once per value in its own projection; the parsed value
    # is referenced several times by the whole-number check, so Catalyst
    # keeps the two projections apart rather than repeating the parse.
    parsed = renamed.select(*[
        text_to_decimal(F.col(c)).alias(c) if types[c] == "string" and c not in ("ORG_AIRPORT", "DEST_AIRPORT")
        else F.col(c) for c in renamed.columns])
    out = []
    for c in parsed.columns:
        col = F.col(c)
        if c in WHOLE_NUMBER_COLUMNS:
            col = col.cast("int") if types[c] in ("int", "smallint", "tinyint") else whole(col)
        elif c in DELAY_COLUMNS:
            col = col.cast("double")
        out.append(col.alias(c))
    return parsed.select(*out)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight records; a missing table is an error."""
    path = table_path(data_dir, "flights")
    if not _exists(spark, path):
        raise FileNotFoundError(f"flight table not found: {path}")
    return read_table(spark, data_dir, "flights")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def imported_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy canonical flight rows (no write), read with the declared types.

    Only columns that the table has are declared, so that a missing one is
    reported rather than read as null.
    """
    present = set(read_flights(spark, data_dir).columns)
    declared = StructType([f for f in RAW_SCHEMA if f.name in present])
    return import_flights(read_table(spark, data_dir, "flights", declared))


def flight_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import job: canonical table written, with its row and null report.

    The row count and per-column null counts are observed metrics of the
    write itself, so the report costs no second pass.  Both the table and
    the report are written under the job folder; the written table is
    returned.
    """
    out = job_dir(spark, "flight_import")
    imported = imported_flights(spark, data_dir)
    report = Observation("import_report")
    observed = imported.observe(report, F.count(F.lit(1)).alias("__rows"),
                                *[F.count_if(F.col(c).isNull()).alias(c) for c in imported.columns])
    path = write_table(observed, os.path.join(out, "flights"))
    m = report.get
    spark.createDataFrame([(c, m[c], m["__rows"]) for c in imported.columns],
                          "column_name string, null_count bigint, rows bigint") \
        .write.parquet(os.path.join(out, "null_report"))
    return spark.read.parquet(path)


def flight_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each imported column; zero counts included."""
    return null_counts(imported_flights(spark, data_dir)).select("column_name", "null_count", "rows")


def flight_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight rows with exact repeats removed (all columns, nulls equal)."""
    return dealt_by_row(read_flights(spark, data_dir)).dropDuplicates()


# ----------------------------------------------------------------- clean

def busiest_origin(raw: DataFrame) -> str:
    """ORIGIN with the most raw rows; ties go to the smallest code."""
    row = (raw.where(F.col("ORIGIN").isNotNull()).groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.col("ORIGIN").cast("binary")).first())
    if row is None:
        raise ValueError("no flights with an origin airport")
    return row["ORIGIN"]


def cleaning_steps(origin: str, month: int) -> list:
    """The five cleaning steps, in order."""
    return [
        ("origin", F.col("ORG_AIRPORT") == F.lit(origin)),
        ("month", F.col("MONTH") == F.lit(month)),
        ("duplicates", DEDUPE),
        ("null_delay", F.col("DEPARTURE_DELAY").isNotNull()),
        ("null_scheduled_departure", F.col("SCHEDULED_DEPARTURE").isNotNull()),
    ]


def clean_flights(imported: DataFrame, origin: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """One origin and month, distinct rows, no missing delay or schedule."""
    return (imported.where((F.col("ORG_AIRPORT") == F.lit(origin)) & (F.col("MONTH") == F.lit(month)))
            .dropDuplicates()
            .where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull()))


def resolve_origin(spark: SparkSession, data_dir: str, origin: str | None) -> str:
    return origin if origin is not None else busiest_origin(read_flights(spark, data_dir))


def cleaned_flights(spark: SparkSession, data_dir: str, origin: str | None = None,
                    month: int = DEFAULT_MONTH) -> DataFrame:
    """Lazy cleaned rows for an origin (default: the busiest) and month."""
    origin = resolve_origin(spark, data_dir, origin)
    return clean_flights(imported_flights(spark, data_dir), origin, month)


def flight_clean(spark: SparkSession, data_dir: str, origin: str | None = None,
                 month: int = DEFAULT_MONTH) -> DataFrame:
    """Cleaning job: writes the cleaned table and its funnel, returns the table.

    The funnel counts are observed while the cleaned table is written, so
    cleaning and auditing share one pass over the flights.
    """
    origin = resolve_origin(spark, data_dir, origin)
    out = job_dir(spark, "flight_clean")
    observed = ObservedFunnel(imported_flights(spark, data_dir), cleaning_steps(origin, month))
    path = write_table(observed.cleaned, os.path.join(out, "flights_clean"))
    spark.createDataFrame(observed.rows(), "step int, step_name string, removed bigint, remaining bigint") \
        .write.parquet(os.path.join(out, "funnel"))
    return spark.read.parquet(path)


def flight_clean_csv(spark: SparkSession, data_dir: str, origin: str | None = None,
                     month: int = DEFAULT_MONTH) -> DataFrame:
    """Hand the cleaned flights on as CSV files with a header; returns them as a reader of the files gets them."""
    path = os.path.join(job_dir(spark, "flight_clean_csv"), "flights")
    return read_csv(spark, write_csv(cleaned_flights(spark, data_dir, origin, month), path), CANONICAL_SCHEMA)


def clean_exports(spark: SparkSession, exports: str, out_dir: str) -> DataFrame:
    """Clean CSV exports of on-time records into CSV files for every origin airport and month.

    ``exports`` is a file or a folder of exports with a header; none there is an error, and so are files
    whose headers differ.  The cleaned files go to ``out_dir``, a new folder, and are returned as their reader gets them.  Repeated rows
    count once, and rows without a delay or a scheduled departure are dropped.
    """
    declared = {f.name: f.dataType for f in RAW_SCHEMA}
    columns = read_csv(spark, exports).columns  # of the header alone
    raw = read_csv(spark, exports, StructType([StructField(c, declared.get(c, StringType())) for c in columns]))
    cleaned = (dealt_by_row(import_flights(raw)).dropDuplicates()
               .where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull()))
    return read_csv(spark, write_csv(cleaned, out_dir, ["ORG_AIRPORT", "MONTH"]), CANONICAL_SCHEMA)


def clean_all_pairs(imported: DataFrame) -> DataFrame:
    """The cleaning of every origin and month at once.

    Repeats are whole-row repeats, which include the origin and month, so
    one dedupe over the whole table serves every pair; rows without an
    origin, a month, a delay or a scheduled departure are dropped.
    """
    return (dealt_by_row(imported).dropDuplicates()
            .where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull())
            .where(F.col("ORG_AIRPORT").isNotNull() & F.col("MONTH").isNotNull()))


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean departure delay per origin and weekday (Monday 0).

    Over the cleaned flights of every origin and month; the weekday is that
    of the departure date, after the 2400 rollover.  The training frame
    averages this weekday per schedule slot but the model never uses it;
    this report shows whether it would carry signal.  One grouped
    aggregate, combined per task before the shuffle, so a dominant origin
    costs no more than any other.
    """
    placed = with_departure_clock(clean_all_pairs(imported_flights(spark, data_dir)))
    return (placed.groupBy(F.col("ORG_AIRPORT").alias("origin"), "weekday")
            .agg(F.count(F.lit(1)).cast("bigint").alias("flights"),
                 F.avg("DEPARTURE_DELAY").alias("mean_departure_delay")))


def flight_clean_funnel(spark: SparkSession, data_dir: str, origin: str | None = None,
                        month: int = DEFAULT_MONTH) -> DataFrame:
    """Rows removed and remaining after each cleaning step."""
    origin = resolve_origin(spark, data_dir, origin)
    return funnel(imported_flights(spark, data_dir), cleaning_steps(origin, month))


def origin_month_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel for every (origin, month) pair in one pass."""
    imported = imported_flights(spark, data_dir)
    return grouped_funnel(imported, ["ORG_AIRPORT", "MONTH"], [
        ("after_delay", F.col("DEPARTURE_DELAY").isNotNull()),
        ("after_schedule", F.col("SCHEDULED_DEPARTURE").isNotNull()),
    ]).select(F.col("ORG_AIRPORT").alias("origin"), F.col("MONTH").alias("month"),
              "loaded", "after_dedupe", "after_delay", "after_schedule")


def check_single_period(df: DataFrame) -> DataFrame:
    """One row ``(month, year)``; the plan fails if several are present.

    The check runs inside Spark with ``raise_error``, so it costs one small
    aggregate and nothing reaches the driver unless it passes.  Nulls do
    not count as values; an empty input fails too.
    """
    agg = df.agg(F.array_sort(F.collect_set("MONTH")).alias("months"),
                 F.array_sort(F.collect_set("YEAR")).alias("years"))
    ok = (F.size("months") == 1) & (F.size("years") == 1)
    message = F.concat(F.lit("expected one month and one year, found months "),
                       F.array_join(F.col("months").cast("array<string>"), ","),
                       F.lit(" and years "), F.array_join(F.col("years").cast("array<string>"), ","))
    return agg.select(
        F.when(ok, F.col("months")[0]).otherwise(F.raise_error(message)).cast("int").alias("month"),
        F.when(ok, F.col("years")[0]).otherwise(F.raise_error(message)).cast("int").alias("year"))


def single_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single month and year of the default cleaned flights."""
    return check_single_period(cleaned_flights(spark, data_dir))


def supported_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations served from the busiest origin, with cleaned row counts."""
    return (cleaned_flights(spark, data_dir).where(F.col("DEST_AIRPORT").isNotNull())
            .groupBy(F.col("DEST_AIRPORT").alias("airport"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("flights")))


# ------------------------------------------------------------ clock times

def with_departure_clock(df: DataFrame, year="YEAR", month="MONTH", day="DAY",
                         departure="SCHEDULED_DEPARTURE", arrival="SCHEDULED_ARRIVAL",
                         with_timestamp: bool = False) -> DataFrame:
    """Add flight_date, departure_date, departure/arrival seconds and weekday.

    A departure at 2400 is midnight at the start of the next day.  The
    departure is placed with integer arithmetic (seconds after the flight
    date's midnight, then whole days carried into the date), which keeps the
    expressions cheap; ``with_timestamp`` also adds ``departure_ts``.
    """
    date = F.make_date(F.col(year), F.col(month), F.col(day))
    after = (clock.hhmm_hour(F.col(departure)) * 3600 + clock.hhmm_minute(F.col(departure)) * 60).cast("int")
    placed = df.withColumns({"flight_date": date, "__after": after})
    carried = F.floor(F.col("__after") / clock.SECONDS_PER_DAY).cast("int")
    out = placed.withColumns({
        "departure_date": F.date_add(F.col("flight_date"), carried),
        "departure_seconds": F.pmod(F.col("__after"), F.lit(clock.SECONDS_PER_DAY)).cast("int"),
        "arrival_seconds": clock.hhmm_to_seconds(F.col(arrival)),
    }).withColumn("weekday", clock.weekday(F.col("departure_date")))
    if with_timestamp:
        out = out.withColumn("departure_ts", clock.clock_timestamp(F.col("flight_date"), F.col(departure)))
    return out.drop("__after")


def scheduled_departure_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure timestamp, seconds of day and weekday of every raw flight."""
    raw = read_flights(spark, data_dir).select("YEAR", "MONTH", "DAY_OF_MONTH", "CRS_DEP_TIME", "CRS_ARR_TIME")
    return with_departure_clock(raw, day="DAY_OF_MONTH", departure="CRS_DEP_TIME", arrival="CRS_ARR_TIME",
                                with_timestamp=True).select(
        "YEAR", "MONTH", "DAY_OF_MONTH", "CRS_DEP_TIME", "CRS_ARR_TIME", "flight_date",
        "departure_ts", "departure_seconds", "arrival_seconds", "weekday")


# --------------------------------------------------------- training frame

def split_by_date(df: DataFrame, cutoff: int = TRAIN_CUTOFF_DAY, boundary: str = "drop") -> DataFrame:
    """Label rows 'train' before the cutoff day and 'test' after it.

    The day is that of the departure date (after the 2400 rollover).  The cutoff day itself is dropped
    (``boundary='drop'``) or counted as test (``boundary='test'``).
    """
    if boundary not in ("drop", "test"):
        raise ValueError("boundary must be 'drop' or 'test'")
    day = F.dayofmonth("departure_date")
    split = (F.when(day < cutoff, F.lit("train"))
             .when(day > cutoff, F.lit("test"))
             .when(F.lit(boundary == "test") & (day == cutoff), F.lit("test")))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def training_frames(cleaned: DataFrame) -> DataFrame:
    """Collapsed rows of both parts, labelled by ``part`` ('train'/'test')."""
    placed = split_by_date(with_departure_clock(cleaned))
    keep = (F.col("SCHEDULED_DEPARTURE").isNotNull() & F.col("SCHEDULED_ARRIVAL").isNotNull()
            & F.col("DEST_AIRPORT").isNotNull() & F.col("DEPARTURE_DELAY").isNotNull()
            & (F.col("DEPARTURE_DELAY") < LONG_DELAY_MINUTES))
    return (placed.where(keep)
            .groupBy(F.col("split").alias("part"), F.col("departure_seconds").alias("hour_depart"),
                     F.col("arrival_seconds").alias("hour_arrive"), "DEST_AIRPORT")
            .agg(F.avg("DEPARTURE_DELAY").alias("departure_delay"),
                 F.avg("weekday").cast("double").alias("weekday"),
                 F.count(F.lit(1)).cast("bigint").alias("n")))


def delay_training_frame(spark: SparkSession, data_dir: str, part: str = "train") -> DataFrame:
    """Collapsed train (or test) rows of the default cleaned flights."""
    frames = training_frames(cleaned_flights(spark, data_dir))
    return frames.where(F.col("part") == part).drop("part")


def date_split(spark: SparkSession, data_dir: str, cutoff: int = TRAIN_CUTOFF_DAY,
               boundary: str = "drop") -> DataFrame:
    """Cleaned flights labelled train or test by departure date."""
    placed = split_by_date(with_departure_clock(cleaned_flights(spark, data_dir)), cutoff, boundary)
    return placed.select("DAY", "DEST_AIRPORT", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL",
                         "DEPARTURE_TIME", "DEPARTURE_DELAY", "ARRIVAL_DELAY",
                         "departure_date", "split")


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 departure delay per origin airport.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its
    rows before the shuffle and a dominant airport costs one sketch merge,
    not one task holding all its rows.
    """
    imported = imported_flights(spark, data_dir).select("ORG_AIRPORT", "DEPARTURE_DELAY")
    q = F.percentile_approx("DEPARTURE_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (imported.where(F.col("DEPARTURE_DELAY").isNotNull())
            .groupBy(F.col("ORG_AIRPORT").alias("origin"))
            .agg(F.count("DEPARTURE_DELAY").cast("bigint").alias("n"),
                 F.avg("DEPARTURE_DELAY").alias("mean"), q.alias("q"))
            .select("origin", "n", "mean", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

_WS = "' ' || chr(9) || chr(10) || chr(13)"


def _sql_number(col: str) -> str:
    return f"TRY_CAST(trim({col}, {_WS}) AS DECIMAL(38,10))"


def _sql_whole(col: str) -> str:
    return f"CASE WHEN floor({_sql_number(col)}) = {_sql_number(col)} THEN TRY_CAST({_sql_number(col)} AS INTEGER) END"


IMPORTED_FLIGHTS_SQL = f"""
SELECT CAST(YEAR AS INTEGER) AS YEAR, CAST(MONTH AS INTEGER) AS MONTH, CAST(DAY_OF_MONTH AS INTEGER) AS DAY,
       CAST(DAY_OF_WEEK AS INTEGER) AS DAY_OF_WEEK, ORIGIN AS ORG_AIRPORT, DEST AS DEST_AIRPORT,
       CAST(CRS_DEP_TIME AS INTEGER) AS SCHEDULED_DEPARTURE, {_sql_whole('DEP_TIME')} AS DEPARTURE_TIME,
       CAST({_sql_number('DEP_DELAY')} AS DOUBLE) AS DEPARTURE_DELAY, CAST(CRS_ARR_TIME AS INTEGER) AS SCHEDULED_ARRIVAL,
       {_sql_whole('ARR_TIME')} AS ARRIVAL_TIME, CAST({_sql_number('ARR_DELAY')} AS DOUBLE) AS ARRIVAL_DELAY
FROM flights"""

_CLEANED_CTE = f"""
imported AS ({IMPORTED_FLIGHTS_SQL}),
busiest AS (SELECT ORIGIN FROM flights WHERE ORIGIN IS NOT NULL GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 1),
cleaned AS (SELECT DISTINCT * FROM imported
            WHERE ORG_AIRPORT = (SELECT ORIGIN FROM busiest) AND MONTH = 1
              AND DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL)"""

_PLACED_CTE = _CLEANED_CTE + """,
placed AS (SELECT *, CAST(make_date(YEAR, MONTH, DAY) AS TIMESTAMP)
                      + to_hours(CAST(floor(SCHEDULED_DEPARTURE / 100) AS BIGINT))
                      + to_minutes(CAST(SCHEDULED_DEPARTURE % 100 AS BIGINT)) AS departure_ts
           FROM cleaned)"""

FLIGHT_IMPORT_SQL = IMPORTED_FLIGHTS_SQL

FLIGHT_CLEAN_SQL = f"WITH {_CLEANED_CTE} SELECT * FROM cleaned"

FLIGHT_NULL_COUNTS_SQL = f"WITH imported AS ({IMPORTED_FLIGHTS_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS rows FROM imported" for c in FLIGHT_COLUMNS.values())

FLIGHT_DEDUPE_SQL = "SELECT DISTINCT * FROM flights"

FLIGHT_CLEAN_FUNNEL_SQL = f"""
WITH imported AS ({IMPORTED_FLIGHTS_SQL}),
busiest AS (SELECT ORIGIN FROM flights WHERE ORIGIN IS NOT NULL GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 1),
kept AS (SELECT DISTINCT * FROM imported WHERE ORG_AIRPORT = (SELECT ORIGIN FROM busiest) AND MONTH = 1),
counts AS (
  SELECT 0 AS step, 'loaded' AS step_name, (SELECT count(*) FROM imported) AS remaining
  UNION ALL SELECT 1, 'origin', (SELECT count(*) FROM imported WHERE ORG_AIRPORT = (SELECT ORIGIN FROM busiest))
  UNION ALL SELECT 2, 'month', (SELECT count(*) FROM imported WHERE ORG_AIRPORT = (SELECT ORIGIN FROM busiest) AND MONTH = 1)
  UNION ALL SELECT 3, 'duplicates', (SELECT count(*) FROM kept)
  UNION ALL SELECT 4, 'null_delay', (SELECT count(*) FROM kept WHERE DEPARTURE_DELAY IS NOT NULL)
  UNION ALL SELECT 5, 'null_scheduled_departure',
            (SELECT count(*) FROM kept WHERE DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL))
SELECT CAST(step AS INTEGER) AS step, step_name,
       CAST(coalesce(lag(remaining) OVER (ORDER BY step) - remaining, 0) AS BIGINT) AS removed,
       CAST(remaining AS BIGINT) AS remaining
FROM counts"""

ORIGIN_MONTH_FUNNELS_SQL = f"""
WITH imported AS ({IMPORTED_FLIGHTS_SQL}),
distinct_rows AS (SELECT *, count(*) AS w FROM imported GROUP BY ALL)
SELECT ORG_AIRPORT AS origin, MONTH AS month, CAST(sum(w) AS BIGINT) AS loaded,
       CAST(count(*) AS BIGINT) AS after_dedupe,
       CAST(count(*) FILTER (WHERE DEPARTURE_DELAY IS NOT NULL) AS BIGINT) AS after_delay,
       CAST(count(*) FILTER (WHERE DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL) AS BIGINT)
         AS after_schedule
FROM distinct_rows GROUP BY ORG_AIRPORT, MONTH"""

SINGLE_PERIOD_CHECK_SQL = f"WITH {_CLEANED_CTE} SELECT DISTINCT MONTH AS month, YEAR AS year FROM cleaned"

SUPPORTED_DESTINATIONS_SQL = f"""WITH {_CLEANED_CTE}
SELECT DEST_AIRPORT AS airport, CAST(count(*) AS BIGINT) AS flights FROM cleaned
WHERE DEST_AIRPORT IS NOT NULL GROUP BY DEST_AIRPORT"""

SCHEDULED_DEPARTURE_CLOCK_SQL = """
WITH t AS (SELECT YEAR, MONTH, DAY_OF_MONTH, CRS_DEP_TIME, CRS_ARR_TIME, make_date(YEAR, MONTH, DAY_OF_MONTH) AS flight_date,
                  CAST(make_date(YEAR, MONTH, DAY_OF_MONTH) AS TIMESTAMP)
                    + to_hours(CAST(floor(CRS_DEP_TIME / 100) AS BIGINT))
                    + to_minutes(CAST(CRS_DEP_TIME % 100 AS BIGINT)) AS departure_ts
           FROM flights)
SELECT YEAR, MONTH, DAY_OF_MONTH, CRS_DEP_TIME, CRS_ARR_TIME, flight_date, departure_ts,
       CAST(hour(departure_ts) * 3600 + minute(departure_ts) * 60 + second(departure_ts) AS INTEGER) AS departure_seconds,
       CAST((CAST(floor(CRS_ARR_TIME / 100) AS BIGINT) % 24) * 3600 + (CRS_ARR_TIME % 100) * 60 AS INTEGER)
         AS arrival_seconds,
       CAST(isodow(departure_ts) - 1 AS INTEGER) AS weekday
FROM t"""

DELAY_TRAINING_FRAME_SQL = f"""WITH {_PLACED_CTE}
SELECT CAST(hour(departure_ts) * 3600 + minute(departure_ts) * 60 AS INTEGER) AS hour_depart,
       CAST((CAST(floor(SCHEDULED_ARRIVAL / 100) AS BIGINT) % 24) * 3600 + (SCHEDULED_ARRIVAL % 100) * 60 AS INTEGER)
         AS hour_arrive,
       DEST_AIRPORT, avg(DEPARTURE_DELAY) AS departure_delay, avg(isodow(departure_ts) - 1) AS weekday,
       CAST(count(*) AS BIGINT) AS n
FROM placed
WHERE day(departure_ts) < 23 AND SCHEDULED_ARRIVAL IS NOT NULL AND DEST_AIRPORT IS NOT NULL
  AND DEPARTURE_DELAY < 60
GROUP BY 1, 2, 3"""

DATE_SPLIT_SQL = f"""WITH {_PLACED_CTE}
SELECT DAY, DEST_AIRPORT, SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, DEPARTURE_TIME, DEPARTURE_DELAY, ARRIVAL_DELAY,
       CAST(departure_ts AS DATE) AS departure_date,
       CASE WHEN day(departure_ts) < 23 THEN 'train' ELSE 'test' END AS split
FROM placed WHERE day(departure_ts) <> 23"""

DELAY_BY_WEEKDAY_SQL = f"""
WITH imported AS ({IMPORTED_FLIGHTS_SQL}),
cleaned AS (SELECT DISTINCT * FROM imported
            WHERE DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL
              AND ORG_AIRPORT IS NOT NULL AND MONTH IS NOT NULL),
placed AS (SELECT *, CAST(make_date(YEAR, MONTH, DAY) AS TIMESTAMP)
                     + to_hours(CAST(floor(SCHEDULED_DEPARTURE / 100) AS BIGINT))
                     + to_minutes(CAST(SCHEDULED_DEPARTURE % 100 AS BIGINT)) AS departure_ts
           FROM cleaned)
SELECT ORG_AIRPORT AS origin, CAST(isodow(departure_ts) - 1 AS INTEGER) AS weekday,
       CAST(count(*) AS BIGINT) AS flights, avg(DEPARTURE_DELAY) AS mean_departure_delay
FROM placed GROUP BY 1, 2"""
