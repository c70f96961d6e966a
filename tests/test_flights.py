"""Flight import, clean, funnels and clock jobs against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from granary.plans import flights, recent_delays
from granary.sources.tables import read_csv
from oracle import same_rows

CASES = [
    (flights.flight_import, flights.FLIGHT_IMPORT_SQL),
    (flights.flight_clean, flights.FLIGHT_CLEAN_SQL),
    (flights.flight_clean_csv, flights.FLIGHT_CLEAN_SQL),
    (flights.flight_null_counts, flights.FLIGHT_NULL_COUNTS_SQL),
    (flights.flight_dedupe, flights.FLIGHT_DEDUPE_SQL),
    (flights.flight_clean_funnel, flights.FLIGHT_CLEAN_FUNNEL_SQL),
    (flights.origin_month_funnels, flights.ORIGIN_MONTH_FUNNELS_SQL),
    (flights.single_period_check, flights.SINGLE_PERIOD_CHECK_SQL),
    (flights.supported_destinations, flights.SUPPORTED_DESTINATIONS_SQL),
    (flights.scheduled_departure_clock, flights.SCHEDULED_DEPARTURE_CLOCK_SQL),
    (flights.delay_training_frame, flights.DELAY_TRAINING_FRAME_SQL),
    (flights.date_split, flights.DATE_SPLIT_SQL),
    (flights.delay_by_weekday, flights.DELAY_BY_WEEKDAY_SQL),
    (recent_delays.recent_delay_features, recent_delays.RECENT_DELAY_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_observed_funnel_equals_counted_funnel(spark, request, which):
    from granary.operators.funnel import ObservedFunnel
    data_dir = request.getfixturevalue(which)
    origin = flights.busiest_origin(flights.read_flights(spark, data_dir))
    steps = flights.cleaning_steps(origin, 1)
    observed = ObservedFunnel(flights.imported_flights(spark, data_dir), steps)
    kept = observed.cleaned.count()
    counted = [tuple(r) for r in flights.flight_clean_funnel(spark, data_dir).orderBy("step").collect()]
    assert observed.rows() == counted
    assert counted[-1][3] == kept
    assert sum(r[2] for r in counted) == counted[0][3] - kept


def test_csv_null_tokens(spark, tmp_path):
    (tmp_path / "x.csv").write_text("\ufeffname,size\nNA,1\nNone,NA\n-,3\n", encoding="utf-8")
    rows = read_csv(spark, str(tmp_path / "x.csv"), "name string, size int", ("NA", "-")).collect()
    assert [tuple(r) for r in rows] == [(None, 1), ("None", None), (None, 3)]


def test_import_warns_of_a_missing_column_and_fails_without_a_table(spark, tiny, tmp_path):
    flights.read_flights(spark, tiny).drop("ARR_DELAY").write.parquet(str(tmp_path / "flights.parquet"))
    with pytest.warns(UserWarning, match="ARR_DELAY"):
        assert "ARRIVAL_DELAY" not in flights.imported_flights(spark, str(tmp_path)).columns
    with pytest.raises(FileNotFoundError):
        flights.imported_flights(spark, str(tmp_path / "none"))


def test_approximate_quantiles_are_near_their_ranks(spark, small):
    delays = flights.imported_flights(spark, small).select("ORG_AIRPORT", "DEPARTURE_DELAY").toPandas().dropna(
        subset="DEPARTURE_DELAY")
    values = dict(list(delays.groupby("ORG_AIRPORT", dropna=False)["DEPARTURE_DELAY"]))
    rows = [r for r in flights.approx_delay_quantiles(spark, small).collect() if r.origin is not None]
    assert {r.origin for r in rows} == {k for k in values if isinstance(k, str)}
    for r in rows:
        own = values[r.origin].astype(float)
        assert r.n == len(own) and float(r["mean"]) == pytest.approx(own.mean())
        for share, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = len(own) / 10000 + 1
            assert (own < float(found)).sum() - slack <= share * len(own) <= (own <= float(found)).sum() + slack


def test_recent_delays_of_flights_around_the_span(spark):
    """Made-up flights of one airport: minutes at which they were due, and delays."""
    minutes = [(600, -5.0), (600, 0.0), (420, 0.0), (420, -0.5), (500, 200.0), (599, 0.5), (400, 30.0)]
    rows = [("A", "B", None, delay, due * 60_000_000, int((due + delay) * 60_000_000)) for due, delay in minutes]
    flights_ = spark.createDataFrame(rows, "origin string, destination string, scheduled timestamp_ntz, delay double, due long, gone long")
    found = {(r.delay, r.recent_departures, r.recent_mean_delay) for r in recent_delays.with_recent_delays(flights_, 3).collect()}
    # 600 minutes look back to 420: gone then at 595 (not for itself), 420, 599.5 and 430.
    assert {(-5.0, 3, 30.5 / 3), (0.0, 4, 25.5 / 4), (0.0, 1, -0.5), (-0.5, 0, None)} <= found


def test_a_dedupe_deals_rows_to_as_many_tasks_as_they_need(spark, small, monkeypatch):
    monkeypatch.setattr("granary.operators.relational.ROWS_PER_TASK", 2000, raising=False)
    per_task = flights.flight_dedupe(spark, small).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert per_task.sum() == flights.read_flights(spark, small).distinct().count()
    assert per_task.max() < 3000


def test_flights_of_an_airport_and_day_are_placed_by_one_task(spark, small, monkeypatch):
    monkeypatch.setattr("granary.operators.relational.ROWS_PER_TASK", 2000)
    placed = recent_delays.placed_flights(flights.imported_flights(spark, small))
    # Without departures at 2400, which belong to the next day.
    found = (placed.select("origin", F.to_date("scheduled").alias("day"), F.hour("scheduled").alias("hour"),
                           F.spark_partition_id().alias("task")).where("hour > 0").toPandas())
    assert found.task.nunique() > 1
    assert found.groupby(["origin", "day"]).task.nunique().max() == 1
