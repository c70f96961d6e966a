"""The stream of arriving flights against one query over all of them."""

import os
import random

import pyarrow.parquet as pq
import pytest

from granary.plans import streams
from granary.streaming import flight_feed
from oracle import same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    same_rows(streams.flight_feed_stream(spark, data_dir), streams.FLIGHT_FEED_SQL, data_dir)


def test_any_order_and_restarts_give_the_same_counts(spark, tiny, tmp_path):
    flights = pq.read_table(os.path.join(tiny, "flights.parquet"))
    order = list(range(flights.num_rows))
    random.Random(2).shuffle(order)
    landing, counts, checkpoint = (str(tmp_path / name) for name in ("landing", "counts", "checkpoint"))
    os.makedirs(landing)
    for k in range(4):
        # Each file repeats some rows of the one before.
        part = flights.take(order[max(0, k * len(order) // 4 - 50):(k + 1) * len(order) // 4])
        pq.write_table(part, os.path.join(landing, f"{k}.parquet"))
        if k != 1:  # the third run finds two new files
            flight_feed.count_flights_stream(spark, landing, counts, checkpoint, max_files=1)
    same_rows(flight_feed.current_counts(spark, counts), streams.FLIGHT_FEED_SQL, tiny)
    # A batch that is written again after a crash changes nothing.
    last = spark.read.parquet(counts).where("batch = 3")
    rows = last.collect()
    spark.createDataFrame(rows, last.schema).write.mode("append").parquet(counts)
    same_rows(flight_feed.current_counts(spark, counts), streams.FLIGHT_FEED_SQL, tiny)
