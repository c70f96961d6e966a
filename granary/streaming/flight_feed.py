"""Keep monthly delay counts of every airport current while on-time records arrive.

Spark's state store remembers every usable flight and the counts so far, so a
repeated record counts once however late it comes, and nothing is dropped for
lateness.  State and progress are in the stream's checkpoint: a restarted
stream goes on where it stopped.  The state grows with the distinct flights, so it is kept on
disk (RocksDB) and dealt to the tasks by flight.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.plans import flights
from granary.streaming.scoring import stream_source

KEYS = ["origin", "year", "month"]
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's own setting comes back afterwards."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def monthly_delays(imported: DataFrame) -> DataFrame:
    """Usable flights, their mean departure delay and those short enough to train on, per origin, year and month.

    Rows that are equal in all columns are one flight.  Works on tables and streams alike.
    """
    usable = imported.where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull()).dropDuplicates()
    return usable.groupBy(F.col("ORG_AIRPORT").alias("origin"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month")).agg(
        F.count("*").alias("flights"), F.avg("DEPARTURE_DELAY").alias("mean_delay"),
        F.count_if(F.col("DEPARTURE_DELAY") < flights.LONG_DELAY_MINUTES).alias("trainable"))


def count_flights_stream(spark: SparkSession, source: str, counts: str, checkpoint: str, max_files: int | None = None,
                         timeout: float | None = None) -> None:
    """Take in all records that have arrived at ``source`` and add the changed counts to the table ``counts``.

    A batch that is repeated after a crash adds equal rows once more, which changes nothing for :func:`current_counts`.
    """
    def add(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(counts)

    arriving = flights.import_flights(stream_source(spark, source, max_files, flights.RAW_SCHEMA))
    with _state_on_disk(spark):
        query = (monthly_delays(arriving).writeStream.outputMode("update").foreachBatch(add)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout)


def current_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The latest counts of every origin, year and month."""
    values = ["flights", "mean_delay", "trainable"]
    latest = spark.read.parquet(counts).groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("now"))
    return latest.select(*KEYS, "now.*")
