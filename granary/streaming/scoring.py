"""Structured Streaming jobs over delay-prediction requests.

Both jobs read requests with the file source and process each micro-batch
with ``foreachBatch``.  Exactly-once output across stops and restarts comes
from two rules:

* a micro-batch's output goes to partitions tagged with its batch id and is
  written with dynamic partition overwrite, so replaying a batch after a
  crash replaces its own output instead of adding to it;
* a request counts as new only if no *earlier* batch has written it, found
  with an anti-join against earlier batches restricted to the dates present
  in the micro-batch (partition pruning on ``received_date``).

Redelivered copies are exact repeats, so they share the received date and
are caught by that anti-join however late they come, and nothing is dropped
for lateness: no watermark discards old rows.  The state lives in the
output tables on shared storage, not in a state store that grows without
bound.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from granary.operators import ridge
from granary.plans import serving

#: Schema of incoming requests.
REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("received_at", TimestampNTZType()),
    StructField("arrival_airport", StringType()), StructField("departure_time", StringType()),
    StructField("arrival_time", StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def stream_source(spark: SparkSession, path: str, max_files: int | None = None,
                  schema: StructType = REQUEST_SCHEMA) -> DataFrame:
    """Streaming read of Parquet rows, by default requests, from a landing folder or one file.

    A folder is watched for new files, read in file order.  A single file is
    addressed through a glob that matches only it, as the file source
    expects a folder or a pattern.
    """
    if _exists(spark, path) and not _is_dir(spark, path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def new_since_earlier_batches(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose request_id no earlier batch wrote to ``table``.

    ``batch`` must carry ``received_date``.  Only the folders of its dates are
    listed and read, so a batch costs no more after years than after days.
    """
    dates = [r[0] for r in batch.select("received_date").distinct().collect() if r[0] is not None]
    folders = [folder for d in dates if _exists(spark, folder := os.path.join(table, f"received_date={d}"))]
    if not folders:
        return batch
    earlier = (spark.read.option("basePath", table).parquet(*folders).where(F.col("batch_id") < batch_id)
               .select("received_date", "request_id"))
    return batch.join(earlier, ["received_date", "request_id"], "left_anti")


def _write_batch(df: DataFrame, table: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("received_date", "batch_id").parquet(table))


def score_stream(spark: SparkSession, source: str, fit: ridge.RidgeFit, sink: str, checkpoint: str,
                 max_files: int | None = None, timeout: float | None = None) -> None:
    """Score requests as they arrive; the model is loaded once by the caller.

    Processes everything available, then stops (``availableNow``); running
    it again with the same checkpoint picks up only new input.
    """
    vocab = fit.design.vocab

    def process(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.dropDuplicates(["request_id"]).withColumn("received_date", F.to_date("received_at"))
        fresh = new_since_earlier_batches(spark, distinct, sink, batch_id)
        scored = serving.score(serving.validate(fresh, vocab), fit)
        _write_batch(scored.select("request_id", "received_at", "airport", "departure_time", "arrival_time",
                                   "departure_seconds", "arrival_seconds", "predicted_delay_minutes", "reason",
                                   "received_date", F.lit(batch_id).cast("bigint").alias("batch_id")), sink)

    query = (stream_source(spark, source, max_files).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout)


def count_reasons_stream(spark: SparkSession, source: str, vocab: list[str], ledger: str, checkpoint: str,
                         max_files: int | None = None, timeout: float | None = None) -> None:
    """Keep per-date outcome counts of distinct requests up to date.

    Each micro-batch appends its new requests (with their outcome) to a
    ledger partitioned by date and batch; counts are sums over the ledger.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.dropDuplicates(["request_id"]).withColumn("received_date", F.to_date("received_at"))
        fresh = new_since_earlier_batches(spark, distinct, ledger, batch_id)
        checked = serving.validate(fresh, vocab)
        _write_batch(checked.select("request_id", "received_date",
                                    F.coalesce("reason", F.lit("accepted")).alias("outcome"),
                                    F.lit(batch_id).cast("bigint").alias("batch_id")), ledger)

    query = (stream_source(spark, source, max_files).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout)


def reason_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """Current counts per (received_date, outcome) from the ledger."""
    return (spark.read.parquet(ledger).groupBy("received_date", "outcome")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def scored_output(spark: SparkSession, sink: str) -> DataFrame:
    """The scored rows written so far, in the output shape."""
    return spark.read.parquet(sink).select("request_id", "received_at", "airport", "departure_seconds",
                                           "arrival_seconds", "predicted_delay_minutes", "reason")
