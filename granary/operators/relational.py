"""Relational building blocks: generated keys, normalisation, links, audits.

Generated keys are dense and deterministic: rows are range-partitioned on the
required ordering, each partition is sorted locally and stored, and each row's
id is its partition's offset (from per-partition counts, a tiny result) plus
its position in the partition.  No step orders all rows in a single task.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import job_dir


def sort_key(cols: list[str]) -> list[Column]:
    """Ascending binary order with nulls last, column by column."""
    return [F.col(f"`{c}`").asc_nulls_last() for c in cols]


def with_surrogate_key(df: DataFrame, order_by: list[str], name: str = "id",
                       partitions: int | None = None) -> DataFrame:
    """Add dense ids 1..N following ``order_by`` (binary order, nulls last).

    Equal rows under the ordering get consecutive ids in arbitrary order.
    Range partitioning samples its input, so two runs may cut it at different
    places.  The sorted rows are therefore written once, each with its
    partition and position, and both the counts and the ids come from that copy.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *sort_key(order_by)).sortWithinPartitions(*sort_key(order_by))
              .withColumns({"__p": F.spark_partition_id(), "__m": F.monotonically_increasing_id()}))
    path = job_dir(spark, "numbered_rows")
    ranged.write.parquet(path)
    copy = spark.read.schema(ranged.schema).parquet(path)
    counts = copy.groupBy("__p").agg(F.count(F.lit(1)).alias("rows"))
    # One row per partition, so the running sum is over a small table.
    before = counts.select("__p", (F.sum("rows").over(Window.orderBy("__p")) - F.col("rows")).alias("__before"))
    position = F.col("__m") - F.shiftleft(F.col("__p").cast("bigint"), 33)
    return copy.join(F.broadcast(before), "__p").select((F.col("__before") + position + 1).alias(name),
                                                        *[F.col(f"`{c}`") for c in df.columns])


#: Rows that one task compares when whole rows are grouped.
ROWS_PER_TASK = 250_000


def dealt_by_row(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The same rows with equal ones in one task, ahead of a dedupe or a grouping by all columns.

    Grouped straight from a scan, the distinct rows of a whole file split are held at once, and splits
    grow with the table.  Here the number of tasks follows the number of rows, which Parquet files tell
    without being read, so that what a task holds stays the same.  With ``by``, rows that agree in these
    columns stay together, which helps later groupings; no group should have many times a task's rows.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / ROWS_PER_TASK))
    return df.repartition(tasks, *[F.col(f"`{c}`") for c in by or df.columns])


def count_longer(c: Column, limit: int) -> Column:
    """Rows whose text is longer than ``limit`` characters (null never counts)."""
    return F.count_if(F.char_length(c) > F.lit(limit))
