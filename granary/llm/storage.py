"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.session import job_dir


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once under the shared folder and return a scan of the copy."""
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote and no later step reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
