"""Segments of similar patients and their readmission."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.clusters import cluster_points, nearest, squared_distance
from granary.plans.patients import PCA_COLUMNS, patients
from granary.session import job_dir
from granary.sources.tables import write_table

SEGMENTS = 4


def scaling(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation of each column; the deviation of a constant one is 0."""
    row = df.agg(*[f(c).alias(f"{name}_{c}") for c in cols for name, f in (
        ("mean", F.avg), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max))]).first()
    return {c: (row[f"mean_{c}"], row[f"sd_{c}"] if row[f"low_{c}"] < row[f"high_{c}"] else 0.0) for c in cols}


def patient_segments(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """The segment of every patient with all seven measures, numbered from the most often readmitted one.

    Segments come from the z-scores of the measures.  Two tables are written under the job folder: ``profile``
    with size, readmission rate and mean measures of each segment, and ``means`` with the segments' mean z-scores and the scaling
    that a new patient's measures need to be compared with them.
    """
    out = job_dir(spark, "patient_segments")
    complete = patients(spark, data_dir).select("CaseOrder", "ReAdmis", *PCA_COLUMNS).na.drop(subset=PCA_COLUMNS)
    if complete.isEmpty():
        return spark.createDataFrame([], "CaseOrder bigint, segment int, readmission_rate double, distance double")
    scale = scaling(complete, PCA_COLUMNS)
    z = {c: (F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0) for c, (mean, sd) in scale.items()}
    path = write_table(complete.select("CaseOrder", F.col("ReAdmis").eqNullSafe("Yes").cast("double").alias("readmitted"),
                                       *[v.alias(c) for c, v in z.items()]), os.path.join(out, "scores"))
    rows = spark.read.parquet(path)

    rows = rows.withColumn("at", nearest(PCA_COLUMNS, cluster_points(rows, PCA_COLUMNS, k)))
    found = rows.groupBy("at").agg(F.count("*").alias("patients"), F.avg("readmitted").alias("rate"),
                                   *[F.avg(c).alias(c) for c in PCA_COLUMNS]).collect()
    found.sort(key=lambda r: (-r["rate"], r["at"]))

    raw = [(i, r["patients"], r["rate"], *[scale[c][0] + r[c] * scale[c][1] for c in PCA_COLUMNS]) for i, r in enumerate(found, 1)]
    write_table(spark.createDataFrame(raw, "segment int, patients bigint, readmission_rate double, "
                                      + ", ".join(f"{c} double" for c in PCA_COLUMNS)), os.path.join(out, "profile"))
    means = [(i, c, r[c], *map(float, scale[c])) for i, r in enumerate(found, 1) for c in PCA_COLUMNS]
    write_table(spark.createDataFrame(means, "segment int, measure string, z_score double, mean double, deviation double"),
                os.path.join(out, "means"))

    pick = lambda values: F.coalesce(*[F.when(F.col("at") == r["at"], v) for r, v in zip(found, values)])
    return rows.select("CaseOrder", pick([F.lit(i) for i in range(1, len(found) + 1)]).alias("segment"),
                       pick([F.lit(r["rate"]) for r in found]).alias("readmission_rate"),
                       F.sqrt(pick([squared_distance(PCA_COLUMNS, [r[c] for c in PCA_COLUMNS]) for r in found])).alias("distance"))
