"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here equal values are counted, and the counted values
are range-partitioned and stored once.  Per-partition totals, a small table,
tell which partition holds each wanted rank; only those partitions are then
ranked value by value.  Tables of every size, with or without groups, take
this one path, and only the wanted quantiles leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from granary.session import job_dir


def group_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Rows ``(*by, column_name, n, p, quantile)``: exact quantiles of each column in each group.

    Nulls are ignored, and a null group is a group.  Quantiles use linear
    interpolation between order statistics at position ``p * (n - 1)``
    counted from 0.  A group without values has no rows.
    """
    spark = df.sparkSession
    keys = [*by, "column_name"]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("__value"))
                       for c in cols])
    counted = (df.select(*by, F.inline(values)).where(F.col("__value").isNotNull())
               .groupBy(*keys, "__value").agg(F.count(F.lit(1)).alias("__rows")))
    # Range partitioning samples its input, so the partitions are stored: all later steps see the same ones.
    ranged = (counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, "__value")
              .withColumn("__part", F.spark_partition_id()))
    path = job_dir(spark, "counted_values")
    ranged.write.parquet(path)
    copy = spark.read.schema(ranged.schema).parquet(path)

    group = Window.partitionBy(*keys)
    totals = copy.groupBy("__part", *keys).agg(F.sum("__rows").alias("__total"))
    placed = totals.withColumns({"n": F.sum("__total").over(group),
                                 "__before": F.sum("__total").over(group.orderBy("__part")) - F.col("__total")})
    positions = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array(*[F.struct(F.lit(float(p)).alias("p"), pos.alias("position"), end(pos).cast("long").alias("rank"))
                      for p, pos in zip(probs, positions) for end in (F.floor, F.ceil)])

    def held(ranks: Column, before: Column, rows: Column) -> Column:
        return F.filter(ranks, lambda r: (r["rank"] >= before) & (r["rank"] < before + rows))

    wanted = placed.withColumn("__ranks", held(ranks, F.col("__before"), F.col("__total"))).where(F.size("__ranks") > 0)
    wanted = wanted.select("n", "__before", "__ranks", *[F.col(f"`{k}`").alias(f"__of_{k}") for k in ["__part", *keys]])
    match = F.col("__part") == F.col("__of___part")
    for k in keys:
        match &= F.col(f"`{k}`").eqNullSafe(F.col(f"`__of_{k}`"))
    so_far = F.sum("__rows").over(Window.partitionBy("__part", *keys).orderBy("__value"))
    ranked = copy.join(wanted, match).withColumn("__smaller", F.col("__before") + so_far - F.col("__rows"))
    found = ranked.select(*keys, "n", "__value", F.inline(held(F.col("__ranks"), F.col("__smaller"), F.col("__rows"))))
    low, high = F.min("__value"), F.max("__value")
    between = F.when(low == high, low).otherwise(low + (high - low) * (F.col("position") - F.floor("position")))
    return found.groupBy(*keys, "n", "p", "position").agg(between.alias("quantile")).drop("position")


def quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict]:
    """Count, min, max and exact interpolated quantiles of numeric columns.

    Returns ``{col: {"n": n, "min": .., "max": .., p: value, ...}}``; the
    values of a column without any are None.
    """
    return quantiles_with(df, cols, probs)[0]


def quantiles_with(df: DataFrame, cols: list[str], probs: list[float],
                   extra: list[Column] | None = None) -> tuple[dict[str, dict], Row]:
    """:func:`quantiles`, plus ``extra`` aggregates computed in the pass that counts and bounds the columns.

    Returns the quantile dictionary and the row holding the extra values.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs, *(extra or [])).first()
    out = {c: {"n": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"], **dict.fromkeys(probs)}
           for i, c in enumerate(cols)}
    for r in group_quantiles(df, cols, probs).collect():
        out[r["column_name"]][r["p"]] = r["quantile"]
    return out, row
