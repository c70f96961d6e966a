"""Tables behind charts: histograms, box plots, densities, binned scatters.

Each summary is computed from bounded aggregates: a bounds pass, then one
pass that counts or sums into a fixed number of cells, so the output size
depends on the bin or grid count, never on the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.quantiles import group_quantiles, quantiles


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of ``v`` over [lo, hi] in equal widths; ``hi`` is in the last bin."""
    width = (hi - lo) / bins
    return F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram with counts and densities, empty bins included.

    Bins split [min, max] (or [min - 0.5, max + 0.5] for a constant column);
    each bin is [lower, upper) and the last also holds the maximum.  Density
    is ``count / (n * width)``.  Values are counted per bin
    before the shuffle, so the bins may be many.
    """
    v = F.col(col).cast("double")
    b = df.where(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).first()
    lo, hi, n = b["lo"], b["hi"], b["n"]
    spark = SparkSession.getActiveSession() or df.sparkSession
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = df.where(v.isNotNull()).groupBy(equal_width_bin(v, lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("found"))
    k, count = F.col("bin"), F.coalesce("found", F.lit(0)).cast("bigint")
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left").select(
        k, (F.lit(lo) + (k - 1) * F.lit(width)).alias("lower"),
        F.when(k == bins, F.lit(hi)).otherwise(F.lit(lo) + k * F.lit(width)).alias("upper"),
        count.alias("count"), (count / F.lit(n * width)).alias("density"))


def automatic_bins(df: DataFrame, col: str) -> int:
    """Bins for a histogram: the finer of Sturges' rule (row count) and Freedman and Diaconis' (quartile range)."""
    return _bins_for(quantiles(df, [col], [0.25, 0.75])[col])


def _bins_for(q: dict) -> int:
    if not q["n"] or q["min"] == q["max"]:
        return 1
    span, spread = q["max"] - q["min"], q[0.75] - q[0.25]
    by_count = math.ceil(math.log2(q["n"]) + 1)
    return max(by_count, math.ceil(span * q["n"] ** (1 / 3) / (2 * spread))) if spread else by_count


def automatic_histograms(df: DataFrame, cols: list[str]) -> DataFrame:
    """The filled bins of each column's histogram, with as many bins as its row count and quartile range call for.

    Null and NaN are left out.  All columns are counted in one pass, and the bins of a constant column are one, of width 1.
    """
    value = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in cols}
    df = df.select(*[v.alias(c) for c, v in value.items()])
    found = quantiles(df, cols, [0.25, 0.75])
    offers, scales = [], []
    for c in cols:
        q = found[c]
        if not q["n"]:
            continue
        low, span, bins = q["min"], q["max"] - q["min"], _bins_for(q)
        place = F.floor(F.lit(bins) * (F.col(f"`{c}`") - F.lit(low)) / F.lit(span)) + 1 if span else F.lit(1)
        place = F.when(F.col(f"`{c}`").isNotNull(), F.least(place, F.lit(bins)).cast("bigint"))
        offers.append(F.struct(F.lit(c).alias("column_name"), place.alias("bin")))
        scales.append((c, bins, low if span else low - 0.5, span or 1.0))
    scale = df.sparkSession.createDataFrame(scales, "column_name string, bins bigint, low double, span double")
    if not offers:
        return scale.selectExpr("column_name", "bins", "bins AS bin", "low AS lower", "low AS upper", "bins AS count")
    counts = df.select(F.inline(F.array(*offers))).where("bin IS NOT NULL").groupBy("column_name", "bin").count()
    edge = lambda k: F.col("low") + F.col("span") * k / F.col("bins")
    return counts.join(F.broadcast(scale), "column_name").select(
        "column_name", "bins", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"), "count")


def grouped_box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Box data of ``col`` for each value of ``by`` (``grp``), null included.

    As :func:`box_stats`; a group without values has no row.
    """
    values = df.select(F.col(by).alias("grp"), F.col(col).cast("double").alias("value")).where("value IS NOT NULL")
    names = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    boxes = (group_quantiles(values, ["value"], list(names), ["grp"]).groupBy(F.col("grp").alias("box"), "n")
             .agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for p, name in names.items()])
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    v, low, high = F.col("value"), F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    return (values.join(boxes, F.col("grp").eqNullSafe(F.col("box"))).groupBy("grp", "n", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(v >= low, v)).alias("low_whisker"), F.max(F.when(v <= high, v)).alias("high_whisker"),
                 F.count_if((v < low) | (v > high)).alias("outliers")))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts of numeric columns.

    Quartiles are exact (distributed selection); whiskers are the most
    extreme values inside the fences, found with one conditional min/max
    pass for all columns.  Outliers are counted, never removed.
    """
    q = quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    fences = {}
    for i, c in enumerate(cols):
        if not q[c]["n"]:
            continue
        q1, q3 = q[c][0.25], q[c][0.75]
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences[c] = (q1, q3, iqr)
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.min(F.when(v >= F.lit(lo_f), v)).alias(f"lw{i}"),
                 F.max(F.when(v <= F.lit(hi_f), v)).alias(f"hw{i}"),
                 F.count_if((v < F.lit(lo_f)) | (v > F.lit(hi_f))).alias(f"o{i}")]
    row = df.agg(*aggs).first() if aggs else None
    out = []
    for i, c in enumerate(cols):
        if c not in fences:
            out.append((c, 0, None, None, None, None, None, None, 0))
            continue
        q1, q3, iqr = fences[c]
        out.append((c, q[c]["n"], q1, q[c][0.5], q3, iqr, row[f"lw{i}"], row[f"hw{i}"], row[f"o{i}"]))
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(out, "column_name string, n bigint, q1 double, median double, q3 double, "
                                      "iqr double, low_whisker double, high_whisker double, outliers bigint")


def gaussian_kde(df: DataFrame, value: str, group: str | None, points: int = 200,
                 overall: str = "all") -> DataFrame:
    """Gaussian kernel density on a grid, overall and per group.

    Bandwidth is Scott's rule, ``sd * n^(-1/5)``; the grid runs from the
    group's min to max in ``points`` steps.  Repeated values are first
    collapsed to (value, count); then every task adds up the kernels of its
    values at each grid point and hands on one row of sums per group.  Groups with fewer
    than two values or zero deviation give no rows.
    """
    v = F.col(f"`{value}`").cast("double")
    base = df.where(v.isNotNull())
    labelled = base.select(F.explode(F.array(
        *([F.struct(F.lit(overall).alias("grp"), v.alias("v"))]
          + ([F.struct(F.col(group).cast("string").alias("grp"), v.alias("v"))] if group else [])))).alias("s")
    ).select("s.grp", "s.v").where(F.col("grp").isNotNull())
    stats = labelled.groupBy("grp").agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                                        F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    params = {}
    for r in stats:
        if r["n"] >= 2 and r["sd"] and r["sd"] > 0:
            h = r["sd"] * r["n"] ** (-0.2)
            params[r["grp"]] = (r["n"], h, r["lo"], r["hi"])
    spark = SparkSession.getActiveSession() or df.sparkSession
    schema = "grp string, point int, x double, density double"
    if not params:
        return spark.createDataFrame([], schema)
    counted = labelled.where(F.col("grp").isin(list(params))).groupBy("grp", "v").agg(F.count(F.lit(1)).alias("c"))

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {g: np.zeros(points) for g in params}
        for batch in batches:
            groups, values, counts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("grp", "v", "c"))
            for g in set(groups.tolist()):
                _, h, lo, hi = params[g]
                own = groups == g
                distance = (np.linspace(lo, hi, points)[:, None] - values[own]) / h
                sums[g] += np.exp(-distance ** 2 / 2) @ counts[own]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         names=["grp", "sums"])

    total = (counted.mapInArrow(kernels, "grp string, sums array<double>").select("grp", F.posexplode("sums"))
             .groupBy("grp", "pos").agg(F.sum("col").alias("total")))
    scale = spark.createDataFrame([(g, lo, (hi - lo) / (points - 1), 1 / (n * h * math.sqrt(2 * math.pi)))
                                   for g, (n, h, lo, hi) in params.items()], "grp string, lo double, step double, unit double")
    return total.join(F.broadcast(scale), "grp").select(
        "grp", (F.col("pos") + 1).alias("point"), (F.col("lo") + F.col("pos") * F.col("step")).alias("x"),
        (F.col("total") * F.col("unit")).alias("density"))


def joint_bins(df: DataFrame, x: str, y: str, by: str, bins: int = 20) -> DataFrame:
    """Two-way equal-width bin counts of (x, y) per group; empty cells omitted."""
    vx, vy = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(vx.isNotNull() & vy.isNotNull())
    b = rows.agg(F.min(vx).alias("xl"), F.max(vx).alias("xh"), F.min(vy).alias("yl"), F.max(vy).alias("yh")).first()
    if b["xl"] is None:
        spark = SparkSession.getActiveSession() or df.sparkSession
        return spark.createDataFrame([], f"{by} string, x_bin int, y_bin int, count bigint")

    def bounds(lo, hi):
        return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)

    xl, xh = bounds(b["xl"], b["xh"])
    yl, yh = bounds(b["yl"], b["yh"])
    return (rows.groupBy(F.col(by).alias(by), equal_width_bin(vx, xl, xh, bins).alias("x_bin"),
                         equal_width_bin(vy, yl, yh, bins).alias("y_bin"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def local_linear_trend(scored: DataFrame, group: str, x: str, y: str, points: int = 50,
                       frac: float = 2.0 / 3.0, accuracy: int = 10000) -> DataFrame:
    """One-pass local line of ``y`` on ``x`` at grid points, per group.

    At each grid point the nearest ``ceil(frac * n)`` rows get tricube
    weights ``(1 - (d / dmax)^3)^3`` and a weighted least-squares line is
    evaluated at the point.  ``dmax`` (the k-th smallest distance) comes from
    a distance sketch, whose rank error only touches rows whose weight is
    already close to zero; the weighted sums are exact.  Three aggregate
    passes, each producing a few numbers per grid point.
    """
    vx, vy = F.col(x).cast("double"), F.col(y).cast("double")
    stats = {r[group]: r for r in scored.groupBy(group).agg(
        F.count(vx).alias("n"), F.min(vx).alias("lo"), F.max(vx).alias("hi")).collect()}
    rows = []
    spark = SparkSession.getActiveSession() or scored.sparkSession
    for g, st in sorted(stats.items(), key=lambda kv: str(kv[0])):
        n, lo, hi = st["n"], st["lo"], st["hi"]
        if not n:
            continue
        grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)] if points > 1 else [lo]
        k = min(int(math.ceil(frac * n)), n)
        part = scored.where(F.col(group) == F.lit(g))
        q = k / n
        dm = part.agg(*[F.percentile_approx(F.abs(vx - F.lit(gx)), q, accuracy).alias(f"d{i}")
                        for i, gx in enumerate(grid)]).first()
        aggs = []
        for i, gx in enumerate(grid):
            dmax = dm[f"d{i}"] or 0.0
            d = F.abs(vx - F.lit(gx))
            w = (F.pow(1 - F.pow(d / F.lit(dmax), 3), 3) if dmax > 0 else F.lit(1.0))
            w = F.when(d <= F.lit(dmax), w).otherwise(F.lit(0.0))
            aggs += [F.sum(w).alias(f"w{i}"), F.sum(w * vx).alias(f"wx{i}"), F.sum(w * vy).alias(f"wy{i}"),
                     F.sum(w * vx * vx).alias(f"wxx{i}"), F.sum(w * vx * vy).alias(f"wxy{i}")]
        s = part.agg(*aggs).first()
        for i, gx in enumerate(grid):
            sw, sx, sy, sxx, sxy = (s[f"w{i}"], s[f"wx{i}"], s[f"wy{i}"], s[f"wxx{i}"], s[f"wxy{i}"])
            if not sw:
                rows.append((g, i + 1, gx, None))
                continue
            mx, my = sx / sw, sy / sw
            vxx = sxx / sw - mx * mx
            slope = (sxy / sw - mx * my) / vxx if vxx > 1e-12 * max(1.0, mx * mx) else 0.0
            rows.append((g, i + 1, gx, my + slope * (gx - mx)))
    return spark.createDataFrame(rows, f"{group} string, point int, x double, trend double")


def calibration(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Least-squares line of prediction on label, r², mean gap and row count."""
    p, y = F.col(prediction).cast("double"), F.col(label).cast("double")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.regr_slope(p, y).alias("slope"), F.regr_intercept(p, y).alias("intercept"),
        F.when(F.regr_sxx(p, y) > 0, F.try_divide(F.pow(F.regr_sxy(p, y), 2),
                                                  F.regr_sxx(p, y) * F.regr_syy(p, y))).alias("r2"),
        F.avg(p - y).alias("mean_gap"))
