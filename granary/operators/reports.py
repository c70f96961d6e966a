"""Aggregate reports: frequencies, crosstabs, rates, bands and dashboards.

All of these are partial/final aggregates, so a dominant group is combined
map-side before the shuffle.  Results are small (one row per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.quality import unpivot_text


def rate_expr(flag: str, value: str) -> tuple[Column, Column]:
    """(rate, n): rows whose ``flag`` equals ``value`` over non-null rows.

    Real division; the rate is null when no row is non-null.
    """
    n = F.count(flag)
    hits = F.count_if(F.col(flag) == F.lit(value))
    return F.try_divide(hits.cast("double"), n.cast("double")), n


def rate(df: DataFrame, flag: str, value: str, by: list[str] | None = None,
         overall_label: str | None = None, label_col: str = "grp") -> DataFrame:
    """Rate of ``flag == value`` per group, optionally preceded by an overall row.

    With ``overall_label`` the result has one extra row labelled with it for
    all rows; a null group forms its own row.  One aggregation over
    grouping sets, so the table is read once.
    """
    r, n = rate_expr(flag, value)
    by = by or []
    if not by:
        return df.agg(n.cast("bigint").alias("n"), r.alias("rate"))
    key = by[0]
    sets = [[key]] + ([[]] if overall_label is not None else [])
    grouped = df.groupingSets(sets, key).agg(
        n.cast("bigint").alias("n"), r.alias("rate"), F.grouping_id().alias("__g"))
    label = F.when(F.col("__g") == 1, F.lit(overall_label)).otherwise(F.col(key).cast("string"))
    return grouped.select(label.alias(label_col), "n", "rate")


def count_by(df: DataFrame, by: str, id_col: str, label: str = "grp", name: str = "n") -> DataFrame:
    """Non-null ``id_col`` values per group (not a distinct count)."""
    return df.groupBy(F.col(by).alias(label)).agg(F.count(id_col).cast("bigint").alias(name))


def band(c: Column, bands: list[tuple[str, float, float | None]]) -> Column:
    """Named half-open bands ``[low, high)``; ``high=None`` is open-ended.

    Values outside every band, and null, give null.
    """
    expr = None
    for name, low, high in bands:
        cond = c >= F.lit(low) if high is None else (c >= F.lit(low)) & (c < F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def mean_by_band(df: DataFrame, col: str, bands, measure: str, label: str = "band") -> DataFrame:
    """Mean of ``measure`` and row count per band of ``col`` (null band kept)."""
    return (df.groupBy(band(F.col(col), bands).alias(label))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(measure).alias("mean")))


def rate_with_reference(df: DataFrame, flag: str, value: str, by: str) -> DataFrame:
    """Rate per group plus the unweighted mean of group rates and the pooled rate.

    Group rates and the pooled rate come from one grouping-sets pass; the
    mean of rates is a window over the grouped rows, which are few.
    """
    r, n = rate_expr(flag, value)
    grouped = df.groupingSets([[by], []], by).agg(
        n.cast("bigint").alias("n"), r.alias("rate"), F.grouping_id().alias("__g"))
    whole = Window.partitionBy()
    return grouped.select(
        F.col(by).alias("grp"), "n", "rate", "__g",
        F.avg(F.when(F.col("__g") == 0, F.col("rate"))).over(whole).alias("mean_of_rates"),
        F.max(F.when(F.col("__g") == 1, F.col("rate"))).over(whole).alias("pooled_rate"),
    ).where(F.col("__g") == 0).drop("__g")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency, share and rank of each non-null value of several columns.

    Rank orders a column's values by count descending, then value in binary
    order.  One ``groupBy(column, value)`` over the unpivoted columns; the
    rank and share windows run over the small per-value table.
    """
    freq = (unpivot_text(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    w = Window.partitionBy("column_name")
    ranked = w.orderBy(F.desc("n"), F.col("value").cast("binary"))
    return freq.select("column_name", "value", "n",
                       (F.col("n") / F.sum("n").over(w)).alias("share"),
                       F.row_number().over(ranked).cast("int").alias("rank"))


def levels_of(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values (as text) of several columns in one job."""
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in unpivot_text(df, cols).where(F.col("value").isNotNull()).distinct().collect():
        out[r["column_name"]].append(r["value"])
    return {c: sorted(values) for c, values in out.items()}


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled two-way counts over observed levels, long form (r, c, n).

    Rows with a null in either column are left out.  Only the pairs that occur are
    counted in the data; zero cells are filled in from the column levels of
    the counted pairs.
    """
    pairs = df.select(F.col(row).alias("r"), F.col(col).alias("c")).where("r IS NOT NULL AND c IS NOT NULL")
    lines = (pairs.groupBy("r", "c").agg(F.count("*").alias("n"))
             .groupBy("r").agg(F.map_from_entries(F.collect_list(F.struct("c", "n"))).alias("counts")))
    # One row per row level, so the window over all of them is small.
    seen = F.array_distinct(F.flatten(F.collect_list(F.map_keys("counts")).over(Window.partitionBy())))
    return lines.select("r", "counts", seen.alias("seen")).select("r", "counts", F.explode("seen").alias("c")).select(
        "r", "c", F.coalesce(F.try_element_at("counts", F.col("c")), F.lit(0)).cast("bigint").alias("n"))


def with_expected(cells: DataFrame) -> DataFrame:
    """Add expected counts ``row total * column total / n`` to crosstab cells.

    The windows run over the cells of the table, one row per level pair.
    """
    whole = Window.partitionBy()
    return cells.select(
        "*",
        (F.sum("n").over(Window.partitionBy("r")) * F.sum("n").over(Window.partitionBy("c"))
         / F.sum("n").over(whole)).alias("expected"))


def crosstab_margins(df: DataFrame, row: str, col: str, all_label: str = "All") -> DataFrame:
    """Two-way counts with row, column and grand totals, levels as text.

    Totals come from a ``cube`` over the cells, so they always equal the sum
    of their line.
    """
    cells = crosstab(df, row, col)
    total = cells.cube("r", "c").agg(F.sum("n").cast("bigint").alias("n"),
                                     F.grouping("r").alias("gr"), F.grouping("c").alias("gc"))
    return total.select(
        F.when(F.col("gr") == 1, F.lit(all_label)).otherwise(F.col("r").cast("string")).alias("r"),
        F.when(F.col("gc") == 1, F.lit(all_label)).otherwise(F.col("c").cast("string")).alias("c"),
        "n")


def bracket_counts(df: DataFrame, by: str, col: str, edges: list[float], labels: list[str]) -> DataFrame:
    """Counts of ``col`` in classes bounded by ``edges`` per group, one column per class.

    Classes are ``< edges[0]``, ``[edges[i], edges[i+1])`` and
    ``>= edges[-1]``; a null value is in no class.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    conds = []
    for i, name in enumerate(labels):
        lo = edges[i - 1] if i > 0 else None
        hi = edges[i] if i < len(edges) else None
        cond = F.col(col).isNotNull()
        if lo is not None:
            cond = cond & (F.col(col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) < F.lit(hi))
        conds.append(F.count_if(cond).cast("bigint").alias(name))
    return df.groupBy(by).agg(*conds)
