"""Profiling, cleaning and normalisation operators.

Every statistic is one aggregate pass over the table (a wide ``agg`` or an
unpivot followed by ``groupBy``), and every fill is a column expression with
the statistic inlined as a literal, so no join is needed to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from granary.functions.text import yes_no_boolean
from granary.operators.quantiles import quantiles


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of integer and floating columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, non-null count and row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(fields)]))
    return counts.select(stack, F.col("__rows").cast("bigint").alias("rows"))


def null_counts(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Nulls per column with their share of rows; empty text is not null."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    out = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("null_count"))
        for i, f in enumerate(fields)])), F.col("__rows").cast("bigint").alias("rows"))
    if only_nonzero:
        out = out.where(F.col("null_count") > 0)
    return out


def unpivot_text(df: DataFrame, cols: list[str], name: str = "column_name",
                 value: str = "value") -> DataFrame:
    """Long ``(column_name, value)`` rows with values as exact text.

    Used to run one ``groupBy`` over many columns at once.  Nulls are kept.
    """
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("string").alias(value)) for c in cols])))


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Which columns repeat a value, and so which can serve as identifiers.

    ``has_repeats`` is true when a value occurs in two or more rows, two
    nulls counting as a repeat; ``distinct_values`` counts non-null values.
    One ``groupBy(column, value)`` over the unpivoted table does the work,
    with map-side partial counts collapsing low-cardinality columns early.
    """
    cols = df.columns
    freq = unpivot_text(df, cols).groupBy("column_name", "value").count()
    per_col = freq.groupBy("column_name").agg(
        F.max("count").alias("max_count"),
        F.count("value").alias("distinct_values"))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return per_col.select(
        "column_name",
        (F.col("max_count") > 1).alias("has_repeats"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("max_count") <= 1).alias("candidate"),
        order[F.col("column_name")].alias("position"))


def dedupe(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove identical rows (nulls equal nulls)."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def impute(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Fill nulls with each column's mean or exact median over non-null values.

    ``rules`` maps a column to ``"mean"`` or ``"median"``.  The statistics
    come from one pass (plus the distributed median search) and are inlined
    as literals, so applying them is a narrow projection.
    """
    means = [c for c, how in rules.items() if how == "mean"]
    medians = [c for c, how in rules.items() if how == "median"]
    fills: dict[str, float | None] = {}
    if means:
        row = df.agg(*[F.avg(c).alias(c) for c in means]).first()
        fills.update({c: row[c] for c in means})
    if medians:
        q = quantiles(df, medians, [0.5])
        fills.update({c: q[c][0.5] for c in medians})
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) if v is not None else F.col(c)
        for c, v in fills.items()})


def modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; the smallest wins a tie.

    Each column's value counts are reduced to the winner with ``min`` over a
    ``(-count, numeric value, text)`` struct, so numbers tie-break by value
    and text in binary order; all columns run in one job.
    """
    parts = []
    for c in cols:
        numeric = isinstance(df.schema[c].dataType, NumericType)
        counted = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.select(
            F.lit(c).alias("column_name"),
            F.struct((-F.col("n")).alias("neg"),
                     (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
                     F.col(c).cast("string").cast("binary").alias("bin"),
                     F.col(c).cast("string").alias("text")).alias("key")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.groupBy("column_name").agg(F.min("key").alias("key")).collect()
    found = {r["column_name"]: r["key"] for r in rows}
    out = {}
    for c in cols:
        key = found.get(c)
        if key is None:
            out[c] = None
        elif isinstance(df.schema[c].dataType, NumericType):
            out[c] = key["num"]
        else:
            out[c] = key["text"]
    return out


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill every null with the column's most frequent value (smallest on a tie)."""
    found = modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in found.items() if v is not None})


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive replacement; unmapped values and null pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def to_booleans(df: DataFrame, cols: list[str]) -> DataFrame:
    """Yes/No answer columns to booleans; other text and null give null."""
    return df.withColumns({c: yes_no_boolean(F.col(c)) for c in cols})


def category_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted non-null levels of each column with 0-based codes and row counts.

    Levels sort in binary text order.  The ranking window is partitioned by
    column and runs over distinct levels only, never over the fact rows.
    """
    from pyspark.sql import Window
    freq = (unpivot_text(df, cols, value="level").where(F.col("level").isNotNull())
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column_name").orderBy(F.col("level").cast("binary"))
    return freq.select("column_name", "level",
                       (F.row_number().over(w) - 1).cast("int").alias("code"),
                       F.col("rows").cast("bigint"))


def check_domain(df: DataFrame, cols: list[str], low: float, high: float) -> DataFrame:
    """Per column: values outside [low, high], nulls, and the row count.

    Nulls are not violations.  One aggregate pass.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(~F.col(c).between(low, high)).alias(f"o{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o{i}").cast("bigint").alias("outside"),
                 F.col(f"n{i}").cast("bigint").alias("nulls"),
                 F.col("__rows").cast("bigint").alias("rows"))
        for i, c in enumerate(cols)])))
