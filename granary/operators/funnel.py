"""Row-count funnels for auditing a sequence of cleaning steps."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from granary.operators.relational import dealt_by_row

DEDUPE = "dedupe"


def funnel(df: DataFrame, steps: list[tuple[str, Column | str]]) -> DataFrame:
    """Rows removed and remaining after each step of a cleaning sequence.

    ``steps`` is a list of ``(name, predicate)`` where a predicate keeps the
    rows for which it is true, or the marker ``"dedupe"`` which removes
    repeated rows.  Before the dedupe step rows are counted with repeats; from
    it on, distinct rows.  Step 0 ``loaded`` is the input count.

    Two aggregate passes: the predicates before the dedupe step are counted
    as cumulative ``count_if`` over the input, and the rest over the
    distinct rows that passed them (their filter reaches the scan).
    """
    names = ["loaded"] + [name for name, _ in steps]
    split = next((i for i, (_, p) in enumerate(steps) if isinstance(p, str) and p == DEDUPE), len(steps))
    before, after = steps[:split], steps[split + 1:]

    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("s0")]
    for i, (_, pred) in enumerate(before):
        cond = cond & pred
        aggs.append(F.count_if(cond).alias(f"s{i + 1}"))
    first = df.agg(*aggs).first()
    remaining = [first[f"s{i}"] for i in range(len(before) + 1)]

    if split < len(steps):
        kept = df.where(cond) if before else df
        distinct = kept.dropDuplicates()
        cond2 = F.lit(True)
        aggs2 = [F.count(F.lit(1)).alias("d")]
        for i, (_, pred) in enumerate(after):
            cond2 = cond2 & pred
            aggs2.append(F.count_if(cond2).alias(f"a{i}"))
        second = distinct.agg(*aggs2).first()
        remaining.append(second["d"])
        remaining += [second[f"a{i}"] for i in range(len(after))]

    rows = [(i, names[i], (remaining[i - 1] - remaining[i]) if i else 0, remaining[i])
            for i in range(len(names))]
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(rows, "step int, step_name string, removed bigint, remaining bigint")


def grouped_funnel(df: DataFrame, by: list[str], conditions: list[tuple[str, Column]],
                   loaded: str = "loaded", deduped: str = "after_dedupe") -> DataFrame:
    """Dedupe funnel for every group at once.

    Per group of ``by``: rows with repeats, distinct rows, then distinct rows
    meeting each cumulative condition.  Repeats are collapsed by one
    ``groupBy`` over all columns, and the per-group
    counts come from the weighted distinct rows, so a hot group costs no
    more than any other.
    """
    distinct = dealt_by_row(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__w"))
    cond = F.lit(True)
    aggs = [F.sum("__w").cast("bigint").alias(loaded), F.count(F.lit(1)).cast("bigint").alias(deduped)]
    for name, pred in conditions:
        cond = cond & pred
        aggs.append(F.count_if(cond).cast("bigint").alias(name))
    return distinct.groupBy(*by).agg(*aggs)


class ObservedFunnel:
    """Run a cleaning sequence and count its funnel with little extra work.

    ``cleaned`` is the lazily cleaned frame.  The steps before the dedupe are plain filters on it, so
    they reach the scan; their counts come from a scan of the columns that they
    use.  The later counts are observed while whatever action consumes ``cleaned``
    (typically the write of the table) runs.  Read ``rows()`` after that action.
    """

    def __init__(self, df: DataFrame, steps: list[tuple[str, Column | str]]):
        self.names = ["loaded"] + [name for name, _ in steps]
        split = next((i for i, (_, p) in enumerate(steps) if isinstance(p, str) and p == DEDUPE), None)
        if split is None:
            raise ValueError("the steps need a dedupe step")
        self._df, self._early = df, _cumulative(steps[:split])
        late = _cumulative(steps[split + 1:])
        self._seen = Observation("funnel_distinct")
        counts = [F.count_if(c).alias(f"s{i}") for i, c in enumerate(late)]
        self.cleaned = df.where(self._early[-1]).dropDuplicates().observe(self._seen, *counts).where(late[-1])

    def rows(self) -> list[tuple]:
        first = self._df.agg(*[F.count_if(c) for c in self._early]).first()
        second = self._seen.get
        remaining = [*first, *(second[f"s{i}"] for i in range(len(second)))]
        return [(i, name, remaining[i - 1] - n if i else 0, n) for i, (name, n) in enumerate(zip(self.names, remaining))]


def _cumulative(steps: list[tuple[str, Column]]) -> list[Column]:
    """What holds for a row before the steps and after each of them."""
    return list(accumulate((p for _, p in steps), lambda a, b: a & b, initial=F.lit(True)))
