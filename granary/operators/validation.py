"""Cross-validation of linear models: sums by fold, and how well scores rank their outcomes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.stats import Moments, OlsFit, ordered_parts


def fold_moments(df: DataFrame, cols: list[str], fold: str) -> dict[int, tuple[Moments, Moments]]:
    """For each fold, the moments of its own rows and those of all other rows.

    Two passes serve all folds: the means of all rows, then sums of products about these means by fold.
    Rows must have no nulls in ``cols``.
    """
    k = len(cols)
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    means = df.agg(*[F.avg(v) for v in x]).first()
    centre = np.array([np.nan if m is None else m for m in means])
    off = [v - F.lit(float(m)) for v, m in zip(x, centre)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    rows = df.groupBy(fold).agg(F.count("*"), *[F.sum(v) for v in off], *[F.sum(off[i] * off[j]) for i, j in pairs]).collect()
    sums = {r[0]: np.array(r[1:], dtype=float) for r in rows}

    def moments(s: np.ndarray) -> Moments:
        n = int(s[0])
        if not n:
            return Moments(list(cols), 0, np.full(k, np.nan), np.zeros((k, k)))
        shift, products = s[1:k + 1] / n, np.zeros((k, k))
        for (i, j), value in zip(pairs, s[k + 1:] / n):
            products[i, j] = products[j, i] = value
        return Moments(list(cols), n, centre + shift, products - np.outer(shift, shift))

    # The other folds are added up, not taken from the total, so that nothing cancels out.
    return {f: (moments(own), moments(sum((s for g, s in sums.items() if g != f), np.zeros_like(own)))) for f, own in sums.items()}


def independent(m: Moments, cols: list[str]) -> bool:
    """Whether a regression on ``cols`` with a constant has unique coefficients."""
    at = [m.names.index(c) for c in cols]
    cov = m.cov[np.ix_(at, at)]
    spread = np.sqrt(np.clip(np.diag(cov), 0, None))
    # A constant column keeps a trace of rounding next to its mean.
    if m.n <= len(cols) or (spread <= 1e-12 * np.abs(m.mean[at])).any():
        return False
    return not cols or np.linalg.eigvalsh(cov / np.outer(spread, spread))[0] > 1e-10


def mean_squared_error(fit: OlsFit, m: Moments, target: str) -> float:
    """Mean squared error of a fit over the rows that ``m`` sums up."""
    at = [m.names.index(c) for c in (target, *fit.terms[1:])]
    weights = np.concatenate([[1.0], -fit.coef[1:]])
    bias = weights @ m.mean[at] - fit.coef[0]
    return float(weights @ m.cov[np.ix_(at, at)] @ weights + bias ** 2)


def ranking_quality(scored: DataFrame, by: list[str], score: str, hit: str) -> dict[tuple, float | None]:
    """For each group, the share of pairs of a hit (1) and a miss (0) in which the hit has the higher score.

    Ties count half, and a group without pairs gives None.  Equal scores are counted first and then sorted across
    tasks, so no task needs all scores of a group.
    """
    hits = F.col(hit).cast("bigint")
    counts = scored.groupBy(*by, score).agg(F.sum(hits).alias("hits"), F.sum(1 - hits).alias("misses"))
    parts = ordered_parts(counts, *by, score)
    upto = Window.partitionBy("__part", *by).orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    below = F.sum("misses").over(upto) - F.col("misses") / 2
    sums = (parts.select("__part", *by, "hits", "misses", (F.col("hits") * below).alias("won"))
            .groupBy(*by, "__part").agg(*[F.sum(c).alias(c) for c in ("hits", "misses", "won")]).collect())
    found: dict[tuple, list[float]] = {}
    for r in sorted(sums, key=lambda r: r["__part"]):  # one row for each part and group
        total = found.setdefault(tuple(r[c] for c in by), [0, 0, 0.0])
        total[2] += r["won"] + r["hits"] * total[1]  # against the misses of lower parts
        total[0] += r["hits"]
        total[1] += r["misses"]
    return {group: won / (hits * misses) if hits and misses else None for group, (hits, misses, won) in found.items()}
