"""Logistic regression by Newton steps, each from one distributed sum over the rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps end when the next one would lower the objective by less than this share of it.
TOLERANCE = 1e-12
MAX_STEPS = 100


@dataclass
class LogisticFit:
    """Coefficients for standardised predictors, with the means and deviations that standardise them."""
    terms: list[str]
    intercept: float
    coef: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    steps: int


def _sums(rows: DataFrame, outcome: str, terms: list[str], mean: np.ndarray, inverse: np.ndarray,
          beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature of all rows at ``beta``; every task hands on one row of sums."""
    k = len(beta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            y, *x = (batch.column(c).to_numpy(zero_copy_only=False) for c in (outcome, *terms))
            design = np.column_stack([np.ones(len(y)), *x])
            design[:, 1:] = (design[:, 1:] - mean) * inverse
            margin = np.clip(design @ beta, -700, 700)
            p = 1 / (1 + np.exp(-margin))
            total[0] += np.logaddexp(0, np.where(y > 0, -margin, margin)).sum()
            total[1:k + 1] += design.T @ (p - y)
            total[k + 1:] += (design.T @ (design * (p * (1 - p))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    parts = rows.select(outcome, *terms).mapInArrow(run, "sums array<double>")
    total = np.zeros(1 + k + k * k)
    for place, value in parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        total[place] = value
    return total[0], total[1:k + 1], total[k + 1:].reshape(k, k)


def logistic_fit(rows: DataFrame, outcome: str, terms: list[str], penalty: float = 1.0) -> LogisticFit:
    """Fit ``outcome`` (0 or 1) on standardised ``terms``, with ``penalty / 2`` times the squared coefficients added to the loss.

    Predictors are scaled to mean 0 and population deviation 1; a constant one counts as 0 and gets coefficient 0.
    Rows must have no nulls and both outcomes must occur.  ``rows`` is read once for every step, so it should be a stored table.
    """
    rows = rows.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in (outcome, *terms)])
    first = rows.agg(F.avg(outcome).alias("rate"), *[f(c).alias(f"{name}{i}") for i, c in enumerate(terms) for name, f in (
        ("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    if first["rate"] is None or not 0 < first["rate"] < 1:
        raise ValueError(f"{outcome} must have both outcomes")
    mean = np.array([first[f"mean{i}"] for i in range(len(terms))])
    deviation = np.array([first[f"sd{i}"] if first[f"low{i}"] < first[f"high{i}"] else 0.0 for i in range(len(terms))])
    inverse = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)

    ridge = np.full(len(terms) + 1, float(penalty))
    ridge[0] = 0.0  # the intercept is free
    beta = np.zeros(len(terms) + 1)
    beta[0] = np.log(first["rate"] / (1 - first["rate"]))

    def objective(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = _sums(rows, outcome, terms, mean, inverse, at)
        return loss + ridge @ at ** 2 / 2, gradient + ridge * at, curvature + np.diag(ridge)

    value, gradient, curvature = objective(beta)
    for step in range(1, MAX_STEPS + 1):
        move = np.linalg.solve(curvature, gradient)
        if gradient @ move / 2 <= TOLERANCE * value:
            beta = beta - move
            break
        size = 1.0
        while True:
            found = objective(beta - size * move)
            if found[0] <= value or size < 1e-9:
                break
            size /= 2  # too far: the objective has risen
        beta, (value, gradient, curvature) = beta - size * move, found
    return LogisticFit(list(terms), float(beta[0]), np.where(deviation > 0, beta[1:], 0.0), mean, deviation, step)
