"""Tail probabilities and quantiles of the t, F and chi-square distributions.

These run on the driver over a handful of scalars (test statistics), never
over rows.  They use the regularized incomplete beta and gamma functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable


def _fraction(numerator: Callable[[int], float], denominator: Callable[[int], float]) -> float:
    """``n(1) / (d(1) + n(2) / (d(2) + ...))``, evaluated from the far end.

    The number of levels doubles until the value no longer changes.
    """
    value, levels = math.nan, 16
    while levels <= 1 << 20:
        tail = 0.0
        for k in range(levels, 0, -1):
            tail = numerator(k) / (denominator(k) + tail)
        if math.isclose(tail, value, rel_tol=1e-14):
            return tail
        value, levels = tail, 2 * levels
    return value


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):  # there the fraction converges faster from the other side
        return 1.0 - betainc(b, a, 1.0 - x)

    def step(k: int) -> float:
        if k == 1:
            return 1.0
        m = (k - 1) // 2
        if k % 2:
            return m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        return -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))

    scale = math.lgamma(a + b) - math.lgamma(a + 1.0) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) * _fraction(step, lambda k: 1.0)


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    scale = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        # The lower tail is a series of rising products.
        part, total, k = 1.0 / a, 0.0, a
        while part > total * 1e-17:
            total += part
            k += 1.0
            part *= x / k
        return max(0.0, 1.0 - math.exp(scale) * total)
    return math.exp(scale) * _fraction(lambda k: 1.0 if k == 1 else k // 2 - a if k % 2 == 0 else k // 2,
                                       lambda k: x if k % 2 else 1.0)


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the distribution function."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def f_sf(f: float, d1: float, d2: float) -> float | None:
    """Upper tail of the F distribution."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, dof: int) -> float | None:
    """Upper tail of the chi-square distribution; erfc form at one degree."""
    if x is None or dof <= 0:
        return None
    if dof == 1:
        return math.erfc(math.sqrt(max(x, 0.0) / 2.0))
    return gammaincc(dof / 2.0, x / 2.0)
