"""Ridge regression on one-hot categories and polynomial numeric features.

The model's inputs are a one-hot indicator vector of a category (V codes)
followed by k numeric features, expanded to every monomial up to a degree D
(no constant term), with an unpenalised intercept and no rescaling:

    minimise  sum_rows (y - b - w.x)^2 + alpha * sum(w^2)

Indicators make most expanded terms redundant: a product of two different
indicators is zero on every row, and ``I^2 = I``, so all monomials with the
same category and numeric part are the same column.  For ridge the
duplicates share their total coefficient equally, which is the same as one
column with penalty ``alpha / m`` (m copies).  The exact problem therefore
reduces to V blocks of numeric monomials of degree below D plus the pure
numeric monomials - a few hundred columns even when the expanded width is
in the tens of thousands.

Everything the solve needs is a per-category table of sums of numeric
monomials (up to degree 2D), of label times monomials, and of squared
labels.  That table is one grouped aggregate over the rows (``moments``);
the solves are small dense algebra and run on the driver or, for many
models at once, inside ``applyInPandas`` tasks.  Numeric features are
divided by a fixed scale (seconds by 86,400) inside the solve only; the
penalty is adjusted so the objective is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = None


def numeric_monomials(k: int, max_degree: int, min_degree: int = 0) -> list[tuple[int, ...]]:
    """Exponent tuples of k variables with total degree in [min, max], graded order."""
    out = []
    for d in range(min_degree, max_degree + 1):
        for combo in combinations_with_replacement(range(k), d):
            e = [0] * k
            for i in combo:
                e[i] += 1
            out.append(tuple(e))
    return out


def _name(e: tuple[int, ...]) -> str:
    return "m" + "_".join(str(x) for x in e)


def expanded_width(vocab_size: int, k: int, degree: int) -> int:
    """Number of expanded features: C(V + k + D, D) - 1."""
    return comb(vocab_size + k + degree, degree) - 1


def moments(df: DataFrame, category: str, numerics: list[str], label: str, degree: int,
            scales: list[float], by: list[str] | None = None, extra: list[Column] | None = None) -> DataFrame:
    """Per-category sums for the solve: one grouped aggregate over the rows.

    Columns: the ``by`` keys, the category, ``n``, ``mE`` sums of scaled
    numeric monomials (degree up to 2D), ``yE`` sums of label times
    monomials (degree up to D) and ``yy``.  Partial aggregation combines a
    task's rows before the shuffle, so a dominant category costs nothing
    extra; the output has one row per category and key.
    """
    z = [F.col(c).cast("double") / F.lit(float(s)) for c, s in zip(numerics, scales)]
    y = F.col(label).cast("double")

    def mono(e):
        expr = F.lit(1.0)
        for zi, p in zip(z, e):
            for _ in range(p):
                expr = expr * zi
        return expr

    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(mono(e)).alias(_name(e)) for e in numeric_monomials(len(numerics), 2 * degree)]
    aggs += [F.sum(y * mono(e)).alias("y" + _name(e)) for e in numeric_monomials(len(numerics), degree)]
    aggs.append(F.sum(y * y).alias("yy"))
    aggs += extra or []
    return df.groupBy(*(by or []), F.col(category).alias("category")).agg(*aggs)


@dataclass
class Design:
    """The reduced columns of an expanded one-hot polynomial design."""
    vocab: list[str]
    k: int
    degree: int
    scales: list[float]

    def __post_init__(self):
        self.pure = numeric_monomials(self.k, self.degree, 1)
        self.local = numeric_monomials(self.k, self.degree - 1, 0)
        self.index = {c: i for i, c in enumerate(self.vocab)}
        # Column list: pure numeric monomials, then (category, monomial).
        self.columns = [(None, e) for e in self.pure] + [(c, e) for c in self.vocab for e in self.local]
        self.multiplicity = np.array([1.0 if c is None else float(self.degree - sum(e))
                                      for c, e in self.columns])
        self.scale = np.array([float(np.prod([s ** p for s, p in zip(self.scales, e)])) for _, e in self.columns])

    @property
    def width(self) -> int:
        return len(self.columns)


@dataclass
class Gram:
    """Uncentred sums over rows in the scaled space of a design."""
    n: float
    colsum: np.ndarray
    xtx: np.ndarray
    xty: np.ndarray
    ysum: float
    yy: float

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.n + other.n, self.colsum + other.colsum, self.xtx + other.xtx, self.xty + other.xty,
                    self.ysum + other.ysum, self.yy + other.yy)


def gram(design: Design, rows: pd.DataFrame) -> Gram:
    """Assemble X'X, X'y and sums from per-category moment rows.

    Rows of categories outside the vocabulary have all-zero indicators and
    only feed the pure numeric block.  Every entry of X'X is a sum of one
    numeric monomial over some rows, so the blocks are gathered from the
    per-category sums with index arrays.
    """
    k = design.k
    monos = numeric_monomials(k, 2 * design.degree)
    pos = {e: i for i, e in enumerate(monos)}
    ymonos = numeric_monomials(k, design.degree)
    ypos = {e: i for i, e in enumerate(ymonos)}
    m_cols = [_name(e) for e in monos]
    y_cols = ["y" + _name(e) for e in ymonos]
    w = design.width
    xtx, xty, colsum = np.zeros((w, w)), np.zeros(w), np.zeros(w)
    if rows is None or len(rows) == 0:
        return Gram(0.0, colsum, xtx, xty, 0.0, 0.0)
    mm = rows[m_cols].to_numpy(dtype=float)
    ym_ = rows[y_cols].to_numpy(dtype=float)
    m_all, y_all = mm.sum(axis=0), ym_.sum(axis=0)
    n = float(rows["n"].to_numpy(dtype=float).sum())
    yy = float(rows["yy"].to_numpy(dtype=float).sum())
    ysum = float(y_all[ypos[(0,) * k]])

    def add(a, b):
        return tuple(x + y for x, y in zip(a, b))

    pure, local = design.pure, design.local
    p, ln, nv = len(pure), len(local), len(design.vocab)
    pp = np.array([[pos[add(a, b)] for b in pure] for a in pure], dtype=int)
    xtx[:p, :p] = m_all[pp]
    colsum[:p] = m_all[[pos[e] for e in pure]]
    xty[:p] = y_all[[ypos[e] for e in pure]]
    cat_idx = np.array([design.index.get(c, -1) if isinstance(c, str) else -1 for c in rows["category"]], dtype=int)
    known = cat_idx >= 0
    if nv and known.any():
        # Per-category sums (rows of one category may come from several keys).
        sc = np.zeros((nv, mm.shape[1]))
        sy = np.zeros((nv, ym_.shape[1]))
        np.add.at(sc, cat_idx[known], mm[known])
        np.add.at(sy, cat_idx[known], ym_[known])
        ll = np.array([[pos[add(a, b)] for b in local] for a in local], dtype=int)
        lp = np.array([[pos[add(a, b)] for b in pure] for a in local], dtype=int)
        block = p + np.arange(nv)[:, None] * ln + np.arange(ln)[None, :]          # (V, A) column index
        xtx[block[:, :, None], block[:, None, :]] = sc[:, ll]
        cross = sc[:, lp].reshape(nv * ln, p)
        xtx[p:, :p] = cross
        xtx[:p, p:] = cross.T
        colsum[p:] = sc[:, [pos[e] for e in local]].reshape(-1)
        xty[p:] = sy[:, [ypos[e] for e in local]].reshape(-1)
    return Gram(n, colsum, xtx, xty, ysum, yy)


@dataclass
class RidgeFit:
    """A fitted model in the scaled space: prediction = b + v . z."""
    design: Design
    alpha: float
    intercept: float
    v: np.ndarray

    def coef_per_copy(self) -> np.ndarray:
        """Coefficient of each expanded copy of a reduced column, original units."""
        return self.v / self.design.scale / self.design.multiplicity

    def sse(self, g: Gram) -> float:
        """Sum of squared errors over the rows summarised by ``g``."""
        b, v = self.intercept, self.v
        return float(g.yy - 2 * b * g.ysum - 2 * v @ g.xty + g.n * b * b + 2 * b * v @ g.colsum + v @ g.xtx @ v)

    def penalty(self) -> float:
        per_copy = self.coef_per_copy()
        return float(self.alpha * np.sum(self.design.multiplicity * per_copy ** 2))


def solve(design: Design, g: Gram, alpha: float) -> RidgeFit:
    """Exact ridge minimiser (unique for alpha > 0).

    At alpha 0 the least-squares solution of minimum norm (in the original
    units of all expanded terms) is returned.
    """
    if g.n == 0:
        raise ValueError("no rows to fit")
    mean = g.colsum / g.n
    ybar = g.ysum / g.n
    cxx = g.xtx - g.n * np.outer(mean, mean)
    cxy = g.xty - g.n * mean * ybar
    # Norm of the expanded coefficients in terms of v: sum v^2 / (m * scale^2).
    weight = 1.0 / (design.multiplicity * design.scale ** 2)
    d = np.sqrt(np.clip(np.diag(cxx), 0, None))
    d[d == 0] = 1.0
    scaled = cxx / np.outer(d, d)
    if alpha > 0:
        lhs = scaled + np.diag(alpha * weight / d ** 2)
        try:
            v = np.linalg.solve(lhs, cxy / d) / d
        except np.linalg.LinAlgError:
            v = np.linalg.lstsq(lhs, cxy / d, rcond=None)[0] / d
    else:
        vals, vecs = np.linalg.eigh(scaled)
        tol = max(vals.max(), 0.0) * 1e-10
        keep = vals > tol
        inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
        v0 = inv @ (cxy / d) / d
        null = vecs[:, ~keep] / d[:, None]
        if null.shape[1]:
            wn = null.T * weight
            t = np.linalg.solve(wn @ null, wn @ v0)
            v = v0 - null @ t
        else:
            v = v0
    b = ybar - mean @ v
    return RidgeFit(design, alpha, float(b), v)


def objective(fit: RidgeFit, g: Gram) -> float:
    """Ridge objective at the fit: squared errors plus the penalty."""
    return fit.sse(g) + fit.penalty()


def prediction(fit: RidgeFit, category: Column, numerics: list[Column]) -> Column:
    """Prediction as a Spark column: intercept, pure monomials, and the
    category's own block looked up in a map literal (the vocabulary is
    small and size-checked)."""
    design = fit.design
    z = [x.cast("double") / F.lit(float(s)) for x, s in zip(numerics, design.scales)]

    def mono(e):
        expr = F.lit(1.0)
        for zi, p in zip(z, e):
            for _ in range(p):
                expr = expr * zi
        return expr

    expr = F.lit(fit.intercept)
    for i, e in enumerate(design.pure):
        expr = expr + F.lit(float(fit.v[i])) * mono(e)
    local_n = len(design.local)
    if design.vocab:
        blocks = F.create_map(*[x for c in design.vocab for x in (
            F.lit(c), F.array(*[F.lit(float(fit.v[len(design.pure) + design.index[c] * local_n + a]))
                                for a in range(local_n)]))])
        coefs = F.try_element_at(blocks, category)
        local = None
        for a, e in enumerate(design.local):
            term = F.coalesce(coefs[a], F.lit(0.0)) * mono(e)
            local = term if local is None else local + term
        expr = expr + F.coalesce(local, F.lit(0.0))
    return expr
