"""Statistics from one distributed moments pass.

A single aggregate computes the count, means and centred co-moments
(``covar_pop``, a numerically stable one-pass update) of all variables.
Everything else - OLS coefficients and standard errors, VIF, PCA loadings,
fit statistics - is k-by-k algebra on the driver, and per-row outputs
(fitted values, residuals, component scores) are column expressions with
the fitted numbers inlined as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.probability import f_sf, t_quantile, t_two_sided_p
from granary.session import job_dir


def as_float(x) -> float | None:
    """Plain Python float of a numeric result; NaN and None give None."""
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


@dataclass
class Moments:
    """Count, means and population covariance of named variables."""
    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # population covariance (divided by n)


def moments(df: DataFrame, cols: list[str]) -> Moments:
    """Count, means and population covariance of ``cols`` in two passes.

    The first pass takes the means; the second sums products of centred
    values, which avoids the cancellation of raw cross-products when a
    column's mean is large next to its spread.  Both are plain ``sum``
    aggregates that Spark combines map-side.  Rows with a null in any of the
    columns must be removed beforehand (complete-case analysis).
    """
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)]).first()
    n = first["n"]
    k = len(cols)
    mean = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else np.nan for i in range(k)])
    cov = np.zeros((k, k))
    if n:
        centred = [v - F.lit(float(mean[i])) for i, v in enumerate(x)]
        sums = df.agg(*[F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}")
                        for i in range(k) for j in range(i, k)]).first()
        for i in range(k):
            for j in range(i, k):
                v = sums[f"c{i}_{j}"]
                cov[i, j] = cov[j, i] = 0.0 if v is None else v / n
    return Moments(list(cols), n, mean, cov)


def _pinv_scaled(a: np.ndarray) -> np.ndarray:
    """Pseudo-inverse of a symmetric PSD matrix after diagonal scaling."""
    d = np.sqrt(np.clip(np.diag(a), 0, None))
    d[d == 0] = 1.0
    scaled = a / np.outer(d, d)
    return np.linalg.pinv(scaled, rcond=1e-12, hermitian=True) / np.outer(d, d)


@dataclass
class OlsFit:
    """Ordinary least squares fit with an intercept term ``const``."""
    terms: list[str]          # 'const' first, then predictors
    coef: np.ndarray
    std_err: np.ndarray
    n: int
    ssr: float
    sst: float
    mean_x: np.ndarray = field(repr=False)
    xtx_raw: np.ndarray = field(repr=False)

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def r2(self) -> float:
        return 1.0 - self.ssr / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    def table(self) -> list[tuple]:
        """Rows (term, coef, std_err, t, p_value, ci_low, ci_high)."""
        q = t_quantile(0.975, self.df_resid)
        rows = []
        for name, b, se in zip(self.terms, self.coef, self.std_err):
            b, se = float(b), float(se)
            t = b / se if se > 0 else None
            p = t_two_sided_p(t, self.df_resid) if t is not None else None
            rows.append((name, as_float(b), as_float(se), as_float(t), as_float(p),
                         as_float(b - q * se), as_float(b + q * se)))
        return rows

    def fitted(self) -> Column:
        """Fitted value as a column expression over the predictor columns."""
        expr = F.lit(float(self.coef[0]))
        for name, b in zip(self.terms[1:], self.coef[1:]):
            expr = expr + F.lit(float(b)) * F.col(f"`{name}`").cast("double")
        return expr


def ols_from_moments(m: Moments, y: str, xs: list[str]) -> OlsFit:
    """OLS of ``y`` on ``xs`` with an intercept, from centred moments.

    Slopes solve the centred normal equations after scaling each predictor
    to unit variance, which keeps the solve well conditioned whatever the
    units; a singular design gets the pseudo-inverse, as least-squares
    libraries do.
    """
    idx = {c: i for i, c in enumerate(m.names)}
    xi = [idx[c] for c in xs]
    yi = idx[y]
    n = m.n
    sxx = m.cov[np.ix_(xi, xi)] * n
    sxy = m.cov[xi, yi] * n
    syy = m.cov[yi, yi] * n
    inv = _pinv_scaled(sxx)
    beta = inv @ sxy
    mean_x = m.mean[xi]
    intercept = m.mean[yi] - mean_x @ beta
    ssr = max(syy - 2 * beta @ sxy + beta @ sxx @ beta, 0.0)
    k = len(xs) + 1
    sigma2 = ssr / (n - k) if n > k else float("nan")
    var_slopes = sigma2 * np.diag(inv)
    var_const = sigma2 * (1.0 / n + mean_x @ inv @ mean_x)
    std_err = np.sqrt(np.clip(np.concatenate([[var_const], var_slopes]), 0, None))
    # Raw (uncentred) X'X with the constant, for the condition number.
    raw = np.zeros((k, k))
    raw[0, 0] = n
    raw[0, 1:] = raw[1:, 0] = n * mean_x
    raw[1:, 1:] = sxx + n * np.outer(mean_x, mean_x)
    return OlsFit(["const"] + list(xs), np.concatenate([[intercept], beta]), std_err, n, ssr, syy, mean_x, raw)


def ols(df: DataFrame, y: str, xs: list[str]) -> OlsFit:
    """OLS on the rows of ``df`` that have no null among ``y`` and ``xs``."""
    complete = df.na.drop(subset=[y] + list(xs))
    return ols_from_moments(moments(complete, [y] + list(xs)), y, xs)


def coefficient_table(spark: SparkSession, fit: OlsFit) -> DataFrame:
    return spark.createDataFrame(
        fit.table(), "term string, coef double, std_err double, t double, p_value double, "
                     "ci_low double, ci_high double")


def vif(m: Moments, xs: list[str]) -> list[tuple[str, float | None]]:
    """Variance inflation ``1 / (1 - R^2)`` of each predictor on the others.

    R^2 of predictor j on the others (with an intercept) comes from the
    centred covariance; a predictor fully explained by the others gets None.
    """
    idx = [m.names.index(c) for c in xs]
    cov = m.cov[np.ix_(idx, idx)]
    out = []
    for j, name in enumerate(xs):
        others = [i for i in range(len(xs)) if i != j]
        var_j = cov[j, j]
        if var_j <= 0:
            out.append((name, None))
            continue
        c = cov[np.ix_(others, others)]
        b = cov[others, j]
        explained = b @ _pinv_scaled(c) @ b
        resid = 1.0 - explained / var_j
        out.append((name, None if resid <= 1e-12 else float(1.0 / resid)))
    return out


def pca_from_moments(m: Moments, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and loadings of ``Z'Z / n`` for sample z-scores.

    With z-scores scaled by the sample deviation, ``Z'Z / n`` is the
    correlation matrix times ``(n - 1) / n``.  Components are ordered by
    descending eigenvalue and each is signed so that its largest-magnitude
    loading is positive.
    """
    idx = [m.names.index(c) for c in cols]
    cov = m.cov[np.ix_(idx, idx)]
    sd = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sd, sd)
    matrix = corr * (m.n - 1) / m.n
    vals, vecs = np.linalg.eigh(matrix)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def correlation_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson correlation and pair count for each (x, y) pair, one pass.

    Each pair uses the rows where both are non-null.  ``corr`` is null when
    either column is constant over those rows or fewer than two rows remain.
    """
    unique = sorted({tuple(sorted(p)) for p in pairs})
    # Each row offers one (x, y) couple per pair; a grouped aggregate with
    # map-side partial sums keeps the generated code small and the shuffle
    # at one partial row per pair and task.
    couples = F.array(*[F.struct(F.lit(i).alias("pid"), F.col(f"`{x}`").cast("double").alias("x"),
                                 F.col(f"`{y}`").cast("double").alias("y")) for i, (x, y) in enumerate(unique)])
    long = df.select(F.inline(couples))
    sums = long.groupBy("pid").agg(
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("n"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    got = {r["pid"]: r for r in sums.collect()}
    rows = []
    for x, y in pairs:
        r = got.get(unique.index(tuple(sorted((x, y)))))
        n = r["n"] if r else 0
        sxx, syy, sxy = (r["sxx"], r["syy"], r["sxy"]) if r else (None, None, None)
        corr = None
        if n >= 2 and sxx and syy and sxx > 0 and syy > 0:
            corr = 1.0 if x == y else max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        rows.append((x, y, n, corr))
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(rows, "x string, y string, n bigint, corr double")


def ordered_parts(df: DataFrame, *keys: str) -> DataFrame:
    """A stored copy of ``df`` with ``__part``: parts of similar size that follow each other in the order of ``keys``."""
    spark = df.sparkSession
    # Range partitioning samples its input, so the partitions are stored: all later steps see the same ones.
    ranged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
              .withColumn("__part", F.spark_partition_id()))
    path = job_dir(spark, "ordered_parts")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def residual_statistics(df: DataFrame, residual: Column, order_col: str) -> dict:
    """Sum of squares, skewness, kurtosis and Durbin-Watson numerator of residuals.

    The Durbin-Watson numerator needs consecutive residuals in ``order_col``
    order, equal keys by residual.  Instead of one window over the whole table, a ``lag``
    window runs inside each of the :func:`ordered_parts`, and their ends are joined up on the driver.
    """
    copy = ordered_parts(df.select(F.col(order_col).alias("__o"), residual.alias("__e")), "__o", "__e")
    w = Window.partitionBy("__part").orderBy("__o", "__e")
    diffs = copy.select("__part", "__o", "__e", (F.col("__e") - F.lag("__e").over(w)).alias("__d"))
    place = F.struct("__o", "__e")
    parts = diffs.groupBy("__part").agg(F.sum(F.col("__d") * F.col("__d")).alias("inner"),
                                        F.min(place)["__e"].alias("first"), F.max(place)["__e"].alias("last")).collect()
    parts.sort(key=lambda r: r["__part"])
    dw_num = sum((r["inner"] or 0.0) for r in parts)
    for prev, nxt in zip(parts, parts[1:]):
        dw_num += (nxt["first"] - prev["last"]) ** 2
    total = copy.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("__e") * F.col("__e")).alias("sse"),
                     F.skewness("__e").alias("skew"), F.kurtosis("__e").alias("kurt")).first()
    return {"n": total["n"], "sse": total["sse"], "skew": total["skew"],
            "kurtosis": None if total["kurt"] is None else total["kurt"] + 3.0, "dw_num": dw_num}


def fit_statistics(fit: OlsFit, resid: dict) -> dict:
    """F test, likelihood, information criteria and residual diagnostics."""
    n, k = fit.n, fit.k
    ssr = fit.ssr
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0)
    df_model = k - 1
    f_stat = ((fit.sst - ssr) / df_model) / (ssr / fit.df_resid) if df_model > 0 and ssr > 0 else None
    skew, kurt = resid["skew"], resid["kurtosis"]
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    eig = np.linalg.eigvalsh(fit.xtx_raw)
    out = {
        "n": n, "r2": fit.r2, "adj_r2": fit.adj_r2, "f_stat": f_stat,
        "f_pvalue": f_sf(f_stat, df_model, fit.df_resid) if f_stat is not None else None,
        "log_likelihood": llf, "aic": 2 * k - 2 * llf, "bic": k * math.log(n) - 2 * llf,
        "skew": skew, "kurtosis": kurt, "jarque_bera": jb, "jb_pvalue": math.exp(-jb / 2.0),
        "durbin_watson": resid["dw_num"] / resid["sse"] if resid["sse"] else None,
        "condition_number": math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else None,
    }
    return {k: (v if k == "n" else as_float(v)) for k, v in out.items()}


def omnibus(n: int, skew: float, kurtosis: float) -> float | None:
    """K² of D'Agostino and Pearson: squared z-scores of skewness (D'Agostino) and kurtosis (Anscombe and Glynn), added up.

    Both are population moments, ``kurtosis`` is 3 for a normal distribution.  Null below 8 values, where the scores don't hold.
    """
    if n < 8 or skew is None or kurtosis is None:
        return None
    # Skewness: a Johnson SU curve with the variance and fourth moment that it has under normality.
    scaled = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    fourth = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    width = math.sqrt(2 * (fourth - 1)) - 1
    z_skew = math.asinh(scaled / math.sqrt(2 / (width - 1))) / math.sqrt(math.log(width) / 2)
    # Kurtosis: the cube root of a chi-square-like variable with the third moment that it has under normality.
    deviation = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    standard = (kurtosis - 3 * (n - 1) / (n + 1)) / deviation
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / third * (2 / third + math.sqrt(1 + 4 / third ** 2))
    ratio = (1 - 2 / freedom) / (1 + standard * math.sqrt(2 / (freedom - 4)))
    z_kurtosis = (1 - 2 / (9 * freedom) - math.cbrt(ratio)) / math.sqrt(2 / (9 * freedom))
    return z_skew ** 2 + z_kurtosis ** 2
