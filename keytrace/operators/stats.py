"""Correlation and least-squares statistics over session tables.

Correlations are guarded aggregates (NULL instead of an error on constant or short
columns) computed in one pass for all pairs. Least squares accumulates X'X and X'y
in one distributed aggregate; only the (p+1) x (p+1) matrix reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guarded_corr(a: Column, b: Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-null; r NULL if n < 2 or a deviation is 0."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    n = F.count(x)
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    r = F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))
    return n, r


def pairwise_moments(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, ...]:
    """(n, sx, sy, sxx, syy, sxy) matrices over pairwise-complete rows.

    Each task reduces its partition to p x p sums with numpy; the driver adds one
    small row per partition.
    """
    import pandas as pd

    p = len(cols)

    def part(batches):
        acc = None
        for b in batches:
            x = b[cols].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.nan_to_num(x)
            cur = [m.T @ m, x0.T @ m, x0.T @ x0, (x0 * x0).T @ m]
            acc = cur if acc is None else [a + c for a, c in zip(acc, cur)]
        if acc is not None:
            yield pd.DataFrame({"m": [np.concatenate([a.ravel() for a in acc]).tolist()]})

    rows = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(part, "m array<double>").collect()
    tot = np.zeros(4 * p * p)
    for r in rows:
        tot += np.asarray(r["m"])
    n, sx_m, sxy, sxx_m = (tot[i * p * p:(i + 1) * p * p].reshape(p, p) for i in range(4))
    # sx_m[i, j] = sum of x_i over rows where both i and j are present
    return n, sx_m, sx_m.T, sxx_m, sxx_m.T, sxy


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature_a, feature_b, n, r) for every ordered pair of ``cols``, diagonal included.

    r uses the rows where both features are present; NULL if n < 2 or a deviation is 0.
    """
    n, sx, sy, sxx, syy, sxy = pairwise_moments(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            k = n[i, j]
            r = None
            if k >= 2:
                vx = sxx[i, j] - sx[i, j] ** 2 / k
                vy = syy[i, j] - sy[i, j] ** 2 / k
                cxy = sxy[i, j] - sx[i, j] * sy[i, j] / k
                if vx > 1e-12 * max(1.0, sxx[i, j]) and vy > 1e-12 * max(1.0, syy[i, j]):
                    r = float(cxy / math.sqrt(vx * vy))
            rows.append((a, b, int(k), r))
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, n long, r double")


def label_correlations(df: DataFrame, cols: list[str], label: str = "score") -> DataFrame:
    """(feature, n, r): correlation of each column with the label."""
    aggs = []
    for i, c in enumerate(cols):
        n, r = guarded_corr(F.col(c), F.col(label))
        aggs += [n.alias(f"n_{i}"), r.alias(f"r_{i}")]
    wide = df.agg(*aggs)
    items = [
        F.struct(F.lit(c).alias("feature"), F.col(f"n_{i}").alias("n"), F.col(f"r_{i}").alias("r"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*items)).alias("c")).select("c.*")


# --------------------------------------------------------------------------- distributions


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of a Student t statistic."""
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# --------------------------------------------------------------------------- least squares


def normal_equations(df: DataFrame, features: list[str], label: str) -> tuple[int, np.ndarray, np.ndarray, float, float]:
    """(n, X'X, X'y, y'y, sum y) with an intercept column, over rows with no NULL."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    ok = y.isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull()
    rows = df.where(ok)
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy"), F.sum(y).alias("sy")]
    for i in range(k):
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
    r = rows.agg(*aggs).first()
    n = int(r["n"])
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = r[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
    return n, xtx, xty, float(r["yy"] or 0.0), float(r["sy"] or 0.0)


def independent_columns(xtx: np.ndarray) -> list[int]:
    """Columns, taken in order, that add to the rank of X'X once each is scaled to length one."""
    length = np.sqrt(np.diag(xtx))
    scaled = xtx / np.outer(np.where(length > 0, length, 1.0), np.where(length > 0, length, 1.0))
    used: list[int] = []
    for j in np.flatnonzero(length > 0).tolist():
        tried = [*used, j]
        if np.linalg.eigvalsh(scaled[np.ix_(tried, tried)])[0] > 1e-11:
            used = tried
    return used


def ols_fit(df: DataFrame, features: list[str], label: str = "score", reduce: bool = True) -> dict:
    """OLS with intercept: coefficients, standard errors, t, p and fit statistics.

    A feature that is constant or a combination of those before it has no coefficient of its
    own: its entries are None, and the others are fitted without it. With ``reduce`` the errors and
    statistics are those of that smaller fit. Otherwise no term has an error, as the full fit has
    none, and the statistics count all features.
    """
    n, xtx, xty, yy, sy = normal_equations(df, features, label)
    p = len(features)
    used = independent_columns(xtx) if n else []
    if 0 < len(used) < p + 1:
        fit = ols_fit(df, [features[i - 1] for i in used[1:]], label)
        for part in ("coef", "std_err", "t", "p_value"):
            values = dict(zip(used, fit[part]))
            fit[part] = [values.get(i) if reduce or part == "coef" else None for i in range(p + 1)]
        if not reduce:
            more, dof, r2 = p + 1 - len(used), n - p - 1, fit["r2"]
            fit["adj_r2"] = 1 - (1 - r2) * (n - 1) / dof if r2 is not None and dof > 0 else None
            fit["f_stat"] = None
            if fit["aic"] is not None:
                fit["aic"], fit["bic"] = fit["aic"] + 2 * more, fit["bic"] + more * math.log(n)
        return fit | {"terms": ["const"] + list(features)}
    out = {"n": n, "terms": ["const"] + list(features)}
    if n == 0:
        out.update(coef=[None] * (p + 1), std_err=[None] * (p + 1), t=[None] * (p + 1), p_value=[None] * (p + 1))
        out.update(r2=None, adj_r2=None, f_stat=None, aic=None, bic=None)
        return out
    beta = np.linalg.solve(xtx, xty)
    # residual sum of squares in a second exact pass
    pred = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        pred = pred + F.lit(float(b)) * F.col(f).cast("double")
    ok = F.col(label).isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull()
    rss = df.where(ok).agg(F.sum((F.col(label).cast("double") - pred) ** 2).alias("rss")).first()["rss"] or 0.0
    tss = yy - sy * sy / n
    r2 = 1.0 - rss / tss if tss > 0 else None
    dof = n - p - 1
    beta = [float(b) for b in beta]
    out["coef"] = beta
    if dof > 0:
        sigma2 = rss / dof
        cov = sigma2 * np.linalg.inv(xtx)
        se = [math.sqrt(max(float(v), 0.0)) for v in np.diag(cov)]
        tv = [b / s if s > 0 else None for b, s in zip(beta, se)]
        pv = [t_two_sided_p(t, dof) if t is not None else None for t in tv]
        out.update(std_err=se, t=tv, p_value=pv)
        out["adj_r2"] = 1.0 - (1.0 - r2) * (n - 1) / dof if r2 is not None else None
        out["f_stat"] = ((tss - rss) / p) / (rss / dof) if (p > 0 and rss > 0 and tss > 0) else None
    else:
        out.update(std_err=[None] * (p + 1), t=[None] * (p + 1), p_value=[None] * (p + 1), adj_r2=None, f_stat=None)
    out["r2"] = r2
    if rss > 0:
        llf_part = n * math.log(rss / n) + n * (1 + math.log(2 * math.pi))
        out["aic"] = llf_part + 2 * (p + 1)
        out["bic"] = llf_part + (p + 1) * math.log(n)
    else:
        out["aic"] = out["bic"] = None
    return out
