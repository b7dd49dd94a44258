"""Unpenalised logistic regression with Wald statistics.

Rows that agree on every feature and the label are first collapsed into
``(features..., label, weight)``: the weighted likelihood is identical, so
the estimate and its standard errors are those of the full table, while
each pass scans only distinct rows (for binned WOE features, a number
bounded by the product of the bin counts).

The fit is Newton-Raphson with step halving.  Several models advance
together: every Spark job evaluates the next point of each unfinished model in
one pass over the rows.  Each task adds up the log-likelihoods, gradients and
Hessians of its rows in NumPy and returns one row per model, and the driver
sums those rows and solves the ``p x p`` systems.  The code of the job does not
change between steps (the coefficients travel as data), so nothing is
recompiled per step.  Standard errors come from the inverse observed
information and p-values from the normal distribution (two-sided).
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.session import ship_package

MAX_ITER = 100
TOLERANCE = 1e-10
# Coefficients beyond this size on WOE-scale inputs, or standard errors beyond
# the second limit, mean the likelihood has no finite maximum (complete or
# quasi-complete separation: fitted probabilities run to 0 or 1).
SEPARATION_LIMIT = 30.0
STD_ERROR_LIMIT = 1e3


def _row(term, coef, se):
    z = coef / se if se and se > 0 else None
    p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
    return {"term": term, "coefficient": coef, "std_error": se, "z_value": z, "p_value": p}


def compress(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Distinct ``(features, label)`` rows with their multiplicity."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("_w"))


_MOMENT_SCHEMA = "model int, ll double, g array<double>, h array<double>"


def _sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    eta = x @ beta
    mu = 1.0 / (1.0 + np.exp(-eta))
    ll = float(np.sum(w * (y * eta - (np.maximum(eta, 0) + np.log1p(np.exp(-np.abs(eta)))))))
    return ll, x.T @ (w * (y - mu)), x.T @ (x * (w * mu * (1 - mu))[:, None])


def _moments(data: DataFrame, label: str, points: dict[int, tuple[list[str], np.ndarray]]) -> dict[int, tuple]:
    """Log-likelihood, gradient and Hessian of each model at its point, given as terms and coefficients."""
    ship_package(data.sparkSession)
    features = sorted({t for terms, _ in points.values() for t in terms} - {"intercept"})
    place = {"intercept": 0} | {f: i for i, f in enumerate(features, 1)}
    asked = {m: ([place[t] for t in terms], beta) for m, (terms, beta) in points.items()}

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {m: (0.0, np.zeros(len(at)), np.zeros((len(at), len(at)))) for m, (at, _) in asked.items()}
        for rows in batches:
            x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(dtype="float64")])
            y, w = (rows[c].to_numpy(dtype="float64") for c in (label, "_w"))
            for m, (at, beta) in asked.items():
                total[m] = tuple(a + b for a, b in zip(total[m], _sums(x[:, at], y, w, beta)))
        yield pd.DataFrame([(m, ll, g.tolist(), h.ravel().tolist()) for m, (ll, g, h) in total.items()],
                           columns=["model", "ll", "g", "h"])

    out = {m: [0.0, np.zeros(len(at)), np.zeros(len(at) ** 2)] for m, (at, _) in asked.items()}
    for r in data.select(*features, label, "_w").mapInPandas(add_up, _MOMENT_SCHEMA).collect():
        for k, part in enumerate((r["ll"], np.array(r["g"]), np.array(r["h"]))):
            out[r["model"]][k] = out[r["model"]][k] + part
    return {m: (ll, g, h.reshape(len(g), len(g))) for m, (ll, g, h) in out.items()}


def fit_logits(weighted: DataFrame, models: list[list[str]], label: str = "label", intercept: bool = True,
               start: dict[str, float] | None = None) -> list[list[dict] | None]:
    """Fit a model on each list of features, all in the same passes over ``weighted`` (rows from ``compress``).

    Each result is as from ``fit_logit``."""
    terms = [(["intercept"] if intercept else []) + list(features) for features in models]
    runs = {m: _newton(names, np.array([float((start or {}).get(n, 0.0)) for n in names]))
            for m, names in enumerate(terms) if names}
    fitted: list[list[dict] | None] = [None if names else [] for names in terms]
    points = {m: next(run) for m, run in runs.items()}
    while points:
        moments = _moments(weighted, label, {m: (terms[m], beta) for m, beta in points.items()})
        for m, found in moments.items():
            try:
                points[m] = runs[m].send(found)
            except StopIteration as done:
                fitted[m] = done.value
                del points[m]
    return fitted


def fit_logit(df: DataFrame, features: list[str], label: str = "label", intercept: bool = True,
              weighted: DataFrame | None = None, start: dict[str, float] | None = None) -> list[dict] | None:
    """Fit and return one dict per term (``intercept`` first), or ``None``
    when the maximum does not exist or the information is singular.
    ``weighted`` may be rows from ``compress``, stored by the caller for
    several fits; ``start`` gives starting coefficients by term (others start
    at 0).  Every Newton step is one pass over the weighted rows."""
    if weighted is not None:
        return fit_logits(weighted, [list(features)], label, intercept, start)[0]
    data = compress(df, list(features), label).persist()
    try:
        return fit_logits(data, [list(features)], label, intercept, start)[0]
    finally:
        data.unpersist()


def _newton(names: list[str], beta: np.ndarray) -> Generator[np.ndarray, tuple, list[dict] | None]:
    """Yield the next coefficients to evaluate, take their moments, and return the fitted terms."""
    ll, grad, hess = yield beta
    for _ in range(MAX_ITER):
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        scale = 1.0
        while True:
            trial = beta + scale * step
            t_ll, t_grad, t_hess = yield trial
            if t_ll >= ll - 1e-12 or scale < 1e-8:
                break
            scale /= 2
        done = np.max(np.abs(trial - beta)) < TOLERANCE * (1 + np.max(np.abs(beta)))
        beta, ll, grad, hess = trial, t_ll, t_grad, t_hess
        if done or np.max(np.abs(grad)) < 1e-9:
            break
        if np.max(np.abs(beta)) > SEPARATION_LIMIT:
            return None
    if not np.all(np.isfinite(beta)) or np.max(np.abs(beta)) > SEPARATION_LIMIT:
        return None
    if np.linalg.cond(hess) > 1e12:
        return None
    cov = np.linalg.inv(hess)
    if np.max(np.sqrt(np.maximum(np.diag(cov), 0.0))) > STD_ERROR_LIMIT:
        return None
    return [_row(n, float(b), float(math.sqrt(max(cov[i, i], 0.0)))) for i, (n, b) in enumerate(zip(names, beta))]


TERM_SCHEMA = "term string, coefficient double, std_error double, z_value double, p_value double"


def terms_frame(spark, rows: list[dict] | None) -> DataFrame:
    rows = rows or []
    return spark.createDataFrame([(r["term"], r["coefficient"], r["std_error"], r["z_value"], r["p_value"])
                                  for r in rows], TERM_SCHEMA)
