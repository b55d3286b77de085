"""Linear models of the value score on the other scores and the borough.

Spark computes the sufficient statistics of least squares in one pass: the
Gram matrix X'X, X'y and the row count, per model group. These are a few
numbers per group, so the small systems are solved on the driver with numpy
and the coefficients return to the rows as literals (one model) or as a
table with one row per borough (at most ten rows).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscore.functions.text import borough_of_block

N_FEATURES = 4
FEATURE_NAMES = ["crime_score", "metro_score", "air_score", "borough"]


def training_rows(scores: DataFrame) -> DataFrame:
    """block, borough, features [crime, metro, air, borough], label = value score."""
    complete = scores.where(F.col("crime_score").isNotNull() & F.col("metro_score").isNotNull()
                            & F.col("air_score").isNotNull() & F.col("value_score").isNotNull())
    borough = borough_of_block("block")
    return complete.select(
        "block", borough.alias("borough"),
        F.array(F.col("crime_score"), F.col("metro_score"), F.col("air_score"),
                borough.cast("double")).alias("features"),
        F.col("value_score").alias("label"))


def gram_statistics(training: DataFrame, group: str | None = None) -> list[dict]:
    """Per group: n, X'X (as a matrix) and X'y, aggregated by Spark."""
    x = [F.col("features")[i] for i in range(N_FEATURES)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(N_FEATURES):
        aggs.append(F.sum(x[i] * F.col("label")).alias(f"xy{i}"))
        for j in range(i, N_FEATURES):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx{i}{j}"))
    grouped = training.groupBy(group) if group else training.groupBy()
    rows = grouped.agg(*aggs).collect()
    out = []
    for r in rows:
        g = np.zeros((N_FEATURES, N_FEATURES))
        for i in range(N_FEATURES):
            for j in range(i, N_FEATURES):
                g[i, j] = g[j, i] = r[f"xx{i}{j}"] or 0.0
        c = np.array([r[f"xy{i}"] or 0.0 for i in range(N_FEATURES)])
        out.append({"group": r[group] if group else None, "n": r["n"], "G": g, "c": c})
    return out


def solve_least_squares(g: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the normal equations; predictions are unique."""
    return np.linalg.pinv(g) @ c


def solve_ridge(g: np.ndarray, c: np.ndarray, n: int, reg: float) -> np.ndarray:
    """Minimiser of (1/2n)|y - Xw|^2 + (reg/2)|w|^2."""
    return np.linalg.solve(g / n + reg * np.eye(len(c)), c / n)


def solve_lasso(g: np.ndarray, c: np.ndarray, n: int, reg: float,
                tol: float = 1e-13, max_sweeps: int = 100_000) -> np.ndarray:
    """Minimiser of (1/2n)|y - Xw|^2 + reg*|w|_1 by cyclic coordinate descent."""
    a, b = g / n, c / n
    w = np.zeros(len(c))
    for _ in range(max_sweeps):
        change = 0.0
        for j in range(len(c)):
            if a[j, j] <= 0:
                continue
            rho = b[j] - a[j] @ w + a[j, j] * w[j]
            new = math.copysign(max(abs(rho) - reg, 0.0), rho) / a[j, j]
            change = max(change, abs(new - w[j]))
            w[j] = new
        if change < tol:
            return w
    raise ArithmeticError(f"the weights still change by {change} after {max_sweeps} sweeps")


def descend(training: DataFrame, iterations: int, step: float) -> np.ndarray:
    """Weights by MLlib's gradient descent over all rows, without an intercept."""
    points = training.select("label", "features").rdd.map(
        lambda r: LabeledPoint(r["label"], r["features"]))
    return LinearRegressionWithSGD.train(points, iterations, step).weights.toArray()


def _dot(weights, features: Column) -> Column:
    expr = F.lit(0.0)
    for i, w in enumerate(weights):
        expr = expr + F.lit(float(w)) * features[i]
    return expr


def relative_error(prediction: Column, label: Column) -> Column:
    """(prediction - label)^2 / prediction; NULL when the prediction is 0."""
    return F.try_divide(F.pow(prediction - label, 2), prediction)


def predict(training: DataFrame, weights) -> DataFrame:
    """block, prediction and relative squared error under one weight vector."""
    p = _dot(weights, F.col("features"))
    return training.select("block", p.alias("prediction"), F.col("label")) \
        .select("block", "prediction", relative_error(F.col("prediction"), F.col("label"))
                .alias("error"))


def fit(training: DataFrame, method: str = "least_squares", reg: float = 0.01,
        iterations: int | None = None, step: float = 0.01) -> np.ndarray:
    """Coefficients of one model over all training rows."""
    stats = gram_statistics(training)
    if not stats or stats[0]["n"] == 0:
        return np.zeros(N_FEATURES)
    s = stats[0]
    if method == "least_squares":
        return solve_least_squares(s["G"], s["c"])
    if method == "ridge":
        return solve_ridge(s["G"], s["c"], s["n"], reg)
    if method == "lasso":
        return solve_lasso(s["G"], s["c"], s["n"], reg)
    if method == "sgd":
        return descend(training, iterations if iterations is not None else 10 * s["n"], step)
    raise ValueError(f"unknown method {method!r}")


def per_borough_predictions(training: DataFrame) -> DataFrame:
    """One least-squares model per borough; each block predicted by its own borough's."""
    stats = gram_statistics(training, "borough")
    spark = training.sparkSession
    coef_rows = [(s["group"], [float(v) for v in solve_least_squares(s["G"], s["c"])])
                 for s in stats]
    coefs = spark.createDataFrame(coef_rows, "borough int, w array<double>")
    p = F.aggregate(F.sequence(F.lit(0), F.lit(N_FEATURES - 1)), F.lit(0.0),
                    lambda acc, i: acc + F.col("w")[i] * F.col("features")[i])
    return (training.join(F.broadcast(coefs), "borough")
            .select("block", "borough", p.alias("prediction"), "label")
            .select("block", "borough", "prediction",
                    relative_error(F.col("prediction"), F.col("label")).alias("error")))
