"""How well the value models predict blocks that they were not fitted on.

One pass over the rows adds up the statistics of every fold and borough. A fold's models are
fitted to the sums of the other folds, and a second pass measures their errors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.operators import models as M

FOLDS = 5
MODELS = ["linear", "ridge", "lasso", "per_borough", "mean"]
_TINY = 1e-12


def _solve(g: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(g, rcond=_TINY, hermitian=True) @ c


def least_lasso(g: np.ndarray, c: np.ndarray, n: int, reg: float) -> np.ndarray:
    """Of all minimisers of the lasso, the one with the least sum of squares.

    They all give the same predictions and have the same signs; where one is zero, others
    need not be, so every choice of columns at the penalty's edge is tried."""
    w = M.solve_lasso(g, c, n, reg)
    pull = (c - g @ w) / n
    edge = np.flatnonzero(np.abs(pull) >= reg * (1 - 1e-6))
    best = w
    for size in range(1, len(edge) + 1):
        for chosen in map(list, combinations(edge, size)):
            other = np.zeros(len(w))
            other[chosen] = np.linalg.pinv(g[:, chosen], rcond=1e-10) @ (g @ w)
            same = np.allclose(g @ other, g @ w, rtol=1e-9, atol=1e-9 * np.abs(g).max())
            if same and (other[chosen] * pull[chosen] >= 0).all() and other @ other < best @ best - _TINY:
                best = other
    return best


def compare_models(training: DataFrame, folds: int = FOLDS, reg: float = 0.01) -> DataFrame:
    """``model, blocks, rmse, mae`` over all folds; a block's fold is its number modulo
    ``folds``. Without predicted blocks the errors are NULL."""
    rows = training.withColumn("fold", F.pmod("block", F.lit(folds)))
    sums = M.gram_statistics(rows.withColumn("of", F.struct("fold", "borough")), "of")
    labels = {(r.fold, r.borough): r.y for r in
              rows.groupBy("fold", "borough").agg(F.sum("label").alias("y")).collect()}
    zero = np.zeros(M.N_FEATURES)

    def added(parts: list[dict]) -> tuple[np.ndarray, np.ndarray, int]:
        return (sum((s["G"] for s in parts), np.diag(zero)), sum((s["c"] for s in parts), zero),
                sum(s["n"] for s in parts))

    weights = []
    for fold, borough in sorted({(s["group"].fold, s["group"].borough) for s in sums}):
        other = [s for s in sums if s["group"].fold != fold]
        if not other:
            continue
        g, c, n = added(other)
        mean = sum(y for (f, _), y in labels.items() if f != fold) / n
        own = [s for s in other if s["group"].borough == borough]
        found = {"linear": _solve(g, c), "ridge": M.solve_ridge(g, c, n, reg),
                 "lasso": least_lasso(g, c, n, reg), "mean": zero}
        if own:
            found["per_borough"] = _solve(*added(own)[:2])
        weights += [(fold, borough, name, [float(x) for x in w], mean if name == "mean" else 0.0)
                    for name, w in found.items()]
    spark = training.sparkSession
    # One row per fold, borough and model.
    table = spark.createDataFrame(weights, "fold int, borough int, model string, w array<double>, "
                                           "constant double")
    fitted = F.aggregate(F.zip_with("w", "features", lambda w, x: w * x), F.col("constant"),
                         lambda total, x: total + x)
    errors = (rows.select("fold", "borough", "features", "label")
              .join(F.broadcast(table), ["fold", "borough"])
              .select("model", (fitted - F.col("label")).alias("error"))
              .groupBy("model").agg(F.count(F.lit(1)).alias("blocks"),
                                    F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                                    F.avg(F.abs("error")).alias("mae")))
    return (spark.createDataFrame([(m,) for m in MODELS], "model string")
            .join(errors, "model", "left")
            .select("model", F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"), "rmse", "mae"))
