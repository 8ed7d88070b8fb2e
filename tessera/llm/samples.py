"""Bounded samples of labelled documents, and logistic calibration, for classifiers fitted on the driver."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, columns: tuple[str, ...] = ("text",)) -> pd.DataFrame:
    """About ``per_label`` documents of every label, or all if there are fewer, with the given columns and a weight.

    labels: doc_id and label; rows with a null in either are left out. A row is chosen if the hash
    of its doc_id is low enough for its label, so the choice is the same in every run. A weight is
    the share of a label among all labelled rows over its share in the sample, so weighted averages
    hold for all of them. Only the chosen ids are joined to the texts.
    """
    labels = labels.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL")
    total = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    low = reduce(lambda x, y: x | y, [(F.col("label") == x) & (place < per_label / n) for x, n in total.items()], F.lit(False))
    found = docs.select("doc_id", *columns).join(F.broadcast(labels.where(low)), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    seen = found["label"].value_counts()
    found["weight"] = [total[x] / seen[x] for x in found["label"]]
    found["weight"] /= max(found["weight"].mean(), 1e-12) if len(found) else 1.0
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ beta)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta
