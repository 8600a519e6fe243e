"""What the text classifiers share: folds, bounded training samples and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.llm.common import key_filter, may_hold, stored


def fold(key: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds`` - 1: the CRC-32 of the id as text. A null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def bounded_sample(labelled: DataFrame, label: str, max_bytes: int) -> tuple[DataFrame, dict]:
    """About ``max_bytes`` of text of each label at most: all rows, or a share of them picked by a hash of the text.

    Returns the rows (label, text) and the share taken of each label. Labels are few
    by nature; their totals are read by the driver.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(label, F.coalesce("text", F.lit("")).alias("text"))
    totals = rows.groupBy(label).agg(F.sum(F.octet_length("text") + 1).alias("bytes")).collect()
    keep = F.lit(False)
    shares = {row[label]: min(1.0, max_bytes / row["bytes"]) for row in totals}
    for value, share in shares.items():
        place = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30))
        keep = keep | ((F.col(label) == value) & (place < int(share * (1 << 30))))
    return rows.where(keep), shares


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_bytes: int) -> tuple[DataFrame, dict]:
    """As ``bounded_sample``, for labels in a table of their own: (doc_id, ``label``), one row per id.

    Which rows to take is settled on ids and text sizes, so only the sample's texts leave the scan.
    """
    sizes = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes")).join(labels, "doc_id")
    sizes = stored(sizes, "labelled-sizes")
    totals = sizes.groupBy(label).agg(F.sum("bytes").alias("bytes")).collect()
    shares = {row[label]: min(1.0, max_bytes / row["bytes"]) for row in totals}
    keep = F.lit(False)
    for value, share in shares.items():
        keep = keep | ((F.col(label) == value) & (F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    picked = stored(sizes.where(keep).select(F.col("doc_id").cast("long").alias("_id"), label).distinct(), "labelled-ids")
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.where(may_hold(key_filter(picked.select("_id")), "_id")).join(picked, "_id").select(label, "text"), shares


def prior_shift(shares: dict) -> float:
    """What to add to a log-odds fitted on a sample with these shares of labels 1 and 0, to undo the sampling."""
    return float(np.log(shares.get(0, 1.0) / shares.get(1, 1.0)))


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of an L2-regularised logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
