"""Text quality by positive-unlabelled learning.

The classifier sees texts that are known to be good and texts about which nothing is known.
With the share of good texts (the class prior) it minimises the non-negative unbiased risk: the
loss on unlabelled texts taken as bad, less the part that good texts among them cause, and never
below zero. Features are shapes of the text (which kinds of characters follow each other, word
lengths, repetition), so scores don't depend on the subject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that the risk is taken over at most: known good texts, and unlabelled ones. Rows are taken
#: by a hash of their keys, so the sample is the same in every run.
MAX_POSITIVE = 10_000
MAX_UNLABELLED = 30_000

_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".", b",", b"!?", b"'\"`", b";:-", b"()[]{}<>|/\\", b"@#$%&*+=~^_", bytes(range(0xC0, 0x100)), bytes(range(0x80, 0xC0)))
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _kind in enumerate(_KINDS):
    _KIND[np.frombuffer(_kind, np.uint8)] = _i
_N = len(_KINDS) + 1
WIDTH = _N * _N + _N + 6


def features(text: str | None) -> np.ndarray:
    """The shape of one text; a null or empty text is all zeros but for its length."""
    body = (text or "").encode()
    kinds = _KIND[np.frombuffer(body, np.uint8)].astype(np.int64)
    pairs = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) if len(kinds) > 1 else np.zeros(_N * _N)
    singles = np.bincount(kinds, minlength=_N)
    words = body.split()
    n, distinct = len(words), len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    more = [np.log1p(len(body)) / 10, np.log1p(n) / 10, distinct / max(n, 1), np.log1p(distinct) / np.log1p(max(n, 1)), repeats / max(n, 1), min(len(body) / max(n, 1), 50) / 10]
    return np.concatenate([np.sqrt(pairs / max(len(body), 1)), np.sqrt(singles / max(len(body), 1)), more]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance (0 to 1) that each row of features belongs to a good text."""
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, mean: np.ndarray, scale: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> QualityModel:
    """Fit a linear model by the non-negative risk with logistic loss, using Adam on all rows.

    Where the estimated loss on bad texts falls below zero, the step goes up its gradient
    instead, which undoes the overfitting that caused it.
    """
    p, u = (np.ones((len(x), x.shape[1] + 1), np.float32) for x in (positive, unlabelled))
    for rows, x in ((p, positive), (u, unlabelled)):
        np.subtract(x, mean, out=rows[:, :-1])
        rows[:, :-1] /= scale
    w, m, v = np.zeros(p.shape[1], np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        at_p, at_u = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        chance_p, chance_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad_risk = np.log1p(np.exp(at_u)).mean() - prior * np.log1p(np.exp(at_p)).mean()
        bad_slope = chance_u @ u / len(u) - prior * (chance_p @ p) / len(p)
        slope = prior * ((chance_p - 1) @ p) / len(p) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = (w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def mean_and_scale(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Mean and scale of each feature over all texts of ``docs``."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, squares = 0, np.zeros(WIDTH), np.zeros(WIDTH)
        for batch in batches:
            for body in batch["text"]:
                row = features(body).astype(float)
                n, sums, squares = n + 1, sums + row, squares + row**2
        yield pd.DataFrame({"feature": range(WIDTH), "n": n, "total": sums, "squares": squares})

    shares = docs.select(F.col(text).alias("text")).mapInPandas(add_up, "feature int, n long, total double, squares double")
    rows = shares.groupBy("feature").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("feature").collect()
    _, n, total, squares = np.array(rows, float).T
    mean = total / n
    return mean.astype(np.float32), (np.sqrt(np.maximum(squares / n - mean**2, 0)) + 1e-3).astype(np.float32)


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED,
) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` call good (1), and on texts without a label.

    Where every text has a label, all texts serve as the unlabelled ones.
    The prior is the share of good texts among all labels. Bad labels serve for nothing else.
    Without any good text there is nothing to learn, and every text scores the prior.
    """
    judged = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    prior = judged.agg(F.avg(F.col(label).cast("double"))).first()[0]
    order = F.xxhash64(key), F.col(key)
    good = judged.where(F.col(label) == 1).select(key).distinct().orderBy(*order).limit(max_positive)
    free = docs.select(key).distinct().join(judged.select(key), key, "left_anti").orderBy(*order).limit(max_unlabelled)
    if free.isEmpty():
        free = docs.select(key).distinct().orderBy(*order).limit(max_unlabelled)
    chosen = good.withColumn("_good", F.lit(True)).union(free.withColumn("_good", F.lit(False)))

    @F.pandas_udf("binary")
    def shapes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(x).tobytes() for x in texts], dtype=object)

    # At most max_positive + max_unlabelled keys are broadcast, and as many rows come back.
    # They stay in Arrow's buffers, which take less memory than an object for each row.
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select("_good", shapes(text).alias("row")).toArrow()
    parts = [np.frombuffer(x.buffers()[2], np.float32, len(x) * WIDTH, x.offset * WIDTH * 4) for x in rows["row"].chunks if len(x)]
    table = np.concatenate(parts or [np.zeros(0, np.float32)]).reshape(-1, WIDTH)
    is_good = rows["_good"].to_numpy().astype(bool)
    del rows, parts
    if not is_good.any() or is_good.all():
        share = 0.5 if prior is None else min(max(prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), float(np.log(share / (1 - share))), share)
    return minimise_risk(table[is_good], table[~is_good], prior, *mean_and_scale(docs, text))


def score(text: Column, model: QualityModel) -> Column:
    """The model's score of every text, null and empty texts included."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [model.score(np.stack([features(x) for x in texts.iloc[i : i + 1000]])) for i in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return scores(text)
