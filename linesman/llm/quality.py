"""Document quality learnt from pairwise preferences (Bradley-Terry model).

Every labelled good document is preferred to every labelled bad one.  The model
gives a document the score w * features, and the chance that one is preferred to
another is the logistic function of the difference of their scores.  The decision
threshold is the quantile of the scores that leaves the labelled share of bad
documents below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesman.llm.corpus import ascii_words, held_out
from linesman.sinks.files import staged

#: The score that a document exactly at the threshold gets.
CUTOFF = 0.3

#: Runs of four bytes fall into 2 ** GRAM_BITS buckets; those with fewer than RARE are no sign.
GRAM_BITS, RARE = 15, 50
FEATURES = 12
#: Partitions in which the labelled texts are counted.
PARTS = 8
_TOGETHER = 1 << 20

_CLASS = np.zeros(256, np.int64)  # 0: anything else, 1: a-z and letters beyond ASCII
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[128:] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 5


def _grams(raw: np.ndarray) -> np.ndarray:
    """A bucket for each run of four bytes."""
    wide = raw.astype(np.uint32)
    mixed = ((wide[:-3] * 31 + wide[1:-2]) * 31 + wide[2:-1]) * 31 + wide[3:]
    return (mixed * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def gram_counts(text: str | None) -> np.ndarray:
    """How often a text has the grams of each bucket.  A-Z count as a-z."""
    raw = np.frombuffer(b" " + b" ".join(ascii_words(text)).lower() + b" ", np.uint8)
    counts = np.zeros(1 << GRAM_BITS, np.int64)
    for at in range(0, len(raw) - 3, _TOGETHER):
        counts += np.bincount(_grams(raw[at:at + _TOGETHER + 3]), minlength=len(counts))
    return counts


def gram_values(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """For each bucket, the log odds that its grams come from a good text.

    Buckets that the texts hardly have say nothing, so what is unlike any of the labelled
    texts gains nothing from its grams.
    """
    odds = np.log((good + 1) / (good.sum() + len(good))) - np.log((bad + 1) / (bad.sum() + len(bad)))
    return np.where(good + bad >= RARE, odds, 0.0)


def text_features(text: str | None, values: np.ndarray) -> list[float]:
    """Style and wording of a whole text: most values from 0 to about 1; all 0 without words."""
    words = ascii_words(text)
    if not words:
        return [0.0] * FEATURES
    raw = np.frombuffer(b" ".join(words), np.uint8)
    share = np.bincount(_CLASS[raw], minlength=6) / len(raw)
    count = len(words)
    repeated = sum(a == b for a, b in zip(words, words[1:])) / count
    shouted = sum(w.isupper() and len(w) > 2 for w in words) / count
    marked = sum(w[-1] in b"!#$%&*@|~^" for w in words) / count
    grams = gram_counts(text)
    total = max(grams.sum(), 1)
    return [share[0], share[2], share[3], share[4], repeated, shouted, marked, np.sqrt(repeated),
            np.sqrt(shouted), np.sqrt(marked), grams @ values / total, grams @ (values > 0) / total]


@dataclass(frozen=True)
class QualityModel:
    """Score = logistic(scale * (weights * features - threshold) + logit(CUTOFF))."""

    weights: tuple[float, ...]
    threshold: float
    scale: float
    values: np.ndarray

    def scores(self, texts: pd.Series) -> np.ndarray:
        features = np.array([text_features(t, self.values) for t in texts]).reshape(-1, len(self.weights))
        margin = self.scale * (features @ np.array(self.weights) - self.threshold)
        if any(self.weights):  # a text without words is no good text, whatever the labels show
            margin[~features.any(axis=1)] = -np.inf
        return 1 / (1 + np.exp(-np.clip(margin + np.log(CUTOFF / (1 - CUTOFF)), -30, 30)))


def fit_preferences(features: np.ndarray, labels: np.ndarray, values: np.ndarray, pairs: int = 100_000,
                    decay: float = 1e-3) -> QualityModel:
    """Minimise the logistic loss on feature differences of (good, bad) pairs by Newton steps.

    With one label only there is no preference to learn, and every text scores 0.5.
    """
    good, bad = features[labels == 1], features[labels == 0]
    if not len(good) or not len(bad):
        return QualityModel((0.0,) * features.shape[1], -np.log((1 - CUTOFF) / CUTOFF), 1.0, values)
    rng = np.random.default_rng(7)
    gap = good[rng.integers(0, len(good), pairs)] - bad[rng.integers(0, len(bad), pairs)]
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (chance - 1) / pairs + decay * weights
        curve = (gap * (chance * (1 - chance))[:, None]).T @ gap / pairs
        step = np.linalg.solve(curve + decay * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    order = np.sort(features @ weights)
    at = int(round(len(order) * np.mean(labels == 0)))
    threshold = float(order[max(at - 1, 0)] + order[min(at, len(order) - 1)]) / 2
    spread = float(np.std(features @ weights)) or 1.0
    return QualityModel(tuple(map(float, weights)), threshold, 4.0 / spread, values)


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Fit the model on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  At most ``most_rows`` of them are
    used, picked by a hash of the id.  Ids labelled both ways are left out.
    """
    agreed = (labels.filter("quality in (0, 1) and doc_id is not null")
              .filter(~held_out(F.col("doc_id"))).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
              .filter("label = other").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    labelled = staged(docs.select("doc_id", "text").join(F.broadcast(agreed), "doc_id")
                      .repartition(PARTS, "doc_id"), "quality")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 << GRAM_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                sums[int(label)] += gram_counts(text)
        yield pd.DataFrame({"bad": [sums[0].tobytes()], "good": [sums[1].tobytes()]})

    # One row for each of the few partitions, whatever the number of documents.
    sums = labelled.select("text", "label").mapInPandas(counted, "bad binary, good binary").collect()
    bad, good = (sum((np.frombuffer(r[side], np.int64) for r in sums), np.zeros(1 << GRAM_BITS, np.int64))
                 for side in ("bad", "good"))
    values = gram_values(good, bad)
    describe = F.pandas_udf(
        lambda texts: pd.Series([text_features(t, values) for t in texts]), "array<double>")
    rows = (labelled.select("doc_id", "label", describe("text").alias("features"))
            .orderBy("doc_id", "features").limit(2 * most_rows).toPandas())
    features = np.array(rows["features"].tolist(), float).reshape(-1, FEATURES)
    return fit_preferences(features, rows["label"].to_numpy(), values)


def quality_score(model: QualityModel, text: Column) -> Column:
    """0 to 1, higher for better texts; a null text counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")(text)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``CUTOFF``, with all their columns.

    A null or empty text, or one without words, scores lowest and goes.  Without labels of
    both kinds there is nothing to judge by, and all documents stay.
    """
    model = learn_quality(docs, labels)
    return docs.filter(quality_score(model, docs["text"]) >= CUTOFF)
