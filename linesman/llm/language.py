"""Language identification with a string kernel.

The blended-spectrum kernel of two texts is the number of character n-grams (of all
lengths up to ``LONGEST``) that both contain, over the geometric mean of the numbers
that each contains.  Landmark documents approximate its feature space (Nystroem's
method), and a ridge regression there separates each language from the rest.  Texts
are scored in batches, by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.corpus import held_out

LONGEST = 4
#: N-grams are told apart by a hash of so many bits.
BITS = 13
UNKNOWN = "und"
_BLOCK = 1 << 20


def ngram_presence(text: str | None) -> np.ndarray:
    """Which n-grams of its UTF-8 bytes the whole text contains."""
    present = np.zeros(1 << BITS, bool)
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(raw), _BLOCK):
        part = raw[start:start + _BLOCK + LONGEST - 1].astype(np.uint32) + np.uint32(1)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, LONGEST + 1):
            gram = gram[:len(part) - n + 1] * np.uint32(263) + part[n - 1:]
            present[(gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    return present


def _unit(presence: np.ndarray) -> np.ndarray:
    rows = presence.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Columns ``lang`` and ``score``; ``und`` and 0 for a text without a letter."""
        known = texts.map(lambda t: t is not None and any(map(str.isalpha, t))).to_numpy(bool)
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if self.languages:
            at = np.flatnonzero(known)
            for rows in np.array_split(at, len(at) // 512 + 1):
                if len(rows):
                    own = _unit(np.stack([ngram_presence(texts.iloc[i]) for i in rows]))
                    likeness = own @ self.landmarks.T @ self.weights
                    lang[rows] = np.array(self.languages, object)[likeness.argmax(1)]
                    score[rows] = np.clip(likeness.max(1), 0, 1)
        return pd.DataFrame({"lang": lang, "score": score})


def fit_languages(presence: np.ndarray, langs: np.ndarray, landmarks: int = 256,
                  ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression, one against the rest, in the landmarks' feature space."""
    names = sorted(set(langs))
    if not names:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))
    rows = _unit(presence)
    # The languages take turns, so that a rare one has its landmarks too.
    turn = pd.Series(langs).groupby(langs).cumcount().to_numpy()
    chosen = np.lexsort((langs, turn))[:landmarks]
    marks = rows[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    used = values > 1e-6 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    space = (rows @ marks.T).astype(float) @ root
    wanted = (langs[:, None] == np.array(names, object)).astype(float)
    inner = space.T @ space + ridge * len(rows) * np.eye(space.shape[1]) / space.shape[1]
    return LanguageModel(tuple(names), marks, (root @ np.linalg.solve(inner, space.T @ wanted))
                         .astype(np.float32))


def learn_languages(docs: DataFrame, most_rows: int = 4_000, most_each: int = 1_000) -> LanguageModel:
    """Fit on the text and non-null ``lang`` of documents that are not held out.

    At most ``most_rows`` of them are used, and ``most_each`` of a language.  The languages
    take turns, so that a rare one is learnt too; a hash of the id picks its documents.
    """
    chosen = (docs.select("doc_id", "text", "lang")
              .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .filter(~held_out(F.col("doc_id"))))
    # The ids come first: only the chosen texts are then moved.
    ids = chosen.select("doc_id", "lang").distinct()
    # Parts of each language are cut first, so that no task ranks all rows of a common one.
    for parts in (["lang", F.crc32(F.col("doc_id").cast("string")) % 256], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*parts).orderBy(F.xxhash64("doc_id"), "doc_id"))
        ids = ids.withColumn("turn", turn).filter(F.col("turn") <= most_each)
    ids = ids.orderBy("turn", "lang").limit(most_rows)
    pack = F.pandas_udf(lambda texts: pd.Series(
        [np.packbits(ngram_presence(t)).tobytes() for t in texts]), "binary")
    rows = (chosen.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"])
            .select("doc_id", "lang", pack("text").alias("grams"))
            .groupBy("doc_id", "lang").agg(F.min("grams").alias("grams"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "lang").toPandas())
    presence = np.unpackbits(np.frombuffer(b"".join(rows["grams"]), np.uint8)).reshape(
        -1, 1 << BITS).astype(bool)
    return fit_languages(presence, rows["lang"].to_numpy(object))


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1)."""
    return F.pandas_udf(lambda texts: model.predict(texts), "lang string, score double")(text)
