"""Record linkage: candidate pairs, pair features and a learned match model.

Records are ``(record_id, name, dob, team)`` rows.  Candidates come from
equi-joins on blocking keys that are close to unique (normalized name with
birth date, birth date with team and initials, normalized name with team),
so no group ever produces a quadratic number of pairs: records sharing the
exact normalized name and birth date are linked to the group's first record
(a star, linear in the group size) instead of to each other.

The model is a logistic regression over string-similarity features, fitted
with Spark ML on labelled pairs.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folding_table() -> tuple[str, str]:
    """Accented Latin letters (U+00C0 to U+017F) and their unaccented base letters."""
    accented, plain = [], []
    for code in range(0xC0, 0x180):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _folding_table()

FEATURES = ["name_distance", "token_overlap", "same_key", "same_dob", "same_team",
            "same_initials"]


def name_key(col: Column) -> Column:
    """Lower case, accents folded, blanks trimmed and collapsed."""
    spaced = F.regexp_replace(F.trim(col), r"\s+", " ")
    return F.lower(F.translate(spaced, ACCENTED, PLAIN))


def initials(key: Column) -> Column:
    """First letters of the name's words, sorted (order-insensitive)."""
    tokens = F.split(key, " ")
    return F.array_join(F.array_sort(F.transform(tokens, lambda t: F.substring(t, 1, 1))), "")


def prepare(records: DataFrame) -> DataFrame:
    """Add ``key``, ``tokens`` and ``initials`` to ``(record_id, name, dob, team)`` rows."""
    key = name_key(F.col("name"))
    return records.select("*", key.alias("key"), F.split(key, " ").alias("tokens"),
                          initials(key).alias("initials"))


def _pairs_on(a: DataFrame, b: DataFrame, keys: list[str], same_side: bool) -> DataFrame:
    left = a.select(*[F.col(c).alias(f"l_{c}") for c in a.columns])
    right = b.select(*[F.col(c).alias(f"r_{c}") for c in b.columns])
    cond = reduce(lambda x, y: x & y, [F.col(f"l_{k}") == F.col(f"r_{k}") for k in keys])
    if same_side:
        cond = cond & (F.col("l_record_id") < F.col("r_record_id"))
    return left.join(right, cond, "inner")


def _star_pairs(a: DataFrame, keys: list[str]) -> DataFrame:
    """Within one side, link every record of an exact-key group to the group's first.

    The group's first record comes from an aggregation (partial, map-side),
    not a window, so a large group is never buffered in one task.
    """
    groups = a.groupBy(*keys).agg(F.min("record_id").alias("__head"))
    first = a.join(groups, keys)
    heads = a.select(*[F.col(c).alias(f"l_{c}") for c in a.columns])
    members = (first.filter(F.col("record_id") != F.col("__head"))
               .select(*[F.col(c).alias(f"r_{c}") for c in a.columns], "__head"))
    return heads.join(members, F.col("l_record_id") == F.col("__head")).drop("__head")


def candidates(a: DataFrame, b: DataFrame | None = None) -> DataFrame:
    """Candidate record pairs (``l_*`` and ``r_*`` columns), each pair once.

    With ``b`` omitted, pairs are drawn within ``a``.  Null blocking values
    never match.
    """
    same_side = b is None
    b = a if b is None else b
    parts = []
    if same_side:
        parts.append(_star_pairs(a.filter(F.col("dob").isNotNull()), ["key", "dob"]))
    else:
        parts.append(_pairs_on(a, b, ["key", "dob"], False))
    parts.append(_pairs_on(a, b, ["dob", "team", "initials"], same_side))
    parts.append(_pairs_on(a, b, ["key", "team"], same_side))
    pairs = reduce(DataFrame.unionByName, parts)
    return pairs.dropDuplicates(["l_record_id", "r_record_id"])


def features(pairs: DataFrame) -> DataFrame:
    """Pair features: normalized edit distance, word overlap and agreement flags (never null)."""
    lk, rk = F.col("l_key"), F.col("r_key")
    longest = F.greatest(F.length(lk), F.length(rk), F.lit(1))
    overlap = (F.size(F.array_intersect("l_tokens", "r_tokens"))
               / F.greatest(F.size(F.array_union("l_tokens", "r_tokens")), F.lit(1)))

    def same(a: str, b: str) -> Column:
        return F.coalesce((F.col(a) == F.col(b)).cast("double"), F.lit(0.0))

    return pairs.select(
        "*",
        F.coalesce((F.levenshtein(lk, rk) / longest).cast("double"), F.lit(1.0))
        .alias("name_distance"),
        F.coalesce(overlap.cast("double"), F.lit(0.0)).alias("token_overlap"),
        same("l_key", "r_key").alias("same_key"),
        same("l_dob", "r_dob").alias("same_dob"),
        same("l_team", "r_team").alias("same_team"),
        same("l_initials", "r_initials").alias("same_initials"))


@dataclass(frozen=True)
class MatchModel:
    """Logistic-regression weights over :data:`FEATURES`."""

    coefficients: tuple[float, ...]
    intercept: float

    def probability(self) -> Column:
        """Match probability as a built-in expression (no UDF in the scoring path)."""
        margin = F.lit(self.intercept)
        for name, w in zip(FEATURES, self.coefficients):
            margin = margin + F.lit(w) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def fit(labelled: DataFrame, label: str = "label") -> MatchModel:
    """Fit a logistic regression on the pair features with Spark ML.

    ``label`` is 1.0 for a match.  Only the weights are kept; scoring is an
    ordinary column expression.
    """
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50,
                               regParam=0.001).fit(assembled)
    return MatchModel(tuple(float(w) for w in model.coefficients), float(model.intercept))


def score(model: MatchModel, pairs: DataFrame) -> DataFrame:
    """Pairs with ``match_probability`` (features are added if absent)."""
    if not set(FEATURES) <= set(pairs.columns):
        pairs = features(pairs)
    return pairs.withColumn("match_probability", model.probability())


def respelled(records: DataFrame) -> DataFrame:
    """One deterministic respelling of each record, for self-supervised training.

    The edit is one of the differences seen between deliveries: upper case,
    extra outer or inner blanks, accents dropped, one letter dropped or two
    neighbouring letters swapped.  It is chosen by a hash of the record id,
    so reruns produce the same variants.
    """
    name = F.col("name")
    n = F.greatest(F.length(name), F.lit(2))
    cut = (F.pmod(F.xxhash64("record_id", F.lit(7)), n - 1) + 1).cast("int")
    dropped = F.concat(F.substring(name, 1, cut - 1), F.substring(name, cut + 1, n))
    swapped = F.concat(F.substring(name, 1, cut - 1), F.substring(name, cut + 1, 1),
                       F.substring(name, cut, 1), F.substring(name, cut + 2, n))
    edits = [F.upper(name), F.concat(F.lit("  "), name, F.lit(" ")),
             F.regexp_replace(name, " ", "  "), F.translate(name, ACCENTED, PLAIN),
             dropped, swapped]
    choice = F.pmod(F.xxhash64("record_id"), F.lit(len(edits)))
    variant = F.lit(None).cast("string")
    for i, e in enumerate(edits):
        variant = F.when(choice == i, e).otherwise(variant)
    base = records.select("record_id", "player_id", "name", "dob", "team")
    return prepare(base.select(F.concat(F.col("record_id"), F.lit("~v")).alias("record_id"),
                               "player_id", variant.alias("name"), "dob", "team"))
