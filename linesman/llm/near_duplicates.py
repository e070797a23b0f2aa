"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact check.

1. Each text becomes its set of word shingles.  Documents with equal sets form
   one class, so a text copied a million times is one item from here on.
2. Classes whose MinHash signatures agree in a whole band share a bucket.  In
   place of all pairs, every class is compared with the most central member of
   its buckets.  Later passes take further centres among the members that stayed
   outside and compare them with all members of other groups, until every such
   member has been a centre; so no link between two groups is left out.
3. A candidate pair's signatures are compared batch by batch.  After a batch,
   the posterior probability (uniform prior) that the similarity reaches the
   threshold is looked up, and the pair is dropped once it is below ``miss``.
4. The Jaccard similarity of the survivors is computed on the full sets; only
   that decides a link.  Linked classes form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.corpus import ascii_words
from linesman.operators.graph import connected_components
from linesman.sinks.files import staged

BANDS, ROWS = 30, 5
HASHES = BANDS * ROWS
BATCH = 30
#: Centres per bucket in the second pass; each later pass has 64 times as many.
CENTRES = 2

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    A-Z count as a-z.  A text of fewer words is one shingle; a text without
    words has the empty set.
    """
    words = ascii_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w.lower()) for w in words], dtype=np.uint64)
    width = min(width, len(words))
    count = len(words) - width + 1
    shingles = hashes[:count].copy()
    for i in range(1, width):
        shingles ^= shingles >> np.uint64(31)
        shingles *= _MIX[0]
        shingles += hashes[i:i + count]
    shingles ^= shingles >> np.uint64(29)
    shingles *= _MIX[1]
    shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles)


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return (rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, HASHES, dtype=np.uint32))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low half of the set's smallest value under each of ``HASHES`` permutations."""
    scale, shift = _permutations()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(least, (values[start:start + 512, None] * scale + shift).min(0), out=least)
    return least.astype(np.uint16)


def least_matches(threshold: float, miss: float) -> list[int]:
    """For each batch end n, the fewest equal hashes that keep a pair.

    With a uniform prior and m of n equal hashes, the similarity reaches the
    threshold with the probability that n + 1 throws of that chance give at
    most m successes.
    """
    wanted = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        wanted.append(m)
    return wanted


def _describe(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "n_shingles": [len(s) for s in sets],
                "node": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [signature(s).tobytes() for s in sets]})
    return run


def _promising(threshold: float, miss: float):
    wanted = least_matches(threshold, miss)

    @F.pandas_udf("boolean")
    def test(left: pd.Series, right: pd.Series) -> pd.Series:
        a = np.frombuffer(b"".join(left), np.uint16).reshape(-1, HASHES)
        b = np.frombuffer(b"".join(right), np.uint16).reshape(-1, HASHES)
        alive, equal = np.arange(len(a)), np.zeros(len(a), int)
        for step, least in enumerate(wanted):
            part = slice(step * BATCH, (step + 1) * BATCH)
            equal[alive] += (a[alive, part] == b[alive, part]).sum(1)
            alive = alive[equal[alive] >= least]
        kept = np.zeros(len(a), bool)
        kept[alive] = True
        return pd.Series(kept)
    return test


def _similar(width: int, percent: int):
    @F.pandas_udf("boolean")
    def test(left: pd.Series, right: pd.Series) -> pd.Series:
        # A centre is in many pairs, often one after the other.
        full_set = lru_cache(maxsize=64)(lambda text: shingle_set(text, width))
        found = []
        for x, y in zip(left, right):
            a, b = full_set(x), full_set(y)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(found, dtype=bool)
    return test


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    miss: float = 1e-5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest
    doc_id reachable over links), ``kept`` (the document has that id), ``text_hash``
    and ``component`` (a key of the group that is unique even where ids repeat).

    A null text counts as empty; a text without words is linked with nothing.  A row
    with a null id takes part, but never lends its id to a group.  Rows that repeat
    an id are rows of their own.  ``miss`` bounds the chance that pruning drops a
    pair that reaches the threshold.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    described = staged(texts.mapInPandas(
        _describe(width), "doc_id long, text_hash long, n_shingles long, node binary, "
                          "signature binary"), "near-duplicates")
    filled = described.filter("n_shingles > 0")
    classes = staged(filled.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"),
        F.any_value("n_shingles").alias("shingle_count"),
        F.any_value("signature").alias("signature")), "near-duplicates")

    bands = F.array(*[F.xxhash64(F.substring("signature", 2 * ROWS * b + 1, 2 * ROWS), F.lit(b))
                      for b in range(BANDS)])
    placed = classes.select("node", "shingle_count", F.explode(bands).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = staged(placed.join(shared, "bucket"), "near-duplicates")
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = staged(members.join(central, "node")
                     .select("bucket", "node", "weight", "shingle_count"), "near-duplicates")
    nodes = central.select(F.col("node").alias("id"))

    # From here on, only classes that have a candidate at all are read: their sketches,
    # and one text of each, from which its full set is made again: it is smaller than the set.
    candidates = staged(classes.join(central, "node", "left_semi"), "near-duplicates")
    sketches = candidates.select("node", "signature")
    wanted = candidates.select(
        "node", F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash"))
    bodies = staged(
        texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id)
                   & (texts.text_hash == wanted.text_hash))
        .select("node", "text").dropDuplicates(["node"]), "near-duplicates")
    promising, similar = _promising(percent / 100, miss), _similar(width, percent)

    def verified(pairs: DataFrame) -> DataFrame:
        def beside(table: DataFrame, column: str, rows: DataFrame) -> DataFrame:
            for side in ("src", "dst"):
                rows = rows.join(table.select(F.col("node").alias(side),
                                              F.col(column).alias(f"{side}_{column}")), side)
            return rows

        likely = (beside(sketches, "signature", pairs)
                  .filter(promising("src_signature", "dst_signature")).select("src", "dst"))
        return staged(beside(bodies, "text", likely)
                      .filter(similar("src_text", "dst_text")).select("src", "dst"),
                      "near-duplicates")

    def comparable(one: Column, other: Column) -> Column:
        # No similarity exceeds the ratio of the sets' sizes.
        return F.least(one, other) * 100 >= F.greatest(one, other) * percent

    centre = F.struct("weight", "node", "shingle_count")
    hubs = members.groupBy("bucket").agg(F.max(centre).alias("hub"))
    links = [verified(members.join(hubs, "bucket").groupBy("node", "shingle_count")
                      .agg(F.max("hub").alias("hub"))
                      .filter((F.col("node") != F.col("hub.node"))
                              & comparable(F.col("shingle_count"), F.col("hub.shingle_count")))
                      .select(F.col("node").alias("src"), F.col("hub.node").alias("dst")))]
    centres_each = CENTRES
    tried = None
    while True:
        found = staged(connected_components(nodes, reduce(DataFrame.unionByName, links)),
                       "near-duplicates")
        placed = members.join(found.withColumnRenamed("id", "node"), "node")
        main = placed.groupBy("bucket").agg(
            F.max(F.struct("weight", "node", "component")).alias("hub"),
            F.min("component").alias("low"), F.max("component").alias("high"))
        mixed = staged(placed.join(main.filter("low != high"), "bucket")
                       .select("bucket", "node", "weight", "shingle_count", "component",
                               (F.col("component") != F.col("hub.component")).alias("outside")),
                       "near-duplicates")
        outside = mixed.filter("outside")
        if tried is not None:
            outside = outside.join(tried, ["bucket", "node"], "left_anti")
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "node"))
        centres = staged(outside.withColumn("rank", rank).filter(F.col("rank") <= centres_each)
                         .select("bucket", F.col("node").alias("dst"),
                                 F.col("shingle_count").alias("other_count"),
                                 F.col("component").alias("other")), "near-duplicates")
        if not centres.limit(1).count():
            break
        now = centres.select("bucket", F.col("dst").alias("node"))
        tried = now if tried is None else tried.unionByName(now)
        links.append(verified(
            mixed.join(centres, "bucket")
            .filter((F.col("component") != F.col("other"))
                    & comparable(F.col("shingle_count"), F.col("other_count")))
            .select(F.least("node", "dst").alias("src"), F.greatest("node", "dst").alias("dst"))
            .distinct()))
        centres_each *= 64

    grouped = (classes.select("node", "first.doc_id")
               .join(found.withColumnRenamed("id", "node"), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.select("node", "component").join(smallest, "component")
    return (described.drop("signature")
            .join(labels, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"),
                    "text_hash", "component")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", "kept", "text_hash", "component"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The group's smallest doc_id stays.  Documents without words are no one's
    duplicate and all stay.
    """
    found = near_duplicates(docs, width, percent)
    row = F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", "text_hash")
    chosen = (found.filter("component is not null").groupBy("component")
              .agg(F.min(row).alias("row")).select("row.doc_id", "row.text_hash"))
    empty = found.filter("component is null").select("doc_id", "text_hash").distinct()
    stay = (chosen.withColumn("single", F.lit(True))
            .unionByName(empty.withColumn("single", F.lit(False)))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                    F.col("single").alias("_single")))
    # Packed, so that no column of the documents can clash with those added here.
    own = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      docs["doc_id"].alias("own_id"), F.xxhash64(docs["text"]).alias("own_hash"))
    kept = own.join(stay, own.own_id.eqNullSafe(stay._id) & (own.own_hash == stay._hash))
    copy = F.row_number().over(Window.partitionBy("own_id", "own_hash").orderBy(F.lit(0)))
    return (kept.withColumn("_copy", copy).filter("_copy = 1 or not _single")
            .select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns]))
