"""Near-duplicate embeddings: cross-polytope hashing with multiprobe buckets.

A vector is turned by random signs and fast Hadamard transforms, and its hash is the
nearest signed axis.  Each table joins two such hashes, and a vector enters the
buckets of its two nearest axes in both, four in all.  Vectors that share a bucket are
compared in double precision, in blocks of bounded size; a pair is counted in the
first bucket it shares only.  At a cosine of 0.93 and 64 dimensions, a pair misses one
table with the chance 0.22 and all eight with about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesman.operators.graph import connected_components
from linesman.sinks.files import staged

TABLES = 8
TURNS = 3
#: Members of one bucket that are compared at a time.
BLOCK = 512


def _hadamard(rows: np.ndarray) -> np.ndarray:
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                        axis=2).reshape(count, width)
        step *= 2
    return rows / np.sqrt(width)


def bucket_keys(unit: np.ndarray, seed: int = 11) -> np.ndarray:
    """The buckets of unit vectors: int64, ``TABLES`` x 4 for each row."""
    count, size = unit.shape
    width = 1 << max(int(np.ceil(np.log2(size))), 1)
    padded = np.zeros((count, width))
    padded[:, :size] = unit
    rng = np.random.default_rng((seed, width))
    keys = np.empty((count, TABLES, 4), np.int64)
    for table in range(TABLES):
        near = []
        for _ in range(2):
            turned = padded
            for _ in range(TURNS):
                turned = _hadamard(turned * rng.choice([-1.0, 1.0], width))
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            near.append(2 * axes + (np.take_along_axis(turned, axes, 1) < 0))
        pairs = near[0][:, :, None] * (2 * width) + near[1][:, None, :]
        keys[:, table] = pairs.reshape(count, 4) * TABLES + table
    return keys.reshape(count, TABLES * 4)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].map(len)):
            yield pd.DataFrame({"node": rows["node"],
                                "keys": list(bucket_keys(_unit(rows["embedding"])))})


def _first_shared(keys: np.ndarray, left: np.ndarray, right: np.ndarray,
                  bucket: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the first that the rows ``left`` and ``right`` share."""
    first, alive = np.ones(len(left), bool), np.arange(len(left))
    for table in range(TABLES):
        part = slice(4 * table, 4 * table + 4)
        a, b = keys[left[alive], part], keys[right[alive], part]
        shared = np.where((a[:, :, None] == b[:, None, :]).any(2), a, np.iinfo(np.int64).max).min(1)
        met = shared < np.iinfo(np.int64).max
        first[alive[met]] = shared[met] == bucket[alive[met]]
        alive = alive[~met]
        if not len(alive):
            break
    return first


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is linked with, directly or not."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        if (root[left] == least).all() and (root[right] == least).all():
            return root
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]


def _linked(batch: pd.DataFrame, least: float) -> pd.DataFrame:
    """Count each row's partners within its group; rows of a group are adjacent."""
    group, part, key = (batch[c].to_numpy() for c in ("group", "part", "key"))
    two_parts = batch["two_parts"].to_numpy()
    copies, keys = batch["copies"].to_numpy(), np.stack(batch["keys"].to_numpy())
    unit = _unit(batch["embedding"])
    found = []
    for shift in range(1, len(batch)):
        left = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(left):
            break
        right = left + shift
        # Two parts of a bucket meet only to compare the one with the other.
        wanted = ~two_parts[left] | (part[left] != part[right])
        left, right = left[wanted], right[wanted]
        near = np.einsum("ij,ij->i", unit[left], unit[right]) >= least
        found.append(np.stack([left[near], right[near]]))
    left, right = np.concatenate(found, axis=1) if found else np.empty((2, 0), int)
    own = _first_shared(keys, left, right, key[left])
    left, right = left[own], right[own]
    root = _roots(len(batch), left, right)
    partners = (np.bincount(left, copies[right], len(batch))
                + np.bincount(right, copies[left], len(batch))).astype(np.int64)
    some = np.flatnonzero(partners)
    node = batch["node"].to_numpy()
    return pd.DataFrame({"node": node[some], "partners": partners[some],
                         "joined": node[root[some]]})


def _compare(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last group may go on in the next batch.
            open_group = (batch["group"] == batch["group"].iloc[-1]).to_numpy()
            rest = batch[open_group]
            for _, rows in batch[~open_group].groupby(batch["embedding"].map(len)):
                yield _linked(rows, least)
        if rest is not None and len(rest):
            yield _linked(rest, least)
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal, non-null ``label`` whose cosine is ``least`` or more.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Returns
    one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (the row has that id).
    Equal vectors of a label are compared once and counted as often as they occur.  A
    vector that is null, empty or zero, or holds a null or non-finite component, links
    with nothing, nor do vectors of different lengths.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    usable = (F.col("label").isNotNull() & F.coalesce(
        (size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False)))
    own = vectors.select("vec_id", "embedding", "label").withColumn(
        "node", F.when(usable, F.sha2(F.concat_ws(
            ",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256)))
    classes = staged(own.filter("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"), F.first("label").alias("label")), "vectors")
    hashed = staged(classes.select("node", "embedding")
                    .mapInPandas(_hashed, "node string, keys array<long>"), "vectors")

    entries = (hashed.join(classes.select("node", "label", F.size("embedding").alias("size")), "node")
               .select("node", F.explode("keys").alias("key"), "label", "size")
               .withColumn("bucket", F.xxhash64("key", "label", "size")))
    shared = (entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
              .select("bucket", F.ceil(F.col("members") / BLOCK).cast("int").alias("parts")))
    placed = (entries.join(shared, "bucket")
              .withColumn("part", F.pmod(F.xxhash64("node", "key"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "key", "part", (F.col("part") != F.col("other")).alias("two_parts"),
                      F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
                      .alias("group")))
    links = staged(placed.join(classes.select("node", "embedding", "copies"), "node")
                   .join(hashed, "node").repartition("group").sortWithinPartitions("group")
                   .mapInPandas(_compare(least), "node string, partners long, joined string"),
                   "vectors")

    found = connected_components(classes.select(F.col("node").alias("id")),
                                 links.select(F.col("node").alias("src"), F.col("joined").alias("dst")))
    counted = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    labelled = (classes.select("node", "vec_id", "copies")
                .join(found.withColumnRenamed("id", "node"), "node")
                .join(counted, "node", "left"))
    smallest = labelled.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = labelled.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (own.select("vec_id", "node").join(result, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("node").isNull(), F.col("vec_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
