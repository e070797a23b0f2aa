"""Exact top-k search by inner product, without random access (NRA).

The rows are cut into blocks.  In a block, every dimension is a list of its values in
order; a query reads the lists from the end that suits the sign of its own component.
What it has read gives each row a lower and an upper bound of its score.  Once no row
outside the best k can still reach them, reading stops, and the scores of the rows that
are left are resolved.  A group of queries reads together, so bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesman.sinks.files import staged

BLOCK = 1024
#: Shares of the lists that have been read when the bounds are compared.
DEPTHS = (0.25, 0.5)


def possible_rows(rows: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Which rows (first axis) can be among the best k of which queries (second axis).

    Reads the sorted lists in steps and never looks a row up; a row is ruled out when
    its upper bound is below the k-th largest lower bound.
    """
    count = len(rows)
    possible = np.ones((count, len(queries)), bool)
    if count <= k:
        return possible
    lists = np.sort(rows, axis=0)
    rank = np.argsort(np.argsort(rows, axis=0, kind="stable"), axis=0, kind="stable")
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    for depth in DEPTHS:
        read = max(int(count * depth), 1)
        high, low = rank >= count - read, rank < read
        lower = np.where(high, rows, lists[0]) @ up + np.where(low, rows, lists[-1]) @ down
        upper = (np.where(high, rows, lists[count - read]) @ up
                 + np.where(low, rows, lists[read - 1]) @ down)
        possible = upper >= np.partition(lower, count - k, axis=0)[count - k]
        if possible.sum(0).max() <= k:
            break
    return possible


def best_of_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query, vec_id, score) of each query's best k rows whose id is not its own."""
    # One more than k, for the query's own row may be among them.
    possible = possible_rows(rows, queries, k + 1)
    used = possible.any(1)
    rows, ids, possible = rows[used], ids[used], possible[used]
    scores = np.where(possible & (ids[:, None] != own), rows @ queries.T, -np.inf)
    found = []
    for q in range(len(queries)):
        column = scores[:, q]
        if len(column) > k:
            near = np.flatnonzero(column >= np.partition(column, len(column) - k)[len(column) - k])
        else:
            near = np.arange(len(column))
        near = near[np.isfinite(column[near])]
        best = near[np.lexsort((ids[near], -column[near]))][:k]
        found += [(q, int(ids[i]), int(column[i])) for i in best]
    return found


def top_matches(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` rows with the largest inner product, ties to the smaller id.

    Both tables have ``vec_id`` (long) and ``values`` (array of whole numbers); rows with
    a null in either are left out, and so are repeats of a row.  A query is compared with
    all rows of its length but those of its own id.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``.
    """
    def ready(table: DataFrame) -> DataFrame:
        return table.select("vec_id", "values").filter(
            "vec_id is not null and values is not null and size(values) > 0").distinct()

    rows, queries = staged(ready(rows), "search"), staged(ready(queries), "search")
    row_blocks, query_blocks = (max(-(-t.count() // BLOCK), 1) for t in (rows, queries))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Each block of rows meets each block of queries once.
        return (table.withColumn("size", F.size("values"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    keys = ["size", "row_block", "query_block"]

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            own = asked["vec_id"].to_numpy()
            found = [(own[q], i, s) for q, i, s in best_of_block(
                np.stack(block["values"]).astype(float), block["vec_id"].to_numpy(),
                np.stack(asked["values"]).astype(float), own, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = (dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(keys)
            .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_steps(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id`` and ``values``: each component in whole steps of 1 / ``steps``, rounded down.

    A vector that is null or holds a null or non-finite component has null ``values``.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return vectors.select("vec_id", F.when(finite, values).alias("values"))
