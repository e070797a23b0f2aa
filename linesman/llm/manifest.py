"""Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf.  The leaves of a group, in order, form a tree: runs of ``arity``
consecutive nodes are hashed into their parent until one node is left, the group's
subroot; the subroots form the last tree in the same way.  A row is checked later with
the hashes beside its way up alone, without the other rows.

A level is a pass of ``lag`` and ``lead`` with fixed offsets over the leaves: the row of a
node's first leaf carries the node, so siblings are always a fixed number of rows apart.
Windows span aligned blocks of ``arity ** levels`` leaves; the tops of the blocks are the
leaves of the next round, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.places import numbered
from linesman.sinks.files import staged

#: Leaves of a block, at most.
BLOCK = 1024


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row as lowercase hex.

    Each value enters as its length in UTF-8 bytes, a colon and its text, and a null as a
    dash, so no two rows have the same input.
    """
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(
        F.concat(level["left"], node, level["right"]), 256))


def siblings(path: Column) -> Column:
    """The siblings' digests, level by level and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def _levels(members: int, arity: int, most: int) -> int:
    levels = 0
    while levels < most and arity ** levels < members:
        levels += 1
    return levels


def _climb(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` (``group``, ``place``, ``members``, ``node``, ``row``) with ``root`` and ``path``."""
    members = nodes.agg(F.max("members")).first()[0] or 0
    levels = _levels(members, arity, max(1, _levels(BLOCK, arity, BLOCK.bit_length() - 1)))
    width = arity ** levels
    block = F.floor(F.col("place") / width).cast("long")
    within = Window.partitionBy("group", "block").orderBy("place")
    tree = nodes.withColumn("block", block).withColumn("top", F.col("node"))
    for level in range(levels):
        step = arity ** level
        number = F.floor(F.col("place") / step)
        count = F.ceil(F.col("members") / step)
        slot = number % arity
        run = F.least(F.lit(arity), count - number + slot)
        left = F.concat(*[F.when(slot >= i, F.lag("top", i * step).over(within)).otherwise("")
                          for i in range(arity - 1, 0, -1)])
        right = F.concat(*[F.when(slot + i < run, F.lead("top", i * step).over(within)).otherwise("")
                           for i in range(1, arity)])
        beside = F.when((F.col("place") % step == 0) & (count > 1),
                        F.struct(left.alias("left"), right.alias("right")))
        tree = tree.withColumn(f"beside{level}", beside)
        parent = F.when(F.col("place") % (step * arity) == 0,
                        F.sha2(F.concat("top", f"beside{level}.right"), 256))
        tree = tree.withColumn("top", F.when(count > 1, parent).otherwise(F.col("top")))
    # A leaf finds its ancestors on the nearest first leaf before it.
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = [F.last(f"beside{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    none = F.array().cast("array<struct<left:string,right:string>>")
    tree = tree.select("group", "place", "members", "block", "node", "row", "top",
                       F.last("top", ignorenulls=True).over(so_far).alias("root"),
                       (F.filter(F.array(*path), lambda x: x.isNotNull()) if path else none).alias("path"))
    if members <= width:
        return tree.drop("block", "top")
    tree = staged(tree, "manifest")
    tops = tree.filter(F.col("place") % width == 0).select(
        "group", F.col("block").alias("place"), F.ceil(F.col("members") / width).alias("members"),
        F.col("top").alias("node"), F.lit(None).cast("string").alias("row"))
    upper = _climb(staged(tops, "manifest"), arity).select(
        F.col("group").alias("upper_group"), F.col("place").alias("upper_place"),
        F.col("root").alias("upper_root"), F.col("path").alias("upper_path"))
    same = tree["group"].eqNullSafe(upper["upper_group"]) & (tree["block"] == upper["upper_place"])
    return tree.join(upper, same).select(
        "group", "place", "members", "node", "row", F.col("upper_root").alias("root"),
        F.concat("path", "upper_path").alias("path"))


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     group: str = "lang", order: str = "doc_id", arity: int = 2,
                     keep: Sequence[str] = ()) -> DataFrame:
    """The tree's digests for every row of ``docs``.

    Returns one row per input row: the ``order`` column, those named in ``keep``, ``leaf``,
    ``subroot`` (of the row's group), ``root`` (of the dataset) and ``path``, the siblings
    ``left`` and ``right`` of the row's ancestors from the leaf up.  ``folded(leaf, path)``
    gives the root if the row is unchanged.

    Nulls come first, both as a group and within one.  Rows that are equal in ``order`` are
    sorted by their digests, so repeated rows are leaves of their own.  The only row of a
    group is its subroot.  An empty table has no rows and no root.  Columns that are not
    named are ignored.
    """
    row = F.struct(*[docs[f"`{c}`"].alias(f"kept{i}") for i, c in enumerate([order, *keep])])
    leaves = staged(docs.select(docs[f"`{group}`"].alias("group"), docs[f"`{order}`"].alias("order"),
                                leaf_digest([docs[f"`{c}`"] for c in columns]).alias("node"),
                                row.alias("row")), "manifest")
    groups = staged(_climb(staged(numbered(leaves, "group", ["order", "node", "row"]).drop("order"),
                                  "manifest"), arity), "manifest")
    subroots = staged(groups.filter("place = 0").select(
        F.lit(0).alias("group"), F.col("root").alias("node"), F.col("group").alias("row")), "manifest")
    whole = _climb(staged(numbered(subroots, "group", ["row"]), "manifest"), arity).select(
        F.col("row").alias("whole_group"), F.col("root").alias("whole_root"),
        F.col("path").alias("whole_path"))
    return groups.join(whole, groups["group"].eqNullSafe(whole["whole_group"])).select(
        *[F.col(f"row.kept{i}").alias(c) for i, c in enumerate([order, *keep])],
        F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("whole_root").alias("root"),
        F.concat("path", "whole_path").alias("path"))
