"""Numbering rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesman.sinks.files import staged

#: ``monotonically_increasing_id`` counts the rows of a partition in its low bits.
_ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their group and its size, ``members``.

    The whole table is range-sorted and cut into partitions, so a group may be larger
    than a task can hold; only one count per group and partition is gathered.  Nulls
    come first and are a group of their own.  ``order`` should leave no ties but between
    equal rows.  ``rows`` is read twice, so it should be a stored table.
    """
    ordered = staged(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("row_at", F.monotonically_increasing_id()), "places")
    part = F.shiftright("row_at", _ROW_BITS).alias("part")
    counts = ordered.groupBy(F.col(group).alias("part_group"), part).agg(
        F.min("row_at").alias("part_start"), F.count("*").alias("part_rows"))
    all_parts = Window.partitionBy("part_group")
    earlier = all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select(
        "part_group", "part",
        (F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)) - F.col("part_start")).alias("shift"),
        F.sum("part_rows").over(all_parts).alias("members"))
    same = ordered[group].eqNullSafe(parts["part_group"]) & (
        F.shiftright(ordered["row_at"], _ROW_BITS) == parts["part"])
    return (ordered.join(parts, same).withColumn("place", F.col("row_at") + F.col("shift"))
            .select(*rows.columns, "place", "members"))
