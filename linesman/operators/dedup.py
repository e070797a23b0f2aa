"""Keep-first deduplication and duplicate-key diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMN = "_row"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str = ORDER_COLUMN,
               descending: bool = False) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` value.

    With ``descending=True`` the row with the largest value is kept instead.

    Null keys form one group, like any other value.  ``row_number() == 1``
    lets Catalyst plan a partial ``WindowGroupLimit`` before the shuffle, so
    each map task forwards at most one row per key and a hot key costs no
    more shuffle than a cold one.  The result depends only on values and the
    order column, never on file order or partitioning.
    """
    order = F.col(order_by).desc_nulls_last() if descending else F.col(order_by).asc_nulls_last()
    window = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("__rank", F.row_number().over(window))
            .filter(F.col("__rank") == 1)
            .drop("__rank"))


def _differs(col: str) -> Column:
    """Aggregate: true when the group's values of ``col`` are not all equal.

    Two nulls are equal; a null and a value differ.
    """
    c = F.col(col)
    some_null_some_not = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    distinct_values = F.min(c) != F.max(c)
    return some_null_some_not | F.coalesce(distinct_values, F.lit(False))


def key_groups(df: DataFrame, key: str, order_by: str = ORDER_COLUMN,
               compare: Sequence[str] | None = None) -> DataFrame:
    """Per key value: copies, kept row and which columns disagree.

    Columns: ``key_value``, ``copies``, ``kept_row``, ``differing_columns``
    (sorted names of compared columns whose values are not all equal) and
    ``conflicting``.  One aggregation with partial (map-side) combining, so a
    key that holds a large share of the rows is reduced before the shuffle.
    """
    compare = sorted(compare if compare is not None
                     else [c for c in df.columns if c != order_by])
    flags = [_differs(c).alias(f"__d_{i}") for i, c in enumerate(compare)]
    grouped = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(order_by).alias("kept_row"),
        *flags,
    )
    names = F.array(*[F.when(F.col(f"__d_{i}"), F.lit(c)) for i, c in enumerate(compare)])
    differing = F.filter(names, lambda x: x.isNotNull())
    return grouped.select(
        "key_value", "copies", "kept_row",
        differing.alias("differing_columns"),
        (F.size(differing) > 0).alias("conflicting"),
    )
