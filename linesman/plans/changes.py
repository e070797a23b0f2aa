"""What changed in the loaded tables from one delivery to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesman.operators.dedup import ORDER_COLUMN
from linesman.plans import football as fb

NO_COLUMNS = "array<string>"


def keyed_changes(old: DataFrame, new: DataFrame, key: str, ignore: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """``key_value``, ``change`` and ``changed_columns`` for each key whose row differs.

    Both tables have one row per key; null is a key.  Two nulls are equal, text is
    compared exactly, and columns in ``ignore`` don't count.
    """
    columns = sorted(c for c in new.columns if c != key and c not in ignore)

    def packed(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col(key).alias(f"{side}_key"), F.struct(*columns).alias(side))
    both = packed(old, "old").join(packed(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    differing = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c))
                                   for c in columns]), lambda c: c.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return both.select(
        F.coalesce("new_key", "old_key").alias("key_value"), change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast(NO_COLUMNS)).alias("changed_columns")
    ).filter("change is not null")


def grouped_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """As :func:`keyed_changes` for tables with any number of rows per key.

    A key's rows are compared as a multiset.  Equal rows are counted before anything is
    brought together by key, so a key with a large share of the rows is no burden.
    """
    columns = sorted(new.columns)
    sides = old.select(*columns, F.lit(1).alias("was"), F.lit(0).alias("is")).unionByName(
        new.select(*columns, F.lit(0).alias("was"), F.lit(1).alias("is")))
    rows = sides.groupBy(*columns).agg(F.sum("was").alias("was"), F.sum("is").alias("is"))
    keys = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("was").alias("was"), F.sum("is").alias("is"), F.bool_or(F.col("was") != F.col("is")).alias("differs"))
    change = F.when(F.col("was") == 0, "added").when(F.col("is") == 0, "removed").otherwise("changed")
    return keys.filter("differs").select("key_value", change.alias("change"),
                                         F.array().cast(NO_COLUMNS).alias("changed_columns"))


def dataset_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed and changed in each of the five cleaned tables."""
    parts = []
    for table, df in new.items():
        key = fb.PRIMARY_KEYS.get(table)
        found = keyed_changes(old[table], df, key) if key else grouped_changes(old[table], df, "PlayerID")
        parts.append(found.select(F.lit(table).alias("table_name"), "key_value", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)
