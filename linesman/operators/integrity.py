"""Foreign-key enforcement and audits.

Key domains stay DataFrames and are never collected.  Membership tests are
joins, so Spark picks a broadcast join when a domain is measured small and a
shuffled join (with skew splitting under adaptive execution) otherwise.
A null key never matches any parent key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesman.sinks.files import staged


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


def key_domain(parent: DataFrame, column: str, unique: bool = False) -> DataFrame:
    """Distinct non-null values of ``column`` as a one-column DataFrame.

    Pass ``unique=True`` when the column is already a key of ``parent``
    (after keep-first dedup) to skip the distinct aggregation.
    """
    keys = parent.select(column).filter(F.col(column).isNotNull())
    return keys if unique else keys.distinct()


def keep_known(df: DataFrame, column: str, domain: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the domain's values."""
    keys = domain.select(F.col(domain.columns[0]).alias(column))
    return df.join(keys, on=column, how="left_semi").select(*df.columns)


def keep_unknown(df: DataFrame, column: str, domain: DataFrame) -> DataFrame:
    """Rows whose non-null ``column`` value is absent from the domain (orphans)."""
    keys = domain.select(F.col(domain.columns[0]).alias(column))
    return (df.filter(F.col(column).isNotNull())
            .join(keys, on=column, how="left_anti").select(*df.columns))


def mark_missing(df: DataFrame, column: str, domain: DataFrame, marker: str) -> DataFrame:
    """Add boolean ``marker``: true when ``column`` is null or not in the domain.

    The domain must hold each key once (a key of its table, or distinct), so
    the left join neither loses nor repeats rows.
    """
    tag = f"__known_{marker}"
    keys = domain.select(F.col(domain.columns[0]).alias(column), F.lit(True).alias(tag))
    return (df.join(keys, on=column, how="left")
            .select(*df.columns, F.col(tag).isNull().alias(marker)))


def any_true(markers: Sequence[str]) -> Column:
    """True when any of the named boolean columns is true."""
    out = F.lit(False)
    for m in markers:
        out = out | F.col(m)
    return out


def keep_all_known(df: DataFrame, checks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Chain of semi-joins: every ``(column, domain)`` pair must match."""
    for column, domain in checks:
        df = keep_known(df, column, domain)
    return df


def orphan_count(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """One-row DataFrame ``orphan_rows``: child rows whose non-null key has no parent.

    Child keys are counted per value first (partial aggregation), so a key
    carried by a large share of the child rows reaches the anti-join as one
    row.  Repeated child rows each count.
    """
    per_key = (child.select(column).filter(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("__n")))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(column))
    missing = per_key.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"))


def orphan_counts(child: DataFrame, checks: Sequence[tuple[str, DataFrame]],
                  in_place: bool = False) -> DataFrame:
    """One row: ``orphan_rows`` and ``orphans_<column>`` for each checked key.

    A key dangles when it is not null and absent from its parent domain.
    ``orphan_rows`` counts rows with at least one dangling key (once per
    row); ``orphans_<column>`` counts rows whose given key dangles.  The keys
    are checked from the last to the first, and rows are counted per
    combination of the keys that are left before each further join.  So the
    first key, which should be the most skewed one, is joined with one row
    per value and combination of markers; the child is read once.  With ``in_place``,
    for large tables, the rows meet the keys before it by :func:`mark_missing_in_place`.
    """
    columns = [c for c, _ in checks]
    left, dangling = child.select(*columns, F.lit(1).alias("__n")), []
    for i in reversed(range(len(checks))):
        column, domain = checks[i]
        mark = mark_missing_in_place if in_place and i else mark_missing
        left = mark(left, column, domain, "__missing").withColumn(
            f"__dangling_{i}", F.col("__missing") & F.col(column).isNotNull())
        dangling.append(f"__dangling_{i}")
        left = left.groupBy(*columns[:i], *dangling).agg(F.sum("__n").alias("__n"))

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("__n"))), F.lit(0)).cast("long")

    return left.agg(rows_where(any_true(dangling)).alias("orphan_rows"),
                    *[rows_where(F.col(f"__dangling_{i}")).alias(f"orphans_{c}") for i, c in enumerate(columns)])


# A key carried by more rows than this is spread over several join tasks.
HOT_KEY_ROWS = 2_000_000
SALT = "__salt"


def hot_keys(df: DataFrame, column: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys of ``column`` carried by more than ``min_rows`` rows, with a bucket count.

    Columns: ``column`` and ``__buckets = ceil(rows / min_rows)``, the number
    of join tasks the key's rows are spread over.  Counted with partial
    aggregation (one row per key per map task reaches the shuffle).  At most
    ``rows / min_rows`` keys qualify, so the result is small enough to
    broadcast for any table size.
    """
    return (df.select(column).filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("__rows"))
            .filter(F.col("__rows") > F.lit(min_rows))
            .select(column, F.ceil(F.col("__rows") / F.lit(min_rows)).cast("int")
                    .alias("__buckets")))


def _salted_rows(df: DataFrame, column: str, hot: DataFrame) -> DataFrame:
    """``df`` plus a salt: 0 for ordinary keys, one of the key's buckets for hot keys.

    The salt hashes the row and its input partition, so it is the same on a
    retried task; correctness does not depend on it, since every bucket of a
    hot key finds its parent row.
    """
    tagged = df.join(F.broadcast(hot), column, "left")
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in df.columns]),
                    F.col("__buckets"))
    return tagged.withColumn(SALT, F.when(F.col("__buckets").isNotNull(), spread)
                             .otherwise(F.lit(0)).cast("long")).drop("__buckets")


def _salted_parents(parents: DataFrame, column: str, hot: DataFrame) -> DataFrame:
    """Parent rows repeated once per bucket of their key (once for ordinary keys)."""
    tagged = parents.join(F.broadcast(hot), column, "left")
    buckets = F.coalesce(F.col("__buckets"), F.lit(1)).cast("long")
    return (tagged.withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1)))
            .drop("__buckets"))


def keep_known_salted(df: DataFrame, column: str, domain: DataFrame,
                      hot: DataFrame) -> DataFrame:
    """:func:`keep_known` with hot keys spread over several join tasks.

    Rows of a hot key get a salt in ``[0, buckets)`` and the key's parent
    row is repeated for every salt, so the join on ``(key, salt)`` gives no
    task more than about ``HOT_KEY_ROWS`` rows of one key.  One scan and one
    shuffle of ``df``; the result equals :func:`keep_known`.
    """
    keys = domain.select(F.col(domain.columns[0]).alias(column))
    joined = _salted_rows(df, column, hot).join(
        _salted_parents(keys, column, hot), [column, SALT], "left_semi")
    return joined.select(*df.columns)


def mark_missing_salted(df: DataFrame, column: str, domain: DataFrame, marker: str,
                        hot: DataFrame) -> DataFrame:
    """:func:`mark_missing` with hot keys spread over several join tasks."""
    tag = f"__known_{marker}"
    keys = domain.select(F.col(domain.columns[0]).alias(column), F.lit(True).alias(tag))
    joined = _salted_rows(df, column, hot).join(
        _salted_parents(keys, column, hot), [column, SALT], "left")
    return joined.select(*df.columns, F.col(tag).isNull().alias(marker))


def lookup_salted(df: DataFrame, lookup: DataFrame, column: str, hot: DataFrame) -> DataFrame:
    """Left join of ``df`` with ``lookup`` (one row per key), hot keys spread out."""
    joined = _salted_rows(df, column, hot).join(
        _salted_parents(lookup, column, hot), [column, SALT], "left")
    return joined.select(*df.columns, *[c for c in lookup.columns if c != column])


# As many keys, a few tens of megabytes, are sent to every task; more are not.
MOST_STRAYS = 2_000_000


def used_keys(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of ``column``, stored for any number of checks.

    An anti-join right behind the distinct could be moved below it, where it meets every
    row instead of every key; the optimizer does so if it takes the other side for small.
    """
    return staged(key_domain(df, column), "used-keys")


def mark_missing_in_place(df: DataFrame, column: str, domain: DataFrame, marker: str,
                          most_strays: int = MOST_STRAYS, used: DataFrame | None = None) -> DataFrame:
    """:func:`mark_missing` for large tables, whose rows stay where they are.

    Dangling keys are usually few, however many rows and keys there are.  So the distinct
    keys of ``df`` are compared with the domain first, which stores those that it lacks, and
    the rows are then only looked up among these.  Neither a wide row nor a hot key is
    shuffled.  With more than ``most_strays`` dangling keys, the rows are joined with the
    domain, hot keys spread out.  ``used`` are the :func:`used_keys` of ``df``, or of a table
    that has all of its rows, if they are at hand.
    """
    used = used if used is not None else used_keys(df, column)
    keys = domain.select(F.col(domain.columns[0]).alias(column))
    strays = staged(used.join(keys, column, "left_anti"), "stray-keys")
    if strays.count() > most_strays:
        return mark_missing_salted(df, column, domain, marker, hot_keys(df, column))
    tag = f"__stray_{marker}"
    joined = df.join(F.broadcast(strays.withColumn(tag, F.lit(True))), column, "left")
    return joined.select(*df.columns, (F.col(column).isNull() | F.col(tag).isNotNull()).alias(marker))


def keep_known_in_place(df: DataFrame, column: str, domain: DataFrame,
                        most_strays: int = MOST_STRAYS, used: DataFrame | None = None) -> DataFrame:
    """:func:`keep_known` for large tables, whose rows stay where they are."""
    marked = mark_missing_in_place(df, column, domain, "__missing", most_strays, used)
    return marked.filter(~F.col("__missing")).drop("__missing")
