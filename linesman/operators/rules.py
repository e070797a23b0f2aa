"""Declarative row rules: report, repair or drop.

A rule is a name, the table it applies to, a predicate that flags rows and an
action.  ``report`` only counts, ``repair`` rewrites a column where the rule
fires, ``drop`` removes the flagged rows.  Predicates are plain ``Column``
expressions and are evaluated null-safely: a comparison with a missing value
never flags a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

REPORT = "report"
REPAIR = "repair"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    action: str
    predicate: Callable[[], Column]
    repair: Callable[[DataFrame], DataFrame] | None = None

    def flags(self) -> Column:
        """The predicate as a never-null boolean."""
        return F.coalesce(self.predicate(), F.lit(False))


def any_null(cols: Sequence[str]) -> Callable[[], Column]:
    """Predicate factory: at least one of ``cols`` is null (required fields)."""
    def predicate() -> Column:
        out = F.lit(False)
        for c in cols:
            out = out | F.col(c).isNull()
        return out
    return predicate


def both_equal(a: str, b: str) -> Callable[[], Column]:
    """Predicate factory: ``a`` and ``b`` are both non-null and equal."""
    return lambda: F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) == F.col(b))


def above(col: str, upper: int) -> Callable[[], Column]:
    """Predicate factory: ``col`` is greater than ``upper``."""
    return lambda: F.col(col) > F.lit(upper)


def cap(df: DataFrame, col: str, upper: int, marker: str | None = None) -> DataFrame:
    """Replace values above ``upper`` with ``upper``; nulls and lower values stay.

    ``least`` is not used because it turns null into ``upper``.
    """
    over = F.coalesce(F.col(col) > F.lit(upper), F.lit(False))
    if marker:
        df = df.withColumn(marker, over)
    dtype = df.schema[col].dataType
    return df.withColumn(col, F.when(over, F.lit(upper).cast(dtype)).otherwise(F.col(col)))


def drop_flagged(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; null counts as false."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def ensure_column(df: DataFrame, name: str, value, dtype: str) -> DataFrame:
    """Add ``name`` as a constant only when the column is absent.

    Existing nulls are left alone: the default fills a missing column, not
    missing values.
    """
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value).cast(dtype))


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn floating-point NaN into null so sums, averages and maxima skip it.

    Only float and double columns can hold NaN; others are returned as they are.
    """
    floating = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (DoubleType, FloatType))
                and (cols is None or f.name in cols)]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in floating})


def count_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One aggregation counting every rule's flagged rows over ``df``.

    Returns one row with one ``bigint`` column per rule name.
    """
    return df.agg(*[F.count_if(r.flags()).cast("long").alias(r.name) for r in rules])


def type_violations(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Opt-in type check: per column, non-null values that do not cast to the type.

    ``types`` maps column names to Spark SQL types (``"bigint"``, ``"date"``,
    ...).  Returns one row per column: ``column_name``, ``expected_type``,
    ``non_null`` and ``invalid``; one aggregation over ``df``.
    """
    names = list(types)
    wide = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(names)],
                  *[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(types[c]).isNull())
                    .alias(f"b{i}") for i, c in enumerate(names)])
    stack = ", ".join(f"'{c}', '{types[c]}', n{i}, b{i}" for i, c in enumerate(names))
    return wide.selectExpr(
        f"stack({len(names)}, {stack}) as (column_name, expected_type, non_null, invalid)")
