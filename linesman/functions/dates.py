"""Date and timestamp helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, since $ also matches before a line break at the end.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """The run's clock as a ``timestamp_ntz`` literal.

    ``None`` means "now", read once per query; tests and reproducible runs
    pass a fixed value.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def parse_timestamp_strict(col: Column | str, what: str = "value") -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text to ``timestamp_ntz``.

    Null or empty text gives null.  Any other text, including an impossible
    date such as ``2025-02-30``, raises and fails the job, whatever the
    session's ANSI setting, because a silently nulled contract date would
    hide a bad delivery.  The value is built from its fields, so no time
    zone is involved.
    """
    c = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    has_time = c.rlike(TIMESTAMP_TEXT)
    zero = F.lit(0)
    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(zero),
        F.when(has_time, part(15, 2)).otherwise(zero),
        F.when(has_time, part(18, 2)).otherwise(zero).cast("decimal(8,6)"))
    shaped = has_time | c.rlike(DATE_TEXT)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("timestamp_ntz"))
        .when(shaped & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'")))
                   .cast("timestamp_ntz"))
    )


def year_difference(earlier: Column | str, later: Column) -> Column:
    """Difference of calendar years, ignoring month and day.

    2000-12-31 to 2025-01-15 is 25, the way SQL Server's
    ``DATEDIFF(YEAR, ...)`` counts year boundaries.
    """
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.year(later) - F.year(e)).cast("int")


def _second_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(16,6)") + F.date_part(
        F.lit("SECOND"), ts).cast("decimal(16,6)")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (rounded down) for ``timestamp_ntz`` values.

    Computed from calendar fields, so the session time zone (and its
    daylight-saving gaps) never enters.
    """
    seconds = (F.datediff(F.to_date(end), F.to_date(start)).cast("decimal(20,6)") * 86400
               + _second_of_day(end) - _second_of_day(start))
    return F.floor(seconds / 3600).cast("long")


def microseconds(ts: Column) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz`` value, from its calendar fields."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400_000_000 + (_second_of_day(ts) * 1_000_000).cast("long")
