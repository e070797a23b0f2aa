"""Text comparisons used by the reporting views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(col: Column | str) -> Column:
    """Lower case with trailing spaces removed.

    This is the comparison the reporting view uses for country names: case
    and trailing blanks are ignored, leading blanks and other spellings are
    not.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def same_name(col: Column | str, name: str, collation: str | None = None) -> Column:
    """True when ``col`` names ``name`` ignoring case and trailing spaces.

    With ``collation`` (a Spark collation name such as ``UTF8_LCASE_RTRIM``
    or ``UNICODE_CI``) the comparison uses that collation instead.  Never
    null: a null value does not match.
    """
    c = F.col(col) if isinstance(col, str) else col
    if collation:
        return F.coalesce(F.collate(c, collation) == F.lit(name), F.lit(False))
    return F.coalesce(fold_name(c) == F.lit(name.lower().rstrip(" ")), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """True for non-null text that is empty once spaces are removed."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.trim(c) == F.lit(""))
