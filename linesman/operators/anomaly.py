"""Robust per-group anomaly scores for numeric columns.

For every row and column the score is ``|x - median| / scale`` where the
median and the inter-quartile range come from the row's group (for example
one player's stat rows).  ``scale`` is ``IQR / 1.349`` (the normal-theory
standard deviation) but never below the column's standard deviation over
the whole table nor below ``min_scale``: a player who always plays 90
minutes is not flagged for a 45-minute appearance that is ordinary across
the league, and a player who always records 0 red cards still gets a finite
score for a 3.  A group's quantiles are averaged with the whole table's, weighted by
its number of rows against ``prior_rows``, so a group says more the more rows it has;
a row without a group is scored against the whole table.

The group statistics come from one aggregation with ``percentile_approx``,
a mergeable sketch that combines map-side, so a group holding a large share
of the rows is summarized without gathering its rows in one task.  The
statistics (one row per group) are then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesman.operators.integrity import HOT_KEY_ROWS, hot_keys, lookup_salted

IQR_TO_SIGMA = 1.349
QUANTILES = [0.25, 0.5, 0.75]


def _stats(df: DataFrame, metric: str, accuracy: int) -> Column:
    return F.percentile_approx(F.col(metric).cast("double"), QUANTILES, accuracy)


def robust_scores(df: DataFrame, group: str, metrics: Sequence[str], prior_rows: int = 5,
                  min_scale: float = 1.0, accuracy: int = 10000,
                  hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``df`` plus ``anomaly_score`` (largest per-column score) and ``worst_column``.

    Groups with more than ``hot_rows`` rows are salted when their statistics
    are joined back, so no task receives all of a large group's rows.
    """
    per_group = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("__n"),
        *[_stats(df, m, accuracy).alias(f"__q_{m}") for m in metrics])
    overall = df.agg(*[_stats(df, m, accuracy).alias(m) for m in metrics],
                     *[F.stddev(F.col(m).cast("double")).alias(f"sd_{m}") for m in metrics]
                     ).first()
    joined = lookup_salted(df, per_group, group, hot_keys(df, group, hot_rows))
    share = F.col("__n") / (F.col("__n") + prior_rows)
    scores = []
    for m in metrics:
        fallback = overall[m] or [0.0, 0.0, 0.0]
        q = [F.coalesce(share * F.col(f"__q_{m}")[i] + (1 - share) * fallback[i],
                        F.lit(fallback[i])) for i in range(3)]
        league = max(overall[f"sd_{m}"] or 0.0, min_scale)
        scale = F.greatest((q[2] - q[0]) / F.lit(IQR_TO_SIGMA), F.lit(league))
        scores.append(F.abs(F.col(m).cast("double") - q[1]) / scale)
    named = F.array(*[F.struct(F.coalesce(s, F.lit(0.0)).alias("score"), F.lit(m).alias("column"))
                      for s, m in zip(scores, metrics)])
    worst = F.array_max(named)
    return joined.select(*df.columns, worst["score"].alias("anomaly_score"),
                         worst["column"].alias("worst_column"))
