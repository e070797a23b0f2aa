"""Strengths of opponents from the margins of their games, by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesman.sinks.files import staged


def _with_image(state: DataFrame, games: DataFrame) -> DataFrame:
    """``state`` with ``image``, the product of the equations' matrix and ``step``."""
    others = (games.join(state.select(F.col("id").alias("other"), F.col("step").alias("theirs")), "other")
              .groupBy("id").agg(F.sum(F.col("games") * F.col("theirs")).alias("around")))
    return staged(state.join(others, "id").withColumn("image", F.col("games") * F.col("step") - F.col("around"))
                  .drop("around"), "strengths")


def fitted_strengths(games: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """``id``, ``strength`` and ``games``: differences of strengths fit the margins best.

    ``games`` has one row for each ordered pair of opponents, so every pair twice: ``id``,
    ``other``, the number of ``games`` and the sum of the ``margin`` as seen from ``id``.
    Strengths are determined up to a constant for each group of linked opponents.

    The equations are solved by conjugate gradients.  A round is one join of the pairs with
    the current step, written to the shared folder; only two sums reach the driver.  The
    number of rounds depends on how well the opponents are linked, not on how many there are.
    """
    games = staged(games, "strengths")
    zero = F.lit(0.0)
    state = (games.groupBy("id").agg(F.sum("games").alias("games"), F.sum("margin").alias("rest"))
             .select("id", "games", "rest", (F.col("rest") / F.col("games")).alias("step"),
                     zero.alias("strength"), zero.alias("direction"), zero.alias("change")))
    error = first = scale = None
    while True:
        state = _with_image(state, games)
        sums = state.agg(F.sum(F.col("rest") * F.col("step")).alias("error"),
                         F.sum(F.col("image") * F.col("step")).alias("curvature")).first()
        first = sums["error"] if first is None else first
        if not sums["error"] or sums["error"] <= tolerance ** 2 * first:
            return state.select("id", "strength", "games")
        kept = sums["error"] / error if error else 0.0
        curvature = sums["curvature"] - (kept * sums["error"] / scale if scale else 0.0)
        if curvature <= 0:  # only rounding errors are left
            return state.select("id", "strength", "games")
        error, scale = sums["error"], sums["error"] / curvature
        state = (state.withColumn("direction", F.col("step") + kept * F.col("direction"))
                 .withColumn("change", F.col("image") + kept * F.col("change"))
                 .withColumn("strength", F.col("strength") + scale * F.col("direction"))
                 .withColumn("rest", F.col("rest") - scale * F.col("change"))
                 .withColumn("step", F.col("rest") / F.col("games")).drop("image"))
