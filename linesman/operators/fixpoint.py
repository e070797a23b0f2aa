"""Iterative foreign-key pruning until no table changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.operators import integrity as fk
from linesman.sinks.files import staged


@dataclass(frozen=True)
class FixpointResult:
    tables: dict[str, DataFrame]
    rows: dict[str, int]
    last_round: dict[str, int]
    rounds: int


def _row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of all tables in one job (a union of small aggregates)."""
    parts = [df.agg(F.lit(name).alias("t"), F.count(F.lit(1)).alias("n"))
             for name, df in tables.items()]
    return {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


def prune_until_stable(spark: SparkSession, tables: Mapping[str, DataFrame],
                       foreign_keys: Sequence[fk.ForeignKey],
                       parent_keys: Mapping[str, str]) -> FixpointResult:
    """Remove rows with a null or unknown foreign key, round after round.

    Every round checks all tables at once against the parents as they were
    at the start of the round.  Each round's tables are stored (below the
    folder named by ``spark.checkpoint.dir``), so lineage never grows with
    the number of rounds and a lost executor only recomputes one round.
    Only per-table row counts come back to the driver.
    """
    current = dict(tables)
    rows = _row_counts(current)
    last_round = {name: 0 for name in current}
    rounds = 0
    while True:  # every round but the last removes rows, so this ends
        round_no = rounds + 1
        domains = {parent: fk.key_domain(current[parent], key)
                   for parent, key in parent_keys.items()}
        pruned = {}
        for name, df in current.items():
            checks = [(k.column, domains[k.parent]) for k in foreign_keys if k.child == name]
            for column, domain in checks:
                df = fk.keep_known_in_place(df, column, domain)
            pruned[name] = staged(df, "pruned") if checks else df
        new_rows = _row_counts(pruned)
        changed = [name for name in current if new_rows[name] != rows[name]]
        if not changed:
            break
        for name in changed:
            last_round[name] = round_no
        rounds = round_no
        current, rows = pruned, new_rows
    return FixpointResult(current, rows, last_round, rounds)
