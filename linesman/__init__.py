"""linesman: a Spark-native data-quality and reporting engine for related tables.

The library cleans a set of related tables (keep-first deduplication, row rules
that report, repair or drop, foreign-key enforcement), records the issues it
finds in an append-only log, refreshes target tables with row-count
reconciliation and publishes denormalized reporting views.  The football
dataset (teams, players, matches, player statistics and transfers) is the
worked configuration, in :mod:`linesman.plans.football`.

Everything is expressed with DataFrame operations so that Catalyst can push
filters and projections into the scans and Spark can partition the work;
Python runs on executors only where a workbook has to be decoded.
"""

__version__ = "0.1.0"
