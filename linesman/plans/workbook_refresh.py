"""The refresh straight from a folder of Excel workbooks.

All workbooks are one delivery.  They are decoded and typed once and stored; the five
sheets, combined over all workbooks, then go through the same refresh as typed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.operators.dedup import ORDER_COLUMN
from linesman.plans import football as fb
from linesman.plans import refresh
from linesman.sinks.files import overwrite_parquet, staged
from linesman.sources import workbooks
from linesman.sources.tables import FootballInputs

#: Columns of each sheet that the cleaning and the player view use.
SHEET_COLUMNS = {sheet: [*names, *(workbooks.OPTIONAL if sheet == fb.PLAYER_STATS else ())]
                 for sheet, names in workbooks.REQUIRED.items()}


def combined_sheets(rows: DataFrame) -> FootballInputs:
    """The five tables over all workbooks, from their typed rows.

    Source order is the workbook's name, then the row number.  The pair itself is the
    order column, so no table has to be sorted and numbered as a whole.
    """
    order = F.struct("SourceFile", "RowNumber").alias(ORDER_COLUMN)

    def sheet(name: str) -> DataFrame:
        return rows.filter(F.col("SheetName") == name).select(*SHEET_COLUMNS[name], order)

    # The cleaning reads contract ends as text, as typed tables deliver them.
    players = sheet(fb.PLAYERS).withColumn("ContractUntil", F.col("ContractUntil").cast("string"))
    return FootballInputs(teams=sheet(fb.TEAMS), players=players, matches=sheet(fb.MATCHES),
                          stats=sheet(fb.PLAYER_STATS), transfers=sheet(fb.PLAYER_TRANSFERS))


@dataclass(frozen=True)
class WorkbookRefresh:
    """What a refresh from workbooks did; ``rejected`` has ``SourceFile`` and ``reason``."""

    report: refresh.RefreshReport
    rejected: DataFrame


def refresh_from_workbooks(spark: SparkSession, folder: str, layout: refresh.RefreshLayout, run_id: str,
                           as_of: str | None = None, history: DataFrame | None = None) -> WorkbookRefresh:
    """Extract, clean, load and publish all workbooks below ``folder``.

    A workbook with an unreadable contract end is left out whole and listed, with the
    reason, in ``<root>/rejected_workbooks/<run_id>``.  The others replace the five named tables, the
    run's issues are appended to the issue log, and the player view is published over the
    tables.  If every workbook is rejected, the tables are emptied.  Running it again gives
    the same tables.  ``as_of`` is the run's clock and the view's; by default, the time of
    the run and of each query.
    """
    sheet_rows = staged(workbooks.read_workbooks(spark, folder), "workbooks")
    accepted, rejected = workbooks.extract(sheet_rows)
    listed = overwrite_parquet(rejected, f"{layout.root}/rejected_workbooks/{run_id}")
    inputs = combined_sheets(staged(accepted, "workbooks"))
    report = refresh.run_refresh(spark, fb.stage(inputs, as_of), layout, run_id, history, view_clock=as_of)
    return WorkbookRefresh(report, spark.read.schema(rejected.schema).parquet(listed))
