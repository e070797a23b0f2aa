"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on everything the stage before it
kept.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesman.llm.corpus import documents
from linesman.llm.line_templates import drop_recurring_lines
from linesman.llm.mixing import mixed_documents
from linesman.llm.near_duplicates import drop_near_duplicates
from linesman.llm.packing import pack_documents
from linesman.llm.quality import good_documents
from linesman.sinks.files import staged
from linesman.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across documents from all but the first of them."""
    return drop_recurring_lines(docs).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each piece of a document its place in a training sequence."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("recurring lines", drop_lines), ("near-duplicates", drop_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, folder)
