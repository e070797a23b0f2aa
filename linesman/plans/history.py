"""Analyses of the issue log kept by earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesman.sources.tables import QUALITY_ERRORS, read_table

# The affected-row count is the whole number that starts each description.
LEADING_COUNT = r"^([0-9]+) "


def history_trend(log: DataFrame) -> DataFrame:
    """Per day, table and issue type: entries, affected rows and distinct texts."""
    count = F.regexp_extract("ErrorDescription", LEADING_COUNT, 1)
    return (log.groupBy(F.to_date("ErrorDateTime").alias("run_date"), "TableName", "ErrorType")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum(F.when(count != "", count.cast("long"))).alias("affected_rows"),
                 F.count_distinct("ErrorDescription").alias("distinct_descriptions")))


def mark_repeats(log: DataFrame) -> DataFrame:
    """Mark entries that re-log an issue already logged under a smaller ErrorID.

    Only running window frames are used (row number and first value), so a
    partition is streamed in ErrorID order and never held in memory whole.
    """
    w = (Window.partitionBy("TableName", "ErrorType", "ErrorDescription").orderBy("ErrorID")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    occurrence = F.row_number().over(w)
    return log.select(
        "ErrorID",
        F.first("ErrorID").over(w).alias("first_error_id"),
        occurrence.cast("int").alias("occurrence"),
        (occurrence > 1).alias("is_repeat"),
        F.first("ErrorDateTime").over(w).alias("first_logged_at"))


def issue_history_trend(spark: SparkSession, source: str) -> DataFrame:
    """Daily entries and affected rows of the issue log per table and issue type."""
    return history_trend(read_table(spark, source, QUALITY_ERRORS))


def issue_log_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Issue-log rows that re-log an issue logged before under a smaller ErrorID."""
    return mark_repeats(read_table(spark, source, QUALITY_ERRORS))


def latest_run(log: DataFrame) -> DataFrame:
    """Affected rows per table and issue type in the last run, next to the run before it.

    A run is a day's entries.  A repeated run of one process logs all of that process's
    earlier issues again before its own: where a run has more entries than the one before
    it and begins with exactly those, only the rest is its own.  A type that a run did not
    log counts 0; a text that starts with no number counts as null.
    """
    runs = log.select(F.to_date("ErrorDateTime").alias("run"), "ErrorID", "TableName", "ErrorType",
                      "ErrorDescription")
    # One row per day of the log; the last run's own part depends on the two before it.
    days = runs.groupBy("run").count().orderBy(F.desc("run")).limit(3)
    age = F.row_number().over(Window.orderBy(F.desc("run"))) - 1
    runs = runs.join(days.select("run", "count", age.alias("age")), "run")
    runs = runs.withColumn("place", F.row_number().over(Window.partitionBy("run").orderBy("ErrorID")))
    text = ("TableName", "ErrorType", "ErrorDescription")
    earlier = runs.select((F.col("age") - 1).alias("age"), "place", F.struct(*text).alias("entry"),
                          F.col("count").alias("earlier_count"))
    again = (runs.join(earlier, ["age", "place"]).filter(F.struct(*text) == F.col("entry"))
             .groupBy("age").agg(F.count("*").alias("same"), F.first("earlier_count").alias("earlier_count"),
                                 F.first("count").alias("count"))
             .filter("same = earlier_count and count > earlier_count").select("age", "same"))
    own = (runs.join(again, "age", "left").filter("age < 2 and place > coalesce(same, 0)")
           .groupBy("TableName", "ErrorType", "age").agg(F.max_by("ErrorDescription", "ErrorID").alias("last")))
    number = F.split_part("last", F.lit(" "), F.lit(1))
    number = F.when(F.contains("last", F.lit(" ")) & number.rlike(r"^[0-9]+\z"), number.try_cast("long"))
    found = own.groupBy("TableName", "ErrorType").agg(*[
        F.max(F.when(F.col("age") == i, F.struct(number.alias("rows")))).alias(name)
        for i, name in enumerate(("latest", "previous"))])
    latest, previous = ([r["run"] for r in days.collect()] + [None, None])[:2]  # at most three days

    def rows(run: str) -> Column:
        return F.when(F.col(run).isNull(), F.lit(0).cast("long")).otherwise(F.col(run)["rows"])
    return (found.select(
        "TableName", "ErrorType", F.lit(latest).cast("date").alias("latest_run"),
        F.lit(previous).cast("date").alias("previous_run"), rows("latest").alias("latest_rows"),
        F.when(F.lit(previous is not None), rows("previous")).alias("previous_rows"))
        .withColumn("change", F.col("latest_rows") - F.col("previous_rows")))


def issue_log_latest_run(spark: SparkSession, source: str) -> DataFrame:
    """Whether each problem grew from the run before the latest one in the issue log."""
    return latest_run(read_table(spark, source, QUALITY_ERRORS))
