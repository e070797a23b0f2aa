"""Merge deliveries into a keyed Parquet target, in place.

The target is laid out in buckets of its key.  A delivery reads and replaces only the
buckets that its keys fall into, so a small one costs little, however large the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.plans.transfers import merge_by_key
from linesman.sinks.files import overwrite_partitions, staged

BUCKET = "key_bucket"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def create_keyed(df: DataFrame, path: str, key: str, buckets: int = 256) -> None:
    """Write a new target that :func:`merge_into` can change."""
    (df.withColumn(BUCKET, _bucket(key, buckets)).repartition(BUCKET)
     .write.partitionBy(BUCKET).parquet(path))


def merge_into(spark: SparkSession, path: str, delivery: DataFrame, key: str,
               order_by: str = "_row", buckets: int = 256) -> DataFrame:
    """Upsert ``delivery`` into the target at ``path`` and return the target with actions.

    ``buckets`` is the number that the target was created with.  The merged rows are
    stored before any bucket is replaced, so the rewrite never reads the files it replaces.
    Merging the same delivery twice gives the same target.
    """
    delivery = staged(delivery, "deliveries")
    touched = [r[0] for r in delivery.select(_bucket(key, buckets)).distinct().collect()]  # at most ``buckets``
    target = spark.read.parquet(path)
    inside = F.col(BUCKET).isin(touched)
    merged = staged(merge_by_key(target.filter(inside).drop(BUCKET), delivery, key, order_by), "deliveries")
    rest = target.filter(~inside).drop(BUCKET).withColumn("action", F.lit("unchanged"))
    overwrite_partitions(merged.drop("action").withColumn(BUCKET, _bucket(key, buckets)).repartition(BUCKET),
                         path, BUCKET)
    return merged.unionByName(rest)
