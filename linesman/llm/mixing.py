"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's virtual
finish time is the number of words its source has sent up to its end, divided by
the source's target, so at any moment all sources have reached the same share of
their targets.  The mix is the documents in order of that time, cut where the
total budget is spent.  A source whose target exceeds its size goes through its
queue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.corpus import WORD
from linesman.sinks.files import staged

#: Each queue is cut into 2 ** SECTIONS pieces of random documents, which are summed
#: apart, so that no task holds a whole source.
SECTIONS = 12
_BINS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...], growth: float,
                   repeats: int) -> DataFrame:
    """Words to take from each source: the budget shared by weight, up to a limit.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order, null
    last, take the weights in turn.  A target stops at ``repeats`` times the source's
    size, and the excess goes to the others by weight.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limit = F.col("source_size") * float(repeats)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    # Sources reach their limits in the order of limit / weight.  The share per unit of
    # weight rises with each source that does, and falls if one too many is counted.
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    every = Window.partitionBy()

    def others(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0.0))

    left = F.sum("source_size").over(every) * growth - others("limit")
    rest = F.sum("weight").over(every) - others("weight")
    return (ranked.withColumn("share", left / rest)
            .withColumn("target", F.least("limit", F.max("share").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def _last_time(times: DataFrame, budget: float) -> float:
    """The latest ``time`` up to which the summed ``size`` stays within ``budget``.

    Narrows the range by histograms of a fixed number of bins.
    """
    low, high = 0.0, times.agg(F.max("time")).first()[0]
    if high is None:
        return 0.0
    spent = 0
    while True:
        width = (high - low) / _BINS
        if width <= 1e-12 * max(high, 1.0):
            return low
        inside = times.filter((F.col("time") > low) & (F.col("time") <= high))
        place = F.least(F.floor((F.col("time") - low) / width), F.lit(_BINS - 1))
        bins = (inside.groupBy(place.alias("bin"))
                .agg(F.sum("size").alias("size"), F.max("time").alias("last"),
                     F.min("time").alias("first")).orderBy("bin").collect())
        for b in bins:
            if spent + b["size"] > budget:
                if b["first"] == b["last"]:
                    return low
                high = b["last"]
                break
            spent += b["size"]
            low = b["last"]
        else:
            return high


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), growth: float = 1.5,
                repeats: int = 2, seed: int = 0) -> DataFrame:
    """Plan which documents the mix takes, and how often.

    Returns one row per input row: ``row`` (the document's columns as a struct),
    ``size`` (words), ``source_size``, ``target`` (words to take from its source),
    ``times`` (one virtual finish time for each time the mix takes the document) and
    ``taken`` (words taken).  A null text has no words; null is a source of its own.
    The order within a source depends only on the document and ``seed``, so reruns
    agree; rows that are equal in id and size may stand for each other.
    """
    own = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      docs["source"].alias("source"), docs["doc_id"].alias("doc_id"),
                      F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0))
                      .cast("long").alias("size"))
    own = own.withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed)))
    own = own.withColumn("section", F.shiftrightunsigned("draw", 64 - SECTIONS))
    # A few numbers for each source and section, whatever the number of documents.
    sums = staged(own.groupBy("source", "section").agg(F.sum("size").alias("section_size")),
                  "mixing")
    targets = source_targets(sums.groupBy("source").agg(F.sum("section_size").alias("source_size")),
                             weights, growth, repeats)
    earlier = Window.partitionBy("source").orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sums.select("source", "section",
                         F.coalesce(F.sum("section_size").over(earlier), F.lit(0)).alias("start"))
    starts = staged(_same(starts, targets, "source"), "mixing")

    def finished(rows: DataFrame) -> DataFrame:
        queue = Window.partitionBy("source", "section").orderBy("draw", "doc_id", "size").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        sent = rows.withColumn("sent", F.sum("size").over(queue))
        return (_same(sent, starts, "source", "section")
                .withColumn("all_times", F.transform(
                    F.sequence(F.lit(0), F.lit(repeats - 1)),
                    lambda i: _ratio(F.col("start") + F.col("sent") + i * F.col("source_size"),
                                     F.col("target")))))

    times = staged(finished(own.drop("row")).select("size", F.explode("all_times").alias("time"))
                   .filter("size > 0"), "mixing")
    total = sums.agg(F.sum("section_size")).first()[0] or 0
    last = _last_time(times, total * growth)
    return (finished(own)
            .withColumn("times", F.filter("all_times", lambda t: t <= last))
            .select("row", "size", "source_size", "target", "times",
                    (F.col("size") * F.size("times")).alias("taken")))


def _ratio(words: Column, target: Column) -> Column:
    return F.when(target > 0, words / target).otherwise(F.lit(0.0))


def _same(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys in which null equals null."""
    other = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    on = [left[k].eqNullSafe(other[f"{k}_"]) for k in keys]
    return left.join(other, on).drop(*[f"{k}_" for k in keys])


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), growth: float = 1.5,
                    repeats: int = 2, seed: int = 0) -> DataFrame:
    """The mix itself: documents, repeated as often as taken, in mixing order.

    A document without words adds nothing to a mix and is left out.
    """
    taken = mix_sources(docs, weights, growth, repeats, seed).filter("size > 0")
    ordered = (taken.select("row", F.explode("times").alias("time"))
               .orderBy("time", "row.doc_id"))
    return ordered.select("row.*")
