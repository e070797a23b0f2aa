"""Lines and passages that recur across documents, found as log templates.

Lines are parsed along a tree of fixed depth: first the number of words, then two of
the outer words, or four in a long line.  In a leaf of the tree, each position has its most common word, and a
line belongs to the leaf's template if it has most of these words; the others are
variable fields, such as names.  A word with a digit is always one.  Sentences go through
the same tree, so that a passage is found wherever it stands in a line.  What recurs
stays in the first of its documents only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.corpus import bound
from linesman.sinks.files import staged

#: Lines of fewer words recur by coincidence, so more documents must have them.
SHORT, SHORT_DOCUMENTS = 5, 10
#: Words from which on a sentence, or a run of sentences, is a passage.
PASSAGE = 16

#: White space other than one blank between two words.
_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
#: A word with a digit.  Starts at a word's start only and never goes back.
_NUMBERED = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
#: The place between a sentence and the white space after it.
_SENTENCE = r"(?<=[.!?…])(?=[\x20\x09-\x0D])|(?<=[。！？])(?=.)"
#: A part's place in its document: the line times this, plus the part of the line.
_LINE = 1 << 31


def _mostly(fixed: Column, count: Column) -> Column:
    return fixed * 3 >= count * 2


def _parts(text: Column) -> Column:
    """The sentences of each line; joined, they give the line."""
    return F.transform(F.split(text, "\n"), lambda line: F.split(line, _SENTENCE))


def _units(text: Column) -> Column:
    """Each line as a whole and, if it has several, its sentences."""
    def line(content: Column, i: Column) -> Column:
        place = i.cast("long") * _LINE

        def unit(at: Column, whole: bool, sentence: Column, last: Column, words: Column) -> Column:
            return F.struct(at.alias("place"), F.lit(whole).alias("whole"), sentence.alias("sentence"),
                            last.alias("last"), words.alias("content"))
        return bound(F.split(content, _SENTENCE), lambda parts: F.concat(
            F.array(unit(place, True, F.size(parts) == 1, F.lit(True), content)),
            F.when(F.size(parts) > 1, F.transform(parts, lambda part, j: unit(
                place + j, False, F.lit(True), j == F.size(parts) - 1, part))).otherwise(F.array())))
    return F.flatten(F.transform(F.split(text, "\n"), line))


def _parsed(units: DataFrame) -> DataFrame:
    """``units`` with the number of words, a key of the content and its leaves.

    Numbers may differ between contents of one key if most of the words are none.
    """
    blanks = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    numbers = (F.length("masked") - F.length(F.replace("masked", F.lit("<*>"), F.lit("")))) / 3

    def outer(first: int, last: int) -> Column:
        return F.concat_ws(" ", F.substring_index("masked", " ", first), F.substring_index("masked", " ", -last))

    def leaves_of(n: int) -> Column:
        return F.array(*[F.xxhash64(F.lit(name), "count", words) for name, words in (
            ("head", outer(n, 0)), ("tail", outer(0, n)), ("ends", outer(n // 2, n // 2)))])
    leaves = F.when(F.col("count") < PASSAGE, leaves_of(2)).otherwise(leaves_of(4))
    templated = F.col("whole") | (F.col("count") >= PASSAGE)
    return (units.withColumn("plain", F.trim(F.regexp_replace("content", _SPACE, " ")))
            .withColumn("masked", F.when(F.col("plain").rlike("[0-9]"), F.regexp_replace(
                "plain", _NUMBERED, "<*>")).otherwise(F.col("plain")))
            .withColumn("count", blanks + 1)
            .select("document", "place", "whole", "sentence", "last", "count",
                    F.xxhash64(F.when(_mostly(F.col("count") - numbers, F.col("count")), F.col("masked"))
                               .otherwise(F.col("plain"))).alias("key"),
                    F.when(templated, leaves).alias("leaves"), F.when(templated, F.col("masked")).alias("masked")))


def _variable_templates(units: DataFrame) -> DataFrame:
    """``key`` and ``template`` of the contents that have most words of their leaf."""
    places = units.select("key", F.explode("leaves").alias("template"))
    shared = (places.groupBy("template").agg(F.min("key").alias("least"), F.max("key").alias("most"))
              .filter("least != most").select("template"))
    # The texts come last: only those in a shared leaf are then copied for each of their leaves.
    members = (places.join(shared, "template").groupBy("key")
               .agg(F.collect_set("template").alias("templates")))
    words = F.transform(F.split("masked", " "), lambda w: F.when(w == "<*>", 0).otherwise(F.hash(w)))
    members = staged(units.select("key", "masked").join(members, "key").groupBy("key")
                     .agg(F.first("masked").alias("masked"), F.first("templates").alias("templates"))
                     .select("key", "templates", words.alias("words")), "line-leaves").select(
                         "key", "words", F.explode("templates").alias("template"))
    common = (members.select("template", F.posexplode("words").alias("at", "word"))
              .groupBy("template", "at", "word").count()
              .groupBy("template", "at").agg(F.max(F.struct("count", "word")).alias("most"))
              # A word that only one of the contents has is no part of the template.
              .select("template", "at", F.when(F.col("most.count") > 1, F.col("most.word"))
                      .otherwise(0).alias("word"))
              .groupBy("template").agg(F.array_sort(F.collect_list(F.struct("at", "word")))["word"]
                                       .alias("common")))
    equal = F.size(F.filter(F.zip_with("words", "common", lambda a, b: (a == b) & (a != 0)), lambda x: x))
    return staged(members.join(common, "template").filter(_mostly(equal, F.size("words")))
                  .select("key", "template"), "line-templates")


def _repeats(units: DataFrame, template: str) -> DataFrame:
    """The units whose template an earlier document has."""
    recurring = (units.groupBy(template, "document").agg(F.max("count").alias("count"))
                 .groupBy(template).agg(F.min("document").alias("first"), F.count("*").alias("documents"),
                                        F.max("count").alias("longest"))
                 .filter((F.col("documents") >= SHORT_DOCUMENTS)
                         | ((F.col("documents") > 1) & (F.col("longest") >= SHORT)))
                 .select(template, "first"))
    return units.join(recurring, template).filter("document != first").select("document", "place", "whole")


def _passages(sentences: DataFrame) -> DataFrame:
    """The sentences in runs of at least ``PASSAGE`` words that earlier documents have."""
    recurring = (sentences.groupBy("key").agg(F.min("document").alias("first"), F.max("document").alias("last"))
                 .filter("first != last").select("key", "first"))
    order = Window.partitionBy("document").orderBy("place")
    line, part = F.shiftright("place", 31), F.col("place").bitwiseAND(F.lit(_LINE - 1))
    before = F.lag(F.struct("place", "last")).over(order)
    follows = (F.col("place") == F.col("before.place") + 1) | (
        F.col("before.last") & (part == 0) & (line == F.shiftright("before.place", 31) + 1))
    return (sentences.join(recurring, "key").filter("document != first").withColumn("before", before)
            .withColumn("run", F.sum(F.when(follows, 0).otherwise(1)).over(order))
            .withColumn("length", F.sum("count").over(Window.partitionBy("document", "run")))
            .filter(F.col("length") >= PASSAGE).select("document", "place", "whole"))


def _without(text: Column, lines: Column, parts: Column) -> Column:
    """The text without whole lines and single parts, given by their places."""
    def line(place: Column) -> Column:
        return F.shiftright(place, 31).cast("int")

    def joined(x: Column) -> Column:
        def piece(place: Column, n: Column) -> Column:
            part = place.bitwiseAND(F.lit(_LINE - 1)).cast("int")
            content = F.get(F.get(x["parts"], line(place)), part)
            starts = (n == 0) | (line(place) != line(F.get(x["kept"], n - 1)))
            return F.concat(F.when(starts & (n > 0), "\n").otherwise(""),
                            F.when(starts & (part > 0), F.ltrim(content)).otherwise(content))
        return F.array_join(F.transform(x["kept"], piece), "")

    def kept(all_parts: Column) -> Column:
        places = F.transform(all_parts, lambda _, i: i.cast("long") * _LINE)
        left = F.flatten(F.transform(F.array_except(places, lines), lambda at: F.transform(
            F.get(all_parts, line(at)), lambda _, j: at + j)))
        return bound(F.struct(all_parts.alias("parts"), F.array_except(left, parts).alias("kept")), joined)
    return bound(_parts(text), kept)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines and passages that an earlier document has.

    Returns all input rows and columns; ``text`` lacks what was dropped, and the new
    column ``dropped_lines`` counts the lines that went in whole or in part (it replaces
    one of that name).  The first document is the one with the smallest doc_id (null
    last).  What repeats only within one document stays, and so do lines without a letter
    or digit, which lay out the text.  Rows with equal id and text count as one document.
    A null text stays null, and a text in which nothing recurs is returned unchanged.
    """
    document = F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id",
                        F.xxhash64("text").alias("text_hash"))
    units = (docs.select(document.alias("document"), F.explode(_units(F.col("text"))).alias("unit"))
             .select("document", "unit.*").filter(F.col("content").rlike(r"[\p{L}\p{N}]")))
    parsed = staged(_parsed(units), "recurring-lines")
    templated = parsed.filter("leaves is not null")
    variable = templated.select("document", "place", "whole", "count", "key").join(
        _variable_templates(templated), "key")
    found = [_repeats(parsed.filter("whole"), "key"), _repeats(variable, "template"),
             _passages(parsed.filter("sentence"))]
    dropped = (reduce(DataFrame.unionAll, found).groupBy("document")
               .agg(F.collect_set(F.when(F.col("whole"), F.col("place"))).alias("lines"),
                    F.collect_set(F.when(~F.col("whole"), F.col("place"))).alias("parts"),
                    F.count_distinct(F.shiftright("place", 31)).alias("n"))
               .select(F.col("document.doc_id").alias("id"),
                       F.col("document.text_hash").alias("hash"), "lines", "parts", "n"))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                         F.xxhash64("text").alias("own_hash"))
    joined = packed.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id"))
                         & (F.col("own_hash") == F.col("hash")), "left")
    text = F.when(F.col("n").isNull(), F.col("row.text")).otherwise(
        _without(F.col("row.text"), F.col("lines"), F.col("parts")))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`")
          for c in docs.columns if c != "dropped_lines"],
        F.coalesce(F.col("n").cast("int"), F.lit(0)).alias("dropped_lines"))
