"""Probability of texts under a probabilistic suffix tree.

A word is its first character and then symbols of two characters.  The next symbol is
predicted from the characters before it: those of its word so far and, for a word's first
one, the end of the word before.  A context stays in the tree only
if what follows it diverges enough from what follows its own suffix.  Its distribution is
blended with the suffix's, so nothing has a chance of 0, and a symbol is scored by the
longest of its contexts that is in the tree.

Texts are read once, in batches.  A batch becomes the list of its distinct words and of the
joints between words, and how often each text has them.  From then on, the work is done
once for each distinct word: the tree is learnt from all words of the corpus with their
counts, and each batch gets back a value for each of its own.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.corpus import ascii_words
from linesman.sinks.files import staged

#: Characters of a symbol, and of the longest context.
SYMBOL, DEPTH = 2, 6
#: Information, in nats for each symbol that follows it, that a context must add.
GAIN = 1.5
#: Tokens of a batch.
TOGETHER = 1_000_000
#: A batch's texts are one row; each of its words and joints is another, which has no ``docs``.
#: So memory doesn't depend on how many batches are read or written together.
BATCHES = "batch long, docs array<string>, pairs binary, times binary, at int, kind string, learnt long"
#: Words and joints that leave Python together.
SENT = 100_000
#: Stands for the end of a text.  No word has white space.
_END = "\n"


def _packed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers, byte by byte, which compresses well."""
    return zlib.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


class _Batch:
    """Texts as counts of words and joints."""

    def __init__(self, tail: int):
        self.tail = tail
        self.index: dict[bytes, int] = defaultdict(count().__next__)
        self.index[_END.encode()]
        self.docs, self.learn, self.tokens, self.size = [], [], [], 0

    def add(self, doc: str | None, text: str | None, learn: bool) -> None:
        words = ascii_words(text)
        ids = np.zeros(len(words) + 1, np.int64)
        ids[:-1] = np.fromiter(map(self.index.__getitem__, map(bytes.lower, words)), np.int64, len(words))
        self.docs.append(doc)
        self.learn.append(learn)
        self.tokens.append(ids)
        self.size += len(ids)

    def joints(self, words: list[str], ids: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """For each token, which end of the word before meets which first character."""
        tails, firsts = defaultdict(count().__next__), defaultdict(count().__next__)
        ends = np.array([tails[w[-self.tail:] if w != _END and self.tail else ""] for w in words])
        starts = np.array([firsts[w[0]] for w in words])
        met = np.concatenate([ends[:1], ends[ids[:-1]]]) * len(firsts) + starts[ids]
        distinct, at = np.unique(met, return_inverse=True)
        tails, firsts = list(tails), list(firsts)
        return at, [f"{tails[x // len(firsts)]} {firsts[x % len(firsts)]}" for x in distinct.tolist()]

    def rows(self, number: int) -> Iterator[pd.DataFrame]:
        words = [w.decode() for w in self.index]
        ids = np.concatenate(self.tokens)
        doc = np.repeat(np.arange(len(self.docs)), [len(t) for t in self.tokens])
        at, joints = self.joints(words, ids)
        keys = np.concatenate([doc << 32 | ids, doc << 32 | at + len(words)])
        pairs, times = np.unique(keys, return_counts=True)
        doc, kind = pairs >> 32, pairs & 0xFFFFFFFF
        learnt = np.bincount(kind, times * np.array(self.learn)[doc], len(words) + len(joints))
        yield pd.DataFrame([{"batch": number, "docs": self.docs, "pairs": _packed(np.diff(pairs, prepend=0)),
                             "times": _packed(times), "at": None, "kind": None, "learnt": None}])
        kinds = words + joints
        for start in range(0, len(kinds), SENT):
            some = kinds[start:start + SENT]
            yield pd.DataFrame({"batch": number, "docs": None, "pairs": None, "times": None,
                                "at": np.arange(start, start + len(some)), "kind": some,
                                "learnt": learnt[start:start + SENT].astype(np.int64)})


def _batches(tail: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        batch = _Batch(tail)
        for frame in frames:
            for doc, text, learn in zip(frame["doc"], frame["text"], frame["learn"]):
                batch.add(doc, text, learn)
                if batch.size >= TOGETHER:
                    yield from batch.rows(number)
                    number, batch = number + 1, _Batch(tail)
        if batch.size:
            yield from batch.rows(number)
    return run


def _symbols(kind: Column, depth: int) -> Column:
    """Each symbol that a word or joint predicts, after its context and a tab.

    A word predicts what follows its first character, with a blank at its end; a joint
    predicts its last character.
    """
    marked = F.concat(F.lit(" "), kind, F.lit(" "))

    def predicted(at: Column) -> Column:
        start = F.greatest(at - depth, F.lit(1))
        return F.concat(F.substring(marked, start, at - start), F.lit("\t"), F.substring(marked, at, F.lit(SYMBOL)))
    joint = F.concat(F.substring(kind, F.lit(1), F.length(kind) - 1), F.lit("\t"), F.right(kind, F.lit(1)))
    return F.when(kind == _END, F.array().cast("array<string>")).when(
        F.contains(kind, F.lit(" ")), F.array(joint)).otherwise(
        F.transform(F.sequence(F.lit(3), F.length(marked), F.lit(SYMBOL)), predicted))


def suffix_tree(grams: DataFrame, depth: int = DEPTH, gain: float = GAIN) -> DataFrame:
    """``gram`` and ``chance``: the probability of its symbol after its context.

    ``grams`` has each distinct ``gram``, a context of at most ``depth`` characters, a tab
    and a symbol, and how often it was ``seen`` in training, which may be 0.
    """
    lengths = range(0, depth + SYMBOL, SYMBOL)
    levels = {lengths[-1]: grams.select(F.split_part("gram", F.lit("\t"), F.lit(1)).alias("context"),
                                        F.split_part("gram", F.lit("\t"), F.lit(2)).alias("next"), "seen")}
    for d in lengths[-2::-1]:
        levels[d] = staged(levels[d + SYMBOL].groupBy(_suffix(d).alias("context"), "next")
                           .agg(F.sum("seen").alias("seen")), "text-model")
    every = Window.partitionBy("context")
    known = levels[0].withColumn("chance", (F.col("seen") + 1) / (
        F.sum("seen").over(every) + F.count("*").over(every) + 1)).drop("seen")
    for d in lengths[1:]:
        parent = known.select(F.col("context").alias("suffix"), F.col("next").alias("other"),
                              F.col("chance").alias("before"))
        level = levels[d].withColumn("up", _suffix(d - SYMBOL)).join(
            parent, (F.col("up") == F.col("suffix")) & (F.col("next") == F.col("other"))).select(
            "context", "next", "seen", "before")
        gained = F.when(F.col("seen") > 0, F.col("seen") * F.log(F.col("seen") / F.col("before")))
        level = (level.withColumn("total", F.sum("seen").over(every))
                 .withColumn("followers", F.sum(F.signum("seen")).over(every))
                 .withColumn("added", F.sum(gained).over(every) - F.col("total") * F.log("total")))
        # Shorter contexts were judged at their own length.
        kept = ((F.length("context") > d - SYMBOL) & (F.col("total") > 0)
                & (F.col("added") >= gain * F.col("followers")))
        blended = (F.col("seen") + F.col("followers") * F.col("before")) / (F.col("total") + F.col("followers"))
        known = staged(level.select("context", "next", F.when(kept, blended).otherwise(F.col("before"))
                                    .alias("chance")), "text-model")
    return known.select(F.concat("context", F.lit("\t"), "next").alias("gram"), "chance")


def _suffix(length: int) -> Column:
    return F.right("context", F.lit(length)) if length else F.lit("")


def _scored(total: int, distinct: int):
    """Sums the values of a batch's words and joints for each of its texts."""
    def run(batch: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        row, values = batch.iloc[0], values.sort_values("at")
        pairs, times = np.cumsum(_unpacked(row["pairs"])), _unpacked(row["times"])
        doc, kind = pairs >> 32, pairs & 0xFFFFFFFF
        word, seen = values["word"].to_numpy(bool), values["seen"].to_numpy(float)
        base = np.where(word, np.log10((seen + 1) / (total + distinct + 1)), 0.0)

        def summed(per_kind: np.ndarray) -> np.ndarray:
            return np.bincount(doc, times * per_kind[kind], len(row["docs"]))
        return pd.DataFrame({
            "doc": row["docs"], "n_tokens": summed(word).astype(np.int64),
            "n_known": summed(word & (seen > 0)).astype(np.int64), "train_tokens": total,
            "base_score": summed(base), "score": summed(values["value"].to_numpy(float))})
    return run


def score_texts(docs: DataFrame, learn: Column, depth: int = DEPTH, gain: float = GAIN) -> DataFrame:
    """The log10 probability of each whole text, by a model of those for which ``learn`` holds.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A-Z count as a-z.  A text is
    its words, parted by white space, and an end; a null text has no words.  Returns one
    row per input row: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that
    the learnt texts have), ``train_tokens`` (of all learnt texts), ``base_score`` (by the
    smoothed frequencies of whole words alone) and ``score``.  Without any text to learn
    from, all symbols are equally likely.
    """
    texts = docs.select(docs["doc_id"].cast("string").alias("doc"), docs["text"].alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    batches = staged(texts.mapInPandas(_batches(depth - 1), BATCHES), "text-model")
    kinds = batches.filter("kind is not null").select("batch", "at", "kind", "learnt")
    corpus = staged(kinds.groupBy("kind").agg(F.sum("learnt").alias("seen")), "text-model")
    is_word = ~F.contains(F.col("kind"), F.lit(" "))
    sums = corpus.filter(is_word & (F.col("seen") > 0)).agg(
        F.coalesce(F.sum("seen"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    symbols = corpus.select("kind", "seen", F.explode(_symbols(F.col("kind"), depth)).alias("gram"))
    grams = staged(symbols.groupBy("gram").agg(F.sum("seen").alias("seen")), "text-model")
    values = (symbols.drop("seen").join(suffix_tree(grams, depth, gain), "gram").groupBy("kind")
              .agg(F.sum(F.log10("chance")).alias("value")))
    values = staged(corpus.join(values, "kind", "left").select(
        "kind", "seen", is_word.alias("word"), F.coalesce("value", F.lit(0.0)).alias("value")), "text-model")
    answers = kinds.select(F.col("batch").alias("asked"), "at", "kind").join(values, "kind").drop("kind")
    found = batches.filter("kind is null").select("batch", "docs", "pairs", "times").groupBy("batch").cogroup(
        answers.groupBy("asked")).applyInPandas(
        _scored(sums["total"], sums["distinct"]),
        "doc string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return found.select(F.col("doc").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                        "n_tokens", "n_known", "train_tokens", "base_score", "score")
