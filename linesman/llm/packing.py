"""Packing token sequences of fixed length by a configuration linear program.

A configuration is a set of piece lengths that fit into one sequence.  The program asks
for the fewest sequences whose configurations cover the histogram of piece lengths.  It
is solved by multiplicative weights: lengths that are covered lose value, and a knapsack
over the current values names the next configuration.  Its solution is rounded down to
whole sequences; what is left over is packed largest piece first, each sequence filled
up by the set of pieces that leaves the least room.

The histogram has one number for each length, so the plan has a bounded size however
many pieces there are.  Pieces find their places by their rank among those of equal
length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linesman.llm.corpus import ascii_words
from linesman.sinks.files import staged

#: Pieces of one length are ranked in so many sections apart.
SECTIONS = 1024
#: Words whose tokens a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Texts that are encoded together.
TOGETHER = 500
#: Words, one a line, that no normalisation changes but for their case.  Special tokens
#: start with <, so no word with that sign is among them.
_PLAIN = regex.compile("(?m)^[!-;=-~À-ÖØ-öø-ÿ]+$")
#: Stands between the ids of two words; no vocabulary is that large.
_NO_ID = b"\xff" * 4


class WordTokens:
    """Token ids of whole texts, by a tokenizer that drops white space.

    Its tokens never reach across white space, nor across the parts into which its own
    pattern splits a word.  So each part is encoded once, and each word is put together
    once and then looked up.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        rules = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(rf"\n|{rules[0]['pattern']['Regex']}")
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"\n": _NO_ID}

    def learn(self, words: set[bytes]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = words
        if not new:
            return
        texts = b"\n".join(new).decode()
        plain = _PLAIN.findall(texts)
        if plain:
            parts = self.split.findall("\n".join(plain).lower())
            for part in set(parts).difference(self.parts):
                form = part if part.isascii() else self.bytes.pre_tokenize_str(part)[0][0]
                self.parts[part] = np.array([t.id for t in self.model.tokenize(form)], "<u4").tobytes()
            encoded = b"".join([self.parts[p] for p in parts]).split(_NO_ID)
            self.known.update(zip([t.encode() for t in plain], encoded, strict=True))
        other = list(set(texts.split("\n")).difference(plain))
        for text, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[text.encode()] = np.array(found.ids, "<u4").tobytes()

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [ascii_words(t) for t in texts]
        self.learn(set().union(*split))
        return [b"".join([self.known[w] for w in words]) for words in split]


@lru_cache(maxsize=1)
def _tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def _cut(definition: str, length: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(definition)
        for batch in batches:
            found = []
            for at in range(0, len(batch), TOGETHER):
                some = batch.iloc[at:at + TOGETHER]
                for doc_id, ids in zip(some["doc_id"], tokens.ids(some["text"].tolist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start:start + 4 * length]
                        found.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            pieces = pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pieces.astype({"doc_id": "Int64"})
    return run


def _knapsack(lengths: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """How often to take each length for the largest value in ``size``; lengths ascend."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(int(lengths[0]), size + 1):
        gain = best[room - lengths[:fitting[room]]] + values[:fitting[room]]
        at = int(gain.argmax())
        best[room], choice[room] = gain[at], at
        if best[room - 1] > best[room]:
            best[room], choice[room] = best[room - 1], -1
    taken, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            taken[choice[room]] += 1
            room -= int(lengths[choice[room]])
    return taken


def _fractional(lengths: np.ndarray, counts: np.ndarray, size: int,
                rounds: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how many sequences get each, covering no length too often."""
    sequences = float(lengths @ counts) / size
    covered, chosen = np.zeros(len(lengths)), []
    for _ in range(rounds):
        worth = lengths * np.exp(-4.0 * covered / counts)
        taken = _knapsack(lengths, worth, size)
        used = taken > 0
        step = min(sequences / rounds, float((counts[used] / taken[used]).min()))
        covered += step * taken
        chosen.append((taken, step))
    scale = min(1.0, float((counts / np.maximum(covered, 1e-9)).min()))
    return [(taken, step * max(scale, 0.5)) for taken, step in chosen]


def _fill(lengths: list[int], left: dict[int, int], room: int) -> list[int]:
    """Pieces at hand (lengths descend) that leave the least of ``room`` empty."""
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        number, copies = min(left[length], room // length), 1
        while number > 0:
            copies = min(copies, number)
            more = (reached | reached << length * copies) & mask
            if more != reached:
                steps.append((length, copies, reached))
                reached = more
            number -= copies
            copies *= 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken += [length] * copies
            total -= length * copies
    return taken


def plan_sequences(histogram: dict[int, int], size: int,
                   rounds: int = 120) -> list[tuple[list[tuple[int, int]], int]]:
    """Configurations, as (length, number) pairs, and how many sequences have each.

    Every piece of the histogram gets exactly one place.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    plan = []

    def use(taken: dict[int, int], most: int) -> None:
        copies = min([most, *(left[length] // n for length, n in taken.items())])
        if copies > 0:
            plan.append((sorted(taken.items(), reverse=True), copies))
            for length, n in taken.items():
                left[length] -= copies * n

    if left.get(size):
        use({size: 1}, left[size])
    lengths = np.array(sorted(x for x, n in left.items() if n > 0), np.int64)
    if len(lengths):
        counts = np.array([left[int(x)] for x in lengths], np.int64)
        for taken, sequences in _fractional(lengths, counts, size, rounds):
            use({int(x): int(n) for x, n in zip(lengths, taken) if n}, int(sequences))
    order = sorted((x for x, n in left.items() if n > 0), reverse=True)
    while order:
        largest = order[0]
        left[largest] -= 1
        taken = {largest: 1}
        for length in _fill(order, left, size - largest):
            taken[length] = taken.get(length, 0) + 1
        left[largest] += 1
        use(taken, sum(left.values()))
        order = [x for x in order if left[x] > 0]
    return plan


class _Places:
    """Looks up (sequence, offset) by length and rank among the pieces of that length."""

    def __init__(self, plan: list[tuple[list[tuple[int, int]], int]]):
        rows, placed, sequence = [], {}, 0
        for taken, copies in plan:
            offset = 0
            for length, number in taken:
                rank = placed.get(length, 0)
                rows.append((self.key(length, rank), rank, number, sequence, offset))
                placed[length] = rank + number * copies
                offset += length * number
            sequence += copies
        self.rows = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    @staticmethod
    def key(length, rank):
        return length * (1 << 44) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, first, number, sequence, offset = self.rows
        at = np.searchsorted(keys, self.key(length, rank), side="right") - 1
        copy, place = np.divmod(rank - first[at], number[at])
        return sequence[at] + copy, offset[at] + place * length


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as possible.

    ``tokenizer`` is the file of a word-level BPE vocabulary that drops white space; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  A document is
    its ids and then ``end_id``; a null text is empty.  Only documents longer than
    ``size`` are cut.  Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``.  Rows that repeat a document are packed as often as they occur.
    Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = staged(docs.select("doc_id", "text").mapInPandas(
        _cut(definition, size, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "packing")
    pieces = pieces.withColumn("section", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                                 F.lit(SECTIONS)))
    counts = staged(pieces.groupBy("length", "section").agg(F.count("*").alias("pieces")), "packing")
    # One row for each length up to ``size``.
    histogram = {r["length"]: r["n"] for r in
                 counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    places = _Places(plan_sequences(histogram, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select("length", "section",
                           F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("length", "section").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("rank", F.row_number().over(own) - 1)
            .join(starts, ["length", "section"])
            .withColumn("place", place("length", F.col("earlier") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    "place.sequence_id", "place.offset"))
