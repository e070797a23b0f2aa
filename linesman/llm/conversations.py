"""Repair of damaged conversations by the cheapest edits (a parallel Viterbi search).

A sound conversation is an optional system turn and then user and assistant turns in
alternation.  Turns are kept, given another role or deleted, and empty ones inserted.  The
cost of the best way to finish from each state, seen from the end backwards, is a vector;
only the differences within it decide which edits are best.

A conversation may be longer than a task can hold, so it is cut into chunks.  Each starts
from a speculative vector, as if the conversation ended there.  Where the next chunk turns
out to begin with another vector, a fix-up pass runs the chunk again, until all vectors
that meet differ only by a constant.  The edits are then traced forwards along these costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesman.llm.places import numbered
from linesman.sinks.files import staged

#: White space, as the blanks at a text's end.
SPACES = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that a new user or assistant turn leads to.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Costs to finish at the end of a conversation: complete the pair that is open.
_END = (0, 2 * INSERT, INSERT, 0)
#: A turn is one letter: its role (system, user, assistant, other) and its fault.
_ROLES, _FAULTS = "sua", ("fine", "truncated", "blank", "duplicate")
#: Steps: keep, delete, insert a user or assistant turn, make it a user's or assistant's.
_AUDIT = ("1234", "IIRR")


def _options(letter: str, state: int, after: tuple[int, ...]) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit that takes in a turn."""
    role, fault = divmod(ord(letter) - ord("A"), 4)
    found = {"D": (DELETE + after[state], state)}
    if fault < 2:
        extra, new = TRUNCATED if fault else 0, _NEXT[state]
        kept = {0: _SYSTEM if state == _START else None, 1: _USER if new == _USER else None,
                2: _ASSISTANT if new == _ASSISTANT else None}.get(role)
        if kept is not None:
            found["K"] = (extra + after[kept], kept)
        found["R"] = (REROLE + extra + after[new], new)
    return found


@lru_cache(maxsize=100_000)
def _before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from before a turn."""
    costs = [min(c for c, _ in _options(letter, s, after).values()) for s in range(4)]
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _apart(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The vector without its constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=100_000)
def _steps(letter: str, after: tuple[int, ...]) -> tuple[tuple[str, int], ...]:
    """From each state, the edits up to and with a turn, and the state they lead to."""
    best, found = _before(letter, after), []
    for state in range(4):
        edits = ""
        while True:
            options = _options(letter, state, after)
            if options["D"][0] == best[state]:
                edits += "D"
            elif INSERT + best[_NEXT[state]] == best[state]:
                state = _NEXT[state]
                edits += "1" if state == _USER else "2"
                continue
            elif options.get("K", (None,))[0] == best[state]:
                edits, state = edits + "K", options["K"][1]
            else:
                state = options["R"][1]
                edits += "3" if state == _USER else "4"
            break
        found.append((edits, state))
    return tuple(found)


def _vectors(letters: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs after each turn and, last, before the first one; from the end backwards."""
    vectors = [end]
    for letter in reversed(letters):
        vectors.append(_apart(_before(letter, vectors[-1])))
    return vectors


def _begin(letters: str, end: tuple[int, ...]) -> tuple[int, ...]:
    for letter in reversed(letters):
        end = _apart(_before(letter, end))
    return end


def _trace(letters: str, end: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The edits for each turn, and those after the last one."""
    after = _vectors(letters, end)[-2::-1] if letters else []
    steps = []
    for letter, costs in zip(letters, after):
        edits, state = _steps(letter, costs)[state]
        steps.append(edits)
    if last:
        steps.append({_START: "", _SYSTEM: "12", _USER: "2", _ASSISTANT: ""}[state])
    return steps, state


def _rerun(rows: pd.DataFrame) -> pd.DataFrame:
    """Chunks of one conversation with the vectors that their followers begin with."""
    rows = rows.sort_values("chunk", ascending=False)
    ends, begins, following = [], [], None
    for letters, end, begin, given in zip(rows["letters"], rows["end"], rows["begin"], rows["following"]):
        end, begin = tuple(end), tuple(begin)
        wanted = following or (end if given is None else tuple(given))
        if wanted != end:
            end, begin = wanted, _begin(letters, wanted)
        ends.append(list(end))
        begins.append(list(begin))
        following = begin
    return rows[["conversation", "chunk", "letters", "last"]].assign(end=ends, begin=begins)


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """The state in which each chunk of a conversation starts."""
    rows, state, states = rows.sort_values("chunk"), _START, []
    for leads_to in rows["leads_to"]:
        states.append(state)
        state = int(leads_to[state])
    return rows[["conversation", "chunk"]].assign(state=states)


def _settled(chunks: DataFrame, span: int) -> DataFrame:
    """``chunks`` of long conversations with their ``end`` vector and first ``state``."""
    begin = F.pandas_udf(lambda letters, end: pd.Series(
        [list(_begin(x, tuple(e))) for x, e in zip(letters, end)]), "array<int>")
    end = F.array(*[F.lit(c) for c in _END])
    schema = "conversation string, chunk long, letters string, last boolean, end array<int>, begin array<int>"
    chunks = staged(chunks.withColumn("end", end).withColumn("begin", begin("letters", "end")), "conversations")
    order = Window.partitionBy("conversation").orderBy("chunk")
    while True:
        met = staged(chunks.withColumn("following", F.lead("begin").over(order))
                     .withColumn("span", F.floor(F.col("chunk") / span)), "conversations")
        stale = met.filter("following != end").select("conversation", "span").distinct()
        if not stale.limit(1).count():
            break
        again = met.join(stale, ["conversation", "span"], "left_semi")
        rest = met.join(stale, ["conversation", "span"], "left_anti")
        chunks = staged(again.groupBy("conversation", "span").applyInPandas(_rerun, schema)
                        .unionByName(rest.select(*chunks.columns)), "conversations")
    leads = F.pandas_udf(lambda letters, end: pd.Series(
        [[_trace(x, tuple(e), s, False)[1] for s in range(4)] for x, e in zip(letters, end)]), "array<int>")
    states = (chunks.select("conversation", "chunk", leads("letters", "end").alias("leads_to"))
              .groupBy("conversation").applyInPandas(_follow, "conversation string, chunk long, state int"))
    return chunks.drop("begin").join(states, ["conversation", "chunk"])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation and their fault."""
    def text(name: str) -> Column:
        return F.coalesce(turns[name].cast("string"), F.lit(""))
    own = turns.select(
        F.coalesce(F.concat(F.lit("="), turns["conv_id"].cast("string")), F.lit("")).alias("conversation"),
        turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"), text("role").alias("role"),
        text("text").alias("text"))
    own = numbered(staged(own, "conversations"), "conversation", ["turn", "role", "text"])
    own = staged(own.withColumn("same", F.sha2(F.concat("role", F.lit("\n"), "text"), 256)), "conversations")
    repeated = (own.groupBy("conversation", "same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    fault = (F.when(last == "", 2).when(F.col("place") > F.col("first"), 3)
             .when(~last.isin(".", "!", "?"), 1).otherwise(0))
    role = F.position(F.substring("role", 1, 1), F.lit(_ROLES)) - 1
    role = F.when((F.col("role") == "") | (role < 0), len(_ROLES)).otherwise(role)
    return (own.join(repeated, ["conversation", "same"], "left")
            .withColumn("letter", F.char(F.lit(ord("A")) + role * 4 + fault)).drop("same", "first"))


def repair_conversations(turns: DataFrame, chunk: int = 4096, span: int = 256) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and what was wrong with each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Its order is by ``turn``, nulls first, then role and text.  A null role or text is
    empty; null is a conversation of its own.  A turn is blank, or a duplicate of an earlier
    one, or truncated (its last sign ends no sentence); the first that applies counts.

    Keeping a turn costs nothing, another role 2, a deletion 3 and an inserted turn 2; a
    truncated turn that stays costs 1.  Blank and duplicate turns must go.  Among the
    cheapest repairs, the one whose edits come first in the alphabet is taken.

    The first table has a row for each turn that the repaired conversation has: ``conv_id``,
    ``place`` and ``part`` (its order), ``edit`` (K kept, R other role, I inserted),
    ``role`` and ``text``.  The second has a row for each conversation: ``conv_id``,
    ``gaps`` (turn numbers that are missing), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns and of ``illegal`` neighbours, ``cost`` and ``audit``, all edits in
    order (D deleted).  An empty table gives two empty ones.
    """
    rows = staged(_ordered_turns(turns), "conversations")
    # The last turn of a chunk is also at the head of the next one, as its neighbour.
    at = F.floor(F.col("place") / chunk)
    ends_chunk = (F.col("place") % chunk == chunk - 1) & (F.col("place") + 1 < F.col("members"))
    chunks = (rows.select("conversation", "place", "members", "letter", F.explode(
        F.when(ends_chunk, F.array(at, at + 1)).otherwise(F.array(at))).alias("chunk"))
        .groupBy("conversation", "chunk").agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("place", "letter")))["letter"], "").alias("letters"),
            F.max("members").alias("members")))
    chunks = staged(chunks.select(
        "conversation", "chunk", F.when(F.col("chunk") > 0, F.substring("letters", 1, 1)).otherwise("")
        .alias("neighbour"), F.when(F.col("chunk") > 0, F.expr("substring(letters, 2)"))
        .otherwise(F.col("letters")).alias("letters"),
        ((F.col("chunk") + 1) * chunk >= F.col("members")).alias("last"),
        (F.col("members") > chunk).alias("long")), "conversations")
    neighbours = chunks.select("conversation", "chunk", "neighbour")
    short = chunks.filter("not long").select(
        "conversation", "chunk", "letters", "last", F.array(*[F.lit(c) for c in _END]).alias("end"),
        F.lit(_START).alias("state"))
    whole = chunks.filter("long").select("conversation", "chunk", "letters", "last")
    if whole.limit(1).count():
        short = short.unionByName(_settled(whole, span))

    @F.pandas_udf("array<string>")
    def traced(letters: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([_trace(x, tuple(e), s, z)[0] for x, e, s, z in zip(letters, end, state, last)])

    edited = staged(short.withColumn("steps", traced("letters", "end", "state", "last"))
                    .join(neighbours, ["conversation", "chunk"]), "conversations")
    return _repaired(rows, edited, chunk), _reports(rows, edited)


def _repaired(rows: DataFrame, edited: DataFrame, chunk: int) -> DataFrame:
    steps = edited.select("conversation", "chunk", F.posexplode("steps").alias("at", "step")).select(
        F.col("conversation").alias("own"), (F.col("chunk") * chunk + F.col("at")).alias("step_place"), "step")
    ids = rows.filter("place = 0").select(F.col("conversation").alias("of"), F.col("conv_id").alias("id"))
    made = (steps.filter("step not in ('', 'D')")
            .join(rows, (F.col("own") == F.col("conversation")) & (F.col("step_place") == F.col("place")), "left")
            .select("own", F.col("step_place").alias("place"), "role", "text",
                    F.posexplode(F.split("step", "")).alias("part", "edit"))
            .filter("edit not in ('', 'D')"))
    new = F.col("edit").isin("1", "2")
    role = F.when(F.col("edit").isin("1", "3"), "user").when(F.col("edit").isin("2", "4"), "assistant")
    return made.join(ids, F.col("own") == F.col("of")).select(
        F.col("id").alias("conv_id"), "place", "part", F.translate("edit", *_AUDIT).alias("edit"),
        F.coalesce(role, "role").alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"))


def _reports(rows: DataFrame, edited: DataFrame) -> DataFrame:
    def count(text: Column, *signs: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, "".join(signs), ""))).cast("long")

    def fault(name: str) -> list[str]:
        return [chr(ord("A") + 4 * role + _FAULTS.index(name)) for role in range(4)]

    letters, edits = F.col("letters"), F.array_join("steps", "")
    roles = F.translate(F.concat("neighbour", "letters"), "ABCDEFGHIJKLMNOP", "ssssuuuuaaaa????")
    legal = sum((F.regexp_count(roles, F.lit(f"{a}(?={b})")) for a, b in ("su", "ua", "au")), F.lit(0))
    # A truncated turn costs extra unless its own step deletes it.
    stays = F.size(F.filter(F.zip_with(F.split("letters", ""), "steps", lambda letter, step: letter.isin(
        *fault("truncated")) & ~step.endswith("D")), lambda x: x))
    parts = edited.select(
        "conversation", "chunk", F.translate(edits, *_AUDIT).alias("audit"),
        *[count(letters, *fault(name)).alias(name) for name in ("blank", "duplicate", "truncated")],
        (F.greatest(F.length(roles) - 1, F.lit(0)) - legal).alias("illegal"),
        (DELETE * count(edits, "D") + INSERT * count(edits, "1", "2") + REROLE * count(edits, "3", "4")
         + TRUNCATED * stays).alias("cost"))
    sums = parts.groupBy("conversation").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit"))
    gaps = rows.groupBy("conversation").agg(
        F.any_value("conv_id").alias("conv_id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
        .cast("long").alias("gaps"))
    return gaps.join(sums, "conversation").drop("conversation")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    own, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch["conversation"], batch["line"]):
            if digest is not None and conversation == own:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((own, digest.hexdigest()))
                own, digest = conversation, sha256()
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conversation", "sha256"])
    if digest is not None:
        yield pd.DataFrame([(own, digest.hexdigest())], columns=["conversation", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of a conversation's ``role:text`` lines.

    A digest takes its input in order, so one task reads all turns of a conversation; they
    pass by one batch at a time.  Conversations without a turn have no row.
    """
    kind = repaired.schema["conv_id"].dataType
    lines = repaired.select(F.col("conv_id").cast("string").alias("conversation"), "place", "part",
                            F.concat("role", F.lit(":"), "text").alias("line"))
    found = (lines.repartition("conversation").sortWithinPartitions("conversation", "place", "part")
             .select("conversation", "line").mapInPandas(_digests, "conversation string, sha256 string"))
    return found.select(F.col("conversation").cast(kind).alias("conv_id"), "sha256")
