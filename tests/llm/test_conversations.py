"""Conversation repair against a search through all repairs.  The turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from linesman.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string, letter int"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
TEXTS = ["Fine.", "Fine too! ", "cut off", "Also cut off\n", "", " \t", None]


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen
                     else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Every repair by state, as (cost, audit, lines); keeps the least of each state."""
    def better(table, state, entry):
        if state not in table or entry[:2] < table[state][:2]:
            table[state] = entry

    def with_inserts(table):
        for _ in range(3):
            for state, (cost, audit, lines) in list(table.items()):
                role = "assistant" if state == "u" else "user"
                better(table, role[0], (cost + 2, audit + "I", lines + [role + ":"]))
        return table

    table = {"": (0, "", [])}
    for (role, text), fault in zip(rows, faults(rows)):
        new = {}
        for state, (cost, audit, lines) in with_inserts(table).items():
            better(new, state, (cost + 3, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            if role and state + role[0] in ("s", "u", "su", "ua", "au"):
                better(new, role[0], (cost + extra, audit + "K", lines + [f"{role}:{text}"]))
            other = "assistant" if state == "u" else "user"
            better(new, other[0], (cost + 2 + extra, audit + "R", lines + [f"{other}:{text}"]))
        table = new
    return min(v for k, v in with_inserts(table).items() if k in ("", "a"))


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append((r[1], r[2] or "", r[3] or ""))
    found = {}
    for conversation, own in groups.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns = [r[0] for r in own if r[0] is not None]
        own = [r[1:] for r in own]
        wrong, (cost, audit, lines) = faults(own), cheapest(own)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        found[conversation] = (gaps, *[wrong.count(x) for x in ("blank", "duplicate", "truncated")],
                               illegal, cost, audit, digest)
    return found


def repaired(spark, rows, **sizes):
    turns = spark.createDataFrame([(*r, "p", "e", 1) for r in rows], SCHEMA)
    fixed, reports = conversations.repair_conversations(turns, **sizes)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(fixed).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return {r.conv_id: (*[r[c] for c in columns], digests.get(r.conv_id)) for r in reports.collect()}


@pytest.mark.parametrize("chunk,span", [(4096, 256), (2, 2)])
def test_repairs_are_the_cheapest(spark, chunk, span):
    rng, rows = random.Random(4), []
    for conversation in [*range(60), None, 2**60 + 1]:
        for _ in range(rng.randrange(1, 12)):
            text = rng.choice(TEXTS)
            text = text and (text if rng.random() < 0.3 else f"{rng.randrange(99)} {text}")
            rows.append((conversation, rng.choice([None, *range(9)]), rng.choice(ROLES), text))
    rows += [(77, i, None, f"No role {i}.") for i in range(21)] + [(77, 21, "assistant", "x" * 1_000_000)]
    rows += [(78, i % 2, "user", "Again and again.") for i in range(15)] + [(79, 4, "user", "")]
    assert repaired(spark, rows, chunk=chunk, span=span) == expected(rows)


def test_no_turns(spark):
    assert repaired(spark, []) == {}
