"""Personal data found by labelers that vote, without a hand-labelled example.

Strict patterns and looser ones propose spans.  Three labelers judge each: the format
(checksums and ranges), a gazetteer of known endings and prefixes, and the words right
before the span.  Expectation-maximisation estimates how reliable each labeler is from how
often they agree over the whole corpus, and a logistic span classifier is trained on the
resulting probabilities.  A span of a strict pattern that passes its check is always
reported; the classifier decides on those of the looser patterns.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesman.llm.corpus import bound
from linesman.sinks.files import staged

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
#: Strict patterns.  Possessive repeats and the guards in front keep the time linear on
#: texts of any length; they match the same spans as the plain forms.
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spellings that only the votes can settle.
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
#: Endings of mail hosts, and first digits of cards, phone area codes and public addresses.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
#: Words before a span that speak for and against it.
CONTEXT = {
    "email": (r"(?i)\b(?:e-?mail|contact|write|reach)\b", r"(?i)\b(?:example|regex)\b"),
    "ip": (r"(?i)\b(?:ip|address|host|server|client)\b", r"(?i)\b(?:version|section|chapter)\b"),
    "card": (r"(?i)\b(?:card|visa|mastercard|credit|payment)\b",
             r"(?i)\b(?:isbn|order|serial|tracking)\b"),
    "phone": (r"(?i)\b(?:phone|tel|call|mobile|fax)\b", r"(?i)\b(?:order|serial|part|version)\b"),
}
_BEFORE = 40
#: An array is copied for each span that is added, so spans are gathered in groups first.
_GROUP = 128
_LABELERS = ("format", "gazetteer", "context")


def _card(digits: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else padded, i, 1).cast("int")
                 for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def _passes(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span, "[^0-9]", "")
    if kind == "card":
        return bound(digits, lambda d: F.when(F.length(d).between(14, 19), _card(d)).otherwise(False))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {"email": F.lit(True), "ip": span.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "phone": F.length(digits).between(10, 15)}[kind]


def _found(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches with their code-point offsets, votes and shape."""
    none = F.array().cast("array<struct<start:int,end:int,kind:int,base:boolean,format:int,"
                          "gazetteer:int,context:int,separated:boolean>>")
    between, spans = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    speaks_for, against = CONTEXT[kind]

    def add(parts: Column, state: Column, i: Column) -> Column:
        gap, span = F.get(parts["between"], i), F.get(parts["spans"], i)
        start = state["at"] + F.length(gap)
        end = start + F.length(span)
        before = F.substring(gap, -_BEFORE, _BEFORE)
        passed = _passes(kind, span) if strict else F.lit(False)
        one = F.struct(
            start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
            passed.alias("base"), F.when(passed, 1).otherwise(0 if not strict else -1).alias("format"),
            F.when(span.rlike(GAZETTEER[kind]), 1).otherwise(-1).alias("gazetteer"),
            F.when(before.rlike(speaks_for), 1).when(before.rlike(against), -1).otherwise(0)
            .alias("context"), span.rlike("[ ()]").alias("separated"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    def group(parts: Column, state: Column, first: Column) -> Column:
        last = F.least(first + _GROUP, F.size(parts["spans"])) - 1
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        return bound(F.aggregate(F.sequence(first, last), start, lambda inner, i: add(parts, inner, i)),
                     lambda inner: F.struct(inner["at"].alias("at"), F.concat(
                         state["groups"], F.array(inner["spans"])).alias("groups")))

    nothing = F.struct(F.lit(0).alias("at"), F.filter(F.array(none), lambda x: F.lit(False)).alias("groups"))
    return bound(
        F.struct(between.alias("between"), spans.alias("spans")),
        lambda parts: F.when(F.size(parts["spans"]) > 0, F.flatten(F.aggregate(
            F.sequence(F.lit(0), F.size(parts["spans"]) - 1, F.lit(_GROUP)), nothing,
            lambda state, first: group(parts, state, first), lambda state: state["groups"]))).otherwise(none))


def candidate_spans(text: Column) -> tuple[Column, Column]:
    """The spans of the strict and of the loose patterns."""
    strict = F.concat(*[_found(text, k, p, True) for k, p in STRICT.items()])
    loose = F.concat(*[_found(text, k, p, False) for k, p in LOOSE.items()])
    return strict, loose


@dataclass(frozen=True)
class SpanClassifier:
    """Chance of a span to be personal data: logistic of the summed weights."""

    weights: dict[tuple[str, int], float]

    def chance(self, span: Column) -> Column:
        total = F.lit(0.0)
        for (feature, value), weight in self.weights.items():
            total += F.when(span[feature].cast("int") == value, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def label_probabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict:
    """Probability of each vote pattern to be true, by expectation-maximisation.

    ``counts`` has the occurrences of (format, gazetteer, context) votes: 1 for, -1
    against, 0 no opinion.  Starts from the balance of the votes.
    """
    chance = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in counts}
    for _ in range(rounds):
        weight = {True: 1.0, False: 1.0}
        votes = defaultdict(lambda: 1.0)  # one vote of each kind in advance
        for v, n in counts.items():
            for truth, p in ((True, chance[v]), (False, 1 - chance[v])):
                weight[truth] += n * p
                for labeler, vote in enumerate(v):
                    votes[truth, labeler, vote] += n * p
        for v in counts:
            score = {t: math.log(weight[t]) + sum(
                math.log(votes[t, i, vote] / (weight[t] + 2)) for i, vote in enumerate(v) if vote)
                for t in (True, False)}
            chance[v] = 1 / (1 + math.exp(max(-50, min(50, score[False] - score[True]))))
    return chance


def train_classifier(counts: list[tuple[dict[str, int], int]], rounds: int = 300) -> SpanClassifier:
    """Logistic regression on the features of all spans, with the estimated labels.

    ``counts`` has each combination of features and its number of spans.
    """
    by_kind = defaultdict(lambda: defaultdict(int))
    for features, n in counts:
        by_kind[features["kind"]][tuple(features[x] for x in _LABELERS)] += n
    truth = {kind: label_probabilities(votes) for kind, votes in by_kind.items()}
    weights = {item: 0.0 for features, _ in counts for item in features.items()}
    total = sum(n for _, n in counts)
    for _ in range(rounds):
        slope = {item: 0.01 * w for item, w in weights.items()}
        for features, n in counts:
            guess = 1 / (1 + math.exp(-sum(weights[i] for i in features.items())))
            wanted = truth[features["kind"]][tuple(features[x] for x in _LABELERS)]
            for item in features.items():
                slope[item] += (guess - wanted) * n / total
        for item, s in slope.items():
            weights[item] -= s
    return SpanClassifier(weights)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id`` and ``spans``, an array of ``start`` and ``end`` (code points, end
    exclusive), ``kind`` (place in ``KINDS``), ``base`` (found by a strict pattern and its
    check) and ``chance``, ordered by start, then kind.  A null text is empty.
    """
    strict, loose = candidate_spans(F.coalesce("text", F.lit("")))
    proposed = staged(docs.select("doc_id", strict.alias("strict"), loose.alias("loose")),
                      "personal-data")
    apart = F.filter("loose", lambda x: ~F.exists(
        "strict", lambda y: y["base"] & (x["start"] < y["end"]) & (y["start"] < x["end"])))
    proposed = proposed.select("doc_id", F.concat("strict", apart).alias("spans"))
    features = ("kind", *_LABELERS, "separated")
    # At most a few hundred combinations, whatever the size of the corpus.
    counts = (proposed.select(F.explode("spans").alias("span"))
              .groupBy(*[F.col(f"span.{f}").cast("int").alias(f) for f in features])
              .count().orderBy(*features).collect())
    model = train_classifier([({f: r[f] for f in features}, r["count"]) for r in counts])
    judged = F.transform("spans", lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
        x["base"].alias("base"), model.chance(x).alias("chance")))
    # What fails its check has served to train the classifier, and is not reported.
    open_spans = F.filter("spans", lambda x: x["base"] | (x["format"] == 0))
    return (proposed.select("doc_id", open_spans.alias("spans"))
            .select("doc_id", F.array_sort(F.filter(
                judged, lambda x: x["base"] | (x["chance"] >= 0.5))).alias("spans")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
