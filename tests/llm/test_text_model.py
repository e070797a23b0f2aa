"""The text model against its definition.  All texts are made up for the tests."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from linesman.llm import text_model

SCHEMA = "doc_id long, text string, kind string, doc string, seen int"
END = "\n"


def tokens(text):
    words = (text or "").encode().lower().split()
    return [w.decode() for w in words] + [END]


def grams(text, depth):
    """Every predicted symbol after its context."""
    found, before = [], ""
    for word in tokens(text):
        found.append((before[-(depth - 1):] + " ", word[0]))
        if word != END:
            inside = f" {word} "
            found += [(inside[max(i - depth, 0):i], inside[i:i + 2]) for i in range(2, len(inside), 2)]
        before = word
    return found


def chances(learnt, alphabet, depth, gain):
    seen = defaultdict(lambda: defaultdict(int))
    for text in learnt:
        for context, symbol in grams(text, depth):
            for suffix in {context[max(len(context) - d, 0):] for d in range(0, depth + 2, 2)}:
                seen[suffix][symbol] += 1

    def chance(context, symbol):
        own = seen[context]
        total = sum(own.values())
        if not context:
            return (own[symbol] + 1) / (total + len(alphabet) + 1)
        shorter = context[len(context) - (len(context) - 1) // 2 * 2:]
        below = chance(shorter, symbol)
        followers = sum(n > 0 for n in own.values())
        added = sum(n * math.log(n / total / chance(shorter, c)) for c, n in own.items() if n)
        if not total or added < gain * followers:
            return below
        return (own[symbol] + followers * below) / (total + followers)
    return chance


def test_scores_follow_the_definition(spark, monkeypatch):
    monkeypatch.setattr(text_model, "TOGETHER", 40)
    learnt = ["The cat sat on the mat.", "the CAT ran", "a cat, a hat\tand a mat", None, "", "the cat ran é 𝄞"] * 4
    others = ["the bat sat", None, " \n", "zebra ß", "word " * 2000, "x" * 50_000]
    rows = [(i, t, "k", "d", 1) for i, t in enumerate(learnt)]
    rows += [(100 + i, t, "k", "d", 1) for i, t in enumerate(others)] + [(100, others[0], "k", "d", 1), (None, "a cat", "k", "d", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = text_model.score_texts(docs, F.col("doc_id") < 100, depth=4, gain=0.5)
    alphabet = {c for r in rows for _, c in grams(r[1], 4)}
    chance = chances(learnt, alphabet, 4, 0.5)
    words = defaultdict(int)
    for text in learnt:
        for word in tokens(text):
            words[word] += 1
    total, value = sum(words.values()), {}
    want = []
    for doc_id, text, *_ in rows:
        own = tokens(text)
        for gram in grams(text, 4):
            if gram not in value:
                value[gram] = math.log10(chance(*gram))
        want.append((doc_id, len(own), sum(words[w] > 0 for w in own), total,
                     round(sum(math.log10((words[w] + 1) / (total + len([x for x in words.values() if x]) + 1))
                               for w in own), 5), round(sum(value[g] for g in grams(text, 4)), 5)))
    got = [(*tuple(r)[:4], round(r.base_score, 5), round(r.score, 5)) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_learnt_texts_are_likelier_than_noise(spark):
    docs = spark.createDataFrame(
        [(i, f"the old house on the hill was sold to number {i % 7}", "", "", 0) for i in range(200)]
        + [(900, "the old hill was sold", "", "", 0), (901, "sold was hill old the", "", "", 0),
           (902, "eth dlo lihl swa dlso", "", "", 0)], SCHEMA)
    score = {r.doc_id: r.score for r in text_model.score_texts(docs, F.col("doc_id") < 900).collect()}
    assert score[900] > score[901] > score[902]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", "", "", 0)], SCHEMA)
    row = text_model.score_texts(docs, F.lit(False)).collect()[0]
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0
    assert text_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_words_of_a_batch_are_stored_as_rows(spark, monkeypatch):
    monkeypatch.setattr(text_model, "SENT", 100)
    texts = spark.createDataFrame([("1", " ".join(f"w{i}" for i in range(1000)), True), ("2", "w7 w7", False)],
                                  "doc string, text string, learn boolean").coalesce(1)
    stored = texts.mapInPandas(text_model._batches(5), text_model.BATCHES).collect()
    assert [r.docs for r in stored if r.kind is None] == [["1", "2"]]
    words = [r for r in stored if r.kind is not None and " " not in r.kind]
    assert {r.kind: r.learnt for r in words} == {END: 1} | {f"w{i}": 1 for i in range(1000)}
    assert sorted(r.at for r in stored if r.kind is not None) == list(range(len(stored) - 1))
