"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses, card and phone numbers here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linesman.llm import (jobs, language, line_templates, mixing, near_duplicates, packing,
                          personal_data, quality, url_rules, vector_duplicates, vector_search)
from linesman.llm.corpus import documents, held_out
from linesman.sources.tables import read_table

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null and empty texts, repeated rows, a very long text and near copies."""
    rng = random.Random(3)
    base = made_up(rng, 60).split()
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x" * 50_000, made_up(rng, 9_000)]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(60)] = "changed" + str(rng.randrange(99))
        texts.append(" ".join(copy))
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b", "c"][i % 4], i, "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:] + [(None, "no id here at all", None, None, None, None)],
                                 SCHEMA)


def components(sets, percent):
    root = {i: i for i in range(len(sets))}
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_equal_brute_force(odd_documents):
    rows = [r for r in odd_documents.collect() if r.doc_id is not None]
    sets = []
    for r in rows:
        words = [w.lower() for w in near_duplicates.ascii_words(r.text)]
        width = min(4, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    root = components(sets, 80)
    smallest = defaultdict(lambda: 10**9)
    for i, r in enumerate(rows):
        smallest[root[i]] = min(smallest[root[i]], r.doc_id)
    want = sorted((r.doc_id, len(sets[i]), smallest[root[i]], r.doc_id == smallest[root[i]])
                  for i, r in enumerate(rows))
    found = near_duplicates.near_duplicates(odd_documents, width=4)
    got = found.filter("doc_id is not null").select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, got.collect())) == want
    left = near_duplicates.drop_near_duplicates(odd_documents, width=4)
    assert left.columns == odd_documents.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({w[0] for w in want if w[3]})


def test_documents_may_have_any_column_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x", 1, "r"), (2, "a b c d e f", "y", 2, "s")],
                                 "doc_id long, text string, _text string, _copy int, row string")
    assert [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()] == [
        (1, "a b c d e f", "x", 1, "r")]


def test_pruning_keeps_pairs_at_the_threshold():
    wanted = near_duplicates.least_matches(0.8, 1e-5)
    rng = np.random.default_rng(1)
    equal = rng.random((20_000, near_duplicates.HASHES)) < 0.8
    ends = np.arange(1, len(wanted) + 1) * near_duplicates.BATCH
    lost = np.any([equal[:, :n].sum(1) < m for n, m in zip(ends, wanted)], axis=0)
    assert lost.mean() < 1e-3


def test_packing_is_complete_and_gapless(odd_documents):
    rows = packing.pack_documents(odd_documents).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    want = []
    for r in odd_documents.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(r.doc_id, n, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                 for n, at in enumerate(range(0, len(ids), 4096))]
    assert sorted(map(repr, (tuple(r)[:5] for r in rows))) == sorted(map(repr, want))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_words_are_encoded_like_whole_texts():
    # Texts made up for this test: case, accents, special tokens, other scripts, odd spaces.
    texts = ["", " \t", "a<|endoftext|>b C", "I'M THEY'LL''VE !!!'s 12a3", "É'S naïve ½ ²x ß ÿ",
             "ΟΔΟΣ ΣΑΣ İstanbul 你好", "e\u0301a \u0301 x\u00a0y q\u0085r", "a\x1fb \x00c \x7f"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole = packing.Tokenizer.from_str(definition)
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    found = packing.WordTokens(definition).ids([None, *texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[], *want]


def test_plan_places_every_piece_once():
    rng = random.Random(5)
    for pieces in (1, 40, 3_000):
        histogram = defaultdict(int)
        for _ in range(pieces):
            histogram[min(64, int(rng.expovariate(0.08)) + 1)] += 1
        placed = defaultdict(int)
        for taken, copies in packing.plan_sequences(dict(histogram), 64, rounds=30):
            assert sum(length * n for length, n in taken) <= 64
            for length, n in taken:
                placed[length] += n * copies
        assert placed == histogram
    assert packing.plan_sequences({}, 64) == []


def test_url_rules(spark):
    rules = (url_rules.site_rule("com", "/", "allow"), url_rules.site_rule("example.com", "/en/", "block"),
             url_rules.site_rule("www.example.com", "/en/", "allow"), *url_rules.UNWANTED_HOSTS)
    cases = {"http://EXAMPLE.com/en/x?q": ("example.com", "/en/x", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://a.com": ("a.com", "", None, "allow"),
             "http://casino-x.org/#/com/": ("casino-x.org", "/", None, "block"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "x://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(cases)],
                                  "page_id long, url string, host int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_personal_data(spark):
    texts = ["😀 mail a.b@c.org now", "1.2.3.4 and 256.1.1.1", "4111 1111 1111 1111 or 4111111111111112",
             "+1 (555) 123-4567", None, "", "a@b.com_x@d.com", "1" * 30_000,
             "10.0.0.1 or 0.0.0.0", "255.255.255.000 not 1.0.0.256 or 1.0.0.000300"]
    want = ["email:7:16", "ip:0:7", "card:0:19", "phone:0:17", "", "", "email:0:7,email:7:15", "",
            "ip:0:8,ip:12:19", "ip:0:15"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = F.filter("spans", lambda x: x["base"])
    got = personal_data.find_personal_data(docs).select("doc_id", personal_data.listed(base)).collect()
    assert dict(map(tuple, got)) == dict(enumerate(want))


def test_recurring_lines(spark):
    rng = random.Random(8)
    passage, own, short = made_up(rng, 60), made_up(rng, 20), "two words"
    varied = passage.replace(passage.split()[50], "other")
    docs = spark.createDataFrame(
        [(2, f"{own}\n{passage}", "c"), (1, f"{passage}\n{short}", "c"), (3, f"{short}\n{varied}\nend", "c"),
         (4, f"{own} x\n{own} x", "c"), (5, None, "c"), (6, "", "c")],
        "doc_id long, text string, dropped_lines string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {1: (f"{passage}\n{short}", 0), 2: (own, 1), 3: (f"{short}\nend", 1),
                   4: (f"{own} x\n{own} x", 0), 5: (None, 0), 6: ("", 0)}


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_recurring_passages_inside_lines(spark):
    rng = random.Random(9)
    passage = " ".join(made_up(rng, n) + "." for n in (9, 2, 30, 12))
    own = [made_up(rng, n) + "." for n in (20, 7, 9, 11, 8)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage}\n{own[3]}", f"{passage} {own[4]}\n\nend"]
    assert cleaned(spark, texts) == [texts[0], f"{own[2]}\n{own[3]}", f"{own[4]}\n\nend"]


def test_short_lines_recur_in_many_documents(spark):
    own = [made_up(random.Random(i), 12) for i in range(12)]
    texts = [f"{x}\nAll rights reserved.\n\n---\n{i}" + "\nRare line" * (i < 3) for i, x in enumerate(own)]
    assert cleaned(spark, texts) == [texts[0]] + [t.replace("\nAll rights reserved.", "") for t in texts[1:]]


def test_recurring_lines_with_names(spark):
    # Names and lines made up for this test.
    names = ["Anna Smith", "Bob Jones", "Anna Miller", "Carla Diaz"]
    texts = [f"{made_up(random.Random(i), 20)}\nPosted by {n} in World News" for i, n in enumerate(names)]
    texts += ["Posted by the gate stood two guards", "1 2 3 4 5 6", "7 8 9 10 11 12"]
    half = made_up(random.Random(50), 10)
    texts += [f"{half} {made_up(random.Random(i), 10)}" for i in (51, 52)]
    assert cleaned(spark, texts) == [texts[0]] + [t.split("\n")[0] for t in texts[1:4]] + texts[4:]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 4]) for i in range(300)]
    rows += [(900, None), (950, [float("nan")] * 8), (None, [1.0] * 8)]
    table = vector_search.whole_steps(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.top_matches(table.filter("vec_id % 50 = 0"), table).collect()
    whole = {i: np.floor(np.array(v) * 256) for i, v in rows[:300]}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_vector_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 64))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + 0.15 * rng.normal(size=64))], i % 2)
            for i in range(240)]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], None), (502, [0.0] * 64, 0), (503, None, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [r for r in rows if r[0] < 501]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    for i, r in enumerate(usable):
        assert got[r[0]][0] == linked[i].sum() - 1
    assert [got[i] for i in (501, 502, 503)] == [(0, 501), (0, 502), (0, 503)]


def test_models_on_held_out_documents(spark):
    docs, labels = documents(spark, SOURCE), read_table(spark, SOURCE, "labels")
    new = docs.filter(held_out(F.col("doc_id")))
    model = quality.learn_quality(docs, labels)
    scored = new.join(labels, "doc_id").select(
        "quality", (quality.quality_score(model, F.col("text")) >= quality.CUTOFF).cast("int").alias("p"))
    right = scored.agg(F.avg((F.col("quality") == F.col("p")).cast("int"))).first()[0]
    assert right >= 0.95
    found = new.select("lang", language.language_of(language.learn_languages(docs), F.col("text"))["lang"]
                       .alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p")).cast("int"))).first()[0] >= 0.97


def test_noise_is_no_good_text(spark):
    # Made-up prose, keyboard noise and texts without words.
    texts = ["The house on the hill was sold to a family from the city, and they were happy there.",
             "La maison de la colline est grande et belle pour les enfants.",
             "xkcd qpwo zmxn vbtr", "asdf qwer zxcv jkl; uiop hjkl", "", None, "the the the the the the"]
    scores = quality.learn_quality(documents(spark, SOURCE), read_table(spark, SOURCE, "labels")).scores(
        pd.Series(texts, dtype=object))
    assert min(scores[:2]) > 0.6 and max(scores[2:]) < 0.5 and max(scores[4:]) < quality.CUTOFF


def base_spans(text):
    """The strict patterns in plain form."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for order, (kind, pattern) in enumerate(plain.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end()))
    return sorted(found)


def test_personal_data_equals_plain_patterns(spark):
    rng, texts = random.Random(8), [None, "", "a@b.c" * 3, "x" * 200_000 + "@a.b", "1.2.3.4.5.6.7.8 +1234567890"]
    parts = ["me@host.org", "é", " ", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0958", "-", ".", "@", "+", "7",
             "256.1.1.1", "a.b@c-d.e.f", "4111111111111112", "(", "𝄞"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts.append(" ".join(f"u{i}@host{i}.org" for i in range(1_000)))
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)] + [(4, texts[4], "s", 1)],
                                 "doc_id long, text string, spans string, base int")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert [(x["start"], x["kind"], x["end"]) for x in r.spans if x["base"]] == base_spans(texts[r.doc_id])


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Addresses and numbers made up for this test.
    texts = ["a@b.org c@d.org e@f.org", "1.2.3.4 and 5.6.7.8 or a@b.org", "+1 (555) 123-4567 or 4111111111111111", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = jobs.personal_data_spans(spark, scratch).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {
        0: (3, 0, 0, 0), 1: (1, 2, 0, 0), 2: (0, 0, 1, 1), 3: (0, 0, 0, 0)}


def test_rare_language_is_learnt(spark):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.when(
        F.col("id") < 10, "rare").otherwise("common").alias("lang"))
    assert language.learn_languages(docs, most_rows=20).languages == ("common", "rare")


def test_models_without_examples(odd_documents):
    nothing = odd_documents.limit(0)
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    model = quality.learn_quality(odd_documents, labels)
    assert {round(r[0], 6) for r in odd_documents.select(
        quality.quality_score(model, F.col("text"))).collect()} == {0.5}
    unknown = language.learn_languages(nothing)
    assert {r[0] for r in odd_documents.select(
        language.language_of(unknown, F.col("text"))["lang"]).collect()} == {language.UNKNOWN}


def test_mix_meets_its_targets(spark, odd_documents):
    plan = mixing.mix_sources(documents(spark, SOURCE)).groupBy("row.source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"),
        F.max("size").alias("longest")).collect()
    assert sum(r.target for r in plan) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    for r in plan:
        assert r.target <= 2 * r["size"] and abs(r.taken - r.target) <= 2 * r.longest
    rows = mixing.mix_sources(odd_documents).select("size", "taken").collect()
    assert len(rows) == odd_documents.count() and all(r.taken <= 2 * r["size"] for r in rows)
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0
