"""The corpus pipeline, stage by stage.  All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from linesman.llm.near_duplicates import ascii_words
from linesman.sinks.files import staged

LINE = "Read our terms of use before you go on."
PASSAGE = " ".join(f"shared{i}" for i in range(60)) + "."


def prose(rng, words):
    common = ["the", "of", "and", "to", "in", "was", "on"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(
        rng.choices(["ba", "ne", "ri", "to", "lu", "sha"], k=3)) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose, shouted junk, near copies, a common line, a shared passage, empty and odd rows."""
    rng, root = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: "\n".join(prose(rng, 40) for _ in range(3)) for i in range(80)}
    texts |= {i: " ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for i in range(80, 100)}
    texts |= {100 + i: texts[i] + " more" for i in range(10)}
    texts |= {i: f"{texts[i]}\n{LINE}" for i in range(20, 40)} | {i: f"{texts[i]} {PASSAGE}" for i in range(40, 45)}
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    rows += [(200, None, None, None, None), (201, "", "en", "a", 0), (0, texts[0], "en", "a", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80)) for i in range(100)], "doc_id long, quality int").write.parquet(
        f"{root}/labels.parquet")
    return root


def shingles(text):
    words = ascii_words(text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_stages_take_effect(spark, folder):
    docs, kept = corpus_pipeline.documents(spark, folder), []
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, folder), "test-pipeline")
        kept.append(docs.collect())
    good, cut, single, mixed, packed = kept
    assert {r.doc_id for r in good} == {*range(80), *range(100, 110)}
    assert Counter(r.doc_id for r in cut) == Counter(r.doc_id for r in good)
    assert sum(LINE in r.text for r in cut) == sum("shared30" in r.text for r in cut) == 1
    assert {r.doc_id for r in single} <= {r.doc_id for r in cut}
    sets = {r.doc_id: shingles(r.text) for r in single if r.text.strip()}
    assert len(sets) == len([r for r in single if r.text.strip()]) >= 80
    assert not any(10 * len(a & b) >= 8 * len(a | b) for i, a in sets.items() for j, b in sets.items() if i < j)
    size = {r.doc_id: len(ascii_words(r.text)) for r in single}
    words = sum(size[r.doc_id] for r in mixed)
    assert {r.doc_id for r in mixed} <= set(sets)
    assert words == pytest.approx(1.5 * sum(size.values()), abs=2 * max(size.values()))
    assert Counter(r.doc_id for r in packed) == Counter(r.doc_id for r in mixed)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096


def test_no_documents(spark, folder):
    docs = corpus_pipeline.documents(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, folder), "test-pipeline")
        assert docs.count() == 0
