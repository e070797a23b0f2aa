"""The dataset manifest against a plain recursive tree.  All rows are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linesman.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, node string, row int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(r):
    values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes, arity):
    """The root and, for each leaf, its siblings level by level."""
    held, proofs = [[i] for i in range(len(nodes))], defaultdict(str)
    while len(nodes) > 1:
        runs = range(0, len(nodes), arity)
        for at in runs:
            for i in range(at, min(at + arity, len(nodes))):
                others = "".join(nodes[j] for j in range(at, min(at + arity, len(nodes))) if j != i)
                for x in held[i]:
                    proofs[x] += others
        held = [sum(held[at:at + arity], []) for at in runs]
        nodes = [sha("".join(nodes[at:at + arity])) for at in runs]
    return nodes[0], proofs


def wanted(rows, arity):
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append(r)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subroots, found = [], []
    for lang in langs:
        group = sorted(groups[lang], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        root, proofs = tree([leaf(r) for r in group], arity)
        subroots.append(root)
        found.append([(r.doc_id, leaf(r), root, proofs[i]) for i, r in enumerate(group)])
    root, above = tree(subroots, arity)
    return sorted(((*x[:3], root, x[3] + above[i]) for i, group in enumerate(found) for x in group), key=repr)


def made_up(spark, rows):
    return spark.createDataFrame([(i, t, lang, None if i and i % 5 == 0 else "é", i, "p", "n", 1)
                                  for i, t, lang in rows], SCHEMA)


@pytest.mark.parametrize("arity,block", [(2, 1024), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, arity, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    rows = [(i, "text é" * (i % 4), ["en", "zh", None, "en", "en", "é"][i % 6]) for i in range(83)]
    # Repeated rows, an id with two texts, no id, a null and a very long text, and a lone row.
    rows += [(7, "text", "en"), (8, "a", "en"), (8, "a", "en"), (None, None, "en"), (None, None, None),
             (500, "x" * 1_000_000, "en"), (501, None, "lone")]
    docs = made_up(spark, rows)
    found = manifest.dataset_manifest(docs, arity=arity)
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.siblings(F.col("path")).alias("s"),
                       manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((tuple(r)[:5] for r in got), key=repr) == wanted(docs.collect(), arity)


def test_a_changed_row_does_not_fit(spark):
    docs = made_up(spark, [(i, f"text {i}", "en") for i in range(9)])
    changed = docs.withColumn("other", manifest.leaf_digest(
        [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + F.col("doc_id") % 2, F.col("text")]))
    found = manifest.dataset_manifest(changed, keep=["other"])
    fits = found.select("doc_id", (manifest.folded(F.col("other"), F.col("path")) == F.col("root")).alias("fits"))
    assert {r.doc_id: r.fits for r in fits.collect()} == {i: i % 2 == 0 for i in range(9)}


def test_one_row_and_none(spark):
    one = manifest.dataset_manifest(made_up(spark, [(3, "a", None)])).collect()[0]
    assert one.leaf == one.subroot == one.root and one.path == []
    assert manifest.dataset_manifest(made_up(spark, [])).collect() == []
