"""The corpus operators applied to whole tables of a source folder.

Each job takes ``(spark, folder)``, runs its operator with production settings over every
row, and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.llm import (language, line_templates, mixing, near_duplicates, packing,
                          personal_data, quality, text_model, url_rules, vector_duplicates,
                          vector_search)
from linesman.llm.corpus import documents, held_out
from linesman.sources.tables import read_table

#: Which sites a crawl may take, by host and path.
SITE_RULES = (
    url_rules.site_rule("com", "/", url_rules.ALLOW),
    url_rules.site_rule("example.com", "/en/", url_rules.BLOCK),
    url_rules.site_rule("www.example.com", "/en/", url_rules.ALLOW),
    url_rules.site_rule("net", "/es/", url_rules.BLOCK),
    url_rules.site_rule("net", "/fr/", url_rules.BLOCK),
)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return (near_duplicates.near_duplicates(documents(spark, folder), width=4, percent=80)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document piece's place in a training sequence of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"),
                                SITE_RULES + url_rules.UNWANTED_HOSTS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and all places of personal data in each document.

    The counts and the digest cover what a strict pattern and its check report.
    """
    found = personal_data.find_personal_data(documents(spark, folder))
    base = F.filter("spans", lambda x: x["base"])

    def number(kind: int) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long")

    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines and passages that an earlier document has."""
    return line_templates.drop_recurring_lines(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = vector_search.whole_steps(read_table(spark, folder, "embeddings"))
    return vector_search.top_matches(rows.filter("vec_id % 50 = 0"), rows, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from the labelled ones."""
    docs = documents(spark, folder)
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality.quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.CUTOFF).cast("int")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from those with a known one."""
    docs = documents(spark, folder)
    found = language.language_of(language.learn_languages(docs), F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return (mixing.mix_sources(documents(spark, folder))
            .select("row.doc_id", "size", "source_size", "target", "taken"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a model of six sevenths of them, and by word counts."""
    def apart(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(True))
    found = text_model.score_texts(documents(spark, folder), ~apart(F.col("doc_id")))
    return found.select("doc_id", apart(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
