"""Corpus jobs `(spark, folder) -> DataFrame` over the tables `documents`, `benchmark`, `labels`, `pages` and `conversations`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe, conversations, decontamination, filter_audit, html_text, language_model, near_duplicates, personal_data, quality_classifier,
    quality_rules, secrets, spelling, toxicity,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and of which items."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.main_texts(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The longest logged conversations as training text."""
    return conversations.format_conversations(read_table(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, live-looking ones apart from copied examples."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def anonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return personal_data.without_personal_data(read_table(spark, folder, "documents"), key)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under language models of the corpus."""
    return language_model.score_texts(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its tokens and of the decoded text."""
    decoded = bpe.encode_and_decode(read_table(spark, folder, "documents"), bpe.vocabulary_path(tokenizer_folder))
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's quality score of every document."""
    documents = read_table(spark, folder, "documents")
    model = quality_classifier.train(documents, read_table(spark, folder, "labels"))
    scores = quality_classifier.quality_scores(documents, model)
    return scores.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(documents, read_table(spark, folder, "labels"))
    scores = toxicity.toxicity_scores(documents, model)
    return scores.select("doc_id", quality_classifier.held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from each source, in every order in which they could run."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The longer words of the documents with their usual spelling."""
    return spelling.spelling_variants(spelling.document_words(read_table(spark, folder, "documents")))
