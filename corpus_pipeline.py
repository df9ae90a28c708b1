"""The corpus pipeline: from raw documents to token ids for training.

`STAGES` lists its steps in order. Each takes `(spark, docs, folder)`, works on all that the step
before it kept, and is written as Parquet before the next one starts, so a run survives lost
executors. All steps but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontamination, near_duplicates, personal_data, quality_rules
from shoplens.llm.jobs import read_table
from shoplens.llm.tables import own_tables
from shoplens.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return personal_data.without_personal_data(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`(doc_id, n_tokens, tokens)`: ids as little-endian unsigned 32-bit integers, checked by decoding them."""
    decoded = bpe.encode_and_decode(docs, bpe.vocabulary_path())
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens",
                          F.sha2("text", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`; a stage's own tables go once its output is written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        output = os.path.join(run_folder(spark, name.replace(" ", "_")), "table")
        with own_tables(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(output)
        docs = spark.read.schema(result.schema).parquet(output)
    return docs
