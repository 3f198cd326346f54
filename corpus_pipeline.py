"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again before the next one.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.near_duplicates import without_near_duplicates
from txnrisk.llm.phrase_index import without_benchmark_passages
from txnrisk.llm.pieces import model_bytes
from txnrisk.llm.preference_ranking import good_documents
from txnrisk.llm.repeated_passages import remove_repeated_passages
from txnrisk.llm.subwords import tokenized
from txnrisk.llm.tables import read, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    return good_documents(docs, read(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return (remove_repeated_passages(docs).drop("removed")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_passages(docs, read(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokenized(docs.select("doc_id", "lang", "source", "text"), model_bytes())


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("subword encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
