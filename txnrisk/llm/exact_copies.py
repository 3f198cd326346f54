"""Exact copies among documents, found with DataFrame functions alone.

Texts are equal when they agree after lower-casing A-Z.  Each task first keeps
one row per text of its own part of the table.  Those rows meet under their
digest and a salt, so that a text with very many copies reaches several tasks,
and the winners of all salts meet once more.  Every one of these steps groups
by the text itself beside its digest: two texts that share a digest are never
taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import join_groups, read, stored

#: Groups that one text's rows are split into before its winners meet.
SALTS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sha256(text: Column) -> Column:
    """The 32-byte SHA-256 digest of a text in UTF-8."""
    return F.unhex(F.sha2(text, 256))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents with equal texts; the one with the largest id stays.

    Returns a row per document: the id, ``keep_id`` (id of the document that
    stays), ``group_size`` (rows with this text), ``kept`` and ``digest`` (of
    the text with A-Z in lower case).  A null text counts as empty, and all
    empty texts are copies of each other.  Rows that repeat both id and text
    are one document and give one row.  A null id ranks below all others: such
    a document stays only if all its copies lack an id too.
    """
    texts = docs.select(F.col(id_col).alias("id"),
                        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    groups = _combined(texts)
    slim = stored(groups.drop("text"))
    if slim.groupBy("digest").count().where("count > 1").isEmpty():
        found = join_groups(stored(texts.select("id", "digest").distinct()), slim, ["digest"], "group_size")
    else:
        # Different texts share a digest: their rows find their groups by the text.
        found = join_groups(texts.distinct(), stored(groups), ["digest", "text"], "group_size")
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _combined(texts: DataFrame) -> DataFrame:
    """(digest, text, keep_id, group_size): one row per different text."""
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS)
    winners = (salted.groupBy("digest", "salt", "text")
               .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return (winners.groupBy("digest", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; one of the rows that repeat id and text."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("__id"), F.col("digest").alias("__digest"))
    marked = docs.withColumn("__digest", sha256(ascii_lower(F.coalesce(F.col(text_col), F.lit("")))))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (marked["__digest"] == kept["__digest"])
    return (marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__digest"])
            .drop("__digest"))


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of exact copies and the SHA-256 of its lower-cased text."""
    found = exact_copies(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


#: The report as SQL (DuckDB dialect) over ``documents``.
EXACT_COPY_REPORT_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)
"""
