"""Ingestion of the raw exports into one typed, partitioned table, and the
exploratory profile of the training export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.timefeat import parse_time
from txnrisk.operators import profile
from txnrisk.plans.common import work_dir
from txnrisk.plans.exploration import PLOT_COLUMNS, _numeric_summary_sql
from txnrisk.sources.exports import read_csv_export, read_export, table_path
from txnrisk.sources.schemas import EXPORT_SCHEMA, NUMERIC_EXPORT_COLUMNS


def ingest_exports(spark: SparkSession, exports: dict[str, str], out_path: str,
                   fmt: str = "parquet") -> DataFrame:
    """Read each export (split name -> path) with the declared schema, add
    ``split`` and the strict ``newtime``, and overwrite ``out_path``
    partitioned by split.  Nothing is dropped, repaired or deduplicated.
    Returns the written table read back.
    """
    frames = []
    for split, path in exports.items():
        raw = (read_csv_export(spark, path) if fmt == "csv" else read_export(spark, path, EXPORT_SCHEMA))
        frames.append(raw.withColumns({"split": F.lit(split),
                                       "newtime": parse_time("trans_date_trans_time")}))
    typed = frames[0]
    for f in frames[1:]:
        typed = typed.unionByName(f)
    typed.write.mode("overwrite").partitionBy("split").parquet(out_path)
    return spark.read.parquet(out_path)


def ingest_report(typed: DataFrame) -> DataFrame:
    """Per split: rows, invalid times, missing amounts, fraud rows, time range, cards."""
    return typed.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("newtime").isNull()).alias("bad_time"),
        F.count_if(F.col("amt").isNull()).alias("null_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
        F.min("newtime").alias("min_time"), F.max("newtime").alias("max_time"),
        F.countDistinct("cc_num").alias("distinct_cards"))


def ingest_transaction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both exports into one typed table partitioned by split and report per split."""
    typed = ingest_exports(spark, {"train": table_path(data_dir, "txn_train"),
                                   "test": table_path(data_dir, "txn_test")},
                           work_dir(spark, data_dir, "transactions"))
    return ingest_report(typed)


INGEST_TRANSACTION_EXPORTS_SQL = """
WITH t AS (SELECT 'train' AS split, * FROM txn_train UNION ALL SELECT 'test', * FROM txn_test),
p AS (SELECT *, CASE WHEN regexp_full_match(trans_date_trans_time,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS newtime FROM t)
SELECT split, count(*) AS rows, count_if(newtime IS NULL) AS bad_time,
       count_if(amt IS NULL) AS null_amount, count_if(is_fraud = 1) AS fraud_rows,
       min(newtime) AS min_time, max(newtime) AS max_time, count(DISTINCT cc_num) AS distinct_cards
FROM p GROUP BY split
"""


def profile_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column of the training export: counts, missing values,
    moments, extremes and exact quartiles.

    Also writes the class frequency, class skew and correlation side reports
    below the work folder.
    """
    raw = read_export(spark, table_path(data_dir, "txn_train"))
    base = work_dir(spark, data_dir, "profile")
    profile.class_frequency(raw).write.mode("overwrite").parquet(f"{base}/class_frequency")
    profile.class_skew(raw).write.mode("overwrite").parquet(f"{base}/class_skew")
    profile.correlation_matrix(raw, PLOT_COLUMNS).write.mode("overwrite") \
        .parquet(f"{base}/correlations")
    numeric = raw.select(*NUMERIC_EXPORT_COLUMNS)
    stats = profile.summary_stats(numeric)
    rows = numeric.count()
    return stats.select("column_name", "n", (F.lit(rows) - F.col("n")).alias("missing"),
                        "mean", "stddev", "min", "q1", "median", "q3", "max")


PROFILE_TRAINING_DATA_SQL = """
WITH """ + _numeric_summary_sql(
    "SELECT * FROM (SELECT " + ", ".join(
        f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_EXPORT_COLUMNS)
    + " FROM txn_train) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("
    + ", ".join(NUMERIC_EXPORT_COLUMNS) + "))", "") + """
SELECT m.column_name, n, (SELECT count(*) FROM txn_train) - n AS missing, mean, stddev, min, q1,
       median, q3, max
FROM m LEFT JOIN q ON m.column_name = q.column_name
"""
