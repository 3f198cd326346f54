"""Class balancing jobs: minority neighbours and SMOTE on the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import smote as sm
from txnrisk.plans.common import work_dir
from txnrisk.plans.features import model_columns
from txnrisk.session import written_table

SMOTE_K = 5
SMOTE_SEED = 12
# Acceptance of the bucketed search: the last neighbour may be up to 1.5
# times, or 1.0 beyond, the distance that would certify it exact.
BUCKETED_SLACK = (1.5, 1.0)


def smote_neighbors(spark: SparkSession, data_dir: str, k: int = SMOTE_K) -> DataFrame:
    """Exact k nearest fraud neighbours of each eligible fraud row."""
    elig = sm.eligible_points(model_columns(spark, data_dir))
    return sm.nearest_neighbors(elig, k)


SMOTE_NEIGHBORS_SQL = """
WITH e AS (SELECT row_idx, amt, lat, long, merch_lat, merch_long FROM txn_train
           WHERE is_fraud = 1 AND amt IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL
             AND merch_lat IS NOT NULL AND merch_long IS NOT NULL),
p AS (SELECT a.row_idx, b.row_idx AS neighbour_idx,
             sqrt((a.amt - b.amt) * (a.amt - b.amt) + (a.lat - b.lat) * (a.lat - b.lat)
                  + (a.long - b.long) * (a.long - b.long)
                  + (a.merch_lat - b.merch_lat) * (a.merch_lat - b.merch_lat)
                  + (a.merch_long - b.merch_long) * (a.merch_long - b.merch_long)) AS distance
      FROM e a JOIN e b ON a.row_idx <> b.row_idx),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY row_idx ORDER BY distance, neighbour_idx)
                     AS INTEGER) AS rank FROM p)
SELECT row_idx, neighbour_idx, rank, distance FROM r
WHERE rank <= least(5, (SELECT count(*) FROM e) - 1)
"""


def smote_neighbors_scaled(spark: SparkSession, data_dir: str, k: int = SMOTE_K) -> DataFrame:
    """Exact k nearest fraud neighbours after standardising the five
    coordinates over the eligible rows (distances in standard units)."""
    elig = sm.eligible_points(model_columns(spark, data_dir))
    return sm.nearest_neighbors(sm.standardized(elig), k)


SMOTE_NEIGHBORS_SCALED_SQL = """
WITH e AS (SELECT row_idx, amt, lat, long, merch_lat, merch_long FROM txn_train
           WHERE is_fraud = 1 AND amt IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL
             AND merch_lat IS NOT NULL AND merch_long IS NOT NULL),
s AS (SELECT avg(amt) AS ma, stddev_samp(amt) AS sa, avg(lat) AS ml, stddev_samp(lat) AS sl,
             avg(long) AS mo, stddev_samp(long) AS so, avg(merch_lat) AS mml,
             stddev_samp(merch_lat) AS sml, avg(merch_long) AS mmo, stddev_samp(merch_long) AS smo
      FROM e),
z AS (SELECT row_idx,
             CASE WHEN sa > 0 THEN (amt - ma) / sa ELSE 0 END AS amt,
             CASE WHEN sl > 0 THEN (lat - ml) / sl ELSE 0 END AS lat,
             CASE WHEN so > 0 THEN (long - mo) / so ELSE 0 END AS long,
             CASE WHEN sml > 0 THEN (merch_lat - mml) / sml ELSE 0 END AS merch_lat,
             CASE WHEN smo > 0 THEN (merch_long - mmo) / smo ELSE 0 END AS merch_long
      FROM e, s),
p AS (SELECT a.row_idx, b.row_idx AS neighbour_idx,
             sqrt((a.amt - b.amt) * (a.amt - b.amt) + (a.lat - b.lat) * (a.lat - b.lat)
                  + (a.long - b.long) * (a.long - b.long)
                  + (a.merch_lat - b.merch_lat) * (a.merch_lat - b.merch_lat)
                  + (a.merch_long - b.merch_long) * (a.merch_long - b.merch_long)) AS distance
      FROM z a JOIN z b ON a.row_idx <> b.row_idx),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY row_idx ORDER BY distance, neighbour_idx)
                     AS INTEGER) AS rank FROM p)
SELECT row_idx, neighbour_idx, rank, distance FROM r
WHERE rank <= least(5, (SELECT count(*) FROM e) - 1)
"""


def smote_neighbors_bucketed(spark: SparkSession, data_dir: str, k: int = SMOTE_K) -> DataFrame:
    """Approximate k nearest fraud neighbours with a bounded, early-stopping search."""
    elig = sm.eligible_points(model_columns(spark, data_dir))
    return sm.nearest_neighbors(elig, k, slack=BUCKETED_SLACK)


def balanced_table(spark: SparkSession, data_dir: str, k: int = SMOTE_K,
                   seed: int = SMOTE_SEED) -> DataFrame:
    """SMOTE output over the training model table (lazy)."""
    # Written first, since balancing reads its input several times.
    return sm.smote(written_table(model_columns(spark, data_dir)), k=k, seed=seed)


def smote_balance(spark: SparkSession, data_dir: str, k: int = SMOTE_K,
                  seed: int = SMOTE_SEED) -> DataFrame:
    """Balance the training classes with SMOTE and write the balanced table.

    The written table is read back, so later steps start from storage
    rather than from the neighbour search's lineage.
    """
    path = work_dir(spark, data_dir, "balanced_train")
    balanced_table(spark, data_dir, k, seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def balanced_class_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes, synthetic rows and truncated ratio after balancing."""
    b = balanced_table(spark, data_dir)
    counts = b.agg(F.count_if(F.col("is_fraud") == 0).alias("major"),
                   F.count_if(F.col("is_fraud") == 1).alias("minor"),
                   F.count_if(F.col("is_synthetic")).alias("synthetic"))
    return counts.select("major", "minor", "synthetic",
                         F.when(F.col("minor") > 0, F.expr("major div minor")).cast("bigint")
                         .alias("ratio"))


BALANCED_SUMMARY_COLUMNS = ["cc_num", "amt", "zip", "lat", "long", "city_pop", "merch_lat",
                            "merch_long", "merchant_ix", "category_ix", "gender_ix", "job_ix",
                            "is_weekend", "time_period", "is_fraud"]


def balanced_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, min and max per numeric column of original and synthetic rows."""
    b = balanced_table(spark, data_dir).withColumn(
        "row_kind", F.when(F.col("is_synthetic"), F.lit("synthetic")).otherwise(F.lit("original")))
    cols = BALANCED_SUMMARY_COLUMNS
    long = b.select("row_kind", *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(["row_kind"], cols, "column_name", "v")
    return long.groupBy("row_kind", "column_name").agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"))


# After balancing, the minority matches the majority (given at least two
# eligible minority rows), so the counts follow from the input alone.
BALANCED_CLASS_SKEW_SQL = """
WITH c AS (SELECT count_if(is_fraud = 0) AS n0, count_if(is_fraud = 1) AS n1 FROM txn_train)
SELECT n0 AS major, greatest(n0, n1) AS minor, greatest(n0 - n1, 0) AS synthetic,
       CASE WHEN greatest(n0, n1) > 0 THEN n0 // greatest(n0, n1) END AS ratio
FROM c
"""
