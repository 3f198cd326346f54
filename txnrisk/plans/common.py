"""Shared plumbing of the jobs: inputs, the work folder and DuckDB snippets."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from txnrisk import __version__
from txnrisk.functions.timefeat import with_time_features
from txnrisk.session import shared_dir
from txnrisk.sources.exports import read_table


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_train")


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_test")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_grid")


def featured(df: DataFrame) -> DataFrame:
    """``df`` with the strict time features added."""
    return with_time_features(df)


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for the outputs of jobs over ``data_dir``.

    It lies below the shared checkpoint folder, in a subfolder named after
    the input folder (and the library version), so jobs over different
    inputs never mix their models or tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    # The library version is part of the path: saved models and tables are
    # only ever read back by the code that wrote them.
    return "/".join([shared_dir(spark), "txnrisk", __version__, tag, *parts])


def fresh_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new, unused folder below :func:`work_dir` (for one run's checkpoints)."""
    return work_dir(spark, data_dir, *parts, uuid.uuid4().hex)


# --- DuckDB snippets for the reference SQL of the jobs -------------------
# Strict parse of the export's time text: the whole text must be
# yyyy-MM-dd HH:mm:ss and a real instant.
SQL_NEWTIME = ("CASE WHEN regexp_full_match(trans_date_trans_time, "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END")
SQL_HOUR = f"hour({SQL_NEWTIME})"
SQL_WEEKEND = f"CAST(isodow({SQL_NEWTIME}) IN (6, 7) AS INTEGER)"
SQL_PERIOD = (f"CASE WHEN {SQL_HOUR} > 4 AND {SQL_HOUR} < 8 THEN 0 "
              f"WHEN {SQL_HOUR} > 8 AND {SQL_HOUR} < 12 THEN 1 "
              f"WHEN {SQL_HOUR} > 12 AND {SQL_HOUR} < 16 THEN 2 "
              f"WHEN {SQL_HOUR} > 16 AND {SQL_HOUR} < 20 THEN 3 ELSE 4 END")
# Wilson score interval bounds from columns rows and frauds, z = 1.959964,
# all in double arithmetic (DuckDB reads 2.0 as a decimal otherwise).
_Z = "CAST(1.959964 AS DOUBLE)"
_N = "CAST(rows AS DOUBLE)"
SQL_RATE = "(CAST(frauds AS DOUBLE) / CAST(rows AS DOUBLE))"
_SPREAD = (f"{_Z}*sqrt({{r}}*(CAST(1 AS DOUBLE)-{{r}})/{_N} "
           f"+ {_Z}*{_Z}/(CAST(4 AS DOUBLE)*{_N}*{_N}))")
_CENTRE = f"{{r}} + {_Z}*{_Z}/(CAST(2 AS DOUBLE)*{_N})"
_SCALE = f"(CAST(1 AS DOUBLE) + {_Z}*{_Z}/{_N})"
SQL_WILSON_LOW = f"greatest(CAST(0 AS DOUBLE), least(({_CENTRE} - {_SPREAD}) / {_SCALE}, {{r}}))"
SQL_WILSON_HIGH = f"least(CAST(1 AS DOUBLE), greatest(({_CENTRE} + {_SPREAD}) / {_SCALE}, {{r}}))"


def sql_rate_columns(rows_frauds_table: str, keys: str) -> str:
    """SELECT adding rate, low and high to a (keys, rows, frauds) subquery."""
    r = SQL_RATE
    return (f"SELECT {keys}, rows, frauds, {r} AS rate, "
            f"{SQL_WILSON_LOW.format(r=r)} AS low, {SQL_WILSON_HIGH.format(r=r)} AS high "
            f"FROM {rows_frauds_table}")
