"""Intermediate tables and row identity shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.session import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs a new read and never
    a recomputation, and values that depend on row order stay fixed.  The
    folders lie below ``<spark.checkpoint.dir>/txnrisk-corpus``.
    """
    path = f"{shared_dir(df.sparkSession)}/txnrisk-corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A group is large if it has more than one in this many of all rows; so many groups at most are large.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """Add its group to each row; ``size`` is the column of ``groups`` with their number of rows.

    Rows of large groups meet a broadcast table of at most ``LARGE_SHARE``
    groups, so that no task gets all of them; the others are joined by key.
    Both tables are read several times, so pass stored ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_SHARE > total
    few = F.broadcast(groups.where(large))
    return (rows.join(few, key)
            .unionByName(rows.join(few, key, "left_anti").join(groups.where(~large), key)))


def content_key(*columns: str) -> Column:
    """A 16-byte key of the values of a row's columns (null differs from empty).

    Rows that agree in all the columns share a key; they are one document
    to every operator that joins its decisions back by this key.
    """
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: T.StructType) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)
    return df.mapInArrow(run, schema)
