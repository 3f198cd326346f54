"""Loading landed files into a table that holds each record once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources.sinks import path_exists


class Load(NamedTuple):
    """What one call has read and added."""

    files: int
    records: int
    loaded: int
    total: int


def loaded_table(stream: DataFrame, run_dir: str) -> DataFrame:
    """The table below ``run_dir``; ``batch`` tells which micro-batch added a row, ``part`` where it lies."""
    schema = T.StructType([*stream.schema.fields, T.StructField("batch", T.LongType()), T.StructField("part", T.LongType())])
    if not path_exists(stream.sparkSession, f"{run_dir}/table"):
        return stream.sparkSession.createDataFrame([], schema)
    return stream.sparkSession.read.schema(schema).parquet(f"{run_dir}/table")


def load_new_records(stream: DataFrame, run_dir: str, key: str, order: Sequence[str], file_col: str,
                     part: Column | None = None) -> Load:
    """Append every record whose ``key`` the table lacks, once, until the landed files run out.

    Of new records that share a key the first in ``order`` is taken.  A later
    call with the same folder reads only files that came since.  Each
    micro-batch has a folder of its own and compares itself with those before
    it, so one that is repeated after a stop rewrites the same rows.

    ``part`` is a whole number that all records of a key share, such as the
    day of the transaction.  The table is stored by it, and a micro-batch is
    compared with the parts it touches only.  Without it every micro-batch
    reads all keys of the table.
    """
    done: list[tuple[int, int, int]] = []
    part = (F.lit(0) if part is None else F.coalesce(part, F.lit(-1))).cast("long")

    def add(batch: DataFrame, number: int) -> None:
        placed = batch.withColumn("part", part)
        # A day's files hold transactions of a few days: so many numbers reach the driver.
        touched = [r[0] for r in placed.select("part").distinct().collect()]
        before = touched_keys(loaded_table(stream, run_dir), key, touched, number)
        first = Window.partitionBy(key).orderBy(*order)
        new = (placed.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")
               .join(before, key, "left_anti").select(*placed.columns))
        new.write.mode("overwrite").partitionBy("part").parquet(f"{run_dir}/table/batch={number}")
        read = batch.agg(F.count_distinct(file_col), F.count(F.lit(1))).first()
        done.append((*read, loaded_table(stream, run_dir).where(F.col("batch") == number).count()))

    (stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{run_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return Load(*[sum(step[k] for step in done) for k in range(3)], loaded_table(stream, run_dir).count())


def touched_keys(table: DataFrame, key: str, parts: Sequence[int], batch: int) -> DataFrame:
    """Keys that earlier micro-batches have put into the given parts; other parts are not read."""
    return table.where((F.col("batch") < batch) & F.col("part").isin(list(parts))).select(key)
