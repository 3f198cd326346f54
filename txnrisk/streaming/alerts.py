"""Alerts on cards that pay unusually often within an hour, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.cards import clean_name
from txnrisk.sources.sinks import path_exists

HOUR_S = 3600
ALERTS = "cc_num bigint, hour bigint, transactions bigint, merchants bigint, raised_by int"


def busy_card_alerts(stream: DataFrame, run_dir: str, n: int = 3) -> DataFrame:
    """Cards and clock hours (UTC) with at least ``n`` different payments, until the landed files run out.

    ``stream`` holds feed records with the number of their file, ``file_seq``.
    A payment that is delivered again counts once, and late records count
    however late they land.  ``raised_by`` is the file that completed the
    ``n``-th payment.  The stream keeps the payments of each card and hour as
    its state.  Every micro-batch writes the alerts it raised or changed to a
    folder of its own, so a batch that is repeated after a stop rewrites the
    same alerts.  A later call with the same ``run_dir`` goes on from there.
    """
    def emit(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run_dir}/alerts/batch={number}")

    hour = (F.floor(F.col("unix_time") / HOUR_S) * HOUR_S).alias("hour")
    delivery = F.when(F.col("trans_num").isNotNull(), F.struct("trans_num", "file_seq"))
    cards = (stream.select("cc_num", hour, delivery.alias("delivery"), clean_name("merchant").alias("merchant"))
             .groupBy("cc_num", "hour").agg(F.array_sort(F.collect_set("delivery")).alias("deliveries"),
                                            F.collect_set("merchant").alias("merchants"))
             .where(F.size("deliveries") >= n))
    # Sorted, the first delivery of a payment follows one of another payment.
    first = F.filter("deliveries", lambda d, i: (i == 0) | (
        d["trans_num"] != F.get("deliveries", i - 1)["trans_num"]))
    files = cards.withColumn("files", F.array_sort(F.transform(first, lambda d: d["file_seq"])))
    alerts = files.where(F.size("files") >= n).select(
        "cc_num", "hour", F.size("files").cast("bigint").alias("transactions"),
        F.size("merchants").cast("bigint").alias("merchants"), F.col("files")[n - 1].alias("raised_by"))
    (alerts.writeStream.outputMode("update").foreachBatch(emit)
     .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return raised_alerts(stream, run_dir)


def raised_alerts(stream: DataFrame, run_dir: str) -> DataFrame:
    """The latest state of every alert below ``run_dir``."""
    spark = stream.sparkSession
    schema = T.StructType([*T.StructType.fromDDL(ALERTS).fields, T.StructField("batch", T.LongType())])
    found = (spark.read.schema(schema).parquet(f"{run_dir}/alerts") if path_exists(spark, f"{run_dir}/alerts")
             else spark.createDataFrame([], schema))
    values = ["transactions", "merchants", "raised_by"]
    return (found.groupBy("cc_num", "hour").agg(F.max_by(F.struct(*values), "batch").alias("last"))
            .select("cc_num", F.timestamp_seconds("hour").alias("hour_start"), *[f"last.{c}" for c in values]))
