"""Parquet sinks with a given file count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def write_parquet(df: DataFrame, path: str, files: int | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet.

    ``files`` is the number of data files, fewer only if there are fewer rows.
    The rows are dealt out evenly by one shuffle, so the steps before it keep
    all of their tasks.
    """
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files below ``path`` that hold rows.

    Uses the scan's hidden ``_metadata`` column, so only file names travel to
    the driver, never rows.
    """
    return (spark.read.parquet(path).select("_metadata.file_path").distinct().count())
