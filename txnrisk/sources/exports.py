"""Readers for the transaction tables.

Every reader passes a declared schema, so no inference job runs and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from txnrisk.sources.headers import read_by_header
from txnrisk.sources.schemas import EXPORT_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, path: str, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Read a Parquet export with a declared schema (no inference pass)."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known transaction tables from ``data_dir``."""
    return read_export(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_csv_export(spark: SparkSession, path: str, schema: StructType | None = EXPORT_SCHEMA,
                    header: bool = True) -> DataFrame:
    """Read a CSV export with a header.

    With ``schema`` given, columns are matched by the names in each file's own
    header, in any order, and no inference pass runs; a blank header cell
    stands for the schema's first column, and a header with other columns is
    an error.  With ``schema=None`` the types are inferred (one extra scan),
    one header holds for all files, and a blank header cell becomes ``_c0``.
    Without a header columns go by position.
    Takes any Hadoop path, object stores included.
    """
    # Leading and trailing blanks are part of a value (a category spelled
    # with a trailing blank is another category), so none are trimmed.
    def reader() -> DataFrameReader:
        return (spark.read.option("header", header).option("multiLine", False)
                .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", True))

    def load(names: list[str], files: str | list[str]) -> DataFrame:
        if sorted(names) != sorted(schema.names):
            raise ValueError(f"{path} has the columns {names}, not {schema.names}")
        return reader().schema(StructType([schema[name] for name in names])).csv(files).select(*schema.names)

    if schema is None:
        return reader().option("inferSchema", True).csv(path)
    if header:
        return read_by_header(reader, path, schema.names[0], load)
    return reader().schema(schema).csv(path)
