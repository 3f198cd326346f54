"""CSV exports without a declared schema: columns by header, types from all of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources.headers import read_by_header

# Types from the narrowest on, with the shape of their texts; the value must also convert.
_SHAPES = {
    "int": r"^[+-]?\d+$", "bigint": r"^[+-]?\d+$", "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
    "date": r"^\d{4}-\d{2}-\d{2}$", "timestamp": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"}
_NUMBERS = ("int", "bigint", "double")


def read_headed_text(spark: SparkSession, path: str, columns: Sequence[str], blank: str) -> DataFrame:
    """Read a headed CSV export as text, in the order of ``columns``, whatever order each file has.

    A blank header cell means the column ``blank``.  A header that lacks one
    of the columns is an error; further columns are left out.  Texts may hold
    line breaks, so a file is read by one task: export large tables as many files.
    """
    def reader() -> DataFrameReader:
        return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))

    def load(names: list[str], files: str | list[str]) -> DataFrame:
        missing = sorted(set(columns) - set(names))
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        text = T.StructType([T.StructField(name, T.StringType()) for name in names])
        return reader().schema(text).csv(files).select(*columns)
    return read_by_header(reader, path, blank, load)


def column_types(df: DataFrame, group_col: str) -> DataFrame:
    """Type, number of values and range of every text column, per group.

    The type is the first of int, bigint, double, date, timestamp and string
    that fits all values; nulls and empty texts are no values.  ``min`` and
    ``max`` are null for types that are no numbers.
    """
    names = [c for c in df.columns if c != group_col]
    value, number = F.col("value"), F.expr("try_cast(value AS double)")
    fits = {kind: value.rlike(shape) & F.expr(f"try_cast(value AS {kind})").isNotNull()
            for kind, shape in _SHAPES.items()}
    found = (df.unpivot([group_col], names, "column_name", "value")
             .groupBy(group_col, "column_name").agg(
                 F.count_if(value != "").alias("n"), F.min(F.when(fits["double"], number)).alias("_min"),
                 F.max(F.when(fits["double"], number)).alias("_max"),
                 *[F.count_if(fit).alias(f"_{kind}") for kind, fit in fits.items()]))
    kind = F.coalesce(*[F.when((F.col("n") > 0) & (F.col(f"_{k}") == F.col("n")), k) for k in _SHAPES],
                      F.lit("string"))
    return found.withColumn("type", kind).select(
        group_col, "column_name", "type", "n",
        *[F.when(F.col("type").isin(*_NUMBERS), F.col(f"_{c}")).alias(c) for c in ("min", "max")])
