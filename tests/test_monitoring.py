"""Summaries of the model tables, corrected probabilities, loads of landed files and inferred types."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F
from txnrisk.sources.inferred import column_types, read_headed_text


def test_headed_text_by_name_and_its_types(spark):
    folder = tempfile.mkdtemp(prefix="headed-")
    rows = [("a,\"b\"\nc ", "1", "2.5", "2024-01-02", "2024-01-02T03:04", "99999999999", ""),
            (" é", "-7", "1e3", "2023-12-31", "2024-01-02 03:04:05.6", "3", None)]
    names = ["text", "", "real", "day", "at", "long", "none"]
    spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string").toDF(*names) \
        .coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/x")
    wanted = ["id", "long", "at", "day", "real", "text", "none"]
    table = read_headed_text(spark, f"{folder}/x", wanted, "id")
    assert table.columns == wanted and {r["text"] for r in table.collect()} == {rows[0][0], rows[1][0]}
    got = {r.column_name: (r.type, r.n, r.min, r.max) for r in column_types(table.withColumn("g", F.lit(1)), "g").collect()}
    assert got == {"id": ("int", 2, -7.0, 1.0), "long": ("bigint", 2, 3.0, 99999999999.0), "real": ("double", 2, 2.5, 1000.0),
                   "day": ("date", 2, None, None), "at": ("timestamp", 2, None, None), "text": ("string", 2, None, None),
                   "none": ("string", 0, None, None)}
    with pytest.raises(ValueError, match="other"):
        read_headed_text(spark, f"{folder}/x", ["other"], "id")
