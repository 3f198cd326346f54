import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.sources import EXPORT_SCHEMA, count_data_files, read_csv_export, write_parquet
from txnrisk.sources.inferred import read_headed_text


def test_file_count(spark, sf0001):
    df = spark.read.schema(EXPORT_SCHEMA).parquet(os.path.join(sf0001, "txn_test.parquet"))
    out = tempfile.mkdtemp(prefix="files-")
    write_parquet(df, f"{out}/exact", files=7)
    assert count_data_files(spark, f"{out}/exact") == 7
    back = spark.read.parquet(f"{out}/exact")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_round_trip_with_declared_schema(spark, sf0001):
    df = spark.read.schema(EXPORT_SCHEMA).parquet(os.path.join(sf0001, "txn_train.parquet"))
    out = tempfile.mkdtemp(prefix="csv-")
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(f"{out}/t"))
    back = read_csv_export(spark, f"{out}/t")
    assert back.schema == EXPORT_SCHEMA
    # Text with commas, quotes and non-ASCII letters survives; CSV turns empty text into null.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in ((f.name, f.dataType.simpleString()) for f in EXPORT_SCHEMA.fields)]
    assert back.select(norm).exceptAll(df.select(norm)).count() == 0


def test_ingest_writes_every_row_once(spark, sf0001):
    from txnrisk.plans.ingest import ingest_transaction_exports

    report = {r["split"]: r for r in ingest_transaction_exports(spark, sf0001).collect()}
    for split, table in (("train", "txn_train"), ("test", "txn_test")):
        n = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).count()
        assert report[split]["rows"] == n


def _write_lines(lines):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    return path


def test_csv_columns_go_by_name(spark):
    schema = StructType.fromDDL("row_idx long, amt double, city string")
    rows = [(1, 2.5, " a, b "), (2, None, "c")]
    blank_first = _write_lines([",city,amt", '1," a, b ",2.5', "2,c,"])
    assert [tuple(r) for r in read_csv_export(spark, blank_first, schema).collect()] == rows
    with pytest.raises(ValueError):
        read_csv_export(spark, _write_lines(["row_idx,amount,city", "1,2,c"]), schema)
    inferred = read_csv_export(spark, blank_first, None)
    assert dict(inferred.dtypes) == {"_c0": "int", "city": "string", "amt": "double"}
    assert inferred.count() == 2


def test_files_of_one_folder_may_order_their_columns_differently(spark):
    schema = StructType.fromDDL("row_idx long, amt double, city string")
    folder = tempfile.mkdtemp(prefix="csv folder-")
    for name, lines in {"a": [",amt,city", "1,2.5,x", "2,3.5,y"], "b": ["city,amt,", "z,4.5,3"],
                        "c": [",amt,city", "4,5.5,w"]}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    rows = [(1, 2.5, "x"), (2, 3.5, "y"), (3, 4.5, "z"), (4, 5.5, "w")]
    assert sorted(tuple(r) for r in read_csv_export(spark, folder, schema).collect()) == rows
    texts = read_headed_text(spark, folder, schema.names, "row_idx").collect()
    assert sorted(tuple(r) for r in texts) == [tuple(map(str, r)) for r in rows]
