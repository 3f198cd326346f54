import datetime as dt

from pyspark.sql import functions as F

from txnrisk.functions.timefeat import (hour_of_day, iso_weekday, parse_time, time_period,
                                        weekend_flag)


def test_time_period_of_every_hour(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = [r[0] for r in df.orderBy("h").select(time_period("h")).collect()]
    assert got == [4, 4, 4, 4, 4, 0, 0, 0, 4, 1, 1, 1, 4, 2, 2, 2, 4, 3, 3, 3, 4, 4, 4, 4]


def test_weekend_flag_friday_to_monday(spark):
    texts = [(f"2024-01-0{d} 12:00:00",) for d in (5, 6, 7, 8)]
    df = spark.createDataFrame(texts, "t string")
    got = [r[0] for r in df.select(weekend_flag("t")).collect()]
    assert got == [0, 1, 1, 0]
    assert [r[0] for r in df.select(iso_weekday("t")).collect()] == [5, 6, 7, 1]


def test_bad_times_give_nulls_and_catch_all_period(spark):
    rows = [("junk",), (None,), ("2023-02-03 18:12:17.140",), ("2023-01-19T12:31:41",),
            (" 2023-01-05 10:11:12",), ("0000-00-00 00:00:00",), ("2023-02-30 10:00:00",),
            ("",), ("n/a",)]
    df = spark.createDataFrame(rows, "t string").select(
        parse_time("t").alias("ts"), hour_of_day("t").alias("h"), weekend_flag("t").alias("w"),
        time_period(hour_of_day("t")).alias("p"))
    for r in df.collect():
        assert r["ts"] is None and r["h"] is None and r["w"] is None and r["p"] == 4


def test_valid_time_is_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2024-03-09 23:59:58",)], "t string")
    r = df.select(parse_time("t").alias("ts"), hour_of_day("t").alias("h")).first()
    assert r["ts"] == dt.datetime(2024, 3, 9, 23, 59, 58)
    assert r["h"] == 23
