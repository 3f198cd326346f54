import math

from pyspark.sql import functions as F

from txnrisk.functions.stats import WILSON_Z, rate_columns


def _wilson(n, k, sign):
    p = k / n
    z2 = WILSON_Z * WILSON_Z
    return (p + z2 / (2 * n) + sign * WILSON_Z * math.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)


def test_wilson_interval_laws_and_values(spark):
    pairs = [(n, k) for n in (1, 2, 3, 7, 10, 99, 1000, 123457) for k in sorted({0, 1, n // 3, n - 1, n})
             if 0 <= k <= n]
    df = spark.createDataFrame(pairs, "rows bigint, frauds bigint").withColumns(rate_columns())
    for r in df.collect():
        assert 0.0 <= r["low"] <= r["rate"] <= r["high"] <= 1.0
        n, k = r["rows"], r["frauds"]
        if 0 < k < n:
            assert math.isclose(r["low"], _wilson(n, k, -1), rel_tol=1e-12)
            assert math.isclose(r["high"], _wilson(n, k, 1), rel_tol=1e-12)


def test_no_rows_gives_nulls(spark):
    df = spark.createDataFrame([(0, 0)], "rows bigint, frauds bigint").withColumns(rate_columns())
    r = df.first()
    assert (r["rate"], r["low"], r["high"]) == (None, None, None)
    assert df.select(F.col("rows")).first()[0] == 0
