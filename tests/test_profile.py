import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import profile
from txnrisk.operators.running import exact_quantiles, exact_quantiles_by_sort, running_totals


def test_quartiles_and_sample_stddev(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x bigint")
    r = profile.summary_stats(df).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.0, 2.0, 3.0)
    assert r["stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert (r["min"], r["max"], r["n"]) == (1.0, 4.0, 4)


def test_summary_of_strings_and_single_value(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", None), (None, None)], "s string, v double")
    rows = {r["column_name"]: r for r in profile.summary_stats(df).collect()}
    assert rows["s"]["min_text"] == "a" and rows["s"]["max_text"] == "b" and rows["s"]["n"] == 2
    assert rows["v"]["stddev"] is None and rows["v"]["q1"] == 5.0


def test_missing_counts_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, ""), (float("nan"), " ")], "x double, s string")
    got = {r["column_name"]: r["missing"] for r in profile.null_profile(df).collect()}
    assert got == {"x": 2, "s": 0}


def test_histogram_bins_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0), (None, 3.0)], "x double, c double")
    got = {(r["column_name"], r["bin"]): r["count"]
           for r in profile.column_histograms(df, ["x", "c"], bins=5).collect()}
    assert got == {("x", 1): 1, ("x", 5): 1, ("c", 1): 3}


def test_correlation_pairwise_nulls_and_constant(spark):
    rows = [(1.0, 2.0, 4.0), (2.0, None, 4.0), (3.0, 5.0, 4.0), (None, 9.0, 4.0), (7.0, 6.0, 4.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.891042, abs=1e-6)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "k")] is None and got[("k", "k")] is None and got[("x", "x")] == 1.0
    assert len(got) == 9


def test_no_fraud_gives_null_ratio(spark):
    df = spark.createDataFrame([(0,), (0,)], "is_fraud int")
    r = profile.class_skew(df).first()
    assert (r["major"], r["minor"], r["ratio"]) == (2, 0, None)


def test_running_totals_with_ranges_matches_single_window(spark):
    # Many repeated values and a hot group: the ranged path must equal the plain window.
    data = [(g, (i * 7919) % 53) for g in ("hot", "cold") for i in range(400 if g == "hot" else 30)]
    df = spark.createDataFrame(data, "g string, v int")
    plain = running_totals(df, ["g"], "v", {"n": F.count(F.lit(1))}, ranges=1)
    ranged = running_totals(df, ["g"], "v", {"n": F.count(F.lit(1))}, ranges=7)
    def key(rows):
        return sorted((r["g"], r["v"], r["n"], r["cum_n"]) for r in rows)

    assert key(plain.collect()) == key(ranged.collect())
    desc = running_totals(df, ["g"], "v", {"n": F.count(F.lit(1))}, descending=True, ranges=5)
    hot = sorted(((r["v"], r["cum_n"]) for r in desc.collect() if r["g"] == "hot"), reverse=True)
    assert hot[0][1] == sum(1 for g, v in data if g == "hot" and v == hot[0][0])
    assert hot[-1][1] == 400


def _nearest_rank(values, p):
    s = sorted(v for v in values if v is not None)
    return s[math.ceil(p * len(s)) - 1]


def test_exact_quantiles_nearest_rank(spark):
    vals = [5.0, 1.0, 3.0, None, 2.0, 4.0, 4.0]
    df = spark.createDataFrame([("a", v) for v in vals] + [("empty", None)], "g string, v double")
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    expect = [_nearest_rank(vals, p) for p in probs.values()]
    sketch = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert [sketch["a"][n] for n in probs] == expect
    assert [sketch["empty"][n] for n in probs] == [None, None, None]
    ranged = exact_quantiles_by_sort(df, ["g"], "v", probs, ranges=3).first()
    assert [ranged[n] for n in probs] == expect


def test_exact_quantiles_of_large_integers_with_ties(spark):
    # Card-number-like values beyond 2^53, with one value repeated many times.
    base = 9_900_000_000_000_000
    vals = [base + 3 * i for i in range(1, 400)] + [base + 7] * 300 + [None] * 5
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v bigint")
    probs = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.75, "e": 0.99}
    got = exact_quantiles(df, ["g"], "v", probs, accuracy=100).first()
    assert [got[n] for n in probs] == [_nearest_rank(vals, p) for p in probs.values()]


def test_bracket_path_matches_sort_path(spark):
    rows = [(g, float((i * 7919) % 1000) / 10.0) for g in ("x", "y") for i in range(3000)]
    rows += [("x", 42.0)] * 2000 + [("y", None)] * 10
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 0.75, "e": 0.999}
    fast = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=200).collect()}
    for g in ("x", "y"):
        vals = [v for k, v in rows if k == g]
        assert [fast[g][n] for n in probs] == [_nearest_rank(vals, p) for p in probs.values()]


def test_approximate_quantiles_within_rank_error(spark, sf001):
    from txnrisk.plans.exploration import approx_amount_quantiles

    got = {r["category"]: r for r in approx_amount_quantiles(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/txn_train.parquet").select("category", "amt").collect()
    by_cat = {}
    for r in rows:
        if r["amt"] is not None:
            by_cat.setdefault(r["category"], []).append(r["amt"])
    for cat, r in got.items():
        vals = sorted(by_cat.get(cat, []))
        assert r["n"] == len(vals)
        if not vals:
            assert r["q25"] is None
            continue
        n = len(vals)
        tol = max(1.0, 0.01 * n)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            v = r[name]
            assert v in vals
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - tol <= p * n <= hi + tol
        assert r["q25"] <= r["q50"] <= r["q75"] <= r["q99"]


def test_exact_quartiles_read_their_input_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    rows = spark.range(1000).selectExpr("id % 2 AS g", "id AS v").mapInPandas(counted, "g bigint, v bigint")
    found = exact_quantiles(rows, ["g"], "v", {"q1": 0.25, "median": 0.5}).orderBy("g").collect()
    assert [tuple(r) for r in found] == [(0, 248, 498), (1, 249, 499)]
    assert read.value == 2000
