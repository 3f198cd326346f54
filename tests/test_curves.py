import pytest
from pyspark.sql import functions as F

from txnrisk.operators import curves

# (score, label) with ties at 0.8 and 0.1.
TIED = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.3, 1), (0.2, 0), (0.1, 0), (0.1, 0),
        (0.05, 0)]


@pytest.fixture()
def tied(spark):
    df = spark.createDataFrame(TIED, "score double, label int")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_roc_and_pr_area_with_ties(tied):
    assert curves.roc_auc(tied, "score").first()["auc"] == pytest.approx(0.854167, abs=1e-6)
    assert curves.pr_auc(tied, "score").first()["pr_auc"] == pytest.approx(0.79375, abs=1e-6)


def test_roc_curve_points(tied):
    pts = curves.roc_curve(tied, "score").orderBy("point").collect()
    assert len(pts) == 10
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and pts[0]["threshold"] is None
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0) and pts[-1]["threshold"] is None
    assert (pts[-2]["fpr"], pts[-2]["tpr"]) == (1.0, 1.0)
    fprs = [p["fpr"] for p in pts]
    assert fprs == sorted(fprs)


def test_roc_area_over_many_ranges_equals_all_pairs(spark):
    sc = spark.sparkContext
    rows = [((i * 7919 % 400) / 400 if i % 11 else None, int(i * 31 % 97 < 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(5)
    sc.setJobGroup("areas", "building the query")
    area = curves.roc_auc(df, "score")
    built = sc.statusTracker().getJobIdsForGroup("areas")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not built  # scores are read once, when the area is asked for
    high, low = ([s for s, y in rows if s is not None and y == label] for label in (1, 0))
    won = sum(1.0 if h > s else 0.5 if h == s else 0.0 for h in high for s in low)
    assert area.first()["auc"] == won / (len(high) * len(low))


def test_single_class_gives_null_areas_and_no_curve(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 0)], "score double, label int")
    assert curves.roc_auc(df, "score").first()["auc"] is None
    assert curves.pr_auc(df, "score").first()["pr_auc"] is None
    assert curves.roc_curve(df, "score").count() == 0


def test_binned_area_exact_on_few_scores_and_close_on_many(spark, tied):
    r = curves.binned_roc_auc(tied, "score").first()
    assert r["auc_binned"] == pytest.approx(0.854167, abs=1e-6) and r["bins_used"] == 8
    many = spark.range(20000).select(
        (F.pmod(F.xxhash64("id"), F.lit(1000003)) / 1000003.0).alias("score"),
        (F.pmod(F.xxhash64(F.col("id") + 7), F.lit(10)) < 3).cast("int").alias("noise"))
    many = many.withColumn("label", ((F.col("score") + F.col("noise") * 0.5) > 0.9).cast("int"))
    exact = curves.roc_auc(many, "score").first()["auc"]
    approx = curves.binned_roc_auc(many, "score", max_bins=100).first()
    assert approx["bins_used"] <= 100
    assert abs(approx["auc_binned"] - exact) <= 0.01


def test_threshold_table_on_ties(spark):
    df = spark.createDataFrame([(s, y, 10.0 * (i + 1)) for i, (s, y) in enumerate(TIED)],
                               "score double, label int, amt double")
    rows = sorted(curves.threshold_table(df, "score").collect(), key=lambda r: -r["threshold"])
    assert len(rows) == 8
    assert [r["flagged"] for r in rows] == [1, 3, 4, 5, 6, 7, 9, 10]
    first, tied, last = rows[0], rows[1], rows[-1]
    assert (first["tp"], first["fp"], first["fn"], first["tn"]) == (1, 0, 3, 6)
    assert (tied["tp"], tied["fp"]) == (2, 1)
    assert (last["tp"], last["fn"], last["missed_amount"]) == (4, 0, 0.0)
    assert last["caught_amount"] == 10.0 + 20.0 + 40.0 + 60.0
    assert first["missed_amount"] == 20.0 + 40.0 + 60.0


def test_combined_areas_match_separate_ones(tied):
    both = curves.roc_pr_auc(tied, "score").first()
    assert both["auc"] == curves.roc_auc(tied, "score").first()["auc"]
    assert both["pr_auc"] == pytest.approx(curves.pr_auc(tied, "score").first()["pr_auc"], abs=1e-15)


def test_areas_of_very_many_rows_stay_exact(spark):
    """Steps of 3 billion rows of each class: the pairs exceed 64 bits."""
    big = 3_000_000_000
    steps = spark.createDataFrame([(big, 0, big), (big, big, 2 * big), (0, big, 2 * big)], "p long, n long, tp long")
    total = steps.agg(F.sum(curves._doubled_area())).first()[0]
    assert int(total) == big * (4 * big - big) + big * 4 * big
    assert float(total) / (2 * (2 * big) * (2 * big)) == 0.875


def test_curves_have_no_cartesian_product(spark):
    df = spark.range(500).selectExpr("id % 50 / 50.0D as s", "cast(id % 7 = 0 as int) as label")
    for plan in (curves.score_steps(df, "s", "label"), curves.roc_pr_auc(df, "s", "label")):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "NestedLoop" not in text
