"""Model search invariants on the sf0.01 tables (one full search)."""

import pytest
from pyspark.sql import functions as F
from txnrisk.operators import training as tr


def test_folds_are_disjoint_and_deterministic(spark, sf001):
    df = spark.read.parquet(f"{sf001}/txn_train.parquet").select("row_idx")
    a = df.withColumn("f", tr.fold_column()).collect()
    b = df.repartition(5).withColumn("f", tr.fold_column()).collect()
    assert sorted(a) == sorted(b)
    assert {r["f"] for r in a} == {0, 1}


def test_candidate_names_and_defaults(spark, sf001):
    from txnrisk.plans.common import model_grid

    cands = tr.candidates_from_grid(model_grid(spark, sf001))
    assert [c.candidate_id for c in cands] == list(range(1, 12))
    rf = tr.estimator(next(c for c in cands if c.family == "random_forest"))
    assert rf.getNumTrees() == 50 and rf.getMaxDepth() == 5 and rf.getMaxBins() == 32
    gbt = tr.estimator(next(c for c in cands if c.family == "gradient_boosted_trees"))
    assert (gbt.getMaxDepth(), gbt.getMaxIter(), gbt.getStepSize()) == (10, 15, 0.1)


@pytest.mark.parametrize("family", ["random_forest", "gradient_boosted_trees"])
def test_tree_fits_keep_no_node_ids(spark, family):
    # They would take memory for each tree and row.
    assert not tr.estimator(tr.Candidate(1, family)).getCacheNodeIds()


def test_training_sets_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(tr, "PARTITION_ROWS", 1000)
    uneven = spark.range(0, 9000, 1, 1).union(spark.range(0, 1000, 1, 15))
    sizes = [r["count"] for r in tr.fitting_set(uneven).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 10_000
    assert max(sizes) <= 1010


def test_training_sets_are_computed_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            made.add(len(frame))
            yield frame

    assert tr.fitting_set(spark.range(0, 1000, 1, 4).mapInPandas(counted, "id bigint")).count() == 1000
    assert made.value == 1000
