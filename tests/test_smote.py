import itertools
import math

import numpy as np
import pytest

from txnrisk.operators import smote as sm
from txnrisk.operators.partition_tree import PartitionTree

COLS = ["amt", "lat", "long", "merch_lat", "merch_long"]


def brute_force(points, k):
    """Exact neighbours by comparing every pair (test-sized inputs only)."""
    out = {}
    for pid, p in points.items():
        dists = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(p, q))), qid)
                       for qid, q in points.items() if qid != pid)
        out[pid] = [qid for _, qid in dists[:k]]
    return out


def frame(spark, points, label=1):
    rows = [(pid, *xs, label) for pid, xs in points.items()]
    return spark.createDataFrame(rows, "row_idx bigint, amt double, lat double, long double, "
                                       "merch_lat double, merch_long double, is_fraud int")


def neighbour_lists(df):
    got = {}
    for r in df.orderBy("row_idx", "rank").collect():
        got.setdefault(r["row_idx"], []).append(r["neighbour_idx"])
    return got


def test_exact_neighbours_with_duplicates_and_a_hot_site(spark):
    points = {}
    pid = 0
    for i in range(40):  # scattered rows
        points[pid] = (float((i * 37) % 101), 30.0 + (i * 7) % 13, -100.0 + (i % 9), 31.0, -99.0)
        pid += 1
    for _ in range(12):  # one coordinate repeated many times (a hot site)
        points[pid] = (5.0, 33.0, -95.0, 31.0, -99.0)
        pid += 1
    points[pid] = points[3]  # an exported-twice row
    got = neighbour_lists(sm.nearest_neighbors(frame(spark, points), k=5))
    assert got == brute_force(points, 5)


def test_bucketed_search_bounds(spark):
    points = {i: (float((i * 53) % 997), 25.0 + (i * 3) % 20, -120.0 + (i * 11) % 50,
                  26.0 + (i * 5) % 20, -119.0 + (i * 13) % 50) for i in range(300)}
    exact = brute_force(points, 5)
    approx = sm.nearest_neighbors(frame(spark, points), k=5, slack=(1.5, 1.0))
    got = neighbour_lists(approx)
    assert all(len(v) == 5 and len(set(v)) == 5 for v in got.values())
    pairs = {(a, b) for a, v in exact.items() for b in v}
    found = {(a, b) for a, v in got.items() for b in v}
    assert len(pairs & found) / len(pairs) >= 0.9

    def dist(a, b):
        return math.sqrt(sum((x - y) ** 2 for x, y in zip(points[a], points[b])))

    for a in points:
        e, g = dist(a, exact[a][-1]), dist(a, got[a][-1])
        assert g <= max(1.5 * e, e + 1.0) + 1e-9


def test_small_minority_triangle(spark):
    rows = [(i, 1.0, 1.0, 1.0, 1.0, 1.0, 0) for i in range(10)]
    rows += [(10, 0.0, 0.0, 0.0, 0.0, 0.0, 1), (11, 1.0, 0.0, 0.0, 0.0, 0.0, 1),
             (12, 0.0, 1.0, 0.0, 0.0, 0.0, 1)]
    df = spark.createDataFrame(rows, "row_idx bigint, amt double, lat double, long double, "
                                     "merch_lat double, merch_long double, is_fraud int")
    out = sm.smote(df, k=5, seed=12)
    syn = out.where("is_synthetic").collect()
    assert len(syn) == 7
    assert out.where("is_fraud = 1").count() == out.where("is_fraud = 0").count() == 10
    for r in syn:
        # Each synthetic point lies on an edge of the triangle.
        assert r["long"] == 0.0 and 0.0 <= r["amt"] <= 1.0 and 0.0 <= r["lat"] <= 1.0
        assert r["amt"] + r["lat"] <= 1.0 + 1e-12
    bases = sorted(r["row_idx"] for r in syn)
    assert bases == [10, 10, 10, 11, 11, 12, 12]


def test_degenerate_minority(spark):
    rows = [(0, 1.0, 1.0, 1.0, 1.0, 1.0, 0), (1, 1.0, 1.0, 1.0, 1.0, 1.0, 0),
            (2, 2.0, 2.0, 2.0, 2.0, 2.0, 1)]
    df = spark.createDataFrame(rows, "row_idx bigint, amt double, lat double, long double, "
                                     "merch_lat double, merch_long double, is_fraud int")
    with pytest.raises(ValueError):
        sm.smote(df)
    equal = df.where("row_idx <> 1")
    assert sm.smote(equal).count() == 2


def test_copies_are_made_after_all_joins(spark):
    # Synthetic rows are as many as the majority: no join may shuffle or broadcast them.
    few = frame(spark, {i: (float(i), 30.0 + i, -100.0, 31.0, -99.0) for i in range(6)})
    many = frame(spark, {100 + i: (float(i), 30.0, -100.0, 31.0, -99.0) for i in range(2000)}, label=0)
    out = sm.smote(few.union(many), k=3)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan
    assert "Join" not in plan[:plan.index("explode(sequence")]
    assert out.groupBy("is_fraud").count().select("count").distinct().count() == 1


def test_no_pairs_beyond_block_for_isolated_clusters(spark):
    # Two far-apart clusters: every neighbour comes from the own cluster.
    points = {i: (float(i % 5), 30.0, -100.0, 30.0, -100.0) for i in range(20)}
    points.update({100 + i: (5000.0 + i % 5, 40.0, -80.0, 40.0, -80.0) for i in range(20)})
    got = neighbour_lists(sm.nearest_neighbors(frame(spark, points), k=3))
    for a, v in got.items():
        assert all((a >= 100) == (b >= 100) for b in v)
    assert got == brute_force(points, 3)
    assert not list(itertools.islice((a for a in got if len(got[a]) != 3), 1))


@pytest.mark.parametrize("cell_points", [20, 20_000])
def test_dense_cluster_next_to_a_sparse_spread(spark, cell_points):
    # 600 distinct rows packed into a tiny corner next to few others; with
    # small cells, neighbours lie in several of them.
    points = {i: (0.001 * (i % 30), 30.0 + 0.0001 * (i // 30), -100.0 + 0.0003 * i, 31.0, -99.0)
              for i in range(600)}
    points.update({1000 + i: (float(10 + (i * 37) % 900), 25.0 + (i * 7) % 20, -120.0 + (i * 3) % 50,
                              30.0, -100.0) for i in range(60)})
    points.update({2000 + i: points[i % 3] for i in range(9)})
    got = neighbour_lists(sm.nearest_neighbors(frame(spark, points), k=4, cell_points=cell_points))
    assert got == brute_force(points, 4)


def test_points_compared_per_row_stay_flat(spark, sf001):
    # Ten times the fraud rows, the same number of comparisons for each.
    compared = []
    for folder in (sf001, sf001.replace("sf0.01", "sf0.1")):
        rows = sm.eligible_points(spark.read.parquet(f"{folder}/txn_train.parquet")).select("row_idx", *COLS).toPandas()
        rows = rows.drop_duplicates(COLS)
        points, ids = rows[COLS].to_numpy(), rows["row_idx"].to_numpy()
        tree = PartitionTree(points, ids, ids)
        n = len(points)
        who, _, _ = tree.nearest(points, ids, np.full(n, 5), np.full(n, np.inf), np.arange(n))
        assert len(who) == 5 * n
        compared.append(tree.compared / n)
    assert compared[1] < 1.5 * compared[0]
