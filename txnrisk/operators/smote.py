"""Distributed SMOTE: nearest minority neighbours and synthetic minority rows.

Neighbour search never pairs every minority row with every other one:

1. *Sites.*  Rows with identical coordinates collapse into one site (an
   aggregation with map-side combining).  Only the ``k + 1`` smallest ids of
   a site can ever be someone's neighbour, so a site keeps at most that many
   member ids (a rank filter that Spark applies partially before the
   shuffle, so a site holding a third of all rows costs no more).
2. *Partition tree.*  A tree over all coordinates deals the sites into cells
   of equally many points, one Spark group each.  A site is first searched in
   its own cell.  The distance of its last neighbour there then tells which
   other cells can hold a nearer one, and only these are searched, each with
   a tree of its own (:mod:`txnrisk.operators.partition_tree`).  Every other
   cell is at least that far away, so the result is exact, and the number of
   points a row is compared with hardly grows with the table.
3. *Members.*  Each row gets its own site's other members first (distance
   0, by id), then the neighbours outside.

``slack`` ends the search sooner: a cell or leaf is skipped unless it could
bring the last distance below ``1 / ratio`` of the known one and ``add`` below
it, which bounds the error against the exact answer.

Synthetic rows interpolate ``base + u * (neighbour - base)`` with ``u`` and
the neighbour drawn from a hash of ``(seed, base id, copy number)``, so the
output does not depend on partitioning (Chawla et al., JAIR 16, 2002).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.partition_tree import (PartitionTree, farthest, leaf_of, levels_for, reached, searched_radius,
                                              split_evenly)
from txnrisk.operators.running import running_totals
from txnrisk.session import cut_lineage

SMOTE_COLUMNS = ["amt", "lat", "long", "merch_lat", "merch_long"]
#: Points in a cell of the partition tree, and the largest number of cells.
CELL_POINTS = 20_000
MAX_CELLS = 8192
#: Points read on the driver for each cell to decide where cells end.
SAMPLE_PER_CELL = 20
#: Synthetic rows made by one task.
TASK_COPIES = 500_000


def eligible_points(model_df: DataFrame, cols: Sequence[str] = SMOTE_COLUMNS,
                    label_col: str = "is_fraud") -> DataFrame:
    """Minority rows with every interpolated coordinate present."""
    cond = F.col(label_col) == F.lit(1)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return model_df.where(cond)


def _neighbor_schema() -> str:
    return "row_idx bigint, neighbour_idx bigint, rank int, distance double"


def _outside_neighbors(points: DataFrame, cols: Sequence[str], slack: tuple[float, float] | None,
                       cell_points: int) -> DataFrame:
    """``(site, neighbour_idx, orank, distance)``: the nearest points of other sites.

    ``points`` has ``site``, ``hid`` (the point's id), the coordinates and
    ``need``, the number of neighbours wanted (0 in all but one row of a site).
    """
    spark, cols = points.sparkSession, list(cols)
    n = points.count()
    levels = levels_for(min(n, cell_points * MAX_CELLS), cell_points)
    # A bounded sample decides where cells end; their exact boxes are measured below.
    every = max(n // (SAMPLE_PER_CELL << levels), 1)
    sample = points.where(F.pmod(F.xxhash64("hid"), F.lit(every)) == 0).select(*cols).toPandas().to_numpy()
    levels = min(levels, levels_for(len(sample), 1))
    _, axes, cuts = split_evenly(sample, levels)

    @F.pandas_udf("int")
    def cell_of(*coords: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(np.column_stack(coords), axes, cuts), dtype="int32")

    celled = cut_lineage(points.withColumn("cell", cell_of(*cols) if levels else F.lit(0)))
    found_type = "array<struct<distance:double,id:bigint>>"
    schema = f"site bigint, need int, {', '.join(f'{c} double' for c in cols)}, radius double, found {found_type}"

    def tree(frame: pd.DataFrame) -> PartitionTree:
        return PartitionTree(frame[cols].to_numpy(), frame["hid"].to_numpy(), frame["site"].to_numpy())

    def searched(queries: pd.DataFrame, frame: pd.DataFrame, own: np.ndarray | None) -> pd.DataFrame:
        need = queries["need"].to_numpy()
        radius = np.full(len(queries), np.inf) if own is not None else queries["radius"].to_numpy()
        who, ids, distance = tree(frame).nearest(queries[cols].to_numpy(), queries["site"].to_numpy(), need, radius,
                                                 own, slack)
        pairs = [{"distance": d, "id": i} for d, i in zip(distance.tolist(), ids.tolist())]
        ends = np.searchsorted(who, np.arange(len(queries) + 1)).tolist()
        return queries.assign(radius=np.minimum(radius, farthest(who, distance, need)),
                              found=pd.Series([pairs[a:b] for a, b in zip(ends, ends[1:])], queries.index, object))[
                                  ["site", "need", *cols, "radius", "found"]]

    def in_own_cell(frame: pd.DataFrame) -> pd.DataFrame:
        own = np.flatnonzero(frame["need"] > 0)
        return searched(frame.iloc[own], frame, own)

    near = celled.groupBy("cell").applyInPandas(in_own_cell, schema)
    if levels:
        near = cut_lineage(near)
        corners = np.full((2, 1 << levels, len(cols)), np.inf)
        for row in celled.groupBy("cell").agg(*[f(c) for f in (F.min, F.max) for c in cols]).collect():
            corners[:, row["cell"]] = np.array(row[1:]).reshape(2, -1)
        low, high = corners[0], np.where(np.isinf(corners[1]), -np.inf, corners[1])

        def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                points = frame[cols].to_numpy()
                own = leaf_of(points, axes, cuts)
                who, cell = reached(points, searched_radius(frame["radius"].to_numpy(), slack), low, high)
                other = cell != own[who]
                yield frame.iloc[who[other]].assign(cell=cell[other].astype("int32"))

        visitors = near.drop("found").mapInPandas(visits, schema.replace(f"found {found_type}", "cell int"))
        farther = (visitors.groupBy("cell").cogroup(celled.groupBy("cell"))
                   .applyInPandas(lambda queries, frame: searched(queries, frame, None), schema))
        near = (near.union(farther).groupBy("site").agg(F.max("need").alias("need"),
                                                        F.flatten(F.collect_list("found")).alias("found")))
    best = F.slice(F.array_sort("found"), F.lit(1), F.col("need"))
    return (near.select("site", F.posexplode(best).alias("place", "near"))
            .select("site", F.col("near.id").alias("neighbour_idx"), (F.col("place") + 1).alias("orank"), "near.distance"))


def nearest_neighbors(points: DataFrame, k: int = 5, id_col: str = "row_idx",
                      cols: Sequence[str] = SMOTE_COLUMNS,
                      slack: tuple[float, float] | None = None,
                      cell_points: int = CELL_POINTS) -> DataFrame:
    """The ``k`` nearest other points of every point, Euclidean over ``cols``.

    Output ``row_idx, neighbour_idx, rank, distance``; ranks order by
    distance then smaller neighbour id.  ``k`` falls to ``m - 1`` for ``m``
    points; no rows when ``m < 2``.  Exact unless ``slack`` is given.
    """
    spark = points.sparkSession
    cols = list(cols)
    # The minority rows are a small share of the table; materialise them once
    # so that the search below never recomputes the upstream plan.
    pts = cut_lineage(points.select(F.col(id_col).alias("id"),
                                    *[F.col(c).cast("double").alias(c) for c in cols]))
    m = pts.count()
    k = min(k, m - 1)
    if k <= 0:
        return spark.createDataFrame([], _neighbor_schema())

    # 1. Sites and their first k + 1 members by id.
    sites = pts.groupBy(*cols).agg(F.count(F.lit(1)).alias("mult"), F.min("id").alias("site"))
    sites = cut_lineage(sites)
    members = pts.join(sites, cols, "inner").select("id", "site", "mult")
    w_site = Window.partitionBy("site").orderBy("id")
    heads = cut_lineage(members.withColumn("pos", F.row_number().over(w_site))
                        .where(F.col("pos") <= k + 1).select("site", F.col("id").alias("hid"), "pos"))

    # 2. Neighbours outside for sites with too few members of their own.
    first = F.when(F.col("pos") == 1, F.greatest(F.lit(k + 1) - F.col("mult"), F.lit(0))).otherwise(0)
    points_of = heads.join(sites, "site").select("site", "hid", *cols, first.cast("int").alias("need"))
    outside = _outside_neighbors(points_of, cols, slack, cell_points)

    # 3. Members: own site first (distance 0, by id), then outside neighbours.
    pos_of = heads.select(F.col("hid").alias("id"), F.col("pos").alias("own_pos"))
    mem = members.join(pos_of, "id", "left")
    own = mem.join(heads, "site", "inner").where(F.col("hid") != F.col("id"))
    own = own.withColumn("rank", (F.col("pos") - F.when(F.col("own_pos").isNotNull()
                                                        & (F.col("pos") > F.col("own_pos")), 1)
                                  .otherwise(0)).cast("int"))
    own = own.where(F.col("rank") <= k).select(
        F.col("id").alias("row_idx"), F.col("hid").alias("neighbour_idx"), "rank",
        F.lit(0.0).alias("distance"))
    far = mem.where(F.col("mult") <= k).join(outside, "site", "inner").select(
        F.col("id").alias("row_idx"), "neighbour_idx",
        (F.col("mult") - 1 + F.col("orank")).cast("int").alias("rank"), "distance")
    return own.unionByName(far)


def standardized(points: DataFrame, cols: Sequence[str] = SMOTE_COLUMNS,
                 id_col: str = "row_idx") -> DataFrame:
    """``id`` and each coordinate as ``(x - mean) / sample stddev`` over the
    given rows (a constant coordinate becomes 0), so that no single column
    dominates the Euclidean distance.  One aggregation gives the 2 numbers
    per column."""
    cols = list(cols)
    stats = points.agg(*[e for c in cols for e in
                         (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]).first()

    def scaled(c: str):
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c)

    return points.select(id_col, *[scaled(c) for c in cols])


def _unit_draw(seed: int, *cols, salt: str):
    """A value in [0, 1) from a 64-bit hash of the seed and columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def _pick(seed: int, k: int, *cols):
    h = F.xxhash64(F.lit(seed), F.lit("neighbour"), *cols)
    return (F.pmod(h, F.lit(k)) + 1).cast("int")


def smote(model_df: DataFrame, k: int = 5, seed: int = 12, id_col: str = "row_idx",
          label_col: str = "is_fraud", cols: Sequence[str] = SMOTE_COLUMNS,
          neighbors: DataFrame | None = None,
          slack: tuple[float, float] | None = None) -> DataFrame:
    """Balance the classes by adding synthetic minority rows.

    Every input row is kept (``copy_no`` 0, ``is_synthetic`` false).  With
    ``need`` = majority rows - minority rows > 0 and ``m`` eligible minority
    rows, each eligible row is the base of ``need div m`` synthetic rows, the
    first ``need mod m`` by id one more.  Interpolated ``cols`` are
    ``base + u (neighbour - base)``; all other columns are copied from the
    base.  Raises ``ValueError`` when rows are needed but ``m < 2``.
    """
    cols = list(cols)
    other = [c for c in model_df.columns if c not in cols and c != id_col]
    originals = model_df.select(
        F.col(id_col).alias("row_idx"), F.lit(0).alias("copy_no"), F.lit(False).alias("is_synthetic"),
        F.lit(None).cast("bigint").alias("neighbour_idx"),
        *[c for c in model_df.columns if c != id_col])
    eligible = F.col(label_col) == F.lit(1)
    for c in cols:
        eligible = eligible & F.col(c).isNotNull()
    counts = model_df.agg(F.count_if(F.col(label_col) == 0).alias("n0"),
                          F.count_if(F.col(label_col) == 1).alias("n1"),
                          F.count_if(eligible).alias("m")).first()
    need = (counts["n0"] or 0) - (counts["n1"] or 0)
    if need <= 0:
        return originals
    m = counts["m"] or 0
    if m < 2:
        raise ValueError(f"SMOTE needs at least two eligible minority rows, found {m}")
    elig = cut_lineage(eligible_points(model_df, cols, label_col))
    kk = min(k, m - 1)
    nbrs = neighbors if neighbors is not None else nearest_neighbors(elig, kk, id_col, cols, slack)

    per, extra = divmod(need, m)
    ranked = running_totals(elig.select(id_col), [], id_col, {"one": F.count(F.lit(1))})
    copies = ranked.select(F.col(id_col).alias("base"),
                           (F.lit(per) + F.when(F.col("cum_one") <= extra, 1).otherwise(0))
                           .cast("int").alias("copies")).where(F.col("copies") > 0)
    # Joins see one row per base, which carries its neighbours.  Copies are made
    # after them, in place, so the many synthetic rows are never shuffled or broadcast.
    nb_rows = elig.select(F.col(id_col).alias("neighbour_idx"), *[F.col(c).alias(f"n_{c}") for c in cols])
    near = (nbrs.select(F.col("row_idx").alias("base"), F.col("rank").alias("pick"), "neighbour_idx")
            .join(nb_rows, "neighbour_idx").groupBy("base")
            .agg(F.collect_list(F.struct("pick", "neighbour_idx", *[f"n_{c}" for c in cols])).alias("near")))
    base_rows = elig.select(F.col(id_col).alias("base"), *cols, *other)
    tasks = max(model_df.sparkSession.sparkContext.defaultParallelism, -(-need // TASK_COPIES))
    dealt = base_rows.join(copies, "base").join(near, "base").repartition(tasks, F.xxhash64("base"))
    syn = dealt.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    syn = syn.withColumns({"pick": _pick(seed, kk, F.col("base"), F.col("copy_no")),
                           "u": _unit_draw(seed, F.col("base"), F.col("copy_no"), salt="u")})
    syn = syn.select("base", "copy_no", "u", *cols, *other,
                     F.inline(F.filter("near", lambda n: n["pick"] == F.col("pick"))))
    syn = syn.select(
        F.col("base").alias("row_idx"), F.col("copy_no").cast("int").alias("copy_no"),
        F.lit(True).alias("is_synthetic"), F.col("neighbour_idx").cast("bigint").alias("neighbour_idx"),
        *[(F.col(c) + F.col("u") * (F.col(f"n_{c}") - F.col(c))).alias(c) if c in cols else F.col(c)
          for c in model_df.columns if c != id_col])
    return originals.unionByName(syn)

