"""Running totals in value order without a single-partition window.

A window ordered over a whole table, or over one huge group, runs in one
task.  ``running_totals`` avoids that, with one plan for every size:

1. rows are pre-aggregated to distinct ``(group, value)`` keys, so repeated
   values (and map-side combining) shrink the data before any shuffle;
2. the keys are range-partitioned by group and value, and each row keeps the
   number of its range;
3. per-range totals (a row per group and range) give each range its offset,
   and a window partitioned by ``(group, range)`` adds the running sum inside
   the range.

The result is exact: the ranges only decide which task sorts which values.  Exact quantiles, ROC and precision-recall curves and row numbering
all build on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.keys import null_safe_join
from txnrisk.session import cut_lineage


def running_totals(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   sums: dict[str, Column], descending: bool = False,
                   ranges: int | None = None) -> DataFrame:
    """Distinct ``(group, value)`` rows with per-value sums and running sums.

    ``sums`` maps output names to aggregate expressions evaluated per
    distinct value (for example ``{"n": F.count("*")}``).  For each name the
    result also holds ``cum_<name>``: the total over all values of the group
    up to and including this one, in ascending order of ``value_col`` or
    descending when ``descending``.  ``ranges`` fixes the number of value
    ranges; by default it is that of Spark's shuffle partitions.
    """
    group_cols, names = list(group_cols), list(sums)
    distinct = df.groupBy(*group_cols, value_col).agg(*[e.alias(n) for n, e in sums.items()])
    distinct = distinct.withColumn("_order", (-F.col(value_col)) if descending else F.col(value_col))
    by = [*group_cols, "_order"]
    dealt = distinct.repartitionByRange(*([ranges] if ranges else []), *by)
    # Kept, so that a row's range is the same in both reads below.
    ranged = cut_lineage(dealt.withColumn("_range", F.spark_partition_id()))

    totals = ranged.groupBy(*group_cols, "_range").agg(*[F.sum(n).alias(f"_tot_{n}") for n in names])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_range",
                            *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}")
                              for n in names])

    w = Window.partitionBy(*group_cols, "_range").orderBy("_order") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = null_safe_join(ranged, offsets, [*group_cols, "_range"])
    out = out.withColumns({f"cum_{n}": F.col(f"_off_{n}") + F.sum(n).over(w) for n in names})
    return out.drop("_order", "_range", *[f"_off_{n}" for n in names])


def exact_quantiles_by_sort(df: DataFrame, group_cols: Sequence[str], value_col: str,
                            probabilities: dict[str, float],
                            ranges: int | None = None) -> DataFrame:
    """Nearest-rank quantiles from running counts over every distinct value.

    For each name and probability ``p``: the smallest value ``v`` with at
    least a fraction ``p`` of the group's non-null values ``<= v``.  Groups
    whose values are all null are absent.
    """
    group_cols = list(group_cols)
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        return exact_quantiles_by_sort(df, ["_all"], value_col, probabilities, ranges).drop("_all")
    present = df.where(F.col(value_col).isNotNull())
    cum = running_totals(present, group_cols, value_col, {"n": F.count(F.lit(1))}, ranges=ranges)
    # The group total is the running count at the group's largest value.
    totals = cum.groupBy(*group_cols).agg(F.max("cum_n").alias("_n"))
    cum = null_safe_join(cum, totals, group_cols)
    return cum.groupBy(*group_cols).agg(*[
        F.min(F.when(F.col("cum_n") >= F.lit(p) * F.col("_n"), F.col(value_col))).alias(name)
        for name, p in probabilities.items()])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probabilities: dict[str, float], extra: dict[str, Column] | None = None,
                    accuracy: int = 10_000) -> DataFrame:
    """Exact nearest-rank quantiles per group without sorting every value.

    For each name and probability ``p`` the result holds the smallest value
    ``v`` with at least a fraction ``p`` of the group's non-null values
    ``<= v``; every group of ``df`` gets a row (quantiles null when it has no
    values), together with the ``extra`` aggregates.

    Pass 1 computes ``extra``, the non-null count and a bounded-size
    quantile sketch per group (rank error at most ``n / accuracy``).  A
    bracket ``[lo, hi]`` is read off the sketch around each target rank;
    pass 2 counts, in one aggregation, the values below each bracket and the
    distinct values inside it, and only those few values are ranked.  A
    bracket that turns out not to hold the answer (the sketch's guarantee
    failing) is recomputed from running counts over its whole group.
    """
    group_cols = list(group_cols)
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        return exact_quantiles(df, ["_all"], value_col, probabilities, extra,
                               accuracy).drop("_all")
    names = list(probabilities)
    probs = [probabilities[n] for n in names]
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    v = F.col(value_col)
    sketch = cut_lineage(df.groupBy(*group_cols).agg(
        F.count(v).alias("_n"), F.percentile_approx(v, lows + highs, accuracy).alias("_b"),
        *[e.alias(n) for n, e in (extra or {}).items()]))

    m = len(names)
    present = null_safe_join(df.where(v.isNotNull()).select(*group_cols, value_col),
                             sketch.select(*group_cols, "_b"), group_cols)
    integral = isinstance(df.schema[value_col].dataType, (T.ByteType, T.ShortType,
                                                          T.IntegerType, T.LongType))

    def edge(k: int, sign: int) -> Column:
        b = F.col("_b")[k]
        if not integral:
            return b  # the sketch returns stored values
        # Integers beyond 2^53 pass through doubles inside the sketch; widen
        # the bracket by a few units in the last place.
        return b + F.lit(sign) * (F.shiftright(F.abs(b), 51) + F.lit(1))

    # Every value stays one row: bit i of _place says that it lies below bracket i,
    # bit m + i that it lies inside.  Values outside all brackets are only counted.
    under = [v < edge(i, -1) for i in range(m)]
    within = [~under[i] & (v <= edge(m + i, 1)) for i in range(m)]
    place = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate([*under, *within])), F.lit(0))
    # Kept, since it is read twice below.
    placed = cut_lineage(
        present.select(*group_cols, value_col, place.alias("_place"))
        .groupBy(*group_cols, "_place", F.when(F.col("_place") >= 1 << m, v).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c")))
    counted = placed.select(*group_cols, "_v", "_c", "_place", F.explode(F.array(*map(F.lit, range(m)))).alias("_q"))

    def marked(first: int) -> DataFrame:
        return counted.where(F.getbit("_place", F.col("_q") + first) == 1)

    below = marked(0).groupBy(*group_cols, "_q").agg(F.sum("_c").alias("_below"))
    # A bracket holds about 6 n / accuracy values, ties collapsed.
    inside = running_totals(marked(m), [*group_cols, "_q"], "_v", {"_k": F.sum("_c")})
    target = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_q") + 1) * F.col("_n")
    scored = null_safe_join(null_safe_join(inside, below, [*group_cols, "_q"], "left"),
                            sketch.select(*group_cols, "_n"), group_cols)
    scored = scored.withColumn("_below", F.coalesce("_below", F.lit(0))) \
        .withColumn("_target", target)
    picks = scored.groupBy(*group_cols, "_q").agg(
        F.min(F.when(F.col("_below") + F.col("cum__k") >= F.col("_target"), F.col("_v"))).alias("_pick"),
        F.first("_below").alias("_below"), F.max("cum__k").alias("_inside"),
        F.first("_target").alias("_target"))
    # A pick is proven when the bracket holds the target rank.
    ok = (F.col("_below") < F.col("_target")) & (F.col("_below") + F.col("_inside") >= F.col("_target"))
    wide = picks.where(ok).groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("_q") == i, F.col("_pick"))).alias(n) for i, n in enumerate(names)])
    out = cut_lineage(null_safe_join(sketch.drop("_b"), wide, group_cols, "left"))
    unproven = F.lit(False)
    for n in names:
        unproven = unproven | F.col(n).isNull()
    failed = out.where((F.col("_n") > 0) & unproven).select(*group_cols)
    if failed.take(1):
        redo = exact_quantiles_by_sort(null_safe_join(df, failed, group_cols), group_cols,
                                       value_col, probabilities)
        fixed = null_safe_join(out.drop(*names), redo, group_cols, "left")
        out = out.where(~((F.col("_n") > 0) & unproven)).unionByName(fixed.select(*out.columns))
    return out.select(*group_cols, *(extra or {}).keys(), *names)
