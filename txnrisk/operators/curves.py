"""ROC and precision-recall curves and their areas, computed on Spark.

The curves need running class counts in falling score order.  Scores are
first grouped (ties become one step), then running totals come from
:func:`txnrisk.operators.running.running_totals`, which sorts value ranges
in parallel instead of ordering everything in one task.  Areas are then plain
aggregates over the per-score rows:

* ROC area (trapezoids, ties as one step) = sum of ``n * (2 tp - p)`` over
  distinct scores / ``2 P N``, where ``p``/``n`` are the class counts at a
  score and ``tp`` the running positive count;
* PR area = trapezoids between consecutive (recall, precision) points, the
  curve starting at recall 0 with the first point's precision.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.running import running_totals


def score_steps(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """One row per distinct score: ``p``, ``n``, ``tp``, ``fp`` and ``step``.

    ``tp``/``fp`` count rows scoring at least this score; ``step`` is the
    1-based position of the score in falling order.  Rows with a null score
    or label are left out.
    """
    rows = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    pos = F.col(label_col) == F.lit(1)
    steps = running_totals(
        rows, [], score_col,
        {"p": F.count_if(pos), "n": F.count_if(~pos), "step": F.max(F.lit(1))},
        descending=True)
    return steps.select(F.col(score_col).alias("score"), "p", "n",
                        F.col("cum_p").alias("tp"), F.col("cum_n").alias("fp"),
                        F.col("cum_step").cast("int").alias("step"))


def _doubled_area() -> Column:
    """Twice the ROC area a step adds, in row pairs.

    Exact in 38 digits: the pairs of 10 billion rows no longer fit 64 bits.
    """
    return F.col("n").cast("decimal(18,0)") * (F.lit(2) * F.col("tp") - F.col("p")).cast("decimal(19,0)")


def roc_auc(df: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """One row ``auc``: exact trapezoid ROC area, null when a class is absent.

    The area needs no running totals over all scores.  Each range of scores adds
    its own area and, for each of its negatives, the positives of higher ranges.
    So the scores are read once, and only a row per range is put in order.
    """
    rows = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    pos = F.col(label_col) == F.lit(1)
    scores = rows.groupBy((-F.col(score_col)).alias("falling")).agg(
        F.count_if(pos).alias("p"), F.count_if(~pos).alias("n"))
    dealt = scores.repartitionByRange("falling").withColumn("range", F.spark_partition_id())
    inside = Window.partitionBy("range").orderBy("falling").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = dealt.withColumn("tp", F.sum("p").over(inside)).groupBy("range").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum(_doubled_area()).alias("own"))
    # A handful of rows from here on.
    higher = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("p").over(higher), F.lit(0)).cast("decimal(18,0)")
    tot = ranges.withColumn("area", F.col("own") + 2 * F.col("n").cast("decimal(18,0)") * before).agg(
        F.sum("p").alias("P"), F.sum("n").alias("N"), F.sum("area").alias("area"))
    return tot.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("area").cast("double")
                             / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
                      .alias("auc"))


def pr_auc(df: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """One row ``pr_auc``: trapezoid area under the precision-recall curve.

    Null when there is no positive or no negative row.
    """
    steps = score_steps(df, score_col, label_col)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    prev_tp = tp - F.col("p").cast("double")
    prev_fp = fp - F.col("n").cast("double")
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec)
    # (recall_i - recall_{i-1}) = p_i / P; summed before dividing by P.
    pieces = steps.select(F.col("p"), F.col("n"),
                          (F.col("p").cast("double") * (prec + prev_prec) / F.lit(2.0)).alias("piece"))
    tot = pieces.agg(F.sum("p").alias("P"), F.sum("n").alias("N"), F.sum("piece").alias("area"))
    return tot.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("area") / F.col("P").cast("double")).alias("pr_auc"))


def roc_pr_auc(df: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """One row ``auc``, ``pr_auc``: both areas from a single pass over the
    per-score steps (each null when a class is absent)."""
    steps = score_steps(df, score_col, label_col)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    prev_tp = tp - F.col("p").cast("double")
    prev_fp = fp - F.col("n").cast("double")
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec)
    tot = steps.agg(
        F.sum("p").alias("P"), F.sum("n").alias("N"),
        F.sum(_doubled_area()).alias("roc_num"),
        F.sum(F.col("p").cast("double") * (prec + prev_prec) / F.lit(2.0)).alias("pr_num"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return tot.select(
        F.when(ok, F.col("roc_num").cast("double")
               / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"),
        F.when(ok, F.col("pr_num") / F.col("P").cast("double")).alias("pr_auc"))


def roc_curve(df: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """ROC points: (0, 0), one per distinct score in falling order, then (1, 1).

    Columns ``point``, ``threshold``, ``fpr``, ``tpr``; no rows when a class
    is absent.
    """
    steps = score_steps(df, score_col, label_col)
    # Three numbers come back to the driver: the class totals and the step count.
    tot = steps.agg(F.sum("p").alias("P"), F.sum("n").alias("N"),
                    F.count(F.lit(1)).alias("D")).first()
    P, N, D = (tot["P"] or 0), (tot["N"] or 0), (tot["D"] or 0)
    if P == 0 or N == 0:
        steps = steps.where(F.lit(False))
    inner = steps.select(
        F.col("step").alias("point"), F.col("score").cast("double").alias("threshold"),
        (F.col("fp") / F.lit(max(N, 1))).alias("fpr"), (F.col("tp") / F.lit(max(P, 1))).alias("tpr"))
    spark = df.sparkSession
    ends = spark.createDataFrame(
        [(0, None, 0.0, 0.0), (D + 1, None, 1.0, 1.0)] if P and N else [],
        "point int, threshold double, fpr double, tpr double")
    return ends.unionByName(inner)


def binned_roc_auc(df: DataFrame, score_col: str, label_col: str = "label",
                   max_bins: int = 1000) -> DataFrame:
    """Approximate ROC area from at most ``max_bins`` groups of consecutive scores.

    With at most ``max_bins`` distinct scores each is its own group and the
    area is exact.  Otherwise rows are bucketed between the cut points of an
    approximate-quantile sketch (bounded memory, no sort), so only
    ``max_bins`` rows are ever ordered.  Each group counts as one tied step,
    which bounds the error by the largest group's share of negatives / 2.
    Returns ``auc_binned`` and ``bins_used``.
    """
    rows = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()) \
        .select(F.col(score_col).cast("double").alias("s"),
                (F.col(label_col) == F.lit(1)).alias("pos"))
    if rows.select("s").distinct().limit(max_bins + 1).count() <= max_bins:
        groups = rows.groupBy(F.col("s").alias("g"))
    else:
        fractions = [k / max_bins for k in range(1, max_bins)]
        cuts = rows.agg(F.percentile_approx("s", fractions, 20 * max_bins).alias("cuts")).first()["cuts"]
        # Bucketizer finds each score's range [c_j, c_j+1) by binary search.
        splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
        groups = Bucketizer(splits=splits, inputCol="s", outputCol="g").transform(rows).groupBy("g")
    binned = groups.agg(F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("n"))
    # At most max_bins rows from here on: a single ordered window is cheap.
    w = Window.orderBy(F.col("g").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = binned.withColumn("tp", F.sum("p").over(w))
    tot = ordered.agg(F.sum("p").alias("P"), F.sum("n").alias("N"),
                      F.sum(_doubled_area()).alias("num"),
                      F.count(F.lit(1)).alias("bins_used"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return tot.select(
        F.when(ok, F.col("num").cast("double")
               / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
        .alias("auc_binned"),
        F.col("bins_used").cast("int").alias("bins_used"))


def threshold_table(df: DataFrame, score_col: str, label_col: str = "label",
                    amount_col: str = "amt") -> DataFrame:
    """Confusion cells and fraud money at every distinct score threshold.

    A row is flagged at threshold ``t`` when its score is at least ``t``.
    Per threshold (falling): ``flagged``, ``tp``, ``fp``, ``fn``, ``tn``,
    ``caught_amount`` / ``missed_amount`` (exact sums of fraud amounts at or
    above / below it), ``precision`` and ``recall``.  Rows with a null score
    or label are left out.
    """
    rows = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    pos = F.col(label_col) == F.lit(1)
    fraud_money = F.when(pos, F.col(amount_col).cast("decimal(18,2)"))
    steps = running_totals(rows, [], score_col,
                           {"p": F.count_if(pos), "n": F.count_if(~pos),
                            "m": F.coalesce(F.sum(fraud_money), F.lit(0).cast("decimal(28,2)"))},
                           descending=True)
    # Three totals reach the driver; every row then reads them as literals.
    tot = rows.agg(F.count_if(pos).alias("P"), F.count_if(~pos).alias("N"),
                   F.sum(fraud_money).alias("M")).first()
    P, N = tot["P"] or 0, tot["N"] or 0
    M = tot["M"] if tot["M"] is not None else 0
    tp, fp = F.col("cum_p"), F.col("cum_n")
    return steps.select(
        F.col(score_col).cast("double").alias("threshold"), (tp + fp).alias("flagged"),
        tp.alias("tp"), fp.alias("fp"), (F.lit(P) - tp).alias("fn"), (F.lit(N) - fp).alias("tn"),
        F.col("cum_m").cast("double").alias("caught_amount"),
        (F.lit(M).cast("decimal(28,2)") - F.col("cum_m")).cast("double").alias("missed_amount"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.lit(P) > 0, tp / F.lit(P)).alias("recall"))
