"""Profiling operators: class balance, summaries, missing values,
correlations, histograms and fraud rates by any key.

Each is one or two aggregation passes whose partial aggregates combine on
the map side, so a hot key (one merchant holding a tenth of all rows) costs
no more than any other: only one partial row per key and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.stats import money_sum, rate_columns
from txnrisk.operators.running import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_fraud(label_col: str = "is_fraud") -> Column:
    return F.col(label_col) == F.lit(1)


def class_frequency(df: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Rows per label value."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def class_skew(df: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Majority (label 0) and minority (label 1) sizes and their truncated ratio."""
    counts = df.agg(F.count_if(F.col(label_col) == 0).alias("major"),
                    F.count_if(F.col(label_col) == 1).alias("minor"))
    return counts.select("major", "minor",
                         F.when(F.col("minor") > 0,
                                F.expr("major div minor")).cast("bigint").alias("ratio"))


def volume_by(df: DataFrame, keys: Sequence[str] | str, label_col: str = "is_fraud") -> DataFrame:
    """Fraud rows per key value as ``volume``; keys without fraud have no row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.where(is_fraud(label_col)).groupBy(*keys).agg(F.count(F.lit(1)).alias("volume"))


def share_by(df: DataFrame, keys: Sequence[str] | str, label_col: str = "is_fraud") -> DataFrame:
    """Fraud volume per key and its share of all fraud rows.

    The share's denominator is a window over the grouped rows (one row per
    key value), never over the input rows.
    """
    vol = volume_by(df, keys, label_col)
    return vol.withColumn("share", F.col("volume") / F.sum("volume").over(Window.partitionBy()))


def rate_by(df: DataFrame, keys: Sequence[str] | str, label_col: str = "is_fraud",
            extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows, fraud rows, fraud rate and 95% Wilson interval per key value.

    Null is a key value of its own.  ``extra`` adds more aggregates.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(is_fraud(label_col)).alias("frauds")]
    aggs += [e.alias(n) for n, e in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs).withColumns(rate_columns())


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN in floating columns; one scan."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "missing")


def summary_stats(df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Typed per-column summary: n, mean, sample stddev, min, quartiles, max.

    Numeric columns get moments and nearest-rank quartiles (the smallest
    value with at least p of the non-null values at or below it); string
    columns get their least and greatest values by code point.  Moments and
    a quantile sketch come from one aggregation per column type; the exact
    quartiles then rank only the values the sketch brackets
    (:func:`txnrisk.operators.running.exact_quantiles`).
    """
    groups = [group_col] if group_col else []
    fields = [f for f in df.schema.fields if f.name not in groups]
    integral = [f.name for f in fields if isinstance(f.dataType, _INTEGRAL)]
    floating = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)
                and f.name not in integral]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]

    out_schema_cols = ["column_name", "n", "mean", "stddev", "min", "q1", "median", "q3", "max",
                       "min_text", "max_text"]

    def numbers(names: list[str], cast: str) -> DataFrame:
        long = df.select(*groups, *[F.col(n).cast(cast).alias(n) for n in names]) \
            .unpivot(groups, names, "column_name", "v")
        # Mean of integers from an exact decimal sum: one rounding, at the end.
        mean_expr = (F.sum(F.col("v").cast("decimal(38,0)")).cast("double") / F.count("v")
                     if cast == "bigint" else F.avg("v"))
        moments = {"n": F.count("v"), "mean": mean_expr,
                   "stddev": F.stddev_samp(F.col("v").cast("double")),
                   "min": F.min("v").cast("double"), "max": F.max("v").cast("double")}
        part = exact_quantiles(long, [*groups, "column_name"], "v",
                               {"q1": 0.25, "median": 0.5, "q3": 0.75}, extra=moments)
        part = part.withColumns({"stddev": F.when(F.col("n") >= 2, F.col("stddev")),
                                 **{q: F.col(q).cast("double") for q in ("q1", "median", "q3")},
                                 "min_text": F.lit(None).cast("string"),
                                 "max_text": F.lit(None).cast("string")})
        return part.select(*groups, *out_schema_cols)

    # Both kinds run several jobs; neither waits for the other.
    with ThreadPoolExecutor(max_workers=2) as pool:
        kinds = [pool.submit(numbers, names, cast) for names, cast in ((integral, "bigint"), (floating, "double")) if names]
        parts = [kind.result() for kind in kinds]
    if strings:
        long = df.select(*groups, *strings).unpivot(groups, strings, "column_name", "v")
        part = long.groupBy(*groups, "column_name").agg(
            F.count("v").alias("n"), F.min("v").alias("min_text"), F.max("v").alias("max_text"))
        nulls = {c: F.lit(None).cast("double") for c in
                 ("mean", "stddev", "min", "q1", "median", "q3", "max")}
        parts.append(part.withColumns(nulls).select(*groups, *out_schema_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, diagonal included.

    Each row is expanded into one ``(pair, x, y)`` entry per unordered pair
    and aggregated by pair with the pairwise regression sums, which skip an
    entry when either value is missing.  The partial aggregate leaves one row
    per pair and task before the shuffle.  A constant column or fewer than
    two complete pairs gives null.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs]))
    sums = df.select(entries).groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))))
    same = F.struct(F.col("col_a"), F.col("col_b"), r.alias("r"))
    swapped = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("r"))
    # Off-diagonal pairs are emitted in both orders, the diagonal once.
    return sums.select(F.inline(F.when(F.col("col_a") == F.col("col_b"), F.array(same))
                                .otherwise(F.array(same, swapped))))


def column_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column over non-null values (one pass, 2 numbers per column)."""
    row = df.agg(*[e for c in columns for e in
                   (F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                    F.max(F.col(c).cast("double")).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def bin_expr(value: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Equal-width bin 1..bins; the maximum falls in the last bin, a constant in bin 1."""
    if lo is None:
        return F.lit(None).cast("int")
    v = value.cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    raw = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(bins))).cast("int") + 1
    return F.when(v.isNotNull(), F.least(raw, F.lit(bins)))


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column; nulls are left out."""
    columns = list(columns)
    bounds = column_bounds(df, columns)
    binned = df.select(*[bin_expr(F.col(c), *bounds[c], bins).alias(c) for c in columns])
    long = binned.unpivot([], columns, "column_name", "bin").where(F.col("bin").isNotNull())
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    lo = F.col("_lo")
    width = F.col("_hi") - F.col("_lo")
    edges = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.lit(bounds[c][0]).cast("double").alias("_lo"),
                                        F.lit(bounds[c][1]).cast("double").alias("_hi"))
                               for c in columns]))
    spark = df.sparkSession
    edge_df = spark.range(1).select(edges)
    out = counts.join(edge_df, "column_name", "inner")  # one row per column
    return out.select(
        "column_name", "bin",
        (lo + (F.col("bin") - 1).cast("double") * width / F.lit(float(bins))).alias("bin_low"),
        (lo + F.col("bin").cast("double") * width / F.lit(float(bins))).alias("bin_high"),
        "count")


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for each unordered column pair (by name), both values present.

    Every row yields one (pair, bin, bin) key per pair; the partial
    aggregate collapses them to at most pairs x bins^2 keys per task before
    the shuffle.
    """
    columns = sorted(columns)
    bounds = column_bounds(df, columns)
    binned = df.select(*[bin_expr(F.col(c), *bounds[c], bins).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    cells = F.inline(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                        F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
                               for a, b in pairs]))
    long = binned.select(cells).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


def amount_by(df: DataFrame, keys: Sequence[str] | str, amount_col: str = "amt") -> DataFrame:
    """Rows, non-null amounts, exact total, extremes and nearest-rank quartiles per key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = exact_quantiles(df.select(*keys, amount_col), keys, amount_col,
                          {"q1": 0.25, "median": 0.5, "q3": 0.75},
                          extra={"rows": F.count(F.lit(1)), "amount_rows": F.count(amount_col),
                                 "total_amount": money_sum(amount_col),
                                 "min_amount": F.min(amount_col), "max_amount": F.max(amount_col)})
    return out.select(*keys, "rows", "amount_rows", "total_amount", "min_amount", "q1", "median",
                      "q3", "max_amount")


def approx_quantiles_by(df: DataFrame, keys: Sequence[str] | str, value_col: str,
                        probabilities: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key with a bounded sketch per group.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose size depends
    on ``accuracy``, not on the rows, so a hot key costs the same memory as
    any other; the rank error is at most ``n / accuracy``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    names = list(probabilities)
    q = F.percentile_approx(value_col, [probabilities[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(F.count(value_col).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Spark runs ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition; the rank window then sees only those
    ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
