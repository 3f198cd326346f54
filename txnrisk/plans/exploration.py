"""Exploration jobs over the training export: when and where fraud happens,
how amounts are spread, and how the columns relate.

Each job is one or two aggregation passes over a pruned Parquet scan; the
constants ending in ``_SQL`` state the same results in plain SQL over the
tables as views (DuckDB dialect) and serve as reference checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.stats import money_sum
from txnrisk.functions.timefeat import (hour_of_day, iso_weekday, time_period, valid_time,
                                        weekend_flag, with_time_features)
from txnrisk.operators import profile
from txnrisk.plans.common import (SQL_HOUR, SQL_NEWTIME, SQL_PERIOD, SQL_WEEKEND, feed,
                                  sql_rate_columns, test, train)
from txnrisk.sources.schemas import EXPORT_SCHEMA

# Numeric columns behind the heat map, histograms and pair plot
# (identifiers and times left out).
PLOT_COLUMNS = ["amt", "zip", "lat", "long", "city_pop", "merch_lat", "merch_long", "is_fraud"]


# --- fraud by time of day ------------------------------------------------

def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict transaction time and the weekend, hour and period features per row."""
    df = with_time_features(train(spark, data_dir).select("row_idx", "trans_date_trans_time"))
    return df.select("row_idx", "newtime", "is_weekend", "hours", "time_period")


TIME_FEATURES_SQL = f"""
SELECT row_idx, {SQL_NEWTIME} AS newtime, {SQL_WEEKEND} AS is_weekend,
       CAST({SQL_HOUR} AS INTEGER) AS hours, {SQL_PERIOD} AS time_period
FROM txn_train
"""


def time_of_day_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per time-of-day period and per weekend flag, in one pass.

    Both groupings come from one scan and one shuffle: each fraud row is
    expanded into its (dimension, bucket) pairs and the partial aggregate
    collapses them to at most seven keys per task.
    """
    t = F.col("trans_date_trans_time")
    fraud = train(spark, data_dir).where(F.col("is_fraud") == 1).select(
        time_period(hour_of_day(t)).alias("time_period"), weekend_flag(t).alias("is_weekend"))
    pairs = fraud.select(F.inline(F.array(
        F.struct(F.lit("time_period").alias("dimension"), F.col("time_period").alias("bucket")),
        F.struct(F.lit("is_weekend").alias("dimension"), F.col("is_weekend").alias("bucket")))))
    return pairs.groupBy("dimension", "bucket").agg(F.count(F.lit(1)).alias("volume"))


TIME_OF_DAY_FRAUD_REPORT_SQL = f"""
WITH f AS (SELECT {SQL_PERIOD} AS time_period, {SQL_WEEKEND} AS is_weekend
           FROM txn_train WHERE is_fraud = 1)
SELECT 'time_period' AS dimension, time_period AS bucket, count(*) AS volume
FROM f GROUP BY time_period
UNION ALL
SELECT 'is_weekend', is_weekend, count(*) FROM f GROUP BY is_weekend
"""


def _periods(df: DataFrame) -> DataFrame:
    return df.withColumn("time_period", time_period(hour_of_day("trans_date_trans_time")))


def _weekends(df: DataFrame) -> DataFrame:
    return df.withColumn("is_weekend", weekend_flag("trans_date_trans_time"))


def fraud_volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per time-of-day period (periods without fraud have no row)."""
    return profile.volume_by(_periods(train(spark, data_dir)), "time_period")


FRAUD_VOLUME_BY_PERIOD_SQL = f"""
SELECT {SQL_PERIOD} AS time_period, count(*) AS volume
FROM txn_train WHERE is_fraud = 1 GROUP BY 1
"""


def fraud_volume_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows on weekdays, weekends and with an unreadable time."""
    return profile.volume_by(_weekends(train(spark, data_dir)), "is_weekend")


FRAUD_VOLUME_BY_WEEKEND_SQL = f"""
SELECT {SQL_WEEKEND} AS is_weekend, count(*) AS volume
FROM txn_train WHERE is_fraud = 1 GROUP BY 1
"""


def fraud_share_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekend-flag group's share of all fraud (the pie chart's data)."""
    return profile.share_by(_weekends(train(spark, data_dir)), "is_weekend")


FRAUD_SHARE_BY_WEEKEND_SQL = f"""
WITH v AS (SELECT {SQL_WEEKEND} AS is_weekend, count(*) AS volume
           FROM txn_train WHERE is_fraud = 1 GROUP BY 1)
SELECT is_weekend, volume, CAST(volume AS DOUBLE) / sum(volume) OVER () AS share FROM v
"""


def fraud_share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time-of-day period's share of all fraud."""
    return profile.share_by(_periods(train(spark, data_dir)), "time_period")


FRAUD_SHARE_BY_PERIOD_SQL = f"""
WITH v AS (SELECT {SQL_PERIOD} AS time_period, count(*) AS volume
           FROM txn_train WHERE is_fraud = 1 GROUP BY 1)
SELECT time_period, volume, CAST(volume AS DOUBLE) / sum(volume) OVER () AS share FROM v
"""


def _rate_sql(key_exprs: str, key_names: str, extra: str = "") -> str:
    inner = (f"(SELECT {key_exprs}, count(*) AS rows, count_if(is_fraud = 1) AS frauds{extra} "
             f"FROM txn_train GROUP BY ALL) AS g")
    return sql_rate_columns(inner, key_names)


def fraud_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per time-of-day period with a 95% Wilson interval."""
    return profile.rate_by(_periods(train(spark, data_dir)), "time_period")


FRAUD_RATE_BY_PERIOD_SQL = _rate_sql(f"{SQL_PERIOD} AS time_period", "time_period")


def fraud_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate on weekdays and weekends with a 95% Wilson interval."""
    return profile.rate_by(_weekends(train(spark, data_dir)), "is_weekend")


FRAUD_RATE_BY_WEEKEND_SQL = _rate_sql(f"{SQL_WEEKEND} AS is_weekend", "is_weekend")


def fraud_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per card-holder gender."""
    return profile.rate_by(train(spark, data_dir), "gender")


FRAUD_RATE_BY_GENDER_SQL = _rate_sql("gender", "gender")


def fraud_rate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per card-holder job title, compared exactly as stored."""
    return profile.rate_by(train(spark, data_dir), "job")


FRAUD_RATE_BY_JOB_SQL = _rate_sql("job", "job")


def fraud_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per (state, city) of the card holder."""
    return profile.rate_by(train(spark, data_dir), ["state", "city"])


FRAUD_RATE_BY_CITY_SQL = _rate_sql("state, city", "state, city")


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and exact fraud money per merchant category."""
    df = train(spark, data_dir)
    out = profile.rate_by(df, "category", extra={
        "fraud_amount": F.coalesce(money_sum(F.when(F.col("is_fraud") == 1, F.col("amt"))),
                                   F.lit(0.0))})
    return out.select("category", "rows", "frauds", "rate", "low", "high", "fraud_amount")


FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT r.*, g.fraud_amount FROM ({_rate_sql("category", "category")}) r
JOIN (SELECT category, coalesce(CAST(sum(CASE WHEN is_fraud = 1 THEN CAST(amt AS DECIMAL(18,2)) END)
                                    AS DOUBLE), 0.0) AS fraud_amount
      FROM txn_train GROUP BY category) g ON r.category IS NOT DISTINCT FROM g.category
"""


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and exact money per merchant; one merchant holds a tenth of
    all rows, which the map-side partial aggregate absorbs."""
    df = train(spark, data_dir)
    out = profile.rate_by(df, "merchant",
                          extra={"amount": F.coalesce(money_sum("amt"), F.lit(0.0))})
    return out.select("merchant", "rows", "frauds", "rate", "amount", "low", "high")


FRAUD_RATE_BY_MERCHANT_SQL = f"""
SELECT r.merchant, r.rows, r.frauds, r.rate, g.amount, r.low, r.high
FROM ({_rate_sql("merchant", "merchant")}) r
JOIN (SELECT merchant, coalesce(CAST(sum(CAST(amt AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS amount
      FROM txn_train GROUP BY merchant) g ON r.merchant IS NOT DISTINCT FROM g.merchant
"""


def fraud_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and fraud rate per (ISO weekday, hour) of valid times."""
    t = F.col("trans_date_trans_time")
    df = train(spark, data_dir).where(valid_time(t)).select(
        iso_weekday(t).alias("weekday"), hour_of_day(t).alias("hour"), "is_fraud")
    out = df.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return out.withColumn("rate", F.col("frauds") / F.col("rows"))


FRAUD_BY_HOUR_AND_WEEKDAY_SQL = f"""
SELECT CAST(isodow({SQL_NEWTIME}) AS INTEGER) AS weekday, CAST({SQL_HOUR} AS INTEGER) AS hour,
       count(*) AS rows, count_if(is_fraud = 1) AS frauds,
       CAST(count_if(is_fraud = 1) AS DOUBLE) / count(*) AS rate
FROM txn_train WHERE {SQL_NEWTIME} IS NOT NULL GROUP BY 1, 2
"""


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and exact money per calendar month over both exports."""
    cols = ["trans_date_trans_time", "amt", "is_fraud"]
    both = train(spark, data_dir).select(*cols).unionByName(test(spark, data_dir).select(*cols))
    t = F.col("trans_date_trans_time")
    monthly = both.where(valid_time(t)).withColumn("month", F.substring(t, 1, 7))
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        money_sum("amt").alias("total_amount"),
        F.coalesce(money_sum(F.when(F.col("is_fraud") == 1, F.col("amt"))), F.lit(0.0))
        .alias("fraud_amount"))


MONTHLY_FRAUD_TREND_SQL = f"""
WITH b AS (SELECT trans_date_trans_time, amt, is_fraud FROM txn_train
           UNION ALL SELECT trans_date_trans_time, amt, is_fraud FROM txn_test)
SELECT strftime({SQL_NEWTIME}, '%Y-%m') AS month, count(*) AS rows,
       count_if(is_fraud = 1) AS frauds,
       CAST(sum(CAST(amt AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       coalesce(CAST(sum(CASE WHEN is_fraud = 1 THEN CAST(amt AS DECIMAL(18,2)) END) AS DOUBLE), 0.0)
         AS fraud_amount
FROM b WHERE {SQL_NEWTIME} IS NOT NULL GROUP BY 1
"""


# --- classes, summaries, missing values ----------------------------------

def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value (the class bar chart's data)."""
    return profile.class_frequency(train(spark, data_dir))


CLASS_FREQUENCY_SQL = "SELECT is_fraud, count(*) AS count FROM txn_train GROUP BY is_fraud"


def class_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority and minority class sizes and their truncated ratio."""
    return profile.class_skew(train(spark, data_dir))


CLASS_SKEW_SQL = """
SELECT major, minor, CASE WHEN minor > 0 THEN major // minor END AS ratio
FROM (SELECT count_if(is_fraud = 0) AS major, count_if(is_fraud = 1) AS minor FROM txn_train)
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column; one scan."""
    return profile.null_profile(train(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed per-column summary of both exports with exact nearest-rank quartiles."""
    both = (train(spark, data_dir).withColumn("split", F.lit("train"))
            .unionByName(test(spark, data_dir).withColumn("split", F.lit("test"))))
    return profile.summary_stats(both, group_col="split")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of plot columns (64 rows), one pass."""
    return profile.correlation_matrix(train(spark, data_dir), PLOT_COLUMNS)


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms of the plot columns (the pair plot's diagonal)."""
    return profile.column_histograms(train(spark, data_dir), PLOT_COLUMNS, bins)


def pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """2-D bin counts of every pair of plot columns (the pair plot's panels)."""
    return profile.pair_density(train(spark, data_dir), PLOT_COLUMNS, bins)


# --- amounts -------------------------------------------------------------

def amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, exact total, extremes and nearest-rank quartiles of amounts per category."""
    return profile.amount_by(train(spark, data_dir).select("category", "amt"), "category")


AMOUNT_BY_CATEGORY_SQL = """
WITH c AS (SELECT category, amt, count(*) OVER (PARTITION BY category) AS n,
                  row_number() OVER (PARTITION BY category ORDER BY amt) AS pos
           FROM txn_train WHERE amt IS NOT NULL),
q AS (SELECT category,
             min(CASE WHEN pos >= 0.25 * n THEN amt END) AS q1,
             min(CASE WHEN pos >= 0.5 * n THEN amt END) AS median,
             min(CASE WHEN pos >= 0.75 * n THEN amt END) AS q3
      FROM c GROUP BY category),
b AS (SELECT category, count(*) AS rows, count(amt) AS amount_rows,
             CAST(sum(CAST(amt AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
             min(amt) AS min_amount, max(amt) AS max_amount
      FROM txn_train GROUP BY category)
SELECT b.category, rows, amount_rows, total_amount, min_amount, q1, median, q3, max_amount
FROM b LEFT JOIN q ON b.category IS NOT DISTINCT FROM q.category
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per category.

    A bounded-size sketch per group (relative rank error 1e-4) instead of a
    sort, so the cost stays one pass whatever the group sizes.
    """
    df = train(spark, data_dir).select("category", "amt")
    return profile.approx_quantiles_by(df, "category", "amt",
                                       {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99})


# Amount bands as (band, lower bound included, upper bound excluded), dollars.
AMOUNT_BANDS = [(1, 0.0, 10.0), (2, 10.0, 50.0), (3, 50.0, 100.0), (4, 100.0, 200.0),
                (5, 200.0, 500.0), (6, 500.0, 1000.0), (7, 1000.0, None)]


def amount_band(amount_col: str = "amt"):
    a = F.col(amount_col)
    expr = None
    for band, lo, hi in AMOUNT_BANDS:
        cond = a >= F.lit(lo) if hi is None else (a >= F.lit(lo)) & (a < F.lit(hi))
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr


def amount_band_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds, fraud rate and exact money per amount band."""
    df = train(spark, data_dir).select(amount_band().alias("band"), "amt", "is_fraud")
    out = df.groupBy("band").agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col("is_fraud") == 1).alias("frauds"),
                                 money_sum("amt").alias("amount"))
    return out.select("band", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("rate"),
                      "amount")


AMOUNT_BAND_FRAUD_RATE_SQL = """
SELECT band, count(*) AS rows, count_if(is_fraud = 1) AS frauds,
       CAST(count_if(is_fraud = 1) AS DOUBLE) / count(*) AS rate,
       CAST(sum(CAST(amt AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM (SELECT *, CASE WHEN amt >= 0 AND amt < 10 THEN 1 WHEN amt >= 10 AND amt < 50 THEN 2
                     WHEN amt >= 50 AND amt < 100 THEN 3 WHEN amt >= 100 AND amt < 200 THEN 4
                     WHEN amt >= 200 AND amt < 500 THEN 5 WHEN amt >= 500 AND amt < 1000 THEN 6
                     WHEN amt >= 1000 THEN 7 END AS band FROM txn_train)
GROUP BY band
"""


def largest_transactions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest amounts with their category (ties to the smaller row_idx)."""
    df = train(spark, data_dir).where(F.col("amt").isNotNull()).select(
        "row_idx", "trans_num", "merchant", "category", "amt", "is_fraud")
    top = profile.top_k(df, k, [F.col("amt").desc(), F.col("row_idx").asc()])
    return top.select("rank", "row_idx", "trans_num", "merchant", "category", "amt", "is_fraud")


LARGEST_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amt DESC, row_idx) AS INTEGER) AS rank,
       row_idx, trans_num, merchant, category, amt, is_fraud
FROM txn_train WHERE amt IS NOT NULL ORDER BY amt DESC, row_idx LIMIT 10
"""


# --- table-level looks ---------------------------------------------------

def preview_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest row_idx, as stored."""
    return (train(spark, data_dir)
            .select("row_idx", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
                    "is_fraud")
            .orderBy("row_idx").limit(n))


PREVIEW_TRANSACTIONS_SQL = """
SELECT row_idx, trans_date_trans_time, cc_num, merchant, category, amt, is_fraud
FROM txn_train ORDER BY row_idx LIMIT 5
"""


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each transaction table (column-free scans)."""
    parts = [(name, reader(spark, data_dir)) for name, reader in
             (("txn_train", train), ("txn_test", test), ("txn_feed", feed))]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


SPLIT_ROW_COUNTS_SQL = """
SELECT 'txn_train' AS table_name, count(*) AS rows FROM txn_train
UNION ALL SELECT 'txn_test', count(*) FROM txn_test
UNION ALL SELECT 'txn_feed', count(*) FROM txn_feed
"""


# --- reference SQL for the profiling jobs ---------------------------------

def _unpivot_sql(select: str, columns: list[str], name: str, value: str,
                 include_nulls: bool = True) -> str:
    nulls = " INCLUDE NULLS" if include_nulls else ""
    return (f"(SELECT * FROM ({select}) UNPIVOT{nulls} "
            f"({value} FOR {name} IN ({', '.join(columns)})))")


_EXPORT_NUMERIC = [f.name for f in EXPORT_SCHEMA.fields if f.dataType.typeName() in
                   ("long", "integer", "double")]
_EXPORT_TEXT = [f.name for f in EXPORT_SCHEMA.fields if f.dataType.typeName() == "string"]
_EXPORT_DOUBLE = [f.name for f in EXPORT_SCHEMA.fields if f.dataType.typeName() == "double"]

NULL_PROFILE_SQL = "SELECT column_name, missing FROM " + _unpivot_sql(
    "SELECT " + ", ".join(
        f"count_if({c} IS NULL OR isnan({c})) AS {c}" if c in _EXPORT_DOUBLE
        else f"count_if({c} IS NULL) AS {c}" for c in [f.name for f in EXPORT_SCHEMA.fields])
    + " FROM txn_train", [f.name for f in EXPORT_SCHEMA.fields], "column_name", "missing")


def _numeric_summary_sql(source: str, groups: str) -> str:
    """Moments, extremes and nearest-rank quartiles of (groups, column_name, v) rows."""
    g = f"{groups}, " if groups else ""
    return f"""
l AS ({source}),
r AS (SELECT *, count(v) OVER (PARTITION BY {g}column_name) AS cnt,
             row_number() OVER (PARTITION BY {g}column_name ORDER BY v) AS pos FROM l
      WHERE v IS NOT NULL),
q AS (SELECT {g}column_name, min(CASE WHEN pos >= 0.25 * cnt THEN v END) AS q1,
             min(CASE WHEN pos >= 0.5 * cnt THEN v END) AS median,
             min(CASE WHEN pos >= 0.75 * cnt THEN v END) AS q3 FROM r GROUP BY ALL),
m AS (SELECT {g}column_name, count(v) AS n, avg(v) AS mean,
             CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
             min(v) AS min, max(v) AS max FROM l GROUP BY ALL)
"""


_SUMMARY_NUMERIC = _unpivot_sql(
    "SELECT split, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _EXPORT_NUMERIC)
    + " FROM (SELECT 'train' AS split, * FROM txn_train UNION ALL SELECT 'test', * FROM txn_test)",
    _EXPORT_NUMERIC, "column_name", "v")
_SUMMARY_TEXT = _unpivot_sql(
    "SELECT split, " + ", ".join(_EXPORT_TEXT)
    + " FROM (SELECT 'train' AS split, * FROM txn_train UNION ALL SELECT 'test', * FROM txn_test)",
    _EXPORT_TEXT, "column_name", "v")
SUMMARY_STATS_SQL = f"""
WITH {_numeric_summary_sql("SELECT * FROM " + _SUMMARY_NUMERIC, "split")}
SELECT m.split, m.column_name, n, mean, stddev, min, q1, median, q3, max,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM m LEFT JOIN q ON m.split = q.split AND m.column_name = q.column_name
UNION ALL
SELECT split, column_name, count(v), NULL, NULL, NULL, NULL, NULL, NULL, NULL, min(v), max(v)
FROM {_SUMMARY_TEXT} GROUP BY split, column_name
"""

_PLOT_LONG = _unpivot_sql(
    "SELECT row_number() OVER () AS rid, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PLOT_COLUMNS) + " FROM txn_train",
    PLOT_COLUMNS, "c", "v", include_nulls=False)

CORRELATION_MATRIX_SQL = f"""
WITH l AS (SELECT * FROM {_PLOT_LONG})
SELECT a.c AS col_a, b.c AS col_b,
       CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0
            THEN CASE WHEN a.c = b.c THEN 1.0
                      ELSE greatest(-1.0, least(1.0, corr(a.v, b.v))) END END AS r
FROM l a JOIN l b ON a.rid = b.rid GROUP BY 1, 2
"""

_BINNED = f"""
l AS (SELECT * FROM {_PLOT_LONG}),
b AS (SELECT c, min(v) AS lo, max(v) AS hi FROM l GROUP BY c),
x AS (SELECT l.rid, l.c, lo, hi,
             CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((v - lo) / (hi - lo) * CAST(10 AS DOUBLE)) AS INTEGER) + 1, 10)
             END AS bin
      FROM l JOIN b ON l.c = b.c)
"""
COLUMN_HISTOGRAMS_SQL = f"""
WITH {_BINNED}
SELECT c AS column_name, bin,
       lo + CAST(bin - 1 AS DOUBLE) * (hi - lo) / CAST(10 AS DOUBLE) AS bin_low,
       lo + CAST(bin AS DOUBLE) * (hi - lo) / CAST(10 AS DOUBLE) AS bin_high, count(*) AS count
FROM x GROUP BY c, bin, lo, hi
"""
PAIR_DENSITY_SQL = f"""
WITH {_BINNED}
SELECT a.c AS col_a, b.c AS col_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS count
FROM x a JOIN x b ON a.rid = b.rid AND a.c < b.c GROUP BY 1, 2, 3, 4
"""
