"""Held-out evaluation with the fixed rule scorer.

The rule scorer (flag amounts above 120; rank by ``amt / (amt + 120)``)
needs no fitting, so every number of the held-out report can be checked
exactly; the same operators evaluate a trained model in
:mod:`txnrisk.plans.modeling`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import with_rule_scores
from txnrisk.operators import curves, evaluation
from txnrisk.plans.common import test
from txnrisk.session import cut_lineage


def rule_scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_test with rule ``label``, ``prediction`` and ``score``; only needed columns."""
    return with_rule_scores(test(spark, data_dir).select("row_idx", "amt", "is_fraud"))


_LABEL = "CAST(is_fraud AS DOUBLE)"
_PRED = "CASE WHEN amt > 120 THEN 1.0 ELSE 0.0 END"
_SCORE = "amt / (amt + 120.0)"
_MONEY = "CAST(sum(CAST(amt AS DECIMAL(18,2))) AS DOUBLE)"


def amount_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact money per predicted class."""
    return evaluation.sum_amount_by(rule_scored_holdout(spark, data_dir), "prediction",
                                    "sum_amount_predicted")


AMOUNT_BY_PREDICTION_SQL = f"""
SELECT CAST({_PRED} AS DOUBLE) AS prediction, {_MONEY} AS sum_amount_predicted
FROM txn_test GROUP BY 1
"""


def amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact money per actual class."""
    return evaluation.sum_amount_by(rule_scored_holdout(spark, data_dir), "label",
                                    "sum_amount_actual")


AMOUNT_BY_LABEL_SQL = f"""
SELECT {_LABEL} AS label, {_MONEY} AS sum_amount_actual FROM txn_test GROUP BY 1
"""


def count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null amounts per actual class."""
    return evaluation.count_amount_by(rule_scored_holdout(spark, data_dir), "label",
                                      "fraud_count_actual")


COUNT_BY_LABEL_SQL = f"""
SELECT {_LABEL} AS label, count(amt) AS fraud_count_actual FROM txn_test GROUP BY 1
"""


def count_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null amounts per predicted class."""
    return evaluation.count_amount_by(rule_scored_holdout(spark, data_dir), "prediction",
                                      "fraud_count_predicted")


COUNT_BY_PREDICTION_SQL = f"""
SELECT CAST({_PRED} AS DOUBLE) AS prediction, count(amt) AS fraud_count_predicted
FROM txn_test GROUP BY 1
"""


def missed_fraud_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in fraud rows the scorer did not flag."""
    return evaluation.missed_amount(rule_scored_holdout(spark, data_dir))


MISSED_FRAUD_AMOUNT_SQL = f"""
SELECT {_MONEY} AS missed_amount FROM txn_test WHERE is_fraud = 1 AND NOT (coalesce(amt > 120, false))
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """2x2 counts, rows actual 0.0 and 1.0, columns predicted."""
    return evaluation.confusion_matrix(rule_scored_holdout(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT l AS label, count_if(is_fraud = l AND {_PRED} = 0) AS pred_0,
       count_if(is_fraud = l AND {_PRED} = 1) AS pred_1
FROM txn_test, (SELECT 0.0::DOUBLE AS l UNION ALL SELECT 1.0::DOUBLE) GROUP BY l
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four confusion cells as named measure rows, zeros included."""
    return evaluation.confusion_counts(rule_scored_holdout(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT 'actual/pred ' || CAST(a AS VARCHAR) || '/' || CAST(p AS VARCHAR) AS Measure,
       count_if(is_fraud = a AND {_PRED} = p) AS Value
FROM txn_test, (SELECT 0 AS a UNION ALL SELECT 1), (SELECT 0 AS p UNION ALL SELECT 1)
GROUP BY a, p
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC areas of the continuous score and of the hard prediction."""
    scored = rule_scored_holdout(spark, data_dir)
    row = (_scalar(curves.roc_auc(scored, "score")), _scalar(curves.roc_auc(scored, "prediction")))
    return spark.createDataFrame([row], "auc_score double, auc_hard double")


def _scalar(one_row: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return one_row.first()[0]


# Exact ROC area as the chance that a fraud row outranks a genuine one,
# ties counting one half.
_AUC_SQL = """
(WITH s AS (SELECT {s} AS s, is_fraud FROM txn_test WHERE {s} IS NOT NULL),
      g AS (SELECT s, count_if(is_fraud = 1) AS p, count_if(is_fraud <> 1) AS n FROM s GROUP BY s),
      c AS (SELECT n, p, sum(p) OVER (ORDER BY s DESC) AS tp FROM g),
      t AS (SELECT sum(p) AS pp, sum(n) AS nn, sum(n * (2 * tp - p)) AS num FROM c)
 SELECT CASE WHEN pp > 0 AND nn > 0 THEN CAST(num AS DOUBLE) / (2.0 * pp * nn) END FROM t)
"""
ROC_AUC_SQL = (f"SELECT {_AUC_SQL.format(s=_SCORE)} AS auc_score, "
               f"{_AUC_SQL.format(s=_PRED)} AS auc_hard")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall areas of the continuous score and of the hard prediction."""
    scored = rule_scored_holdout(spark, data_dir)
    row = (_scalar(curves.pr_auc(scored, "score")), _scalar(curves.pr_auc(scored, "prediction")))
    return spark.createDataFrame([row], "pr_auc_score double, pr_auc_hard double")


_PR_SQL = """
(WITH s AS (SELECT {s} AS s, is_fraud FROM txn_test WHERE {s} IS NOT NULL),
      g AS (SELECT s, count_if(is_fraud = 1) AS p, count_if(is_fraud <> 1) AS n FROM s GROUP BY s),
      c AS (SELECT p, n, sum(p) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS fp,
                   row_number() OVER (ORDER BY s DESC) AS i FROM g),
      r AS (SELECT p, n, i, CAST(tp AS DOUBLE) / (tp + fp) AS prec,
                   lag(CAST(tp AS DOUBLE) / (tp + fp)) OVER (ORDER BY i) AS prev FROM c),
      t AS (SELECT sum(p) AS pp, sum(n) AS nn,
                   sum(p * (prec + coalesce(prev, prec)) / 2.0) AS area FROM r)
 SELECT CASE WHEN pp > 0 AND nn > 0 THEN area / pp END FROM t)
"""
PR_AUC_SQL = (f"SELECT {_PR_SQL.format(s=_SCORE)} AS pr_auc_score, "
              f"{_PR_SQL.format(s=_PRED)} AS pr_auc_hard")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the continuous score, for plotting."""
    return curves.roc_curve(rule_scored_holdout(spark, data_dir), "score")


ROC_CURVE_SQL = f"""
WITH g AS (SELECT {_SCORE} AS s, count_if(is_fraud = 1) AS p, count_if(is_fraud <> 1) AS n
           FROM txn_test WHERE amt IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(p) AS pp, sum(n) AS nn, count(*) AS d FROM g),
     c AS (SELECT CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER) AS point, s AS threshold,
                  sum(n) OVER (ORDER BY s DESC) AS fp, sum(p) OVER (ORDER BY s DESC) AS tp FROM g)
SELECT point, threshold, CAST(fp AS DOUBLE) / nn AS fpr, CAST(tp AS DOUBLE) / pp AS tpr
FROM c, t WHERE pp > 0 AND nn > 0
UNION ALL SELECT 0, NULL, 0.0, 0.0 FROM t WHERE pp > 0 AND nn > 0
UNION ALL SELECT CAST(d + 1 AS INTEGER), NULL, 1.0, 1.0 FROM t WHERE pp > 0 AND nn > 0
"""


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from at most 1000 groups of consecutive scores."""
    return curves.binned_roc_auc(rule_scored_holdout(spark, data_dir), "score")


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money saved and missed, fraud shares and misclassification share."""
    return evaluation.detection_summary(rule_scored_holdout(spark, data_dir))


DETECTION_SUMMARY_SQL = f"""
SELECT count(*) AS rows, count_if(is_fraud = 1) AS actual_frauds, count_if({_PRED} = 1) AS flagged,
  coalesce(CAST(sum(CASE WHEN is_fraud = 1 AND {_PRED} = 1 THEN CAST(amt AS DECIMAL(18,2)) END)
                AS DOUBLE), 0.0) AS saved_amount,
  coalesce(CAST(sum(CASE WHEN is_fraud = 1 AND {_PRED} = 0 THEN CAST(amt AS DECIMAL(18,2)) END)
                AS DOUBLE), 0.0) AS missed_amount,
  CASE WHEN count(*) > 0 THEN CAST(count_if(is_fraud = 1) AS DOUBLE) / count(*) END
    AS fraud_share_actual,
  CASE WHEN count(*) > 0 THEN CAST(count_if({_PRED} = 1) AS DOUBLE) / count(*) END
    AS fraud_share_flagged,
  CASE WHEN count(*) > 0 THEN CAST(count_if(is_fraud <> {_PRED}) AS DOUBLE) / count(*) END
    AS misclassified_share
FROM txn_test
"""


def impact_report(spark: SparkSession, data_dir: str, how: str = "full") -> DataFrame:
    """Per class: predicted and actual money and counts, joined on the class."""
    return evaluation.impact_report(rule_scored_holdout(spark, data_dir), how=how)


IMPACT_REPORT_SQL = f"""
WITH s AS (SELECT {_LABEL} AS label, CAST({_PRED} AS DOUBLE) AS prediction,
                  CAST(amt AS DECIMAL(18,2)) AS amt FROM txn_test),
p AS (SELECT prediction AS fraud, sum(amt) AS sp, count(amt) AS cp FROM s GROUP BY 1),
a AS (SELECT label AS fraud, sum(amt) AS sa, count(amt) AS ca FROM s GROUP BY 1)
SELECT coalesce(p.fraud, a.fraud) AS fraud, CAST(coalesce(sp, 0) AS DOUBLE) AS sum_amount_predicted,
       CAST(coalesce(sa, 0) AS DOUBLE) AS sum_amount_actual, coalesce(ca, 0) AS fraud_count_actual,
       coalesce(cp, 0) AS fraud_count_predicted
FROM p FULL OUTER JOIN a ON p.fraud = a.fraud
"""


RULE_REPORT_MEASURES = ["tn", "fp", "fn", "tp", "auc_hard", "auc_score", "pr_auc",
                        "saved_amount", "missed_amount"]


def report_values(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                  score: str = "score", amount: str = "amt") -> dict[str, float | None]:
    """Confusion cells, ROC and PR areas, money and shares of a scored table.

    The four needed columns are materialised once, then each figure is one
    aggregation over them; only the figures (a dozen numbers) reach the
    Spark driver.
    """
    scored = cut_lineage(scored.select(label, prediction, score, amount))
    values = evaluation.confusion_cells(scored, label, prediction).first().asDict()
    values.update(evaluation.detection_summary(scored, label, prediction, amount).first().asDict())
    values["auc_hard"] = _scalar(curves.roc_auc(scored, prediction, label))
    areas = curves.roc_pr_auc(scored, score, label).first()
    values["auc_score"], values["pr_auc"] = areas["auc"], areas["pr_auc"]
    return values


def measure_rows(spark: SparkSession, values: dict, names: list[str]) -> DataFrame:
    """``(measure, value)`` rows for the named figures."""
    rows = [(n, None if values[n] is None else float(values[n])) for n in names]
    return spark.createDataFrame(rows, "measure string, value double")


def evaluate_holdout_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full held-out report, with the rule scorer standing in for a model."""
    values = report_values(rule_scored_holdout(spark, data_dir))
    return measure_rows(spark, values, RULE_REPORT_MEASURES)


EVALUATE_HOLDOUT_RULE_SQL = f"""
WITH m AS (
  SELECT count_if(is_fraud = 0 AND {_PRED} = 0) AS tn, count_if(is_fraud = 0 AND {_PRED} = 1) AS fp,
         count_if(is_fraud = 1 AND {_PRED} = 0) AS fn, count_if(is_fraud = 1 AND {_PRED} = 1) AS tp,
         coalesce(CAST(sum(CASE WHEN is_fraud = 1 AND {_PRED} = 1 THEN CAST(amt AS DECIMAL(18,2)) END)
                  AS DOUBLE), 0.0) AS saved_amount,
         coalesce(CAST(sum(CASE WHEN is_fraud = 1 AND {_PRED} = 0 THEN CAST(amt AS DECIMAL(18,2)) END)
                  AS DOUBLE), 0.0) AS missed_amount
  FROM txn_test)
SELECT measure, value FROM (
  SELECT 'tn' AS measure, CAST(tn AS DOUBLE) AS value FROM m
  UNION ALL SELECT 'fp', CAST(fp AS DOUBLE) FROM m
  UNION ALL SELECT 'fn', CAST(fn AS DOUBLE) FROM m
  UNION ALL SELECT 'tp', CAST(tp AS DOUBLE) FROM m
  UNION ALL SELECT 'auc_hard', {_AUC_SQL.format(s=_PRED)}
  UNION ALL SELECT 'auc_score', {_AUC_SQL.format(s=_SCORE)}
  UNION ALL SELECT 'pr_auc', {_PR_SQL.format(s=_SCORE)}
  UNION ALL SELECT 'saved_amount', saved_amount FROM m
  UNION ALL SELECT 'missed_amount', missed_amount FROM m)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells and fraud money caught or missed at every score threshold."""
    return curves.threshold_table(rule_scored_holdout(spark, data_dir), "score")


THRESHOLD_SWEEP_SQL = f"""
WITH g AS (SELECT {_SCORE} AS s, count_if(is_fraud = 1) AS p, count_if(is_fraud <> 1) AS n,
                  coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(amt AS DECIMAL(18,2)) END), 0) AS m
           FROM txn_test WHERE amt IS NOT NULL GROUP BY 1),
c AS (SELECT s, sum(p) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS fp,
             sum(m) OVER (ORDER BY s DESC) AS cm FROM g),
t AS (SELECT sum(p) AS pp, sum(n) AS nn, sum(m) AS mm FROM g)
SELECT s AS threshold, CAST(tp + fp AS BIGINT) AS flagged, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS BIGINT) AS fp, CAST(pp - tp AS BIGINT) AS fn, CAST(nn - fp AS BIGINT) AS tn,
       CAST(cm AS DOUBLE) AS caught_amount, CAST(mm - cm AS DOUBLE) AS missed_amount,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN pp > 0 THEN CAST(tp AS DOUBLE) / pp END AS recall
FROM c, t
"""
