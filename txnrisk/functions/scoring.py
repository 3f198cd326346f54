"""A fixed rule scorer that stands in for a model.

It flags a transaction when its amount exceeds a threshold and ranks
transactions by ``amt / (amt + threshold)``.  Because it needs no fitting,
every evaluation and streaming number computed with it can be checked
independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_THRESHOLD = 120.0


def rule_label(label_col: str = "is_fraud") -> Column:
    return F.col(label_col).cast("double")


def rule_prediction(amount_col: str = "amt", threshold: float = RULE_THRESHOLD) -> Column:
    """1.0 when the amount exceeds the threshold, else 0.0 (a null amount gives 0.0)."""
    return F.when(F.col(amount_col) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def rule_score(amount_col: str = "amt", threshold: float = RULE_THRESHOLD) -> Column:
    """``amt / (amt + threshold)``, null for a null amount."""
    a = F.col(amount_col)
    return F.try_divide(a, a + F.lit(threshold))


def with_rule_scores(df: DataFrame, label_col: str = "is_fraud", amount_col: str = "amt",
                     threshold: float = RULE_THRESHOLD) -> DataFrame:
    """Add ``label``, ``prediction`` and ``score`` from the rule scorer."""
    return df.withColumns({
        "label": rule_label(label_col),
        "prediction": rule_prediction(amount_col, threshold),
        "score": rule_score(amount_col, threshold),
    })
