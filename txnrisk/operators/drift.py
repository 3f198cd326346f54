"""How far the values of a column have moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.running import running_totals


def feature_drift(df: DataFrame, dataset_col: str, base: str, others: Sequence[str],
                  numeric: Sequence[str], discrete: Sequence[str]) -> DataFrame:
    """Compare every feature of the ``others`` data sets with the ``base`` one.

    ``df`` holds the rows of all data sets.  A numeric feature's drift is the
    largest difference of the two cumulative shares; a discrete one's is half
    the sum of the differences of its values' shares.  Both are exact, lie
    between 0 and 1, and are null when a side has no values.  Returns
    (dataset, feature, missing_train, missing_now, drift), the missing columns
    being shares of nulls among all rows.
    """
    names = [base, *others]

    def counts(rows: Column) -> dict[str, Column]:
        return {f"n{k}": F.count_if(rows & (F.col(dataset_col) == name)) for k, name in enumerate(names)}

    tables = []
    for columns, kind in ((numeric, "double"), (discrete, "string")):
        long = (df.select(dataset_col, *[F.col(c).cast(kind).alias(c) for c in columns])
                .unpivot([dataset_col], list(columns), "feature", "value"))
        present = long.where("value IS NOT NULL")
        per_value = counts(F.lit(True))
        if kind == "double":
            spread = running_totals(present, ["feature"], "value", per_value)
            column, combine = "cum_n", F.max
        else:
            spread = present.groupBy("feature", "value").agg(*[e.alias(n) for n, e in per_value.items()])
            column, combine = "n", lambda gap: F.sum(gap) / 2
        sizes = long.groupBy("feature").agg(
            *[e.alias(f"rows_{n}") for n, e in counts(F.lit(True)).items()],
            *[e.alias(f"values_{n}") for n, e in counts(F.col("value").isNotNull()).items()])
        # A row per feature.
        shares = [F.try_divide(F.col(f"{column}{k}"), F.col(f"values_n{k}")) for k in range(len(names))]
        moved = spread.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
            *[combine(F.abs(shares[k] - shares[0])).alias(f"drift{k}") for k in range(1, len(names))])
        tables.append(sizes.join(moved, "feature", "left"))
    missing = [1 - F.try_divide(F.col(f"values_n{k}"), F.col(f"rows_n{k}")) for k in range(len(names))]
    rows = F.inline(F.array(*[F.struct(
        F.lit(name).alias("dataset"), F.col("feature"), missing[0].alias("missing_train"),
        missing[k].alias("missing_now"),
        # Sums of many shares may end a rounding error above 1.
        F.when(F.col(f"drift{k}") > 1, 1.0).otherwise(F.col(f"drift{k}")).alias("drift"))
        for k, name in enumerate(names) if k]))
    return tables[0].union(tables[1]).select(rows)
