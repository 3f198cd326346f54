"""Feature preparation: category codes, the model column set, imputation and
assembly into the vector the classifiers read.

Codes are fitted on the training export only and applied unchanged to
held-out rows and to the stream.  They are a table with a row per distinct
value, joined to the rows: the vocabulary never passes through the driver.
The codes with the fill values and the assembler form the *feature model*,
which is saved next to the classifier and loaded by every scoring job.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.timefeat import hour_of_day, time_period, weekend_flag
from txnrisk.operators.running import running_totals
from txnrisk.session import written_table

CATEGORY_COLUMNS = ["merchant", "category", "gender", "job"]
CODE_COLUMNS = [f"{c}_ix" for c in CATEGORY_COLUMNS]
# The classifiers' inputs, in vector order.
MODEL_INPUTS = ["amt", "zip", "city_pop", "merch_lat", "merch_long", "merchant_ix", "category_ix",
                "gender_ix", "job_ix", "is_weekend", "time_period"]
# Columns of the model table: carried identifiers and positions, the inputs, the label.
MODEL_COLUMNS = ["row_idx", "cc_num", "amt", "zip", "lat", "long", "city_pop", "merch_lat",
                 "merch_long", "merchant_ix", "category_ix", "gender_ix", "job_ix", "is_weekend",
                 "time_period", "is_fraud"]
# Inputs that can be missing on raw rows and are filled at scoring time.
FILLED_INPUTS = ["amt", "zip", "city_pop", "merch_lat", "merch_long", "is_weekend"]


def category_counts(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Frequency-ordered codes per column: ``column_name, value, count, code``.

    Values are compared exactly as stored; codes run 0..k-1 by falling count,
    ties by ascending code point.  A code is a running count over the distinct
    values, so a large vocabulary is ranked by many tasks.
    """
    columns = list(columns)
    long = df.select(*columns).unpivot([], columns, "column_name", "value") \
        .where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = counts.select("column_name", F.struct((-F.col("count")).alias("less"), "value").alias("place"))
    ranked = running_totals(ranked, ["column_name"], "place", {"n": F.count(F.lit(1))})
    return ranked.select("column_name", F.col("place.value").alias("value"),
                         (-F.col("place.less")).alias("count"),
                         (F.col("cum_n") - 1).cast("double").alias("code"))


def fit_codes(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """:func:`category_counts` as a written table, whose size Spark knows when it plans joins."""
    return written_table(category_counts(df, columns))


def with_code_time_features(df: DataFrame) -> DataFrame:
    """Add ``is_weekend`` and ``time_period`` from the strict transaction time."""
    t = F.col("trans_date_trans_time")
    return df.withColumns({"is_weekend": weekend_flag(t),
                           "time_period": time_period(hour_of_day(t))})


def apply_codes(df: DataFrame, codes: DataFrame,
                columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<column>_ix`` to batch or stream rows by joining the codes.

    Unseen values and nulls get code k, the number of coded values.  Spark
    broadcasts a vocabulary whose files are below its size limit and shuffles
    a larger one.
    """
    # One number per column reaches the driver.
    sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    for c in columns:
        own = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"_{c}_code"))
        df = (df.join(own, F.col(c) == F.col(f"_{c}_value"), "left")
              .withColumn(f"{c}_ix", F.coalesce(f"_{c}_code", F.lit(float(sizes.get(c, 0)))))
              .drop(f"_{c}_value", f"_{c}_code"))
    return df


def strip_metadata(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ML attribute metadata so trees treat codes as plain numbers."""
    return df.withColumns({c: F.col(c).alias(c, metadata={}) for c in columns})


def model_table(df: DataFrame, codes: DataFrame) -> DataFrame:
    """The model columns of a raw export: codes and time features added,
    identity, raw text and time columns dropped."""
    coded = apply_codes(with_code_time_features(df), codes)
    cols = [c for c in MODEL_COLUMNS if c in coded.columns]
    return coded.select(*cols)


def assembled(df: DataFrame, label_col: str = "is_fraud", id_col: str = "row_idx") -> DataFrame:
    """Rows whose model inputs are all present: ``id``, ``features`` array, ``label``."""
    complete = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in MODEL_INPUTS)))
    return complete.select(
        id_col, F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]).alias("features"),
        F.col(label_col).cast("double").alias("label"))


class FeatureModel(NamedTuple):
    """Category codes, and the steps that fill missing inputs and assemble the vector."""

    codes: DataFrame
    steps: PipelineModel

    def save(self, path: str) -> None:
        """Write both parts below ``path``, replacing those of an earlier model."""
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        self.steps.write().overwrite().save(f"{path}/steps")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        return cls(spark.read.parquet(f"{path}/codes"), PipelineModel.load(f"{path}/steps"))


def fit_feature_model(train_raw: DataFrame, further: Sequence[str] = ()) -> FeatureModel:
    """Fit the feature model on a raw training export.

    Besides the codes it has a median imputer for inputs that may be missing
    on raw rows (``<col>_filled``), and an assembler that builds ``features``
    in :data:`MODEL_INPUTS` order.  ``further`` names columns of the rows that
    are inputs too, after the others, and may be missing as well.
    """
    filled = [*FILLED_INPUTS, *further]
    base = with_code_time_features(train_raw).select(*[F.col(c).cast("double").alias(c) for c in filled])
    # The codes do not depend on the fill values: fit them alongside.
    with ThreadPoolExecutor(max_workers=1) as pool:
        codes = pool.submit(fit_codes, train_raw)
        imputer = Imputer(inputCols=filled, outputCols=[f"{c}_filled" for c in filled],
                          strategy="median", relativeError=0.001).fit(base)
    inputs = [f"{c}_filled" if c in filled else c for c in (*MODEL_INPUTS, *further)]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    return FeatureModel(codes.result(), PipelineModel([imputer, assembler]))


def coded_inputs(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw rows (batch or stream) with all model inputs, those that can be missing not yet filled."""
    return apply_codes(with_code_time_features(df), codes)


def filled_features(df: DataFrame, feature_model: FeatureModel) -> DataFrame:
    """Rows with all model inputs, with missing ones filled and the ``features`` vector."""
    wanted = feature_model.steps.stages[0].getInputCols()
    out = feature_model.steps.transform(df.withColumns({c: F.col(c).cast("double") for c in wanted}))
    return strip_metadata(out, ["features"])


def prepare_for_scoring(df: DataFrame, feature_model: FeatureModel) -> DataFrame:
    """Raw rows (batch or stream) with codes, time features, filled inputs and
    the ``features`` vector; nothing is fitted here."""
    return filled_features(coded_inputs(df, feature_model.codes), feature_model)
