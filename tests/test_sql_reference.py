"""Each job that has reference SQL gives the same rows as DuckDB running it."""

import importlib

import pytest

from tests.helpers import assert_same_rows, duckdb_result

MODULES = ["exploration", "holdout_rule", "features", "resampling", "ingest", "streams", "card_history",
           "monitoring"]


def _pairs():
    for name in MODULES:
        mod = importlib.import_module(f"txnrisk.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=f"{name}.{fn.__name__}")


@pytest.mark.parametrize("job", ["fraud_rate_by_category", "summary_stats", "amount_by_category",
                                 "smote_neighbors", "impact_report", "roc_curve", "null_profile",
                                 "fraud_rate_by_gender", "monthly_fraud_trend", "column_histograms",
                                 "correlation_matrix", "confusion_counts", "pr_auc",
                                  "threshold_sweep",
                                 "time_of_day_fraud_report"
                                 ])
def test_odd_rows_match_reference_sql(spark, odd_dir, job):
    for name in MODULES:
        mod = importlib.import_module(f"txnrisk.plans.{name}")
        if hasattr(mod, job):
            got = getattr(mod, job)(spark, odd_dir).toPandas()
            assert_same_rows(got, duckdb_result(odd_dir, getattr(mod, f"{job.upper()}_SQL")))
            return
    raise AssertionError(job)
