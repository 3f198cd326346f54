"""Column expressions used across the jobs; all are built-in Spark functions,
so they stay inside whole-stage code generation."""

from txnrisk.functions.timefeat import (TIME_FORMAT, DEFAULT_PERIODS, parse_time, valid_time,
                                        hour_of_day, weekend_flag, iso_weekday, time_period,
                                        with_time_features)
from txnrisk.functions.stats import (WILSON_Z, wilson_low, wilson_high, money, money_sum,
                                     rate_columns)
from txnrisk.functions.scoring import (RULE_THRESHOLD, rule_label, rule_prediction, rule_score,
                                       with_rule_scores)

__all__ = ["TIME_FORMAT", "DEFAULT_PERIODS", "parse_time", "valid_time", "hour_of_day",
           "weekend_flag", "iso_weekday", "time_period", "with_time_features", "WILSON_Z",
           "wilson_low", "wilson_high", "money", "money_sum", "rate_columns", "RULE_THRESHOLD",
           "rule_label", "rule_prediction", "rule_score", "with_rule_scores"]
