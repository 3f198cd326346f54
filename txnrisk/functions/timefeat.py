"""Strict transaction-time parsing and the time features derived from it.

The export writes times as ``yyyy-MM-dd HH:mm:ss`` wall clock in UTC.  A text
is accepted only when the whole of it has that shape and names a real
calendar instant; fractional seconds, a ``T`` separator, surrounding blanks,
placeholders such as ``0000-00-00 00:00:00`` and nulls all give a null time.
Hour and weekday are read from the validated text itself, so the features do
not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Time-of-day periods as (exclusive lower hour, exclusive upper hour, code).
# Strict bounds leave hours 8, 12 and 16 (and all night hours) in the
# catch-all period, which therefore spans 12 hours.
DEFAULT_PERIODS: tuple[tuple[int, int, int], ...] = ((4, 8, 0), (8, 12, 1), (12, 16, 2), (16, 20, 3))
DEFAULT_OTHER_PERIOD = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_time(text: str | Column) -> Column:
    """True when ``text`` is a complete, real ``yyyy-MM-dd HH:mm:ss`` time."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(TIME_FORMAT + "X"))
    return F.coalesce(t.rlike(_TIME_SHAPE) & parsed.isNotNull(), F.lit(False))


def parse_time(text: str | Column) -> Column:
    """Parse ``text`` strictly as UTC wall clock; anything else gives null.

    The text is suffixed with a ``Z`` offset so the instant is UTC whatever
    the session zone.  A value that is already a timestamp passes through.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(TIME_FORMAT + "X"))
    return F.when(t.rlike(_TIME_SHAPE), parsed)


def hour_of_day(text: str | Column) -> Column:
    """Hour 0-23 of a valid time text, else null."""
    t = _col(text)
    return F.when(valid_time(t), F.substring(t, 12, 2).cast("int"))


def _date_of(text: Column) -> Column:
    return F.when(valid_time(text), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def iso_weekday(text: str | Column) -> Column:
    """ISO weekday of a valid time text, 1 Monday to 7 Sunday, else null."""
    return F.weekday(_date_of(_col(text))) + 1


def weekend_flag(text: str | Column) -> Column:
    """1 on Saturday or Sunday, 0 on other days, null for an invalid time."""
    return (F.weekday(_date_of(_col(text))) >= 5).cast("int")


def time_period(hour: str | Column,
                periods: Sequence[tuple[int, int, int]] = DEFAULT_PERIODS,
                other: int = DEFAULT_OTHER_PERIOD) -> Column:
    """Period code of an hour from open intervals ``(low, high, code)``.

    Hours in no interval, and a null hour, get ``other``.
    """
    h = _col(hour)
    expr = None
    for low, high, code in periods:
        cond = (h > low) & (h < high)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(other)
    return expr.otherwise(F.lit(other))


def with_time_features(df: DataFrame, text_col: str = "trans_date_trans_time",
                       periods: Sequence[tuple[int, int, int]] = DEFAULT_PERIODS,
                       other: int = DEFAULT_OTHER_PERIOD, keep_hours: bool = True) -> DataFrame:
    """Add ``newtime``, ``is_weekend``, ``hours`` and ``time_period``."""
    t = F.col(text_col)
    cols = {
        "newtime": parse_time(t),
        "is_weekend": weekend_flag(t),
        "hours": hour_of_day(t),
    }
    df = df.withColumns(cols)
    df = df.withColumn("time_period", time_period("hours", periods, other))
    return df if keep_hours else df.drop("hours")
