"""Scalar column helpers shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.schemas import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_to_numeric(c: str | Column) -> Column:
    """Exact money value as ``decimal(19,2)``."""
    return _col(c).cast(MONEY)


def ensure_timestamp(df: DataFrame, name: str) -> DataFrame:
    """Cast ``name`` to a zone-less timestamp unless it already is one."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return df
    return df.withColumn(name, F.col(name).cast(T.TimestampNTZType()))


def event_date(c: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def event_month(c: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(_col(c), "month")


def month_label(c: str | Column) -> Column:
    """English three-letter month name, such as ``Oct``."""
    return F.date_format(_col(c), "MMM")


def seconds_interval(seconds: float) -> Column:
    """A day-time interval of ``seconds`` (microsecond precision)."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))


def time_gap(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` as a day-time interval, at full precision."""
    return _col(later) - _col(earlier)


def days_before(ts: str | Column, days: int) -> Column:
    """The timestamp ``days`` whole days (of 24 hours) before ``ts``."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def prefer_non_null(new: str | Column, old: str | Column) -> Column:
    """The new value where present, else the old one."""
    return F.coalesce(_col(new), _col(old))


def scaled_ratio(num: str | Column, den: str | Column, digits: int | None = None) -> Column:
    """``num / den`` as a double, null when ``den`` is zero; optionally rounded."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.round(ratio, digits) if digits is not None else ratio
