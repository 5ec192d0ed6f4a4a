"""Next-month gross forecast per outlet from its recent months.

Sales of one outlet are rare and uneven, so a trend through them mostly extends noise.
The mean over a fixed number of recent months, those without sales included, errs less.
It also leaves out dates with a mistyped year, which lie outside these months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(month: str | F.Column) -> F.Column:
    """``yyyyMM`` text -> months since year 0 (consecutive months differ by 1)."""
    m = F.col(month) if isinstance(month, str) else month
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 5, 2).cast("int") - 1


def index_month(index: F.Column) -> F.Column:
    """Inverse of :func:`month_index`."""
    year = F.floor(index / 12).cast("int")
    month = (index % 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def recent_mean_forecast(monthly: DataFrame, last_month: str, months: int = 12, key: str = "CODE") -> DataFrame:
    """Per ``key``: the expected ``GROSS`` of the month after ``last_month``.

    ``monthly`` has one row per (key, ``MONTH``) with sales.  The forecast is the mean
    over the ``months`` months up to ``last_month``, and 0 where returns outweigh sales.
    Rows outside these months don't count, but each key of ``monthly`` gets a row.
    """
    end = month_index(F.lit(last_month))
    recent = month_index("MONTH").between(end - months + 1, end)
    return monthly.groupBy(key).agg(
        F.count_if(recent).alias("MONTHS_WITH_SALES"),
        F.coalesce(F.sum(F.when(recent, F.col("GROSS"))), F.lit(0)).cast("bigint").alias("RECENT_GROSS"),
    ).select(
        key,
        "MONTHS_WITH_SALES",
        "RECENT_GROSS",
        index_month(end + 1).alias("FORECAST_MONTH"),
        (F.greatest("RECENT_GROSS", F.lit(0)) / months).alias("FORECAST_GROSS"),
    )
