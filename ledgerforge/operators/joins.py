"""Equi-joins between tables whose key columns have different names.

Adaptive execution picks the strategy from measured sizes and splits skewed keys.  Only
tables that don't grow with the business, such as the agency directory, are broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, left_key: Column | str, right_key: str, how: str = "left", fixed_size: bool = False) -> DataFrame:
    """Join on ``left_key == right[right_key]``; both keys stay in the output.

    ``fixed_size`` says that ``right`` has as many rows however much data there is.
    """
    key = F.col(left_key) if isinstance(left_key, str) else left_key
    return left.join(F.broadcast(right) if fixed_size else right, key == F.col(right_key), how)
