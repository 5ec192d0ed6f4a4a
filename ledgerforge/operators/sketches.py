"""Approximate aggregates for very large groups.

Quantile summaries merge map-side, so a group holding a third of all rows costs a
bounded sketch per task instead of one task sorting the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import space_trim

# Rank error of the quantile sketch is 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def amount_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per space-trimmed item: non-NULL amount count and approximate P50, P90, P99 (values of the group)."""
    amount = F.col("SDAEXP").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(F.col("SDAEXP").isNotNull())
        .groupBy(space_trim(F.col("SDLITM")).alias("ITEM"))
        .agg(F.count(amount).alias("LINES"), q.alias("q"))
        .select("ITEM", "LINES", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"), F.col("q")[2].alias("P99"))
    )
