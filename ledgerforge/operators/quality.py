"""Data-quality reports: rejects, repeats, duplicates and reconciliation.

All are aggregations that Spark combines map-side before the shuffle, so a hot key
(one merchant, one party) costs a partial aggregate per task, never a whole group in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import whole_units
from ledgerforge.functions.dates import ordinal_to_date
from ledgerforge.functions.text import space_trim
from ledgerforge.operators.joins import join_on
from ledgerforge.schema import AGENCY_COLUMNS, FEED, RUN_DAY


def exact_repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (all ``columns`` equal, NULLs equal) occurring more than once, with ``COPIES``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("COPIES")).where(F.col("COPIES") > 1)


def repeated_keys(df: DataFrame, key: str, columns: list[str], day_column: str) -> DataFrame:
    """Keys on more than one row: ``COPIES`` rows, ``VARIANTS`` distinct full rows, first and last day.

    Rows are first collapsed to distinct full rows (map-side), then counted per key.
    """
    variants = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy(key)
        .agg(
            F.sum("n").alias("COPIES"),
            F.count(F.lit(1)).alias("VARIANTS"),
            F.min(day_column).alias("FIRST_PARTITION"),
            F.max(day_column).alias("LAST_PARTITION"),
        )
        .where(F.col("COPIES") > 1)
    )


def duplicate_codes(agencies: DataFrame) -> DataFrame:
    """Cleaned agency codes held by two or more rows, with their partner count and whether the rows are identical."""
    whole_row = F.struct(*[F.col(c) for c in AGENCY_COLUMNS])
    return (
        agencies.groupBy("CODE_ENTITE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.countDistinct("PARTENAIRE").alias("PARTNERS"),
            (F.countDistinct(whole_row) == 1).alias("IDENTICAL"),
        )
        .where(F.col("ROWS") >= 2)
    )


def unmatched_codes(ledger: DataFrame) -> DataFrame:
    """Per feed and space-trimmed outlet code, ledger rows that found no agency and their day span.

    Cleaned agencies have no NULL field, so a NULL partner zone means no match.
    """
    return (
        ledger.where(F.col("ZONE_COMMERCIALE").isNull())
        .groupBy(F.col(FEED), space_trim(F.col("CODE_ENTITE")).alias("CODE"))
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.min("DATE_VENTE").alias("FIRST_DAY"),
            F.max("DATE_VENTE").alias("LAST_DAY"),
        )
    )


def reconcile_orders(extract: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per run day: extract rows, ledger rows, unmatched rows, fan-out and gross.

    Instead of materialising the fanned-out ledger, each extract row is weighted by
    how many agencies hold its code (1 when none does), from a per-code count of the
    directory; the totals equal those of the ledger.
    """
    per_code = agencies.groupBy(F.col("CODE_ENTITE").alias("code")).agg(F.count(F.lit(1)).alias("agencies"))
    weighted = join_on(extract, per_code, space_trim(F.col("CODE_ENTITE")), "code", fixed_size=True)
    mult = F.coalesce(F.col("agencies"), F.lit(1)).cast("bigint")
    return (
        weighted.groupBy(RUN_DAY)
        .agg(
            F.count(F.lit(1)).alias("EXTRACT_ROWS"),
            F.sum(mult).alias("LEDGER_ROWS"),
            F.count(F.when(F.col("agencies").isNull(), 1)).alias("UNMATCHED"),
            F.sum(whole_units(F.col("MONTANT_TTC"), exact=True) * mult).alias("GROSS"),
        )
        .withColumn("FANOUT", F.col("LEDGER_ROWS") - F.col("EXTRACT_ROWS"))
        .select(RUN_DAY, "EXTRACT_ROWS", "LEDGER_ROWS", "UNMATCHED", "FANOUT", "GROSS")
    )


def overcount_audit(combinations: DataFrame) -> DataFrame:
    """Billed items repeated by the day extract's combinations: copies, payments, contacts, extra net."""
    return (
        combinations.groupBy("product_bill_id", "catalog_id", "unit_price")
        .agg(
            F.count(F.lit(1)).alias("COPIES"),
            F.countDistinct("transaction_id").alias("PAYMENTS"),
            F.countDistinct("customer_id", "ccseq").alias("CONTACTS"),
        )
        .where(F.col("COPIES") > 1)
        .withColumn("EXTRA_HT", (F.col("unit_price") * (F.col("COPIES") - 1)).cast("decimal(38,2)"))
    )


def late_arrivals(txn: DataFrame, merchant: str) -> DataFrame:
    """Rows per receiver class and load lag in days, with their amount."""
    receiver = F.when(F.col("RECEIVER_MSISDN") == F.lit(merchant), "merchant").otherwise("other")
    lag = F.datediff(F.col("PARTITION_DAY"), F.to_date(F.col("TRANSACTION_DATE_TIME"))).cast("int")
    return txn.groupBy(receiver.alias("RECEIVER_CLASS"), lag.alias("LAG_DAYS")).agg(
        F.count(F.lit(1)).alias("ROWS"), F.sum("TRANSACTION_AMOUNT").cast("decimal(38,2)").alias("AMOUNT")
    )


def update_lag_profile(lines: DataFrame) -> DataFrame:
    """Order lines per normalised document type and days between order and update date."""
    ordered, updated = ordinal_to_date(F.col("SDTRDJ")), ordinal_to_date(F.col("SDADDJ"))
    return (
        lines.select(
            space_trim(F.upper(F.col("SDDCTO"))).alias("DOC_TYPE"),
            F.datediff(updated, ordered).cast("int").alias("LAG_DAYS"),
        )
        .where(F.col("LAG_DAYS").isNotNull())
        .groupBy("DOC_TYPE", "LAG_DAYS")
        .agg(F.count(F.lit(1)).alias("LINES"))
    )


def never_picked_up(lines: DataFrame, book: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Order lines that no daily run from ``first`` to ``last`` picks up, with the first ``REASON`` that applies.

    ``party``: the ordering party is unknown; ``not shipped``: no update day yet; ``day``:
    the update day is invalid or outside the range.
    """
    parties = book.select("ABAN8").distinct()
    day = ordinal_to_date(F.col("SDADDJ"))
    reason = (
        F.when(F.col("ABAN8").isNull(), "party")
        .when(F.col("SDADDJ") == 0, "not shipped")
        .when(~F.coalesce(day.between(F.lit(first), F.lit(last)), F.lit(False)), "day")
    )
    judged = join_on(lines, parties, "SDAN8", "ABAN8").withColumn("REASON", reason)
    return judged.where("REASON is not null").select(*lines.columns, "REASON")
