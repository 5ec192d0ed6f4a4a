"""Subscription-renewal analytics over the wallet ledger of the renewal merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import space_trim
from ledgerforge.operators.filters import keep_merchant

# Relative standard error asked of the distinct-subscriber sketch.
SENDER_SKETCH_RSD = 0.01


def daily_renewals(txn: DataFrame, merchant: str) -> DataFrame:
    """Per transaction day: renewals, amount and exact distinct subscribers."""
    return (
        keep_merchant(txn, merchant)
        .groupBy(F.to_date(F.col("TRANSACTION_DATE_TIME")).alias("DAY"))
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.sum("TRANSACTION_AMOUNT").cast("decimal(38,2)").alias("AMOUNT"),
            F.countDistinct("SENDER_MSISDN").alias("SENDERS"),
        )
    )


def daily_distinct_senders_approx(txn: DataFrame, merchant: str, rsd: float = SENDER_SKETCH_RSD) -> DataFrame:
    """Per transaction day, a HyperLogLog++ estimate of distinct subscribers.

    The sketches merge map-side, so a day of any size costs a fixed-size state per task.
    """
    return (
        keep_merchant(txn, merchant)
        .groupBy(F.to_date(F.col("TRANSACTION_DATE_TIME")).alias("DAY"))
        .agg(F.approx_count_distinct("SENDER_MSISDN", rsd).alias("APPROX_SENDERS"))
    )


def _renewals(txn: DataFrame, merchant: str) -> DataFrame:
    """One row per renewal (copies of a transaction id collapsed), subscribers known."""
    rows = keep_merchant(txn, merchant).where(F.col("SENDER_MSISDN").isNotNull())
    return rows.select("SENDER_MSISDN", "TRANSACTION_ID", "TRANSACTION_DATE_TIME").distinct()


def renewal_gaps(txn: DataFrame, merchant: str) -> DataFrame:
    """Each renewal with the same subscriber's previous one and the whole seconds since it.

    A subscriber's renewals are ordered by time, then transaction id; the first has
    no previous renewal.  Seconds are complete seconds (rounded down), counted on
    the local timestamps, so no time zone enters.
    """
    w = Window.partitionBy("SENDER_MSISDN").orderBy("TRANSACTION_DATE_TIME", "TRANSACTION_ID")
    return (
        _renewals(txn, merchant)
        .withColumn("PREV_TRANSACTION_ID", F.lag("TRANSACTION_ID").over(w))
        .withColumn("_prev_time", F.lag("TRANSACTION_DATE_TIME").over(w))
        .withColumn("GAP_SECONDS", F.timestamp_diff("SECOND", F.col("_prev_time"), F.col("TRANSACTION_DATE_TIME")))
        .select("SENDER_MSISDN", "TRANSACTION_ID", "TRANSACTION_DATE_TIME", "PREV_TRANSACTION_ID", "GAP_SECONDS")
    )


def new_vs_returning(txn: DataFrame, merchant: str) -> DataFrame:
    """Per day, renewing subscribers renewing for the first time and those who renewed before."""
    days = (
        keep_merchant(txn, merchant)
        .where(F.col("SENDER_MSISDN").isNotNull())
        .select("SENDER_MSISDN", F.to_date("TRANSACTION_DATE_TIME").alias("DAY"))
        .distinct()
    )
    first = F.min("DAY").over(Window.partitionBy("SENDER_MSISDN"))
    return (
        days.withColumn("FIRST_DAY", first)
        .groupBy("DAY")
        .agg(
            F.count(F.when(F.col("DAY") == F.col("FIRST_DAY"), 1)).alias("NEW_SENDERS"),
            F.count(F.when(F.col("DAY") > F.col("FIRST_DAY"), 1)).alias("RETURNING_SENDERS"),
        )
    )


def _once(txn: DataFrame, merchant: str) -> DataFrame:
    """Payments to the merchant, each transaction id once: its earliest row where copies differ."""
    row = F.struct("TRANSACTION_DATE_TIME", "SENDER_MSISDN", "TRANSACTION_AMOUNT")
    return keep_merchant(txn, merchant).groupBy("TRANSACTION_ID").agg(F.min(row).alias("row")).select("row.*")


def cohort_retention(txn: DataFrame, merchant: str) -> DataFrame:
    """Per month of first renewal and later month, how many of these subscribers renew and what they pay.

    Every month up to the last one in the data has a row, months without renewals included.
    """
    month = F.trunc(F.to_date("TRANSACTION_DATE_TIME"), "month")
    paid = (
        _once(txn.where("SENDER_MSISDN is not null and TRANSACTION_DATE_TIME is not null"), merchant)
        .groupBy("SENDER_MSISDN", month.alias("MONTH"))
        .agg(F.sum("TRANSACTION_AMOUNT").alias("PAID"))
        .withColumn("COHORT", F.min("MONTH").over(Window.partitionBy("SENDER_MSISDN")))
        .groupBy("COHORT", "MONTH")
        .agg(F.count("*").alias("ACTIVE"), F.sum("PAID").alias("PAID"))
    )
    last = paid.agg(F.max("MONTH")).first()[0]
    months = F.sequence("COHORT", F.lit(last).cast("date"), F.expr("interval 1 month"))
    cohorts = paid.where("COHORT = MONTH").select("COHORT", F.col("ACTIVE").alias("SIZE"), F.explode(months).alias("MONTH"))
    active = F.coalesce("ACTIVE", F.lit(0).cast("long"))
    return cohorts.join(paid, ["COHORT", "MONTH"], "left").select(
        F.date_format("COHORT", "yyyyMM").alias("COHORT"),
        F.date_format("MONTH", "yyyyMM").alias("MONTH"),
        F.months_between("MONTH", "COHORT").cast("int").alias("AGE"),
        "SIZE",
        active.alias("ACTIVE"),
        (active / F.col("SIZE")).alias("SHARE"),
        F.coalesce("PAID", F.lit(0)).cast("decimal(38,2)").alias("AMOUNT"),
    )


def _national(phone: str) -> Column:
    """Phone numbers in national form, as they are compared."""
    return F.regexp_replace(space_trim(F.col(phone)), r"^\+99", "0").alias("SUBSCRIBER")


def _equipment_sales(sales: DataFrame) -> DataFrame:
    """Typed billing sales to known numbers, without returns and years before 1900, which are two-digit years."""
    return sales.where("ACTION = 'VENTE' and DATE_VENTE >= '1900'").where(~space_trim(F.col("CONTACT_CLIENT")).isin("", "NA"))


def _renewal_days(txn: DataFrame, merchant: str) -> DataFrame:
    """``SUBSCRIBER, DAY, n, paid``: paid renewals of each number and calendar day."""
    return (
        _once(txn.where("TRANSACTION_AMOUNT > 0"), merchant)
        .groupBy(_national("SENDER_MSISDN"), F.to_date("TRANSACTION_DATE_TIME").alias("DAY"))
        .agg(F.count("*").alias("n"), F.sum("TRANSACTION_AMOUNT").alias("paid"))
    )


def buyer_renewals(sales: DataFrame, txn: DataFrame, merchant: str) -> DataFrame:
    """Per equipment buyer's phone number, the sales and the renewals from the first sale day on.

    ``sales`` are typed billing sales.  Returns, unknown numbers and years before 1900, which
    are two-digit years, don't count.  Numbers are compared in national form.
    """
    buyers = (
        _equipment_sales(sales)
        .groupBy(_national("CONTACT_CLIENT"))
        .agg(F.count("*").alias("SALES"), F.to_date(F.min("DATE_VENTE"), "yyyyMMdd").alias("FIRST_SALE"))
    )
    days = _renewal_days(txn, merchant)
    later = days.withColumnRenamed("SUBSCRIBER", "_payer")
    followed = buyers.join(later, (F.col("SUBSCRIBER") == F.col("_payer")) & (F.col("DAY") >= F.col("FIRST_SALE")), "left")
    return (
        followed.groupBy("SUBSCRIBER", "SALES", "FIRST_SALE")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("RENEWALS"),
            F.sum("paid").cast("decimal(38,2)").alias("AMOUNT"),
            F.min("DAY").alias("FIRST_RENEWAL"),
        )
        .withColumn("DAYS", F.date_diff("FIRST_RENEWAL", "FIRST_SALE"))
    )


def outlet_credit(sales: DataFrame, txn: DataFrame, merchant: str) -> DataFrame:
    """Per month and outlet, the renewals of subscribers whose latest equipment came from it.

    A renewal is credited to the outlet of the number's latest sale up to that day, the first
    code where several sold on that day.  Renewals without such a sale, or of unknown
    numbers, stand under a NULL code, so nothing is lost.  A number's sales and renewals are
    counted by day first, which bounds what one task sorts.
    """
    code = F.nullif(space_trim(F.upper("CODE_ENTITE")), F.lit(""))
    sold = (
        _equipment_sales(sales)
        .select(_national("CONTACT_CLIENT"), F.to_date("DATE_VENTE", "yyyyMMdd").alias("DAY"), code.alias("CODE"))
        .where("CODE is not null")
        .groupBy("SUBSCRIBER", "DAY")
        .agg(F.min("CODE").alias("CODE"))
    )
    both = _renewal_days(txn, merchant).unionByName(sold, allowMissingColumns=True)
    # Sales come before the renewals of their day.
    so_far = Window.partitionBy("SUBSCRIBER").orderBy("DAY", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("CODE", F.last("CODE", ignorenulls=True).over(so_far))
        .where("n is not null")
        .groupBy(F.date_format("DAY", "yyyyMM").alias("MONTH"), "CODE")
        .agg(F.countDistinct("SUBSCRIBER").alias("SUBSCRIBERS"), F.sum("n").alias("RENEWALS"), F.sum("paid").cast("decimal(38,2)").alias("AMOUNT"))
    )


def subscriber_base(txn: DataFrame, merchant: str, covered_days: int = 30) -> DataFrame:
    """Per calendar day, subscribers covered by a renewal, and how many joined, returned and lapsed.

    A renewal covers ``covered_days`` from its own day on.  Every day from the first renewal
    to the last has a row.
    """
    own = Window.partitionBy("SUBSCRIBER").orderBy("DAY")
    days = _renewal_days(txn, merchant).where("SUBSCRIBER is not null").select("SUBSCRIBER", "DAY")
    # The first day that the renewal before doesn't cover, and that this one doesn't.
    ends = days.withColumn("end", F.date_add("DAY", covered_days)).withColumn("open", F.lag("end").over(own)).withColumn("next", F.lead("DAY").over(own))
    change = lambda day, kind: F.struct(day.alias("DAY"), F.lit(kind).alias("kind"))
    changes = F.array(
        F.when(F.col("open").isNull(), change(F.col("DAY"), "JOINED")).when(F.col("DAY") > F.col("open"), change(F.col("DAY"), "RETURNED")),
        F.when(F.col("next").isNull() | (F.col("next") > F.col("end")), change(F.col("end"), "LAPSED")),
    )
    counts = ends.select(F.inline(F.array_compact(changes))).groupBy("DAY").pivot("kind", ["JOINED", "RETURNED", "LAPSED"]).count().na.fill(0)
    span = days.agg(F.min("DAY").alias("first"), F.max("DAY").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("DAY")).join(counts, "DAY", "left").na.fill(0)
    # A row for each calendar day.
    active = F.sum(F.col("JOINED") + F.col("RETURNED") - F.col("LAPSED")).over(Window.orderBy("DAY"))
    return every.select("DAY", active.alias("ACTIVE"), "JOINED", "RETURNED", "LAPSED")
