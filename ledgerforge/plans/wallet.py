"""Wallet feed: subscription renewals paid by mobile money to the renewal merchant.

The wallet ledger is loaded in daily partitions (``PARTITION_DAY``); a row can land
days after its transaction, so a partition holds earlier sale dates too.  The day
extract is handed over as an export file that the wallet job types and validates;
every row carries the provider label as its outlet code, which names the partner zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import remove_tax
from ledgerforge.functions.dates import day_text
from ledgerforge.operators.conform import (
    attribute_channel,
    clean_agencies,
    lookup_agency,
    pad_geography,
    type_wallet_export,
)
from ledgerforge.operators.filters import keep_merchant
from ledgerforge.params import DEFAULT_PARAMS, DEFAULT_RUN_DAY, FeedParams, parse_run_day
from ledgerforge.plans.billing import read_agencies
from ledgerforge.schema import AGENCY_SCHEMA, RUN_DAY, WALLET_EXPORT_COLUMNS, WALLET_EXPORT_SCHEMA, WALLET_TXN_COLUMNS
from ledgerforge.sources.files import read_export, write_export
from ledgerforge.sources.tables import read_day, read_table, workspace

WALLET_CHANNEL = "PAIEMENT MARCHAND"
RENEWAL_ACTION = "REABONNEMENT"


def shape_wallet(txn: DataFrame, params: FeedParams) -> DataFrame:
    """Merchant payments -> the wallet feed's fourteen columns (plus ``RUN_DAY`` if present)."""
    provider = F.lit(params.wallet_provider)
    extra = [F.col(RUN_DAY)] if RUN_DAY in txn.columns else []
    return txn.select(
        day_text(F.col("TRANSACTION_DATE_TIME")).alias("DATE_TRANSACTION"),
        F.lit(WALLET_CHANNEL).alias("CANAL"),
        provider.alias("TYPE_CANAL"),
        provider.alias("GROUPEMENT"),
        provider.alias("CODE_ENTITE"),
        provider.alias("LIBELLE_ENTITE"),
        F.lit(params.wallet_app).alias("MODE_ACCES"),
        F.lit(RENEWAL_ACTION).alias("ACTION"),
        F.lit("N/A").alias("CODE_EQUIPEMENT"),
        F.lit("N/A").alias("LIBELLE_EQUIPEMENT"),
        F.col("TRANSACTION_AMOUNT").alias("MONTANT_TTC"),
        remove_tax(F.col("TRANSACTION_AMOUNT"), params.tax_rate).alias("MONTANT_HT"),
        F.col("RECEIVER_MSISDN").alias("RESPONSABLE_VENTE"),
        F.col("SENDER_MSISDN").alias("CONTACT_CLIENT"),
        *extra,
    )


def extract_wallet(txn: DataFrame, day: dt.date, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """One load partition's payments to the merchant, in fourteen columns.

    The partition filter prunes partitions of a table partitioned by ``PARTITION_DAY``
    and is pushed into the scan otherwise.
    """
    return shape_wallet(keep_merchant(read_day(txn, "PARTITION_DAY", day), params.merchant), params)


def extract_wallet_range(
    txn: DataFrame, first: dt.date | None, last: dt.date | None, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """Payments to the merchant of every load partition in a range (all when unbounded), with ``RUN_DAY``."""
    rows = keep_merchant(txn, params.merchant)
    if first is not None:
        rows = rows.where(F.col("PARTITION_DAY") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("PARTITION_DAY") <= F.lit(last))
    return shape_wallet(rows.withColumn(RUN_DAY, F.col("PARTITION_DAY")), params)


def as_export_text(extract: DataFrame) -> DataFrame:
    """The extract as the export file carries it: every field as text (amounts in plain decimals).

    Typing this frame is what typing the written file gives, without the file.
    """
    extra = [F.col(RUN_DAY)] if RUN_DAY in extract.columns else []
    return extract.select(*[F.col(c).cast("string").alias(c) for c in WALLET_EXPORT_COLUMNS], *extra)


def wallet_export_ledger(raw_export: DataFrame, agencies: DataFrame) -> DataFrame:
    """Wallet job: type and validate export rows, add each row's partner zone, lay out the ledger.

    Channel, channel type and group stay the feed's own; the zone is the partner of
    the agency whose code equals the row's outlet code.
    """
    typed = type_wallet_export(raw_export)
    return pad_geography(attribute_channel(lookup_agency(typed, agencies), "feed"))


# ---------------------------------------------------------------- table-level jobs


def read_wallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wallet_txn").select(*WALLET_TXN_COLUMNS)


def wallet_day_extract_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """The wallet extract of one load partition, read from a tables folder."""
    return extract_wallet(read_wallet(spark, tables_dir), parse_run_day(day), params)


def wallet_day_ledger_job(
    spark: SparkSession,
    tables_dir: str,
    day: str | dt.date = DEFAULT_RUN_DAY,
    params: FeedParams = DEFAULT_PARAMS,
    handover_path: str | None = None,
) -> DataFrame:
    """Wallet day job: extract one partition, hand it over as an export file, build ledger rows."""
    run_day = parse_run_day(day)
    path = handover_path or workspace(spark, f"wallet-export-{run_day:%Y%m%d}")
    write_export(extract_wallet(read_wallet(spark, tables_dir), run_day, params), path)
    raw = read_export(spark, path, WALLET_EXPORT_SCHEMA)
    return wallet_export_ledger(raw, read_agencies(spark, tables_dir))


def wallet_ledger_backfill_job(
    spark: SparkSession,
    tables_dir: str,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The wallet ledger of every load partition in a range (every partition by default), with ``RUN_DAY``.

    One pass over the range: each row sits under its own load partition, exactly as
    the daily job run once per partition would place it.
    """
    first_day = parse_run_day(first) if first is not None else None
    last_day = parse_run_day(last) if last is not None else None
    extract = extract_wallet_range(read_wallet(spark, tables_dir), first_day, last_day, params)
    return wallet_export_ledger(as_export_text(extract), read_agencies(spark, tables_dir))


def wallet_export_file_ledger_job(spark: SparkSession, export_path: str, agency_path: str) -> DataFrame:
    """Wallet job over files: the export and the agency directory as ``;``-separated text."""
    raw = read_export(spark, export_path, WALLET_EXPORT_SCHEMA)
    return wallet_export_ledger(raw, clean_agencies(read_export(spark, agency_path, AGENCY_SCHEMA)))
