"""Single operations run over the source tables.

Each job applies one column function, filter or join of the library to a whole
source table, so the operation can be inspected (and checked) on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import add_tax, parse_amount, remove_tax, whole_units
from ledgerforge.functions.dates import day_text, lenient_date, ordinal_to_date, ordinal_to_day_text, strict_date
from ledgerforge.functions.text import item_label, normalize_name, resolve_entity_code
from ledgerforge.operators.conform import (
    agency_rejects,
    billing_rejects,
    clean_agencies,
    conform_ledger,
    lookup_agency,
    preview,
    type_billing_export,
)
from ledgerforge.operators.filters import keep_equipment_lines, keep_merchant, on_day, on_ordinal_day
from ledgerforge.params import DEFAULT_PARAMS, DEFAULT_RUN_DAY, FeedParams
from ledgerforge.plans.billing import billing_export_table_ledger_job
from ledgerforge.plans.orders import join_address_book
from ledgerforge.schema import AGENCY_COLUMNS, AGENCY_SCHEMA, BILLING_EXPORT_COLUMNS, ORDER_LINE_COLUMNS
from ledgerforge.sources.tables import read_table


def _agency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(AGENCY_SCHEMA).parquet(f"{tables_dir}/agency_directory.parquet")


def _billing_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_export").select(*BILLING_EXPORT_COLUMNS)


def _order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines").select(*ORDER_LINE_COLUMNS)


# ---------------------------------------------------------------- dates


def lenient_date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing export dates normalised the lenient way (roll-over, loose digits, trailing text)."""
    return _billing_export(spark, tables_dir).select("DATE_VENTE", lenient_date(F.col("DATE_VENTE")).alias("DATE_NORM"))


def strict_date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing export dates normalised only when exactly dd/MM/yyyy and a real day."""
    return _billing_export(spark, tables_dir).select("DATE_VENTE", strict_date(F.col("DATE_VENTE")).alias("DATE_NORM"))


def ordinal_date_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates (``CYYDDD``) decoded into dates and ``yyyyMMdd`` text."""
    return _order_lines(spark, tables_dir).select(
        "SDDOCO",
        "SDLNID",
        "SDTRDJ",
        ordinal_to_date(F.col("SDTRDJ")).alias("DATE_TRDJ"),
        ordinal_to_day_text(F.col("SDTRDJ")).alias("DATE_VENTE"),
    )


def timestamp_day_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing transaction timestamps as ``dd/MM/yyyy`` day text."""
    return read_table(spark, tables_dir, "bill_txn").select(
        "transaction_id", "creation_date", day_text(F.col("creation_date")).alias("DAY_TEXT")
    )


# ---------------------------------------------------------------- text


def code_text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party names upper-cased and space-trimmed, empty text as NULL."""
    return read_table(spark, tables_dir, "address_book").select(
        "ABAN8", "ABALPH", normalize_name(F.col("ABALPH")).alias("NAME_NORM")
    )


def entity_code_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's outlet code: its long address code, or its name when that is blank."""
    return read_table(spark, tables_dir, "address_book").select(
        "ABAN8", resolve_entity_code(F.col("ABALKY"), F.col("ABALPH")).alias("CODE_ENTITE")
    )


def item_label_decode(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Order line items labelled with the equipment product names (others NULL)."""
    return _order_lines(spark, tables_dir).select(
        "SDDOCO", "SDLNID", "SDLITM", item_label(F.col("SDLITM"), params.item_labels).alias("LIBELLE_EQUIPEMENT")
    )


# ---------------------------------------------------------------- amounts


def amount_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing export amounts parsed with the export platform's number syntax."""
    return _billing_export(spark, tables_dir).select(
        "MONTANT_TTC",
        "MONTANT_HT",
        parse_amount(F.col("MONTANT_TTC")).alias("TTC_VALUE"),
        parse_amount(F.col("MONTANT_HT")).alias("HT_VALUE"),
    )


def amount_truncate(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Typed billing amounts truncated toward zero to whole units."""
    typed = type_billing_export(_billing_export(spark, tables_dir), params.billing_tag)
    return typed.select(
        "MONTANT_TTC",
        "MONTANT_HT",
        whole_units(F.col("MONTANT_TTC")).alias("TTC_WHOLE"),
        whole_units(F.col("MONTANT_HT")).alias("HT_WHOLE"),
    )


def tax_add(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Tax-inclusive order amounts from net amounts, rounded to whole units."""
    return _order_lines(spark, tables_dir).select(
        "SDDOCO", "SDLNID", "SDAEXP", add_tax(F.col("SDAEXP"), params.tax_rate).alias("MONTANT_TTC")
    )


def tax_remove(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Net wallet amounts from tax-inclusive amounts, rounded to whole units."""
    return read_table(spark, tables_dir, "wallet_txn").select(
        "TRANSACTION_ID",
        "TRANSACTION_AMOUNT",
        remove_tax(F.col("TRANSACTION_AMOUNT"), params.tax_rate).alias("MONTANT_HT"),
    )


# ---------------------------------------------------------------- filters and joins


def timestamp_day_filter(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Billing transactions created on one day."""
    return on_day(read_table(spark, tables_dir, "bill_txn"), "creation_date", day)


def ordinal_day_filter(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Order lines whose update date encodes one run day."""
    return on_ordinal_day(_order_lines(spark, tables_dir), "SDADDJ", day)


def code_allow_list(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Order lines on the equipment document-type and item allow-lists."""
    return keep_equipment_lines(_order_lines(spark, tables_dir), params.doc_types, params.item_labels)


def merchant_filter(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Wallet payments received by the renewal merchant."""
    return keep_merchant(read_table(spark, tables_dir, "wallet_txn"), params.merchant)


def order_party_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its ordering party."""
    return join_address_book(_order_lines(spark, tables_dir), read_table(spark, tables_dir, "address_book"))


# ---------------------------------------------------------------- agencies and ledger layout


def agency_directory_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency directory without incomplete rows, fields stripped of control characters."""
    return clean_agencies(_agency_table(spark, tables_dir))


def agency_directory_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency directory rows dropped by cleaning, naming their missing fields."""
    return agency_rejects(_agency_table(spark, tables_dir))


def agency_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing export rows with every agency whose code matches, unmatched rows kept once."""
    sales = _billing_export(spark, tables_dir)
    matched = lookup_agency(sales, clean_agencies(_agency_table(spark, tables_dir)), code_column="CODE_LIBELLE")
    return matched.select(*BILLING_EXPORT_COLUMNS, *[f"AG_{c}" for c in AGENCY_COLUMNS])


def billing_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing export rows the billing job drops, with the reason."""
    return billing_rejects(_billing_export(spark, tables_dir))


def ledger_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing ledger in the canonical layout with whole-unit amounts."""
    return conform_ledger(billing_export_table_ledger_job(spark, tables_dir))


def ledger_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A handful of billing ledger rows for a quick look."""
    return preview(billing_export_table_ledger_job(spark, tables_dir), n)
