"""Billing feed: equipment paid at agencies, from the telecom billing tables.

The day extract chains catalog -> item -> payment -> transaction -> shop -> customer
-> contact.  Every extra payment or contact repeats an item at its full price; that
overcount is kept (see :mod:`ledgerforge.operators.quality` for the audit).  The
extract is handed over as an export file, which the billing job types, validates and
attributes to agencies.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import add_tax
from ledgerforge.functions.dates import day_text
from ledgerforge.functions.text import resolve_billing_code
from ledgerforge.operators.conform import (
    attribute_channel,
    clean_agencies,
    lookup_agency,
    pad_geography,
    type_billing_export,
)
from ledgerforge.operators.joins import join_on
from ledgerforge.params import DEFAULT_PARAMS, DEFAULT_RUN_DAY, FeedParams, parse_run_day
from ledgerforge.schema import AGENCY_SCHEMA, BILLING_EXPORT_COLUMNS, BILLING_EXPORT_SCHEMA, RUN_DAY
from ledgerforge.sources.files import read_export, write_export
from ledgerforge.sources.tables import day_window, read_table, workspace

SALE_ACTION = "VENTE D'EQUIPEMENT"

CHAIN_COLUMNS = [
    "catalog_id",
    "code",
    "description",
    "product_bill_id",
    "unit_price",
    "transaction_id",
    "bill_type",
    "creation_date",
    "entity_id",
    "entity_code",
    "entity_name",
    "user_name",
    "customer_id",
    "ccseq",
]


@dataclass(frozen=True)
class BillingTables:
    """The billing source tables."""

    catalog: DataFrame
    item: DataFrame
    payment: DataFrame
    txn: DataFrame
    entity: DataFrame
    customer: DataFrame
    contact: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> BillingTables:
        names = ["catalog", "item", "payment", "txn", "entity", "customer", "contact"]
        return cls(*[read_table(spark, tables_dir, f"bill_{n}") for n in names])


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def _chain_tail(head: DataFrame, t: BillingTables) -> DataFrame:
    """Outer-match rows carrying transaction columns to shop, customer and contact."""
    out = join_on(head, _prefixed(t.entity, "e_"), "t_entity_id", "e_entity_id", fixed_size=True)
    out = join_on(out, _prefixed(t.customer, "cu_"), "t_customer_code", "cu_custcode")
    return join_on(out, _prefixed(t.contact, "cc_"), "cu_customer_id", "cc_customer_id")


def _chain_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("c_catalog_id").alias("catalog_id"),
        F.col("c_code").alias("code"),
        F.col("c_description").alias("description"),
        F.col("i_product_bill_id").alias("product_bill_id"),
        F.col("i_unit_price").alias("unit_price"),
        F.col("t_transaction_id").alias("transaction_id"),
        F.col("t_bill_type").alias("bill_type"),
        F.col("t_creation_date").alias("creation_date"),
        F.col("e_entity_id").alias("entity_id"),
        F.col("e_entity_code").alias("entity_code"),
        F.col("e_entity_name").alias("entity_name"),
        F.col("t_user_name").alias("user_name"),
        F.col("cu_customer_id").alias("customer_id"),
        F.col("cc_ccseq").alias("ccseq"),
    )


def billing_chain(t: BillingTables) -> DataFrame:
    """Every catalog row outer-matched along the chain, before any day filter.

    Items, payments, paid transactions (``bill_type = 'P'``), shops, customers and
    contacts each multiply rows; a missing match gives one row of NULLs.  The small
    catalog is broadcast into the item scan; catalog rows with no item are added
    back through an anti join on the item's distinct catalog ids.
    """
    catalog = _prefixed(t.catalog, "c_")
    items = join_on(_prefixed(t.item, "i_"), catalog, "i_catalog_id", "c_catalog_id", how="inner", fixed_size=True)
    present = t.item.select(F.col("catalog_id").alias("c_catalog_id")).where(F.col("c_catalog_id").isNotNull()).distinct()
    lonely = catalog.join(present, "c_catalog_id", "left_anti")
    item_cols = [F.lit(None).cast(f.dataType).alias("i_" + f.name) for f in t.item.schema.fields]
    items = items.unionByName(lonely.select("*", *item_cols))
    paid = t.txn.where(F.col("bill_type") == "P")
    out = join_on(items, _prefixed(t.payment, "p_"), "i_product_bill_id", "p_bill_id")
    out = join_on(out, _prefixed(paid, "t_"), "p_transaction_id", "t_transaction_id")
    return _chain_columns(_chain_tail(out, t))


def billing_day_chain(t: BillingTables, day: dt.date, catalog_ids, last: dt.date | None = None) -> DataFrame:
    """The chain combinations the day extract keeps: equipment items paid on ``day``, or from it to ``last``.

    Equal to filtering :func:`billing_chain` on catalog id and transaction day.  The
    day filter makes the chain up to the transaction inner, so it starts from the
    day's paid transactions (pushed into the scan) and works outward; adaptive
    execution broadcasts what the day leaves of each table when that is small.
    """
    txn = _prefixed(t.txn.where(day_window(F.col("creation_date"), day, last)).where(F.col("bill_type") == "P"), "t_")
    catalog = _prefixed(t.catalog.where(F.col("catalog_id").isin(list(catalog_ids))), "c_")
    pay = join_on(_prefixed(t.payment, "p_"), txn, "p_transaction_id", "t_transaction_id", how="inner")
    items = _prefixed(t.item.where(F.col("catalog_id").isin(list(catalog_ids))), "i_")
    items = join_on(items, catalog, "i_catalog_id", "c_catalog_id", how="inner", fixed_size=True)
    return _chain_columns(_chain_tail(join_on(items, pay, "i_product_bill_id", "p_bill_id", how="inner"), t))


def billing_columns(params: FeedParams) -> list[Column]:
    """The billing export's eleven columns, from those of the chain."""
    return [
        day_text(F.col("creation_date")).alias("DATE_VENTE"),
        resolve_billing_code(F.col("entity_code"), F.col("entity_name")).alias("CODE_LIBELLE"),
        F.upper(F.col("entity_name")).alias("LIBELLE_AGENCE"),
        F.lit(params.billing_app).alias("MODE_ACCES"),
        F.lit(SALE_ACTION).alias("ACTION"),
        F.col("code").alias("CODE_EQUIPEMENT"),
        F.col("description").alias("LIBELLE_EQUIPEMENT"),
        add_tax(F.col("unit_price"), params.tax_rate).alias("MONTANT_TTC"),
        F.col("unit_price").alias("MONTANT_HT"),
        F.col("user_name").alias("RESPONSABLE_VENTE"),
        F.lit("NA").alias("CONTACT_CLIENT"),
    ]


def shape_billing(chain: DataFrame, params: FeedParams) -> DataFrame:
    """Chain combinations -> the billing export's eleven columns."""
    return chain.select(*billing_columns(params))


def extract_billing(t: BillingTables, day: dt.date, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """One day's paid equipment items in the billing export's eleven columns."""
    return shape_billing(billing_day_chain(t, day, params.catalog_ids), params)


def sales_counted_once(t: BillingTables, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Every paid equipment item once for each of its payments, with its price and gross split over them.

    Amounts are split equally in whole cents; cents left over go, one each, to the smallest
    transaction ids, so the parts add up exactly.  Repeated rows, customers and contacts
    change nothing.  Payments are numbered for each bill, before items multiply them.
    """
    key = ["product_bill_id", "catalog_id", "unit_price"]
    items = t.item.where(F.col("catalog_id").isin(list(params.catalog_ids))).select(*key).distinct()
    paid = t.txn.where("bill_type = 'P' and creation_date is not null")
    payments = t.payment.select("bill_id", "transaction_id").distinct().join(paid, "transaction_id")
    of_bill = Window.partitionBy("bill_id")
    numbered = payments.withColumn("place", F.row_number().over(of_bill.orderBy("transaction_id"))).withColumn("parts", F.count("*").over(of_bill))
    sold = join_on(items, numbered, "product_bill_id", "bill_id", how="inner")
    sold = sold.join(F.broadcast(t.catalog), "catalog_id").join(F.broadcast(t.entity), "entity_id", "left")  # tables of fixed size

    def share(amount: str) -> Column:
        cents = f"cast(abs({amount}) * 100 as long)"
        part = f"{cents} div parts + if(place <= {cents} % parts, 1, 0)"
        return F.expr(f"cast(sign({amount}) * ({part}) / 100 as decimal(18,2))").alias(amount)

    amounts = ["MONTANT_TTC", "MONTANT_HT"]
    shaped = sold.select(*key, "transaction_id", "place", "parts", F.struct(*billing_columns(params)).alias("sale")).select(*key, "transaction_id", "place", "parts", "sale.*")
    return shaped.select(*key, "transaction_id", *[share(c) if c in amounts else F.col(c) for c in BILLING_EXPORT_COLUMNS])


def billing_export_ledger(raw_export: DataFrame, agencies: DataFrame, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Billing job: type and validate export rows, attribute them to agencies, lay out the ledger.

    Rows with a malformed date or amount are dropped; amounts stay doubles.
    Channel, channel type, group and zone come from the matched agency.
    """
    typed = type_billing_export(raw_export, params.billing_tag)
    return pad_geography(attribute_channel(lookup_agency(typed, agencies), "agency"))


def billing_range_ledger(
    t: BillingTables, agencies: DataFrame, first: dt.date, last: dt.date, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """The billing day job's rows of every day from ``first`` to ``last`` in one pass, with ``RUN_DAY``.

    The extract is typed as the text that its export file would hold.
    """
    chain = billing_day_chain(t, first, params.catalog_ids, last)
    extract = chain.select(*billing_columns(params), F.to_date("creation_date").alias(RUN_DAY))
    text = extract.select(*[F.col(c).cast("string").alias(c) for c in BILLING_EXPORT_COLUMNS], RUN_DAY)
    return billing_export_ledger(text, agencies, params)


# ---------------------------------------------------------------- table-level jobs


def read_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned agency directory from a tables folder (fixed six-column text schema)."""
    return clean_agencies(spark.read.schema(AGENCY_SCHEMA).parquet(f"{tables_dir}/agency_directory.parquet"))


def billing_day_extract_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """The billing extract of one day, read from a tables folder."""
    run_day = parse_run_day(day)
    return extract_billing(BillingTables.read(spark, tables_dir), run_day, params)


def billing_sales_counted_once_job(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Billed equipment sales of all days with every item counted once, read from a tables folder."""
    return sales_counted_once(BillingTables.read(spark, tables_dir), params)


def billing_chain_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole billing chain, read from a tables folder."""
    return billing_chain(BillingTables.read(spark, tables_dir))


def billing_day_ledger_job(
    spark: SparkSession,
    tables_dir: str,
    day: str | dt.date = DEFAULT_RUN_DAY,
    params: FeedParams = DEFAULT_PARAMS,
    handover_path: str | None = None,
) -> DataFrame:
    """Billing day job: extract the day, hand it over as an export file, and build ledger rows.

    The export is written under ``handover_path`` (a fresh folder in the session's
    shared checkpoint folder by default) and read back as the billing job's input.
    """
    run_day = parse_run_day(day)
    path = handover_path or workspace(spark, f"billing-export-{run_day:%Y%m%d}")
    write_export(extract_billing(BillingTables.read(spark, tables_dir), run_day, params), path)
    raw = read_export(spark, path, BILLING_EXPORT_SCHEMA)
    return billing_export_ledger(raw, read_agencies(spark, tables_dir), params)


def billing_export_table_ledger_job(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """The billing ledger of the whole export, read from its table form in a tables folder."""
    raw = read_table(spark, tables_dir, "billing_export").select(*BILLING_EXPORT_COLUMNS)
    return billing_export_ledger(raw, read_agencies(spark, tables_dir), params)


def billing_export_file_ledger_job(
    spark: SparkSession, export_path: str, agency_path: str, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """Billing job over files: the export and the agency directory as ``;``-separated text."""
    raw = read_export(spark, export_path, BILLING_EXPORT_SCHEMA)
    agencies = clean_agencies(read_export(spark, agency_path, AGENCY_SCHEMA))
    return billing_export_ledger(raw, agencies, params)


def billing_export_typing_job(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """The billing export typed into sale records (bad dates and amounts dropped)."""
    raw = read_table(spark, tables_dir, "billing_export").select(*BILLING_EXPORT_COLUMNS)
    return type_billing_export(raw, params.billing_tag)
