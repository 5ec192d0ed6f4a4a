"""Field feed: partner sales recorded by the field sales mobile application.

A sale joins its seller (the application user) with the day tested inside the
match; the partner is both the channel and the outlet code, which names the
partner zone.  Field sales carry no amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.dates import day_text
from ledgerforge.operators.conform import attribute_channel, lookup_agency, pad_geography, type_wallet_export
from ledgerforge.operators.joins import join_on
from ledgerforge.plans.wallet import as_export_text
from ledgerforge.schema import RUN_DAY
from ledgerforge.sources.tables import day_window

FIELD_CHANNEL_TYPE = "PDVL"
FIELD_GROUP = "RESEAU DES PARTENAIRES"
FIELD_APP = "APPLICATION MOBILE"
FIELD_ACTION = "VENTE D'EQUIPEMENT"

SALE_FIELDS = ["id", "user_id", "created_at", "reference", "customer_phone_number"]
USER_FIELDS = ["id", "username", "partner"]


def join_sellers(sales: DataFrame, users: DataFrame, day: dt.date, last: dt.date | None = None) -> DataFrame:
    """Sales made on ``day``, or from it to ``last``, paired with their seller (inner join on ``user_id = id``).

    The day test sits in the match; sales of other days or without a user vanish.
    The day range reaches the sales scan as pushed filters.
    """
    day_sales = sales.select(*SALE_FIELDS).where(day_window(F.col("created_at"), day, last))
    sellers = users.select(F.col("id").alias("u_id"), "username", "partner")
    joined = join_on(day_sales, sellers, "user_id", "u_id", how="inner")
    return joined.select(*SALE_FIELDS, "username", "partner")


def extract_field(sales: DataFrame, users: DataFrame, day: dt.date, last: dt.date | None = None) -> DataFrame:
    """One day's partner sales in the field feed's fourteen columns; for a range up to ``last``, with ``RUN_DAY``."""
    partner = F.col("partner")
    run_day = [] if last is None else [F.to_date("created_at").alias(RUN_DAY)]
    return join_sellers(sales, users, day, last).select(
        day_text(F.col("created_at")).alias("DATE_VENTE"),
        partner.alias("CANAL"),
        F.lit(FIELD_CHANNEL_TYPE).alias("TYPE_CANAL"),
        F.lit(FIELD_GROUP).alias("GROUPEMENT"),
        partner.alias("CODE_ENTITE"),
        partner.alias("LIBELLE_ENTITE"),
        F.lit(FIELD_APP).alias("MODE_ACCES"),
        F.lit(FIELD_ACTION).alias("ACTION"),
        F.col("id").cast("string").alias("CODE_EQUIPEMENT"),
        F.col("reference").alias("LIBELLE_EQUIPEMENT"),
        F.lit(0).cast("bigint").alias("MONTANT_TTC"),
        F.lit(0).cast("bigint").alias("MONTANT_HT"),
        F.col("username").alias("RESPONSABLE_VENTE"),
        F.col("customer_phone_number").alias("CONTACT_CLIENT"),
        *run_day,
    )


def field_ledger(extract: DataFrame, agencies: DataFrame) -> DataFrame:
    """Field extract rows -> ledger rows, processed like the wallet export (partner zone added)."""
    as_wallet = as_export_text(extract.withColumnRenamed("DATE_VENTE", "DATE_TRANSACTION"))
    typed = type_wallet_export(as_wallet)
    return pad_geography(attribute_channel(lookup_agency(typed, agencies), "feed"))
