"""Column layouts shared by every feed.

The sales ledger has 23 columns.  Columns 1 to 14 are the sale record every feed
produces; 15 to 21 and 23 are geography placeholders published as ``''``; 22
carries the partner of the matched agency.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The 14 columns of a sale record, in ledger order.
SALE_COLUMNS = [
    "DATE_VENTE",
    "CANAL",
    "TYPE_CANAL",
    "GROUPEMENT",
    "CODE_ENTITE",
    "LIBELLE_ENTITE",
    "MODE_ACCES",
    "ACTION",
    "CODE_EQUIPEMENT",
    "LIBELLE_EQUIPEMENT",
    "MONTANT_TTC",
    "MONTANT_HT",
    "RESPONSABLE_VENTE",
    "CONTACT_CLIENT",
]

# Geography columns that the ledger publishes as empty text (never NULL).
GEOGRAPHY_COLUMNS = ["LONGITUDE", "LATITUDE", "UA", "DEPARTEMENT", "ZONE", "REGION", "DISTRICT"]

# The 23 canonical ledger columns, in order.
LEDGER_COLUMNS = SALE_COLUMNS + GEOGRAPHY_COLUMNS + ["ZONE_COMMERCIALE", "REGION_OCI"]

# Names the warehouse table uses where they differ from the canonical ones (same positions).
WAREHOUSE_RENAMES = {
    "TYPE_CANAL": "TYPE_RESEAU",
    "MODE_ACCES": "APPLICATION_MOBILE",
    "LIBELLE_EQUIPEMENT": "LIBELE_EQUIPEMENT",
}
WAREHOUSE_COLUMNS = [WAREHOUSE_RENAMES.get(c, c) for c in LEDGER_COLUMNS]

AMOUNT_COLUMNS = ["MONTANT_TTC", "MONTANT_HT"]

# Agency directory file: six text columns.
AGENCY_COLUMNS = ["CODE_ENTITE", "LIBELLE_ENTITE", "TYPE", "BASE_ORG", "PARTENAIRE", "GROUPEMENT"]

# Billing export file: eleven text columns, in the billing extract's order.
BILLING_EXPORT_COLUMNS = [
    "DATE_VENTE",
    "CODE_LIBELLE",
    "LIBELLE_AGENCE",
    "MODE_ACCES",
    "ACTION",
    "CODE_EQUIPEMENT",
    "LIBELLE_EQUIPEMENT",
    "MONTANT_TTC",
    "MONTANT_HT",
    "RESPONSABLE_VENTE",
    "CONTACT_CLIENT",
]

# Wallet export file: fourteen text columns, in the wallet extract's order.
WALLET_EXPORT_COLUMNS = ["DATE_TRANSACTION"] + SALE_COLUMNS[1:]

# Orders extract: eleven columns, laid out like the billing export but with canonical names.
ORDERS_EXTRACT_COLUMNS = [
    "DATE_VENTE",
    "CODE_ENTITE",
    "LIBELLE_ENTITE",
    "MODE_ACCES",
    "ACTION",
    "CODE_EQUIPEMENT",
    "LIBELLE_EQUIPEMENT",
    "MONTANT_TTC",
    "MONTANT_HT",
    "RESPONSABLE_VENTE",
    "CONTACT_CLIENT",
]

# Source table columns.
ORDER_LINE_COLUMNS = ["SDDOCO", "SDLNID", "SDAN8", "SDTRDJ", "SDADDJ", "SDDCTO", "SDLITM", "SDAEXP", "SDMCU"]
WALLET_TXN_COLUMNS = [
    "TRANSACTION_ID",
    "TRANSACTION_DATE_TIME",
    "TRANSACTION_AMOUNT",
    "RECEIVER_MSISDN",
    "SENDER_MSISDN",
    "PARTITION_DAY",
]

# Partition columns of the published ledger table.
FEED = "FEED"
RUN_DAY = "RUN_DAY"


def text_schema(columns: list[str]) -> StructType:
    """An all-text schema, used to bind delimited-file fields by position."""
    return StructType([StructField(c, StringType(), True) for c in columns])


AGENCY_SCHEMA = text_schema(AGENCY_COLUMNS)
BILLING_EXPORT_SCHEMA = text_schema(BILLING_EXPORT_COLUMNS)
WALLET_EXPORT_SCHEMA = text_schema(WALLET_EXPORT_COLUMNS)
