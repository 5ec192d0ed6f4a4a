"""Small invented inputs with hand-checked expected rows for each feed."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerforge.operators.conform import clean_agencies
from ledgerforge.params import FeedParams
from ledgerforge.plans import billing, field, orders, wallet
from ledgerforge.schema import AGENCY_SCHEMA, BILLING_EXPORT_SCHEMA, WALLET_EXPORT_SCHEMA
from tests.multiset import assert_same_rows

DAY = dt.date(2019, 3, 15)
PARAMS = FeedParams()

AGENCIES = [
    (" AG1 ", "North shop", "AGENCE", " DIRECT", "P1", "G1"),
    ("AG2", "East shop", "AGENCE", "FRANCHISE", "P2", "G2"),
    ("AG2", "East annex", "AGENCE", "FRANCHISE", "P3", "G2"),
    ("AG3", "No type", None, "DIRECT", "P4", "G1"),
    ("ag4", "Lower case", "AGENCE", "DIRECT", "P5", "G1"),
    ("SOUTH SHOP", "South shop", "AGENCE", "FRANCHISE", "P6", "G3"),
]


def agencies(spark):
    return clean_agencies(spark.createDataFrame(AGENCIES, AGENCY_SCHEMA))


def test_agency_cleaning_keeps_five(spark):
    assert agencies(spark).count() == 5


def test_orders_ledger(spark):
    lines = spark.createDataFrame(
        [
            (1, 119074, 119074, "DV", "ACTNTDEC ", Decimal("10000"), "  r1"),
            (2, 116060, 119074, " tf ", "ACTNTANT", Decimal("75"), "r2"),
            (3, 119070, 119074, "DV", "ACTNTCAB", Decimal("-99.90"), "r3"),
            (1, 119074, 119075, "DV", "ACTNTDEC", Decimal("100"), "r4"),
            (1, 119074, 119074, "SO", "ACTNTDEC", Decimal("100"), "r5"),
            (1, 119074, 119074, "DV", "actntdec", Decimal("100"), "r6"),
            (9, 119074, 119074, "DV", "ACTNTDEC", Decimal("100"), "r7"),
        ],
        "SDAN8 bigint, SDTRDJ int, SDADDJ int, SDDCTO string, SDLITM string, SDAEXP decimal(18,2), SDMCU string",
    )
    book = spark.createDataFrame(
        [(1, " ag1", "North shop"), (2, "  ", "South shop "), (3, None, "Walk-in")],
        "ABAN8 bigint, ABALKY string, ABALPH string",
    ).withColumn("ABAT1", F.lit("C"))
    ledger = orders.orders_ledger(orders.extract_orders(lines, book, DAY, PARAMS), agencies(spark))
    got = ledger.select("RESPONSABLE_VENTE", "DATE_VENTE", "CODE_ENTITE", "CANAL", "CODE_EQUIPEMENT", "MONTANT_TTC", "MONTANT_HT")
    assert_same_rows(
        got.collect(),
        [
            ("r1", "20190315", "AG1", "DIRECT", "ACTNTDEC", 11800, 10000),
            ("r2", "20160229", "SOUTH SHOP", "FRANCHISE", "ACTNTANT", 89, 75),
            ("r3", "20190311", "WALK-IN", None, "ACTNTCAB", -118, -99),
        ],
    )
    assert ledger.count() == 3 and len(ledger.columns) == 23


def test_billing_export_ledger(spark):
    raw = spark.createDataFrame(
        [
            ("15/03/2019", "AG1 ", "N", "APP", "SALE", "E1", "Box", "11800", "10000", "r1", "NA"),
            ("15/03/2019", "AG2", "E", "APP", "SALE", "E1", "Box", "5900", "5000", "r2", "NA"),
            ("31/02/2019", "AG3", "X", "APP", "SALE", "E2", "Cable", "118.5", "100.4", "r3", None),
            ("5/3/2019 10:30", "AG4", "L", "APP", "SALE", "E2", "Cable", "1e3", "847", "r4", "NA"),
            ("2019-03-15", "AG1", "N", "APP", "SALE", "E1", "Box", "118", "100", "r5", "NA"),
            ("15/03/2019", "AG1", "N", "APP", "SALE", "E1", "Box", "1,5", "1", "r6", "NA"),
            ("15/03/2019", "AG1", "N", "APP", "SALE", "E1", "Box", "118", None, "r7", "NA"),
            ("15/03/2019", None, "N", "APP", "SALE", "E1", "Box", "118", "100", "r8", "NA"),
        ],
        BILLING_EXPORT_SCHEMA,
    )
    ledger = billing.billing_export_ledger(raw, agencies(spark), PARAMS)
    got = ledger.select("RESPONSABLE_VENTE", "DATE_VENTE", "CODE_ENTITE", "CANAL", "ZONE_COMMERCIALE", "MONTANT_TTC")
    assert_same_rows(
        got.collect(),
        [
            ("r1", "20190315", "AG1 ", "DIRECT", "P1", 11800.0),
            ("r2", "20190315", "AG2", "FRANCHISE", "P2", 5900.0),
            ("r2", "20190315", "AG2", "FRANCHISE", "P3", 5900.0),
            ("r3", "20190303", "AG3", None, None, 118.5),
            ("r4", "20190305", "AG4", None, None, 1000.0),
            ("r8", "20190315", None, None, None, 118.0),
        ],
    )


def test_wallet_export_ledger(spark):
    raw = spark.createDataFrame(
        [
            ("15/03/2019", "PAY", "WALLET", "WG", "AG1", "W", "APP", "RENEW", "N/A", "N/A", "5000", "4237", "M1", "U1"),
            ("16/03/2019", "PAY", "WALLET", "WG", "WALLET", "W", "APP", "RENEW", "N/A", "N/A", "1000", "847", "M1", "U2"),
            ("never", "PAY", "WALLET", "WG", "WALLET", "W", "APP", "RENEW", "N/A", "N/A", "1000", "847", "M1", "U3"),
        ],
        WALLET_EXPORT_SCHEMA,
    )
    ledger = wallet.wallet_export_ledger(raw, agencies(spark))
    got = ledger.select("CONTACT_CLIENT", "DATE_VENTE", "CANAL", "GROUPEMENT", "ZONE_COMMERCIALE", "MONTANT_TTC")
    assert_same_rows(
        got.collect(),
        [("U1", "20190315", "PAY", "WG", "P1", 5000.0), ("U2", "20190316", "PAY", "WG", None, 1000.0)],
    )


def test_wallet_extract(spark):
    txn = spark.createDataFrame(
        [
            (1, dt.datetime(2019, 3, 15, 0, 0, 0), Decimal("5000"), "M1", "U1", DAY),
            (2, dt.datetime(2019, 3, 15, 23, 59, 59), Decimal("0.59"), "M1", "U2", DAY),
            (3, dt.datetime(2019, 3, 16, 0, 0, 0), Decimal("5000"), "M1", "U3", DAY + dt.timedelta(days=1)),
            (4, dt.datetime(2019, 3, 15, 12, 0, 0), Decimal("5000"), "M2", "U4", DAY),
            (5, dt.datetime(2019, 3, 12, 12, 0, 0), Decimal("100"), "M1", "U5", DAY),
            (6, dt.datetime(2019, 3, 15, 12, 0, 0), Decimal("100"), " M1", "U6", DAY),
        ],
        "TRANSACTION_ID bigint, TRANSACTION_DATE_TIME timestamp_ntz, TRANSACTION_AMOUNT decimal(18,2), "
        "RECEIVER_MSISDN string, SENDER_MSISDN string, PARTITION_DAY date",
    )
    extract = wallet.extract_wallet(txn, DAY, FeedParams(merchant="M1"))
    got = extract.select("CONTACT_CLIENT", "DATE_TRANSACTION", "MONTANT_TTC", "MONTANT_HT")
    assert_same_rows(
        got.collect(),
        [
            ("U1", "15/03/2019", Decimal("5000"), Decimal("4237")),
            ("U2", "15/03/2019", Decimal("0.59"), Decimal("1")),
            ("U5", "12/03/2019", Decimal("100"), Decimal("85")),
        ],
    )


def test_field_extract(spark):
    sales = spark.createDataFrame(
        [
            (1, 1, dt.datetime(2019, 3, 15, 9), "REF1", "C1"),
            (2, 1, dt.datetime(2019, 3, 16, 0), "REF2", "C2"),
            (3, 9, dt.datetime(2019, 3, 15, 9), "REF3", "C3"),
        ],
        "id bigint, user_id bigint, created_at timestamp_ntz, reference string, customer_phone_number string",
    )
    users = spark.createDataFrame([(1, "seller1", "PARTNER1")], "id bigint, username string, partner string")
    got = field.extract_field(sales, users, DAY).select(
        "CODE_EQUIPEMENT", "DATE_VENTE", "CANAL", "CODE_ENTITE", "MONTANT_TTC", "RESPONSABLE_VENTE"
    )
    assert_same_rows(got.collect(), [("1", "15/03/2019", "PARTNER1", "PARTNER1", 0, "seller1")])


def test_billing_extract_keeps_overcount(spark):
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    t = billing.BillingTables(
        catalog=df([(55534, "E1", "Box"), (55535, "E2", "Never sold"), (1, "E9", "Out of scope")],
                   "catalog_id bigint, code string, description string"),
        item=df([(1, 55534, Decimal("10000")), (1, 1, Decimal("500")), (2, 55534, Decimal("75")), (3, 55534, Decimal("100"))],
                "product_bill_id bigint, catalog_id bigint, unit_price decimal(18,2)"),
        payment=df([(1, 1), (2, 2), (2, 3), (3, 4)], "bill_id bigint, transaction_id bigint"),
        txn=df(
            [
                (1, "P", dt.datetime(2019, 3, 15, 8), 1, "K1", "r1"),
                (2, "P", dt.datetime(2019, 3, 15, 9), 2, "K9", "r2"),
                (3, "P", dt.datetime(2019, 3, 15, 10), 9, "K9", "r3"),
                (4, "X", dt.datetime(2019, 3, 15, 11), 1, "K1", "r4"),
            ],
            "transaction_id bigint, bill_type string, creation_date timestamp_ntz, entity_id bigint, "
            "customer_code string, user_name string",
        ),
        entity=df([(1, "ag1", "North shop"), (2, None, "South shop")], "entity_id bigint, entity_code string, entity_name string"),
        customer=df([(1, "K1")], "customer_id bigint, custcode string"),
        contact=df([(1, 1), (1, 2)], "customer_id bigint, ccseq int"),
    )
    got = billing.extract_billing(t, DAY, PARAMS).select(
        "RESPONSABLE_VENTE", "DATE_VENTE", "CODE_LIBELLE", "MONTANT_TTC", "MONTANT_HT"
    )
    assert_same_rows(
        got.collect(),
        [
            ("r1", "15/03/2019", "AG1", Decimal("11800"), Decimal("10000")),
            ("r1", "15/03/2019", "AG1", Decimal("11800"), Decimal("10000")),
            ("r2", "15/03/2019", "SOUTH SHOP", Decimal("89"), Decimal("75")),
            ("r3", "15/03/2019", None, Decimal("89"), Decimal("75")),
        ],
    )
    # The day chain equals the whole chain filtered on catalog and day.
    whole = billing.billing_chain(t).where(
        F.col("catalog_id").isin(55534, 55535, 55536) & (F.to_date("creation_date") == F.lit(DAY))
    )
    assert_same_rows(billing.billing_day_chain(t, DAY, PARAMS.catalog_ids).collect(), whole.collect())
