"""The billing chain and the field feed on hand-made rows, and the reproducible sample."""

import datetime as dt
from decimal import Decimal


from ledgerforge.operators.quality import overcount_audit
from ledgerforge.plans import billing, field, report_jobs
from tests.conftest import SMALL
from tests.multiset import assert_same_rows

DAY = dt.date(2024, 1, 18)
NOON = dt.datetime(2024, 1, 18, 12)


def billing_tables(spark):
    table = spark.createDataFrame
    return billing.BillingTables(
        catalog=table([(55534, "D", "Decoder"), (7, "X", "Other")], "catalog_id bigint, code string, description string"),
        item=table([(1, 55534, Decimal(100)), (2, 55534, Decimal(50)), (3, None, Decimal(9))], "product_bill_id bigint, catalog_id bigint, unit_price decimal(18,2)"),
        payment=table([(1, 10), (1, 11), (2, 12)], "bill_id bigint, transaction_id bigint"),
        txn=table(
            [(10, "P", NOON, 5, "c1", "ann"), (11, "P", NOON, None, None, "bob"), (12, "R", NOON, 5, "c1", "ann")],
            "transaction_id bigint, bill_type string, creation_date timestamp, entity_id bigint, customer_code string, user_name string",
        ),
        entity=table([(5, "ag1", "Shop")], "entity_id bigint, entity_code string, entity_name string"),
        customer=table([(70, "c1")], "customer_id bigint, custcode string"),
        contact=table([(70, 1), (70, 2)], "customer_id bigint, ccseq int"),
    )


def test_every_link_of_the_chain_is_outer_and_multiplies(spark):
    got = billing.billing_chain(billing_tables(spark)).select("catalog_id", "product_bill_id", "transaction_id", "entity_code", "ccseq")
    expected = [(55534, 1, 10, "ag1", 1), (55534, 1, 10, "ag1", 2), (55534, 1, 11, None, None), (55534, 2, None, None, None), (7, None, None, None, None)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_day_extract_repeats_items_paid_twice(spark):
    got = billing.extract_billing(billing_tables(spark), DAY).select("CODE_LIBELLE", "MONTANT_TTC", "RESPONSABLE_VENTE")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [("AG1", Decimal("118.00"), "ann")] * 2 + [(None, Decimal("118.00"), "bob")]))
    assert billing.extract_billing(billing_tables(spark), dt.date(2024, 1, 19)).count() == 0


def test_overcount_audit_names_the_repeated_item(spark):
    tables = billing_tables(spark)
    [row] = overcount_audit(billing.billing_day_chain(tables, DAY, [55534])).collect()
    assert (row.product_bill_id, row.COPIES, row.PAYMENTS, row.CONTACTS, row.EXTRA_HT) == (1, 3, 2, 2, Decimal("200.00"))


def test_field_sales_meet_their_seller_on_the_day(spark):
    sales = spark.createDataFrame(
        [(1, 8, NOON, "ref", "C1"), (2, 8, NOON + dt.timedelta(days=1), "ref", "C2"), (3, 9, NOON, "ref", "C3")],
        "id bigint, user_id bigint, created_at timestamp_ntz, reference string, customer_phone_number string",
    )
    users = spark.createDataFrame([(8, "ann", "PARTNER")], "id bigint, username string, partner string")
    assert [(r.id, r.username, r.partner) for r in field.join_sellers(sales, users, DAY).collect()] == [(1, "ann", "PARTNER")]


def test_sample_does_not_depend_on_file_splits(spark):
    total = report_jobs.ledger_sample(spark, SMALL, 1.0).count()
    whole = report_jobs.ledger_sample(spark, SMALL, 0.3).collect()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert_same_rows(report_jobs.ledger_sample(spark, SMALL, 0.3).collect(), whole)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert abs(len(whole) - 0.3 * total) < 4 * (0.21 * total) ** 0.5
