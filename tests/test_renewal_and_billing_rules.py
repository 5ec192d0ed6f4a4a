"""Rules of the renewal and billing reports on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from ledgerforge.operators.renewals import outlet_credit, subscriber_base
from ledgerforge.plans.billing import BillingTables, sales_counted_once

MERCHANT = "0990100000"
DAY = dt.date(2024, 1, 1)


def payments(spark, rows):
    """``(id, day of the year, sender)``, each of 10 to the merchant."""
    full = [(i, dt.datetime(2024, 1, 1, 12) + dt.timedelta(day), Decimal(10), MERCHANT, sender, DAY) for i, day, sender in rows]
    columns = "TRANSACTION_ID long, TRANSACTION_DATE_TIME timestamp_ntz, TRANSACTION_AMOUNT decimal(18,2), RECEIVER_MSISDN string, SENDER_MSISDN string, PARTITION_DAY date"
    return spark.createDataFrame(full, columns)


def test_subscribers_join_return_and_lapse(spark):
    # "a" renews without a gap, then after one day without cover; "b" once, its row repeated.
    txn = payments(spark, [(1, 0, "0981"), (2, 30, " +99981"), (3, 61, "0981"), (4, 10, "b"), (4, 10, "b"), (5, 3, None)])
    found = {(r.DAY - DAY).days: (r.ACTIVE, r.JOINED, r.RETURNED, r.LAPSED) for r in subscriber_base(txn, MERCHANT).collect()}
    assert [*sorted(found)] == [*range(62)]
    assert {day: x for day, x in found.items() if any(x[1:])} == {0: (1, 1, 0, 0), 10: (2, 1, 0, 0), 40: (1, 0, 0, 1), 60: (0, 0, 0, 1), 61: (1, 0, 1, 0)}


def test_renewals_are_credited_to_the_latest_outlet(spark):
    sales = [("20240105", "VENTE", "b2 ", "0981"), ("20240105", "VENTE", "a1", "0981"), ("20240120", "VENTE", "c3", "+99981"), ("20240121", "RETOUR", "d4", "0981"), ("20240122", "VENTE", " ", "0981")]
    frame = spark.createDataFrame(sales, "DATE_VENTE string, ACTION string, CODE_ENTITE string, CONTACT_CLIENT string")
    txn = payments(spark, [(1, 3, "0981"), (2, 4, "0981"), (3, 18, "0981"), (4, 25, "0981"), (4, 25, "0981"), (5, 40, None)])
    found = {tuple(r) for r in outlet_credit(frame, txn, MERCHANT).collect()}
    assert found == {("202401", None, 1, 1, Decimal(10)), ("202401", "A1", 1, 2, Decimal(20)), ("202401", "C3", 1, 1, Decimal(10)), ("202402", None, 0, 1, Decimal(10))}


def test_parts_of_an_item_add_up_to_its_price(spark):
    frame = spark.createDataFrame
    tables = BillingTables(
        catalog=frame([(55534, "E", "Box"), (1, "X", "Other")], "catalog_id long, code string, description string"),
        item=frame([(7, 55534, Decimal("100.00"))] * 2 + [(7, 55535, None), (7, 55534, Decimal("-0.05")), (7, 1, Decimal(9)), (8, 55534, Decimal(5))], "product_bill_id long, catalog_id long, unit_price decimal(18,2)"),
        payment=frame([(7, 3), (7, 1), (7, 2), (7, 2), (7, 4), (8, 4)], "bill_id long, transaction_id long"),
        txn=frame([(i, "P" if i < 4 else "R", dt.datetime(2024, 1, i), 1, "c", "u") for i in range(1, 5)], "transaction_id long, bill_type string, creation_date timestamp_ntz, entity_id long, customer_code string, user_name string"),
        entity=frame([(2, "s", "Shop")], "entity_id long, entity_code string, entity_name string"),
        customer=frame([], "customer_id long, custcode string"),
        contact=frame([], "customer_id long, ccseq int"),
    )
    found = {}
    for r in sorted(sales_counted_once(tables).collect(), key=lambda r: r.transaction_id):
        found.setdefault(r.unit_price, []).append((str(r.MONTANT_HT), str(r.MONTANT_TTC)))
    assert found == {
        Decimal("100.00"): [("33.34", "39.34"), ("33.33", "39.33"), ("33.33", "39.33")],
        Decimal("-0.05"): [("-0.02", "0.00"), ("-0.02", "0.00"), ("-0.01", "0.00")],
    }
