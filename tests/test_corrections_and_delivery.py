"""Corrected days, interrupted deliveries and late parties, on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerforge.plans import billing, orders
from ledgerforge.plans.delivery import DOCUMENT, deliver_range, main
from ledgerforge.schema import LEDGER_COLUMNS, ORDER_LINE_COLUMNS, WAREHOUSE_COLUMNS
from ledgerforge.sources.tables import read_table
from ledgerforge.streaming.late_parties import published_rows, start_orders_with_late_parties, waiting_lines
from tests.conftest import SMALL
from tests.multiset import assert_same_rows

DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]


def ledger(spark, rows):
    """Rows of ``(feed, day, code, gross)``."""
    blank = {c: None if c == "CANAL" else "" for c in LEDGER_COLUMNS}
    full = [(*{**blank, "CODE_ENTITE": code, "MONTANT_TTC": gross, "MONTANT_HT": 1}.values(), feed, day) for feed, day, code, gross in rows]
    return spark.createDataFrame(full, f"{DOCUMENT}, FEED string, RUN_DAY date")


@pytest.mark.parametrize("connector", [None, "parquet"])
def test_stopped_deliveries_are_finished_and_not_repeated(spark, scratch, connector):
    name, index, journal = f"delivered_{connector}", os.path.join(scratch, "index"), os.path.join(scratch, "journal")
    columns = ", ".join(f"{c} {'BIGINT' if c.startswith('MONTANT') else 'STRING'}" for c in WAREHOUSE_COLUMNS)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{os.path.join(scratch, 'warehouse')}'")
    rows = ledger(spark, [("orders", DAYS[i % 5], f"c{i % 7}", i % 3) for i in range(60)])
    earlier = rows.limit(5).select(*LEDGER_COLUMNS)
    earlier.toDF(*WAREHOUSE_COLUMNS).write.insertInto(name)  # equal rows of an earlier delivery
    with pytest.raises(AnalysisException):
        deliver_range(rows, journal, "no_such_table", index, connector)
    # A run that stopped while the warehouse received its rows: some are there, the journal knows what was before.
    stored = spark.table(name).select(F.col("_metadata.file_path").alias("_file")).distinct()
    stored.write.parquet(f"{journal}/warehouse-before")
    spark.range(1).write.parquet(f"{journal}/warehouse-before-complete")
    rows.limit(20).select(*LEDGER_COLUMNS).toDF(*WAREHOUSE_COLUMNS).write.insertInto(name)
    for _ in range(2):
        deliver_range(rows, journal, name, index, connector)
    expected = rows.select(*LEDGER_COLUMNS).collect()
    assert_same_rows(spark.table(name).collect(), expected + earlier.collect())
    indexed = spark.read.schema(DOCUMENT).format(connector or "json").load(index)
    assert_same_rows(indexed.collect(), expected)


def test_a_bad_day_stops_the_delivery_before_it_reads():
    with pytest.raises(ValueError, match="calendar day"):
        main(["20240101", "20240231", "--tables", "x", "--journal", "x", "--warehouse", "x", "--documents", "x"])


def test_billing_range_equals_its_days(spark):
    tables, agencies = billing.BillingTables.read(spark, SMALL), billing.read_agencies(spark, SMALL)
    days = [r[0] for r in tables.txn.select(F.to_date("creation_date").alias("d")).where("d is not null").groupBy("d").count().orderBy(F.desc("count"), "d").limit(3).collect()]
    found = billing.billing_range_ledger(tables, agencies, min(days), max(days))
    for day in days[:2]:
        assert_same_rows(found.where(F.col("RUN_DAY") == day).drop("RUN_DAY").collect(), billing.billing_day_ledger_job(spark, SMALL, day).collect())


def test_lines_wait_for_their_party_across_restarts(spark, scratch):
    lines = read_table(spark, SMALL, "order_lines").select(*ORDER_LINE_COLUMNS)
    book, agencies = read_table(spark, SMALL, "address_book"), billing.read_agencies(spark, SMALL)
    late = F.col("ABAN8") % 3 == 0
    arrivals = [(lines.where("SDDOCO % 2 = 0"), book.where(~late)), (lines.where("SDDOCO % 2 = 1"), None), (None, book.where(late))]
    ends = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    for i, (some, parties) in enumerate(arrivals):
        for df, folder in ((some, "lines"), (parties, "book")):
            if df is not None:
                df.write.parquet(f"{scratch}/{folder}/{i}")
        for _ in range(2):  # the second time nothing is new
            start_orders_with_late_parties(
                spark, f"{scratch}/lines/*", lines.schema, f"{scratch}/book/*", book.schema, agencies, f"{scratch}/store", f"{scratch}/checkpoint", first=ends[0], last=ends[1]
            ).awaitTermination()
        if i == 1:
            assert 0 < published_rows(spark, f"{scratch}/store").count() < orders.orders_ledger_backfill_job(spark, SMALL).count()
    expected = orders.orders_ledger_backfill_job(spark, SMALL)
    found = published_rows(spark, f"{scratch}/store")
    assert_same_rows(found.select(*expected.columns).collect(), expected.collect())
    from ledgerforge.plans.report_jobs import orders_never_published

    unknown = orders_never_published(spark, SMALL).where("REASON = 'party'").drop("REASON")
    assert_same_rows(waiting_lines(spark, f"{scratch}/store").select(*ORDER_LINE_COLUMNS).collect(), unknown.collect())
