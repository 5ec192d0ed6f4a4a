"""Streams over files landed by the test: restarts neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from ledgerforge.plans import billing, orders, wallet
from ledgerforge.schema import BILLING_EXPORT_COLUMNS, LEDGER_COLUMNS, ORDER_LINE_COLUMNS
from ledgerforge.sources.files import write_export
from ledgerforge.streaming import feeds
from tests.conftest import SMALL
from tests.multiset import assert_same_rows


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_orders_stream_equals_backfill_across_restarts(spark, scratch):
    lines = spark.read.parquet(f"{SMALL}/order_lines.parquet").select(*ORDER_LINE_COLUMNS)
    book = spark.read.parquet(f"{SMALL}/address_book.parquet")
    agencies = billing.read_agencies(spark, SMALL)
    source, table, cp = (os.path.join(scratch, n) for n in ("src", "ledger", "cp"))
    half = F.col("SDDOCO") % 2 == 0
    lines.where(half).write.parquet(f"{source}/a")
    finish(feeds.start_orders_ledger_stream(spark, f"{source}/*", lines.schema, book, agencies, table, cp))
    lines.where(~half).write.parquet(f"{source}/b")
    finish(feeds.start_orders_ledger_stream(spark, f"{source}/*", lines.schema, book, agencies, table, cp))
    finish(feeds.start_orders_ledger_stream(spark, f"{source}/*", lines.schema, book, agencies, table, cp))
    got = spark.read.parquet(table).select(*LEDGER_COLUMNS, F.col("RUN_DAY").cast("date"))
    assert_same_rows(got.collect(), orders.orders_ledger_backfill_job(spark, SMALL).collect())


def test_wallet_stream_and_index_publisher(spark, scratch):
    txn = spark.read.parquet(f"{SMALL}/wallet_txn.parquet")
    source, table, cp, docs, dcp = (os.path.join(scratch, n) for n in ("src", "ledger", "cp", "docs", "dcp"))
    agencies = billing.read_agencies(spark, SMALL)
    txn.write.parquet(f"{source}/a")
    finish(feeds.start_wallet_ledger_stream(spark, f"{source}/*", txn.schema, agencies, table, cp))
    schema = spark.read.parquet(table).schema
    for _ in range(2):
        finish(feeds.start_index_publisher(spark, table, schema, docs, dcp))
    expected = wallet.wallet_ledger_backfill_job(spark, SMALL)
    assert spark.read.text(docs).count() == expected.count()
    got = spark.read.parquet(table).select(*LEDGER_COLUMNS, F.col("RUN_DAY").cast("date"))
    assert_same_rows(got.collect(), expected.collect())


def test_billing_files_are_ingested_once_with_quarantine(spark, scratch):
    export = spark.read.parquet(f"{SMALL}/billing_export.parquet").select(*BILLING_EXPORT_COLUMNS)
    agencies = billing.read_agencies(spark, SMALL)
    landing, ledger, quarantine, cp = (os.path.join(scratch, n) for n in ("land", "ledger", "q", "cp"))
    part = F.pmod(F.xxhash64(*BILLING_EXPORT_COLUMNS), F.lit(3))
    for i in range(3):
        write_export(export.where(part == i).coalesce(1), f"{landing}/file-{i}")
        finish(feeds.start_billing_ingest(spark, f"{landing}/*", agencies, ledger, quarantine, cp))
    finish(feeds.start_billing_ingest(spark, f"{landing}/*", agencies, ledger, quarantine, cp))
    assert_same_rows(feeds.read_batches(spark, ledger).collect(), billing.billing_export_ledger(export, agencies).collect())
    from ledgerforge.operators.conform import billing_rejects

    assert_same_rows(feeds.read_batches(spark, quarantine).collect(), billing_rejects(export).collect())


def test_renewal_totals_stream_counts_late_rows(spark, scratch):
    txn = spark.read.parquet(f"{SMALL}/wallet_txn.parquet")
    source, totals, staging, cp = (os.path.join(scratch, n) for n in ("src", "totals", "staging", "cp"))
    # Arrivals out of day order: every row must still count in its own day, exactly once.
    halves = [txn.where(F.dayofmonth("PARTITION_DAY") > 15), txn.where(F.dayofmonth("PARTITION_DAY") <= 15)]
    for i, chunk in enumerate(halves):
        chunk.write.parquet(f"{source}/arrival-{i}")
        finish(feeds.start_renewal_totals_stream(spark, f"{source}/*", txn.schema, totals, staging, cp, "0990100000"))
    finish(feeds.start_renewal_totals_stream(spark, f"{source}/*", txn.schema, totals, staging, cp, "0990100000"))
    from ledgerforge.operators.renewals import daily_renewals

    assert_same_rows(feeds.read_totals(spark, totals).collect(), daily_renewals(txn, "0990100000").collect())
