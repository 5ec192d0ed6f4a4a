"""Delivery of a range of run days to the search index and the warehouse, finished after a stop and never repeated.

Both targets can only be appended to, and neither knows where a row came from.  So a journal
folder keeps the rows of the range, and what each target held before.  A run that finds a delivery
begun compares the rows a target has got since with those it should have, and appends the
difference::

    spark-submit ledgerforge/plans/delivery.py 20240101 20240131 --tables /data/sources \\
        --journal /data/deliveries --warehouse sales_ledger --documents /data/search
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators.conform import combine_feeds, conform_ledger, tag_run
from ledgerforge.params import DEFAULT_PARAMS, FeedParams, parse_run_day
from ledgerforge.plans import billing, field, orders, wallet
from ledgerforge.schema import AMOUNT_COLUMNS, LEDGER_COLUMNS
from ledgerforge.sinks.search import write_search_index
from ledgerforge.sinks.tables import append_ledger, data_files
from ledgerforge.sources.tables import read_table

DOCUMENT = ", ".join(f"{c} {'long' if c in AMOUNT_COLUMNS else 'string'}" for c in LEDGER_COLUMNS)


def all_feeds_range_ledger(
    spark: SparkSession,
    tables_dir: str,
    first: str | dt.date,
    last: str | dt.date,
    field_sales: DataFrame,
    field_users: DataFrame,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The four feeds' ledgers of every run day in a range, each read in one pass, with ``FEED`` and ``RUN_DAY``."""
    start, end = parse_run_day(first), parse_run_day(last)
    agencies = billing.read_agencies(spark, tables_dir)
    ledgers = {
        "orders": orders.orders_ledger_backfill_job(spark, tables_dir, start, end, params),
        "billing": billing.billing_range_ledger(billing.BillingTables.read(spark, tables_dir), agencies, start, end, params),
        "wallet": wallet.wallet_ledger_backfill_job(spark, tables_dir, start, end, params),
        "field": field.field_ledger(field.extract_field(field_sales, field_users, start, end), agencies),
    }
    return combine_feeds(*[tag_run(conform_ledger(ledger), feed) for feed, ledger in ledgers.items()])


def _kept(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """What the journal keeps in ``folder``, made if it isn't there in whole, and whether it was."""
    complete = bool(data_files(spark, f"{folder}-complete"))
    if not complete:
        make().write.mode("overwrite").parquet(folder)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}-complete")
    return spark.read.parquet(folder), complete


def _append_missing(rows: DataFrame, target: Callable[[], DataFrame], append: Callable[[DataFrame], None], journal: str) -> None:
    """Append what ``target`` lacks of ``rows``, beside what it held when the delivery began."""
    spark = rows.sparkSession
    if data_files(spark, f"{journal}-delivered"):
        return
    try:
        now = target().select("*", F.col("_metadata.file_path").alias("_file"))
        before, begun = _kept(spark, f"{journal}-before", lambda: now.select("_file").distinct())
        since = now.join(before, "_file", "left_anti").drop("_file")
    except AnalysisException:  # the index doesn't keep its rows in files
        before, begun = _kept(spark, f"{journal}-before", target)
        since = target().exceptAll(before)
    append(rows.exceptAll(since.select(rows.columns)) if begun else rows)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{journal}-delivered")


def deliver_range(
    ledger: DataFrame,
    journal: str,
    warehouse_table: str,
    index: str,
    connector: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append the rows of ``ledger`` to the index and to the warehouse table, exactly once each.

    ``journal`` is a shared folder that belongs to this delivery: run again with the same one, the
    job goes on where it was stopped, with the rows it began with, also if the sources have
    changed since.  Identical rows are all delivered.  Without a ``connector`` the index is a
    folder of JSON documents; one that a connector reaches has to exist unless it is a folder too.  Nothing else may append to the targets during a delivery.
    """
    spark, options = ledger.sparkSession, dict(options or {})
    rows, _ = _kept(spark, f"{journal}/rows", lambda: ledger.select(*LEDGER_COLUMNS))

    def indexed() -> DataFrame:
        try:
            return spark.read.schema(DOCUMENT).format(connector or "json").options(**options).load(index)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], DOCUMENT)  # nothing has been indexed yet

    _append_missing(rows, indexed, lambda missing: write_search_index(missing, index, connector, options), f"{journal}/index")
    stored = lambda: spark.table(warehouse_table).toDF(*LEDGER_COLUMNS)
    _append_missing(rows, stored, lambda missing: append_ledger(missing, warehouse_table), f"{journal}/warehouse")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("first", help="first run day as yyyyMMdd")
    parser.add_argument("last", help="last run day as yyyyMMdd")
    parser.add_argument("--tables", required=True, help="folder of source tables (<name>.parquet), field_sale and field_user included")
    parser.add_argument("--journal", required=True, help="shared folder that records deliveries")
    parser.add_argument("--warehouse", required=True, help="catalog table to append to")
    parser.add_argument("--documents", required=True, help="search-document folder, or the connector's index")
    parser.add_argument("--connector", help="Spark data source of the search index")
    args = parser.parse_args(argv)
    first, last = parse_run_day(args.first), parse_run_day(args.last)  # a bad day stops here, before Spark reads anything
    spark = SparkSession.builder.getOrCreate()
    sales, users = read_table(spark, args.tables, "field_sale"), read_table(spark, args.tables, "field_user")
    ledger = all_feeds_range_ledger(spark, args.tables, first, last, sales, users)
    deliver_range(ledger, f"{args.journal}/{first:%Y%m%d}-{last:%Y%m%d}", args.warehouse, args.documents, args.connector)


if __name__ == "__main__":
    import os
    import sys

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    main()
