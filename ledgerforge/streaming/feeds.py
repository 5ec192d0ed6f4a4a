"""Streaming ledgers, ingestion and search publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerforge.operators.conform import billing_rejects
from ledgerforge.operators.filters import keep_merchant
from ledgerforge.params import DEFAULT_PARAMS, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, FeedParams
from ledgerforge.plans.billing import billing_export_ledger
from ledgerforge.plans.orders import extract_orders_range, orders_ledger
from ledgerforge.plans.wallet import as_export_text, extract_wallet_range, wallet_export_ledger
from ledgerforge.schema import BILLING_EXPORT_SCHEMA, LEDGER_COLUMNS, RUN_DAY
from ledgerforge.sinks.search import ledger_documents
from ledgerforge.sources.files import read_export

BATCH = "batch_id"
#: Landed files that one micro-batch reads at most; the next batch goes on with the others.
FILES_PER_BATCH = 1000


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_writer(writer, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream that takes what is there and ends, or goes on at every ``interval``."""
    return _trigger(writer, available_now, interval).start()


def _by_day(ledger: DataFrame) -> DataFrame:
    """Cluster each micro-batch by run day before a day-partitioned sink.

    Without it every task writes a file into every day it holds; with it each day of a
    batch gets one file.  A micro-batch is bounded by the trigger (``maxFilesPerTrigger``
    on the source), so one day's rows of one batch stay a bounded amount for one task.
    """
    return ledger.hint("rebalance", RUN_DAY)


# ---------------------------------------------------------------- orders


def orders_ledger_stream(
    lines: DataFrame,
    book: DataFrame,
    agencies: DataFrame,
    first: dt.date = HISTORY_FIRST_DAY,
    last: dt.date = HISTORY_LAST_DAY,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Arriving order lines attributed to agencies, each under the run day its ``SDADDJ`` encodes.

    The address book and the agency directory are fixed tables joined to the stream.
    """
    return orders_ledger(extract_orders_range(lines, book, first, last, params), agencies)


def start_orders_ledger_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    book: DataFrame,
    agencies: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    params: FeedParams = DEFAULT_PARAMS,
    first: dt.date = HISTORY_FIRST_DAY,
    last: dt.date = dt.date.max,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the ledger of order-line files landing in ``source_path`` to a table partitioned by ``RUN_DAY``.

    The file sink commits each batch through its log, so a restart neither loses nor
    repeats rows; readers of ``table_path`` see committed batches only.  Lines updated
    before ``first`` or after ``last`` are left out.
    """
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    ledger = _by_day(orders_ledger_stream(lines, book, agencies, first, last, params))
    writer = (
        ledger.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(RUN_DAY)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(table_path)


# ---------------------------------------------------------------- wallet


def wallet_ledger_stream(txn: DataFrame, agencies: DataFrame, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Arriving wallet rows of the renewal merchant as ledger rows, ``RUN_DAY`` = load partition."""
    return wallet_export_ledger(as_export_text(extract_wallet_range(txn, None, None, params)), agencies)


def start_wallet_ledger_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    agencies: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    params: FeedParams = DEFAULT_PARAMS,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the wallet ledger of partitions landing in ``source_path`` to a table partitioned by ``RUN_DAY``."""
    txn = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    writer = (
        _by_day(wallet_ledger_stream(txn, agencies, params))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(RUN_DAY)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(table_path)


def start_index_publisher(
    spark: SparkSession,
    ledger_table_path: str,
    schema: StructType,
    documents_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Publish rows appended to a streaming ledger table as search documents, exactly once.

    The ledger table is read as a stream through its commit log; the documents go
    to newline-delimited JSON through the file sink, whose own log makes a restarted
    publisher skip what it already wrote.
    """
    ledger = spark.readStream.schema(schema).parquet(ledger_table_path)
    writer = (
        ledger_documents(ledger, LEDGER_COLUMNS)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(documents_path)


def start_renewal_totals_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    totals_path: str,
    staging_path: str,
    checkpoint_path: str,
    merchant: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep exact per-day renewal totals (rows, amount, distinct subscribers) current as partitions arrive.

    Each micro-batch stores its merchant rows by transaction day under a folder named
    by the batch id (a replayed batch overwrites its own folder), then recounts the
    days it touched from everything stored for them and replaces those days'
    partitions of the totals table.  Late rows land in their own day whatever their
    delay, and exact distinct counts need no streaming state.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = keep_merchant(batch, merchant).select(
            F.to_date("TRANSACTION_DATE_TIME").alias("DAY"), "SENDER_MSISDN", "TRANSACTION_AMOUNT"
        )
        if rows.isEmpty():
            return
        rows.write.mode("overwrite").partitionBy("DAY").parquet(f"{staging_path}/{BATCH}={batch_id}")
        touched = rows.select("DAY").distinct()
        stored = spark.read.parquet(staging_path).join(F.broadcast(touched), "DAY", "left_semi")
        totals = stored.groupBy("DAY").agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.sum("TRANSACTION_AMOUNT").cast("decimal(38,2)").alias("AMOUNT"),
            F.countDistinct("SENDER_MSISDN").alias("SENDERS"),
        )
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("DAY").parquet(totals_path)

    txn = spark.readStream.schema(schema).parquet(source_path)
    writer = txn.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(update)
    return _trigger(writer, available_now, interval).start()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The daily totals table: ``DAY, ROWS, AMOUNT, SENDERS``."""
    return spark.read.parquet(totals_path).select(F.col("DAY").cast("date"), "ROWS", "AMOUNT", "SENDERS")


# ---------------------------------------------------------------- billing export files


def start_billing_ingest(
    spark: SparkSession,
    landing_path: str,
    agencies: DataFrame,
    ledger_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int = 1,
    params: FeedParams = DEFAULT_PARAMS,
) -> StreamingQuery:
    """Ingest billing export files as they land: type, validate, attribute, quarantine rejects.

    The file source records every file it has taken, so a file is processed once
    across restarts.  Each batch writes its ledger rows and its rejects into folders
    named by the batch id, replacing them, so a batch replayed after a failure
    overwrites its own partial output instead of adding to it.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = [row.path for row in batch.select("path").collect()]  # files_per_batch at most
        export = read_export(spark, files, BILLING_EXPORT_SCHEMA).persist()
        try:
            ledger = billing_export_ledger(export, agencies, params)
            ledger.write.mode("overwrite").parquet(f"{ledger_path}/{BATCH}={batch_id}")
            rejects = billing_rejects(export)
            rejects.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH}={batch_id}")
        finally:
            export.unpersist()

    # Only the names of landed files are streamed; each is then read by many tasks.
    landed = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.schema(landed).format("binaryFile").option("maxFilesPerTrigger", files_per_batch).load(landing_path)
    return start_writer(files.select("path").writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(ingest), available_now, interval)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by a ``foreachBatch`` sink, without the batch-id column."""
    return spark.read.parquet(path).drop(BATCH)
