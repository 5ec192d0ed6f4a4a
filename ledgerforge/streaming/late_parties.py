"""Order lines that may arrive before their ordering party.

Lines and address-book rows arrive as one stream.  Each micro-batch stores its equipment lines
whose party hasn't arrived, and its new parties, under its batch id.  A line gets its
ledger rows in the batch that completes the pair: new lines meet all parties so far, and
stored lines meet the new parties.  Stored lines are never rewritten; those still waiting
are the ones without a party.  A batch that is repeated after a stop replaces its own folders, so
every line counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerforge.operators.filters import keep_equipment_lines
from ledgerforge.params import DEFAULT_PARAMS, HISTORY_FIRST_DAY, FeedParams
from ledgerforge.plans.orders import PARTY_COLUMNS, extract_orders_range, orders_ledger
from ledgerforge.schema import LEDGER_COLUMNS, ORDER_LINE_COLUMNS, RUN_DAY
from ledgerforge.streaming.feeds import BATCH, FILES_PER_BATCH, start_writer

PARTY = ["ABAN8", *PARTY_COLUMNS]


def _stored(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """What batches have stored in ``folder``, or those before batch ``before``."""
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(folder)
    return (rows if before is None else rows.where(F.col(BATCH) < before)).drop(BATCH)


def start_orders_with_late_parties(
    spark: SparkSession,
    lines_path: str,
    lines_schema: StructType,
    book_path: str,
    book_schema: StructType,
    agencies: DataFrame,
    store_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    params: FeedParams = DEFAULT_PARAMS,
    first: dt.date = HISTORY_FIRST_DAY,
    last: dt.date = dt.date(9999, 12, 31),
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append ledger rows of order lines to ``store_path`` once line and party have both arrived, in any order.

    Read the results with ``published_rows`` and ``waiting_lines``.  Of a party that arrives
    again later, the first row counts.  A line waits without a time limit.
    """
    arriving = lambda path, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    lines = arriving(lines_path, lines_schema).select(*ORDER_LINE_COLUMNS)
    book = arriving(book_path, book_schema).select(*PARTY)
    line_schema, party_schema = lines.schema, book.schema
    for folder, schema in (("waiting", line_schema), ("parties", party_schema)):
        # A batch -1 without rows, so that the first batch finds something to read.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store_path}/{folder}/{BATCH}=-1")

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = lambda folder: f"{store_path}/{folder}/{BATCH}={batch_id}"
        batch.persist()
        try:
            known = _stored(spark, f"{store_path}/parties", party_schema, batch_id)
            arrived = batch.where("ABAN8 is not null").select(*PARTY).join(known, "ABAN8", "left_anti")
            arrived.write.mode("overwrite").parquet(own("parties"))
            arrived = spark.read.schema(party_schema).parquet(own("parties"))
            new = keep_equipment_lines(batch.where("ABAN8 is null").select(*ORDER_LINE_COLUMNS), params.doc_types, params.item_labels)
            parties = known.unionByName(arrived)
            waiting = new.join(parties, F.col("SDAN8") == F.col("ABAN8"), "left_anti")
            waiting.write.mode("overwrite").parquet(own("waiting"))
            earlier = _stored(spark, f"{store_path}/waiting", line_schema, batch_id)
            extracts = [extract_orders_range(some, by, first, last, params) for some, by in ((new, parties), (earlier, arrived))]
            ledger = orders_ledger(extracts[0].unionByName(extracts[1]), agencies)
            ledger.hint("rebalance", RUN_DAY).write.mode("overwrite").partitionBy(RUN_DAY).parquet(own("ledger"))
        finally:
            batch.unpersist()

    both = lines.unionByName(book, allowMissingColumns=True)
    return start_writer(both.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(publish), available_now, interval)


def published_rows(spark: SparkSession, store_path: str) -> DataFrame:
    """The ledger rows so far, with ``RUN_DAY``."""
    return spark.read.parquet(f"{store_path}/ledger").select(*LEDGER_COLUMNS, F.col(RUN_DAY).cast("date"))


def waiting_lines(spark: SparkSession, store_path: str) -> DataFrame:
    """Equipment lines whose party hasn't arrived yet."""
    stored = lambda folder: spark.read.parquet(f"{store_path}/{folder}")
    return stored("waiting").join(stored("parties"), F.col("SDAN8") == F.col("ABAN8"), "left_anti").drop(BATCH)
