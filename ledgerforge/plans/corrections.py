"""Republishing of ledger days that corrections to old source rows have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.schema import FEED, LEDGER_COLUMNS, RUN_DAY
from ledgerforge.sinks.tables import partition_path, read_ledger_table, write_by_partition
from ledgerforge.sources.tables import workspace

DAY = [FEED, RUN_DAY]


def day_digests(ledger: DataFrame) -> DataFrame:
    """``FEED, RUN_DAY, digest``: equal for days with the same rows, in any order."""
    # Hashes skip NULLs, so their places are hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in LEDGER_COLUMNS])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *LEDGER_COLUMNS).cast("decimal(38,0)")) for seed in (0, 1)]
    return ledger.groupBy(*DAY).agg(F.struct(F.count("*").alias("n"), sums[0].alias("a"), sums[1].alias("b")).alias("digest"))


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per day, rows before and after, rows only in one of both (each copy counts), and the change in gross."""
    counted = old.withColumns({"old": F.lit(1), "new": F.lit(0)}).unionByName(new.withColumns({"old": F.lit(0), "new": F.lit(1)}))
    copies = counted.groupBy(*DAY, *LEDGER_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    more = F.col("new") - F.col("old")
    return copies.groupBy(*DAY).agg(
        F.sum("old").alias("OLD_ROWS"),
        F.sum("new").alias("NEW_ROWS"),
        F.sum(F.greatest(-more, F.lit(0))).alias("REMOVED"),
        F.sum(F.greatest(more, F.lit(0))).alias("ADDED"),
        F.sum(F.coalesce("MONTANT_TTC", F.lit(0)).cast("decimal(19,0)") * more).cast("decimal(38,0)").alias("GROSS_CHANGE"),
    )


def republish_changes(ledger: DataFrame, table_path: str) -> DataFrame:
    """Bring a published ledger table in line with ``ledger`` by replacing the days that differ, and no others.

    ``ledger`` has the conformed rows of all feeds and days of the table, tagged with ``FEED``
    and ``RUN_DAY``.  Days are compared by digests, so only rows of changed days are shuffled
    and written; files of other days stay as they are, and a day without rows ends empty.
    A run that was stopped is finished by running it again.

    Returns a row for each changed day: ``FEED, RUN_DAY, OLD_ROWS, NEW_ROWS, REMOVED, ADDED,
    GROSS_CHANGE``.
    """
    spark, columns = ledger.sparkSession, [*LEDGER_COLUMNS, *DAY]
    ledger = ledger.select(columns)
    published = read_ledger_table(spark, table_path).withColumn(RUN_DAY, F.col(RUN_DAY).cast("date")).select(columns)
    before, after = day_digests(published), day_digests(ledger).withColumnRenamed("digest", "now")
    differing = before.join(after, DAY, "full").where("not digest <=> now").select(*DAY)
    staged = workspace(spark, "ledger-changes")
    differing.write.parquet(f"{staged}/days")
    days = F.broadcast(spark.read.parquet(f"{staged}/days"))  # a row for each feed and day at most
    ledger.join(days, DAY, "left_semi").write.parquet(f"{staged}/rows")
    rows = spark.read.parquet(f"{staged}/rows").select(columns)
    changed_days(published.join(days, DAY, "left_semi"), rows).write.parquet(f"{staged}/report")
    report = spark.read.parquet(f"{staged}/report")
    write_by_partition(rows, table_path, DAY)
    for day in report.where("NEW_ROWS = 0").select(*DAY).collect():
        rows.drop(*DAY).limit(0).write.mode("overwrite").parquet(partition_path(table_path, day.asDict()))
    return report
