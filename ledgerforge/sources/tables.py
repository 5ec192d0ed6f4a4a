"""Source tables stored as Parquet, and the shared working folder of a job."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_day(df: DataFrame, day_column: str, day: dt.date) -> DataFrame:
    """Keep one day of a table partitioned (or sorted) by a date column.

    On a table partitioned by ``day_column`` this prunes every other partition; on
    Parquet it becomes a pushed-down filter.
    """
    return df.where(F.col(day_column) == F.lit(day))


def day_window(ts: Column, day: dt.date, last: dt.date | None = None) -> Column:
    """From ``day`` 00:00 to the end of that day, or of ``last``: a range that reaches the scan as pushed filters.

    The bounds are date literals cast to local timestamps, so no time zone enters.
    """
    start = F.lit(day).cast("timestamp_ntz")
    end = F.lit((last or day) + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's shared checkpoint folder.

    The checkpoint folder is the storage every executor shares, so a cluster's session
    must name one.  A local session without one gets a folder beside its warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return f"{root.rstrip('/')}/ledgerforge/{name}-{uuid.uuid4().hex[:12]}"
