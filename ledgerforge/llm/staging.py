"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerforge.sources.tables import workspace


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts lineage: what reads the result never repeats the work behind it, also when
    an executor is lost.  The folder stays with the session's checkpoints.
    """
    folder = workspace(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
