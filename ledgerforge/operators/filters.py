"""Row filters of the feeds.  Each is a plain predicate, so Catalyst pushes what it can
into the Parquet scan or the JDBC query."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import space_trim
from ledgerforge.params import day_ordinal
from ledgerforge.sources.tables import day_window


def keep_codes(df: DataFrame, column: str, values: Iterable, trim: bool = True, upper: bool = False) -> DataFrame:
    """Allow-list: keep rows whose (space-trimmed, optionally upper-cased) value is listed.

    NULL never passes.
    """
    c: Column = F.col(column)
    if upper:
        c = F.upper(c)
    if trim:
        c = space_trim(c)
    return df.where(c.isin(list(values)))


def keep_equipment_lines(df: DataFrame, doc_types: Iterable[str], items: Iterable[str]) -> DataFrame:
    """Order lines of an allowed document type (case-folded) and item (case kept)."""
    return keep_codes(keep_codes(df, "SDDCTO", doc_types, upper=True), "SDLITM", items)


def keep_merchant(df: DataFrame, merchant: str, column: str = "RECEIVER_MSISDN") -> DataFrame:
    """Payments received by one merchant number, compared exactly."""
    return df.where(F.col(column) == F.lit(merchant))


def on_day(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Rows whose timestamp falls on ``day``, as a range the scan can use."""
    return df.where(day_window(F.col(column), day))


def on_ordinal_day(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Rows whose ``CYYDDD`` column encodes ``day``; the literal reaches the scan."""
    return df.where(F.col(column) == F.lit(day_ordinal(day)))


def between_ordinal_days(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose ``CYYDDD`` column lies between the encodings of two days (inclusive).

    The encoding grows with the date, so this is a range the scan can use; ordinals
    that name no real day are removed by decoding afterwards.
    """
    c = F.col(column)
    return df.where((c >= F.lit(day_ordinal(first))) & (c <= F.lit(day_ordinal(last))))
