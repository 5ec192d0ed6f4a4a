"""Orders feed: equipment order lines from the ERP, attributed to selling agencies.

A line is picked up on the run day its update date (``SDADDJ``) encodes and is dated
by its order date (``SDTRDJ``), so one run can carry many sale dates.  The ordering
party's long address number names the agency; a blank one falls back to the name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import add_tax
from ledgerforge.functions.dates import ordinal_to_date, ordinal_to_day_text
from ledgerforge.functions.text import item_label, resolve_entity_code, space_trim
from ledgerforge.operators.conform import (
    attribute_channel,
    clean_agencies,
    conform_ledger,
    lookup_agency,
    pad_geography,
)
from ledgerforge.operators.filters import between_ordinal_days, keep_equipment_lines, on_ordinal_day
from ledgerforge.operators.joins import join_on
from ledgerforge.params import (
    DEFAULT_PARAMS,
    DEFAULT_RUN_DAY,
    HISTORY_FIRST_DAY,
    HISTORY_LAST_DAY,
    FeedParams,
    parse_run_day,
)
from ledgerforge.schema import AGENCY_SCHEMA, ORDER_LINE_COLUMNS, ORDERS_EXTRACT_COLUMNS, RUN_DAY
from ledgerforge.sources.tables import read_table

ORDER_ACTION = "COMMANDE D'EQUIPEMENT"
PARTY_COLUMNS = ["ABALKY", "ABALPH", "ABAT1"]


def join_address_book(lines: DataFrame, book: DataFrame) -> DataFrame:
    """Order lines with their ordering party (inner join on ``SDAN8 = ABAN8``).

    Lines without a party vanish.  One party can own a large share of the lines;
    adaptive execution splits its partition.
    """
    joined = join_on(lines, book.select("ABAN8", *PARTY_COLUMNS), "SDAN8", "ABAN8", how="inner")
    return joined.select(*[F.col(c) for c in lines.columns], *PARTY_COLUMNS)


def shape_orders(joined: DataFrame, params: FeedParams) -> DataFrame:
    """Order lines joined to parties -> the orders feed's eleven columns."""
    return joined.select(
        ordinal_to_day_text(F.col("SDTRDJ")).alias("DATE_VENTE"),
        resolve_entity_code(F.col("ABALKY"), F.col("ABALPH")).alias("CODE_ENTITE"),
        space_trim(F.upper(F.col("ABALPH"))).alias("LIBELLE_ENTITE"),
        F.lit(params.orders_app).alias("MODE_ACCES"),
        F.lit(ORDER_ACTION).alias("ACTION"),
        space_trim(F.col("SDLITM")).alias("CODE_EQUIPEMENT"),
        item_label(F.col("SDLITM"), params.item_labels).alias("LIBELLE_EQUIPEMENT"),
        add_tax(F.col("SDAEXP"), params.tax_rate).alias("MONTANT_TTC"),
        F.col("SDAEXP").alias("MONTANT_HT"),
        space_trim(F.col("SDMCU")).alias("RESPONSABLE_VENTE"),
        F.lit("NA").alias("CONTACT_CLIENT"),
        *([F.col(RUN_DAY)] if RUN_DAY in joined.columns else []),
    )


def extract_orders(lines: DataFrame, book: DataFrame, day: dt.date, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """One run day's equipment order lines with their party, in eleven columns.

    The day and allow-list filters run before the join, and the day literal reaches
    the scan as a pushed filter.
    """
    picked = keep_equipment_lines(on_ordinal_day(lines, "SDADDJ", day), params.doc_types, params.item_labels)
    return shape_orders(join_address_book(picked, book), params)


def extract_orders_range(
    lines: DataFrame,
    book: DataFrame,
    first: dt.date,
    last: dt.date,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The orders extract of every run day from ``first`` to ``last``, with ``RUN_DAY``.

    Each line belongs to the one run day its ``SDADDJ`` encodes, so a single pass
    that decodes ``SDADDJ`` equals running the daily extract once per day.
    """
    ranged = between_ordinal_days(lines, "SDADDJ", first, last)
    dated = ranged.withColumn(RUN_DAY, ordinal_to_date(F.col("SDADDJ"))).where(
        F.col(RUN_DAY).between(F.lit(first), F.lit(last))
    )
    picked = keep_equipment_lines(dated, params.doc_types, params.item_labels)
    return shape_orders(join_address_book(picked, book), params)


def orders_ledger(extract: DataFrame, agencies: DataFrame) -> DataFrame:
    """Attribute orders-extract rows to cleaned agencies and lay out the 23-column ledger.

    Channel, channel type and group come from the agency; amounts are truncated to
    whole units.  A ``RUN_DAY`` column on the extract is carried through.
    """
    joined = lookup_agency(extract, agencies)
    return conform_ledger(pad_geography(attribute_channel(joined, "agency")))


# ---------------------------------------------------------------- table-level jobs


def load_sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines, address book and cleaned agency directory from a tables folder."""
    lines = read_table(spark, tables_dir, "order_lines").select(*ORDER_LINE_COLUMNS)
    book = read_table(spark, tables_dir, "address_book")
    agencies = clean_agencies(spark.read.schema(AGENCY_SCHEMA).parquet(f"{tables_dir}/agency_directory.parquet"))
    return lines, book, agencies


def orders_day_extract_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """The orders extract for one run day, read from a tables folder."""
    run_day = parse_run_day(day)
    lines, book, _ = load_sources(spark, tables_dir)
    return extract_orders(lines, book, run_day, params).select(*ORDERS_EXTRACT_COLUMNS)


def orders_day_ledger_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """Daily orders job: one run day's order lines attributed to agencies, as ledger rows."""
    run_day = parse_run_day(day)
    lines, book, agencies = load_sources(spark, tables_dir)
    extract = extract_orders(lines, book, run_day, params)
    return orders_ledger(extract, agencies)


def orders_ledger_backfill_job(
    spark: SparkSession,
    tables_dir: str,
    first: str | dt.date = HISTORY_FIRST_DAY,
    last: str | dt.date = HISTORY_LAST_DAY,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The orders ledger of every run day in a range, each row tagged with its ``RUN_DAY``."""
    first_day, last_day = parse_run_day(first), parse_run_day(last)
    if first_day > last_day:
        raise ValueError(f"first day {first_day} is after last day {last_day}")
    lines, book, agencies = load_sources(spark, tables_dir)
    extract = extract_orders_range(lines, book, first_day, last_day, params)
    return orders_ledger(extract, agencies)
