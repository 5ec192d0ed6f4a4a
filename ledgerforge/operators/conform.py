"""Shaping feed rows into the sales ledger.

Cleaning the agency directory, typing export files into sale records, attributing
channel and partner zone from the matched agency, padding geography, and imposing
the canonical ledger layout.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import parse_amount, whole_units
from ledgerforge.functions.dates import lenient_date
from ledgerforge.functions.text import space_trim, strip_controls
from ledgerforge.operators.joins import join_on
from ledgerforge.schema import (
    AGENCY_COLUMNS,
    AMOUNT_COLUMNS,
    FEED,
    GEOGRAPHY_COLUMNS,
    LEDGER_COLUMNS,
    RUN_DAY,
    SALE_COLUMNS,
    WAREHOUSE_RENAMES,
)

AGENCY_PREFIX = "AG_"

# Run tags that travel with a row through every layout step.
PASS_THROUGH = [FEED, RUN_DAY]


def _extras(df: DataFrame) -> list[str]:
    return [c for c in PASS_THROUGH if c in df.columns]


# ---------------------------------------------------------------- agency directory


def clean_agencies(raw: DataFrame) -> DataFrame:
    """Drop directory rows with any NULL field; strip U+0000-U+0020 from both ends of every field.

    Repeated rows and repeated codes are kept: a code on two rows attributes a sale twice.
    """
    complete = None
    for c in AGENCY_COLUMNS:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    return raw.where(complete).select(
        [strip_controls(F.col(c)).alias(c) for c in AGENCY_COLUMNS]
    )


def agency_rejects(raw: DataFrame) -> DataFrame:
    """Directory rows that cleaning drops, with ``MISSING`` naming their NULL fields."""
    any_null = None
    for c in AGENCY_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in AGENCY_COLUMNS])
    return raw.where(any_null).select(*AGENCY_COLUMNS, missing.alias("MISSING"))


def lookup_agency(sales: DataFrame, agencies: DataFrame, code_column: str = "CODE_ENTITE") -> DataFrame:
    """Attach every cleaned agency whose code equals the sale's space-trimmed code.

    The match is exact (case matters).  An unmatched sale, a NULL code included,
    appears once with NULL ``AG_*`` columns; a code held by several agencies repeats
    the sale once per agency.  The directory has a fixed size and is broadcast.
    """
    prefixed = agencies.select([F.col(c).alias(AGENCY_PREFIX + c) for c in AGENCY_COLUMNS])
    return join_on(sales, prefixed, space_trim(F.col(code_column)), AGENCY_PREFIX + "CODE_ENTITE", fixed_size=True)


# ---------------------------------------------------------------- typing export files


def billing_reject_reason(raw: DataFrame) -> Column:
    """Why a billing export row cannot be typed: ``date``, ``gross``, ``net`` or NULL."""
    return (
        F.when(lenient_date(F.col("DATE_VENTE")).isNull(), F.lit("date"))
        .when(parse_amount(F.col("MONTANT_TTC")).isNull(), F.lit("gross"))
        .when(parse_amount(F.col("MONTANT_HT")).isNull(), F.lit("net"))
    )


def type_billing_export(raw: DataFrame, tag: str) -> DataFrame:
    """Billing export rows as sale records; rows with a bad date or amount are dropped.

    Channel and channel type carry the feed tag, the group is ``''``.
    """
    typed = drop_malformed(
        raw,
        {
            "DATE_VENTE": lenient_date(F.col("DATE_VENTE")),
            "MONTANT_TTC": parse_amount(F.col("MONTANT_TTC")),
            "MONTANT_HT": parse_amount(F.col("MONTANT_HT")),
        },
    )
    return typed.select(
        "DATE_VENTE",
        F.lit(tag).alias("CANAL"),
        F.lit(tag).alias("TYPE_CANAL"),
        F.lit("").alias("GROUPEMENT"),
        F.col("CODE_LIBELLE").alias("CODE_ENTITE"),
        F.col("LIBELLE_AGENCE").alias("LIBELLE_ENTITE"),
        "MODE_ACCES",
        "ACTION",
        "CODE_EQUIPEMENT",
        "LIBELLE_EQUIPEMENT",
        "MONTANT_TTC",
        "MONTANT_HT",
        "RESPONSABLE_VENTE",
        "CONTACT_CLIENT",
        *_extras(raw),
    )


def billing_rejects(raw: DataFrame) -> DataFrame:
    """Billing export rows the typing drops, unchanged, with a ``REASON``.

    Like :func:`drop_malformed`, rows pass through a zero-or-one-record generator so
    the reason is worked out once per row.
    """
    record = F.struct(*[F.col(c) for c in raw.columns], billing_reject_reason(raw).alias("REASON"))
    rejected = F.filter(F.array(record), lambda r: r["REASON"].isNotNull())
    return raw.select(F.inline(rejected))


def type_wallet_export(raw: DataFrame) -> DataFrame:
    """Wallet export rows as sale records; rows with a bad date or amount are dropped."""
    typed = drop_malformed(
        raw,
        {
            "DATE_VENTE": lenient_date(F.col("DATE_TRANSACTION")),
            "MONTANT_TTC": parse_amount(F.col("MONTANT_TTC")),
            "MONTANT_HT": parse_amount(F.col("MONTANT_HT")),
        },
    )
    return typed.select(
        "DATE_VENTE",
        *SALE_COLUMNS[1:10],
        "MONTANT_TTC",
        "MONTANT_HT",
        "RESPONSABLE_VENTE",
        "CONTACT_CLIENT",
        *_extras(raw),
    )


def drop_malformed(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Convert columns and drop the rows where any conversion fails (comes out NULL).

    Each row yields zero or one converted record through a generator, so every
    conversion runs once per row: a filter on already converted columns would be
    pushed below them by the optimizer and run the conversions a second time.  NaN
    is a value, not a failure.  Converted columns replace the input columns of the
    same name; the other input columns are kept.
    """
    names = list(conversions)
    record = F.struct(*[conversions[n].alias(n) for n in names])

    def complete(r: Column) -> Column:
        ok = r[names[0]].isNotNull()
        for n in names[1:]:
            ok = ok & r[n].isNotNull()
        return ok

    kept = F.filter(F.array(record), complete)
    return df.select(*[c for c in df.columns if c not in conversions], F.inline(kept))


# ---------------------------------------------------------------- ledger layout


def attribute_channel(joined: DataFrame, source: str) -> DataFrame:
    """Sale record plus agency columns -> ledger columns 1-14 and the partner zone.

    ``source="agency"`` takes channel, channel type and group from the agency (NULL
    when none matched); ``source="feed"`` keeps the feed's own.  The zone is always
    the agency's partner.
    """
    if source == "agency":
        channel = {
            "CANAL": F.col(AGENCY_PREFIX + "BASE_ORG"),
            "TYPE_CANAL": F.col(AGENCY_PREFIX + "BASE_ORG"),
            "GROUPEMENT": F.col(AGENCY_PREFIX + "GROUPEMENT"),
        }
    elif source == "feed":
        channel = {c: F.col(c) for c in ("CANAL", "TYPE_CANAL", "GROUPEMENT")}
    else:
        raise ValueError(f"unknown channel source {source!r}")
    cols = [channel[c].alias(c) if c in channel else F.col(c) for c in SALE_COLUMNS]
    zone = F.col(AGENCY_PREFIX + "PARTENAIRE").alias("ZONE_COMMERCIALE")
    return joined.select(*cols, zone, *_extras(joined))


def pad_geography(df: DataFrame) -> DataFrame:
    """Add the geography columns as ``''`` and put all 23 ledger columns in order."""
    pads = {c: F.lit("") for c in GEOGRAPHY_COLUMNS + ["REGION_OCI"]}
    return df.withColumns(pads).select(*LEDGER_COLUMNS, *_extras(df))


def conform_ledger(df: DataFrame, warehouse_names: bool = False) -> DataFrame:
    """Impose the canonical layout: 23 columns in order, amounts as whole-unit ``bigint``.

    Amounts truncate toward zero; NaN, infinite or out-of-range values become NULL.
    ``warehouse_names`` renames the three columns the warehouse table names differently.
    """
    types = dict(df.dtypes)
    cols = []
    for c in LEDGER_COLUMNS:
        col = F.col(c)
        if c in AMOUNT_COLUMNS:
            exact = types[c].startswith("decimal") or types[c] in ("bigint", "int")
            col = whole_units(col, exact=exact)
        name = WAREHOUSE_RENAMES.get(c, c) if warehouse_names else c
        cols.append(col.alias(name))
    return df.select(*cols, *_extras(df))


def tag_run(df: DataFrame, feed: str | None = None, run_day: dt.date | Column | None = None) -> DataFrame:
    """Add the ``FEED`` and/or ``RUN_DAY`` columns the published ledger is partitioned by."""
    if feed is not None:
        df = df.withColumn(FEED, F.lit(feed))
    if run_day is not None:
        value = run_day if isinstance(run_day, Column) else F.lit(run_day)
        df = df.withColumn(RUN_DAY, value.cast("date"))
    return df


def combine_feeds(*ledgers: DataFrame) -> DataFrame:
    """Stack conformed ledgers of several feeds, keeping duplicates (UNION ALL by name)."""
    out = None
    for ledger in ledgers:
        out = ledger if out is None else out.unionByName(ledger)
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows for a quick look."""
    return df.limit(n)
