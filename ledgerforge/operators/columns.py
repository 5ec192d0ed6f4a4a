"""Column functions applied to a table: each replaces (or adds) named columns in place."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions import amounts, dates, text
from ledgerforge.params import DEFAULT_TAX_RATE


def normalize_dates(df: DataFrame, column: str, lenient: bool = True) -> DataFrame:
    """Day/month/year text to ``yyyyMMdd``: lenient (roll-over, loose digits) or strict."""
    fn = dates.lenient_date if lenient else dates.strict_date
    return df.withColumn(column, fn(F.col(column)))


def decode_ordinal_dates(df: DataFrame, column: str) -> DataFrame:
    """``CYYDDD`` integers to ``yyyyMMdd`` text (NULL for invalid days)."""
    return df.withColumn(column, dates.ordinal_to_day_text(F.col(column)))


def format_days(df: DataFrame, column: str) -> DataFrame:
    """Timestamps to ``dd/MM/yyyy`` day text."""
    return df.withColumn(column, dates.day_text(F.col(column)))


def normalize_text(df: DataFrame, columns: Iterable[str], trim: bool = True, upper: bool = True) -> DataFrame:
    """Upper-case and/or space-trim text columns; empty results become NULL."""
    out = df
    for c in columns:
        value = F.col(c)
        if upper:
            value = F.upper(value)
        if trim:
            value = text.space_trim(value)
        out = out.withColumn(c, F.nullif(value, F.lit("")))
    return out


def resolve_entity(df: DataFrame, code: str, name: str, output: str = "CODE_ENTITE", trim: bool = True) -> DataFrame:
    """The outlet code, or the name when the code is missing: trimmed (orders) or not (billing)."""
    fn = text.resolve_entity_code if trim else text.resolve_billing_code
    return df.withColumn(output, fn(F.col(code), F.col(name)))


def label_codes(df: DataFrame, column: str, labels: Mapping[str, str], output: str) -> DataFrame:
    """Label the listed codes (space-trimmed, case kept); other codes get NULL."""
    return df.withColumn(output, text.item_label(F.col(column), labels))


def parse_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Amount text to doubles; text the export platform would reject becomes NULL."""
    return df.withColumns({c: amounts.parse_amount(F.col(c)) for c in columns})


def whole_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Amounts to whole-unit ``bigint``, truncating toward zero."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: amounts.whole_units(F.col(c), exact=types[c].startswith("decimal")) for c in columns}
    )


def add_tax(df: DataFrame, net: str, output: str, rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Gross from net in exact decimals, rounded half away from zero to whole units."""
    return df.withColumn(output, amounts.add_tax(F.col(net), rate))


def remove_tax(df: DataFrame, gross: str, output: str, rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Net from gross in exact decimals, rounded half away from zero to whole units."""
    return df.withColumn(output, amounts.remove_tax(F.col(gross), rate))
