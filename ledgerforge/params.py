"""Run parameters of the feeds, with the defaults a daily run uses.

Application and provider labels, the merchant number and the allow-lists depend on
the deployment, so every job takes them as arguments; these defaults only make a
run reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Product names of the three equipment items (decoder, antenna, cable).
DEFAULT_ITEM_LABELS = {
    "ACTNTDEC": "DECODEUR",
    "ACTNTANT": "ANTENNE POUR DECODEUR",
    "ACTNTCAB": "CABLE POUR ANTENNE",
}

# Order document types that count as equipment sales.
DEFAULT_DOC_TYPES = ("DV", "TF")

# Billing catalog ids of the decoder, antenna and cable.
DEFAULT_CATALOG_IDS = (55534, 55535, 55536)

# Value-added tax rate applied to equipment and renewals.
DEFAULT_TAX_RATE = Decimal("0.18")


@dataclass(frozen=True)
class FeedParams:
    """Labels and filters stamped onto or applied to the feeds."""

    orders_app: str = "ERP"
    billing_app: str = "BILLING"
    billing_tag: str = "BILLING"
    wallet_app: str = "MOBILE MONEY"
    wallet_provider: str = "MOBILE WALLET"
    merchant: str = "0990100000"
    item_labels: dict = field(default_factory=lambda: dict(DEFAULT_ITEM_LABELS))
    doc_types: tuple = DEFAULT_DOC_TYPES
    catalog_ids: tuple = DEFAULT_CATALOG_IDS
    tax_rate: Decimal = DEFAULT_TAX_RATE


DEFAULT_PARAMS = FeedParams()

# Day a daily job processes when none is given.
DEFAULT_RUN_DAY = dt.date(2024, 1, 18)

# Span of the sales history a whole-table backfill covers.
HISTORY_FIRST_DAY = dt.date(2023, 1, 1)
HISTORY_LAST_DAY = dt.date(2024, 12, 31)


def parse_run_day(day: str | dt.date) -> dt.date:
    """Validate a run day given as ``yyyyMMdd`` text (or a date) before any data is read."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or len(day) != 8 or not day.isdigit():
        raise ValueError(f"run day must be yyyyMMdd, got {day!r}")
    try:
        return dt.datetime.strptime(day, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"run day {day!r} is not a calendar day") from exc


def day_ordinal(day: dt.date) -> int:
    """The ``CYYDDD`` encoding of a day: (year - 1900) * 1000 + day of year."""
    return (day.year - 1900) * 1000 + day.timetuple().tm_yday
