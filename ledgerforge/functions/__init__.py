"""Column expressions: dates, text and amounts.

Each function takes and returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and never crosses into
Python on the executors.
"""

from ledgerforge.functions.amounts import add_tax, parse_amount, remove_tax, whole_units
from ledgerforge.functions.dates import (
    date_to_ordinal,
    day_text,
    lenient_date,
    lenient_day,
    ordinal_to_date,
    ordinal_to_day_text,
    strict_date,
)
from ledgerforge.functions.text import (
    item_label,
    normalize_name,
    resolve_billing_code,
    resolve_entity_code,
    space_trim,
    strip_controls,
)

__all__ = [
    "add_tax",
    "date_to_ordinal",
    "day_text",
    "item_label",
    "lenient_date",
    "lenient_day",
    "normalize_name",
    "ordinal_to_date",
    "ordinal_to_day_text",
    "parse_amount",
    "remove_tax",
    "resolve_billing_code",
    "resolve_entity_code",
    "space_trim",
    "strict_date",
    "strip_controls",
    "whole_units",
]
