"""Text normalisation of codes and names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: spaces, tabs, line breaks and control characters.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def space_trim(c: Column) -> Column:
    """Remove U+0020 from both ends only; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def strip_controls(c: Column) -> Column:
    """Remove every character U+0000 to U+0020 from both ends; inner text is kept."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def upper_letters(c: Column) -> Column:
    """Upper-case letter by letter; a letter with no single capital, such as ``ß``, stays."""
    whole = F.upper(c)
    letters = F.regexp_extract_all(c, F.lit("(?s)(.)"), F.lit(1))
    one = F.transform(letters, lambda x: F.when(F.char_length(F.upper(x)) == 1, F.upper(x)).otherwise(x))
    return F.when(F.char_length(whole) == F.char_length(c), whole).otherwise(F.array_join(one, ""))


def normalize_name(c: Column) -> Column:
    """Upper-case letter by letter and space-trim; empty text becomes NULL."""
    return F.nullif(space_trim(upper_letters(c)), F.lit(""))


def resolve_entity_code(code: Column, name: Column) -> Column:
    """The normalised outlet code, or the normalised name when the code is NULL or blank."""
    return F.coalesce(normalize_name(code), normalize_name(name))


def resolve_billing_code(code: Column, name: Column) -> Column:
    """The upper-cased shop code, or the upper-cased name when the code is NULL or ''.

    Billing does not trim, so a code of spaces is kept as it is.
    """
    return F.coalesce(F.nullif(F.upper(code), F.lit("")), F.upper(name))


def item_label(item: Column, labels: Mapping[str, str]) -> Column:
    """Label of a space-trimmed item code when it is exactly one of ``labels``; else NULL."""
    key = space_trim(item)
    expr = None
    for code, label in labels.items():
        expr = (F.when if expr is None else expr.when)(key == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
