"""Column functions on small hand-made rows, odd ones included."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions import (
    add_tax,
    date_to_ordinal,
    item_label,
    lenient_date,
    normalize_name,
    ordinal_to_date,
    parse_amount,
    remove_tax,
    resolve_billing_code,
    resolve_entity_code,
    space_trim,
    strict_date,
    strip_controls,
    whole_units,
)
from ledgerforge.params import DEFAULT_ITEM_LABELS, day_ordinal, parse_run_day


def one_column(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


LENIENT = [
    ("15/03/2019", "20190315"),
    ("31/02/2019", "20190303"),
    ("5/3/2019 10:30", "20190305"),
    ("15/03/19", "00190315"),
    ("0/03/2019", "20190228"),
    ("01/13/2019", "20200101"),
    ("\t 29/02/2024", "20240229"),
    ("29/02/2023", "20230301"),
    ("1/1/0", None),
    ("1/0/1", None),
    ("2019-03-15", None),
    ("15/03/20190", None),
    ("garbage", None),
    ("", None),
    (None, None),
    ("99/99/9999", None),
]


def test_lenient_date(spark):
    got = one_column(spark, [v for v, _ in LENIENT], "string", lenient_date)
    assert got == [e for _, e in LENIENT]


def test_strict_date_is_exact_and_agrees_with_lenient(spark):
    values = ["15/03/2019", "31/02/2019", "5/3/2019", "15/03/19", "15/03/2019 10:30", " 15/03/2019", "29/02/2024", None]
    strict = one_column(spark, values, "string", strict_date)
    assert strict == ["20190315", None, None, None, None, None, "20240229", None]
    lenient = one_column(spark, values, "string", lenient_date)
    assert all(s is None or s == l for s, l in zip(strict, lenient))


def test_ordinal_dates(spark):
    values = [124060, 123060, 123366, 99001, 124366, 0, -5, 119000, 119367, 124015, 100061]
    got = one_column(spark, values, "int", ordinal_to_date)
    assert got == [
        dt.date(2024, 2, 29),
        dt.date(2023, 3, 1),
        None,
        dt.date(1999, 1, 1),
        dt.date(2024, 12, 31),
        None,
        None,
        None,
        None,
        dt.date(2024, 1, 15),
        dt.date(2000, 3, 1),
    ]
    back = one_column(spark, [d for d in got if d is not None], "date", date_to_ordinal)
    assert back == [v for v, d in zip(values, got) if d is not None]
    assert day_ordinal(dt.date(2024, 1, 15)) == 124015


def test_parse_run_day():
    assert parse_run_day("20240118") == dt.date(2024, 1, 18)
    for bad in ["2024-01-18", "20240230", "2024011", "abcdefgh", 20240118]:
        with pytest.raises(ValueError):
            parse_run_day(bad)


def test_parse_amount(spark):
    values = ["1000", " 5 ", "\t7\n", "1e3", "12d", "3.5F", ".5", "5.", "+3", "-4.25", "NaN", "Infinity", "-Infinity",
              "1,5", "inf", "nan", "-", "", None, "0x10", "1e", "e3", "1.2.3"]
    got = one_column(spark, values, "string", parse_amount)
    expected = [1000.0, 5.0, 7.0, 1000.0, 12.0, 3.5, 0.5, 5.0, 3.0, -4.25, "nan", math.inf, -math.inf,
                None, None, None, None, None, None, None, None, None, None]
    for g, e in zip(got, expected):
        if e == "nan":
            assert g is not None and math.isnan(g)
        else:
            assert g == e


def test_whole_units(spark):
    values = [2.9, -99.9, 1000.0, float("nan"), float("inf"), float("-inf"), 9.3e18, 2.0**63, -(2.0**63), None]
    got = one_column(spark, values, "double", whole_units)
    assert got == [2, -99, 1000, None, None, None, None, None, -(2**63), None]


def test_tax(spark):
    nets = [Decimal("75"), Decimal("-99.90"), Decimal("0.25"), Decimal("10000"), None]
    assert one_column(spark, nets, "decimal(18,2)", add_tax) == [
        Decimal("89.00"), Decimal("-118.00"), Decimal("0.00"), Decimal("11800.00"), None
    ]
    gross = [Decimal("5000"), Decimal("0.59"), Decimal("-0.59"), None]
    assert one_column(spark, gross, "decimal(18,2)", remove_tax) == [
        Decimal("4237.00"), Decimal("1.00"), Decimal("-1.00"), None
    ]


def test_text(spark):
    rows = [(" ag1\t", "North shop"), ("  ", "South shop "), (None, "Walk-in"), ("", ""), ("\tx", "é")]
    df = spark.createDataFrame(rows, "code string, name string")
    got = df.select(
        resolve_entity_code(F.col("code"), F.col("name")),
        normalize_name(F.col("name")),
        resolve_billing_code(F.col("code"), F.col("name")),
        space_trim(F.col("code")),
        strip_controls(F.col("code")),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("AG1\t", "NORTH SHOP", " AG1\t", "ag1\t", "ag1"),
        ("SOUTH SHOP", "SOUTH SHOP", "  ", "", ""),
        ("WALK-IN", "WALK-IN", "WALK-IN", None, None),
        (None, None, "", "", ""),
        ("\tX", "É", "\tX", "\tx", "x"),
    ]


def test_item_label(spark):
    got = one_column(spark, ["ACTNTDEC ", " ACTNTANT", "actntdec", "\tACTNTCAB", "OTHER", None], "string",
                     lambda c: item_label(c, DEFAULT_ITEM_LABELS))
    assert got == [DEFAULT_ITEM_LABELS["ACTNTDEC"], DEFAULT_ITEM_LABELS["ACTNTANT"], None, None, None, None]


def test_lenient_year_zero_rolls_into_year_one(spark):
    got = one_column(spark, ["15/03/00", "1/13/0", "99/12/0000"], "string", lenient_date)
    assert got == [None, "00010101", "00010309"]


def test_table_forms_of_the_column_functions(spark):
    from ledgerforge.operators import columns as C

    df = spark.createDataFrame(
        [("31/02/2019", 124060, " ab ", " x ", "1e3", Decimal("75"), 2.9)],
        "d string, o int, t string, k string, a string, n decimal(18,2), w double",
    )
    df = C.normalize_dates(df, "d")
    df = C.decode_ordinal_dates(df, "o")
    df = C.normalize_text(df, ["t"])
    df = C.resolve_entity(df, "k", "t", output="code")
    df = C.label_codes(df, "k", {"x": "X LABEL"}, output="label")
    df = C.parse_amounts(df, ["a"])
    df = C.whole_amounts(df, ["w"])
    df = C.add_tax(df, "n", output="gross")
    df = C.remove_tax(df, "gross", output="net")
    row = df.first().asDict()
    assert row["d"] == "20190303" and row["o"] == "20240229" and row["t"] == "AB"
    assert row["code"] == "X" and row["label"] == "X LABEL" and row["a"] == 1000.0 and row["w"] == 2
    assert row["gross"] == Decimal("89.00") and row["net"] == Decimal("75.00")


def test_letters_without_a_single_capital_stay(spark):
    names = spark.createDataFrame([("straße é\U00010428",), ("",), (None,)], "name string")
    assert [r[0] for r in names.select(normalize_name(F.col("name"))).collect()] == ["STRAßE É\U00010400", None, None]
