"""Export files: exact round trips, header-independent positional binding, per-file split routing."""

import os
import random
import re

from pyspark.sql import functions as F

from ledgerforge.schema import text_schema
from ledgerforge.sources.files import exported_records, files_with_quoted_line_breaks, read_export, write_export
from tests.multiset import assert_same_rows

SCHEMA = text_schema(["A", "B", "C"])

# Invented text with every awkward character a field may hold.
ODD_ROWS = [
    ("a;b", 'q"uote', "line1\nline2"),
    ("", None, "  spaced  "),
    ("\ttab", "é ï ß", " lead"),
    (None, "", ""),
    ("trail ", "x\r\ny", '""'),
    ("same", "same", "same"),
    ("same", "same", "same"),
]


def test_round_trip_keeps_everything(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = os.path.join(scratch, "export")
    write_export(df, path)
    for multiline in ("auto", True):
        assert_same_rows(read_export(spark, path, SCHEMA, multiline=multiline).collect(), ODD_ROWS)


def test_binding_is_by_position(spark, scratch):
    path = os.path.join(scratch, "renamed")
    os.makedirs(path)
    with open(os.path.join(path, "f.csv"), "w", encoding="utf-8") as fh:
        fh.write("x;y;z\n1;2;3\n")
    assert read_export(spark, path, SCHEMA).collect()[0].asDict() == {"A": "1", "B": "2", "C": "3"}


def test_files_with_quoted_breaks_are_told_apart(spark, scratch):
    plain = spark.createDataFrame([(str(i), "v", "w") for i in range(50)], SCHEMA)
    broken = spark.createDataFrame(ODD_ROWS, SCHEMA)
    write_export(plain.coalesce(1), os.path.join(scratch, "in", "plain"))
    write_export(broken.coalesce(1), os.path.join(scratch, "in", "broken"))
    paths = [os.path.join(scratch, "in", "plain"), os.path.join(scratch, "in", "broken")]
    flagged = files_with_quoted_line_breaks(spark, paths)
    assert len(flagged) == 1 and "broken" in flagged[0]
    got = read_export(spark, paths, SCHEMA)
    assert_same_rows(got.collect(), list(map(tuple, plain.collect())) + ODD_ROWS)


def test_plain_file_is_split_for_parallel_reading(spark, scratch):
    big = spark.range(200_000).select(
        F.col("id").cast("string").alias("A"), F.lit("some text").alias("B"), F.lit("x").alias("C")
    )
    path = os.path.join(scratch, "big")
    write_export(big.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        df = read_export(spark, path, SCHEMA)
        assert df.rdd.getNumPartitions() > 1
        assert df.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quoted_line_breaks_are_read_by_many_tasks(spark, scratch):
    rng = random.Random(4)
    parts = ["a", ";", '""', "\n", "\r\n", " ", "é", "\n\n", "plain text ", ";;"]
    field = lambda: "" if rng.random() < 0.2 else f'"{"".join(rng.choices(parts, k=rng.choice([0, 1, 3, 8])))}"'
    records = [";".join(field() for _ in range(3)) for _ in range(3000)]
    records[100] = f'"x";"{"long" * 3000}{chr(10)}{"y" * 9000}";"z"'  # spans several splits
    os.makedirs(f"{scratch}/export")
    for i, end in enumerate(("\n", "\r\n")):
        with open(f"{scratch}/export/{i}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(end.join(["one;two;three", *records[i::2], ""]))
    schema = text_schema(["a", "b", "c"])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_export(spark, f"{scratch}/export", schema)
        assert exported_records(spark, f"{scratch}/export/0.csv").count() == 1500
        rows = found.collect()
        assert spark.read.text(f"{scratch}/export/0.csv").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    value = lambda f: None if f == "" else f[1:-1].replace('""', '"')
    expected = []
    for record in records:
        fields, rest = [], record
        while True:
            m = re.match(r'("(?:[^"]|"")*"|)(;|$)', rest)
            fields.append(value(m[1]))
            if not m[2]:
                break
            rest = rest[m.end() :]
        expected.append(tuple(fields))
    assert_same_rows(rows, expected)
