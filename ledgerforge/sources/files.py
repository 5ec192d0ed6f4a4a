"""Delimited export files: ``;``-separated UTF-8 text with one header line.

Fields are bound to columns by position under a fixed all-text schema, so header
names do not matter.  A NULL is an empty unquoted field and ``''`` is ``""``, which
keeps the two apart through a write and a read.

Spark's own reader takes a file with quoted line breaks as one unsplittable stream.  This
one reads every file split by split.  Files whose lines all hold an even number of quote
characters have no quoted line break and go to Spark's reader.  In the others, the number of quotes before a
line tells whether it begins inside a quoted field: each split's lines are counted by
themselves, and the parities of the splits are carried on from one to the next.  Only
lines of records that span several are brought together.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerforge.schema import AGENCY_SCHEMA

SEPARATOR = ";"

# Read-side marker for "unquoted empty field".  Spark maps both an unquoted empty field
# and a quoted "" to the null marker when it is '', so a marker that never occurs in
# text keeps "" as ''.
NULL_MARKER = "\u0000"


OPTIONS = {"sep": SEPARATOR, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "mode": "PERMISSIVE"}


def _reader(spark: SparkSession, schema: StructType, multiline: bool):
    return spark.read.schema(schema).options(**OPTIONS, header=True, encoding="UTF-8", multiLine=multiline)


def _odd_quotes(line: Column) -> Column:
    """1 for a line with an odd number of quote characters, else 0."""
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2


def exported_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``value``: the text of every record but the headers, line breaks inside quoted fields included.

    Lines end with a line feed, or a carriage return before it.  A split is sorted by one
    task; a file has a small summary row for each split.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    # Within a split, later lines have larger ids.
    lines = spark.read.text(path, lineSep="\n").select("value", *place, F.monotonically_increasing_id().alias("id"))
    before = Window.partitionBy("file", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", _odd_quotes(F.col("value"))).withColumn("inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    starts = lambda inside: F.count(F.when(F.col("inside") == inside, 1))
    splits = lines.groupBy("file", "block").agg((F.sum("odd") % 2).alias("turns"), starts(0).alias("if_outside"), starts(1).alias("if_inside"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("enters", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2)
    # Records are numbered through the file; a split goes on with the last record before it.
    own = F.when(F.col("enters") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    splits = splits.withColumn("own", own).withColumn("earlier", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    placed = lines.join(splits.select("file", "block", "enters", "earlier"), ["file", "block"])
    begins = (F.col("inside") == F.col("enters")).cast("int")
    up_to = Window.partitionBy("file", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.withColumn("begins", begins).withColumn("record", F.col("earlier") + F.sum("begins").over(up_to)).where("record > 1")
    alone = (F.col("begins") == 1) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "id", "value")))
    spanning = numbered.where(~alone).groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("value"))
    return numbered.where(alone).select("value").unionByName(spanning.select("value"))


def _parsed(records: DataFrame, schema: StructType) -> DataFrame:
    """Fields of ``exported_records`` by position; blank records are left out as Spark's reader does."""
    text, columns = F.regexp_replace("value", "\r$", ""), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.where(F.trim("value") != "").select(F.from_csv(text, columns, OPTIONS).alias("row")).select("row.*")


def _file_breaks(spark: SparkSession, path: str | list[str]) -> dict[str, bool]:
    """For every file under ``path``: whether some line holds an odd number of quote characters.

    With doubled inner quotes, such a line starts or ends inside a quoted field, so
    the record continues on the next line.  One scan; only file names and flags
    reach the driver.
    """
    lines = spark.read.text(path).select(F.col("value"), F.col("_metadata.file_path").alias("file"))
    flags = lines.groupBy("file").agg(F.max(_odd_quotes(F.col("value"))).alias("odd"))
    return {r.file: bool(r.odd) for r in flags.collect()}


def files_with_quoted_line_breaks(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Files that hold a record spanning several lines (a quoted line break)."""
    return sorted(f for f, odd in _file_breaks(spark, path).items() if odd)


def read_export(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    multiline: bool | Literal["auto"] = "auto",
) -> DataFrame:
    """Read ``;``-separated export files into all-text columns bound by position.

    ``multiline="auto"`` reads all files in parallel splits, quoted line breaks included;
    ``True`` and ``False`` leave them to Spark's reader, which takes a file whole or knows
    no quoted line breaks.
    """
    if multiline is True or multiline is False:
        return _reader(spark, schema, multiline).csv(path)
    flags = _file_breaks(spark, path)
    broken = sorted(f for f, odd in flags.items() if odd)
    plain = sorted(f for f, odd in flags.items() if not odd)
    if not broken:
        return _reader(spark, schema, False).csv(path)
    joined = _parsed(exported_records(spark, broken), schema)
    return joined if not plain else _reader(spark, schema, False).csv(plain).unionByName(joined)


def write_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as ``;``-separated export files with a header.

    Text is written as is (no trimming); NULL becomes an empty field and ``''``
    becomes ``""``; quotes inside fields are doubled.
    """
    (
        df.write.mode(mode)
        .option("sep", SEPARATOR)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_agency_directory(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """The agency directory under its fixed six-column all-text schema.

    ``csv`` reads an export file (fields bound by position); ``parquet`` reads a
    table with the same six text columns.
    """
    if file_format == "csv":
        return read_export(spark, path, AGENCY_SCHEMA)
    return spark.read.schema(AGENCY_SCHEMA).format(file_format).load(path)
