"""Laws the operations keep, checked on generated and real rows."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerforge.functions import date_to_ordinal, lenient_date, ordinal_to_date, strict_date
from ledgerforge.operators.conform import agency_rejects, billing_rejects, clean_agencies, lookup_agency, type_billing_export
from ledgerforge.schema import AGENCY_SCHEMA, BILLING_EXPORT_COLUMNS
from ledgerforge.sources.tables import read_day
from tests.conftest import ODD, SMALL


@settings(max_examples=3, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=50, max_size=200))
def test_ordinal_round_trip(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    back = df.select(ordinal_to_date(date_to_ordinal(F.col("d"))).alias("r"), "d")
    assert back.where(F.col("r") != F.col("d")).count() == 0


@settings(max_examples=3, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=50, max_size=200))
def test_strict_and_lenient_agree_on_exact_dates(spark, days):
    df = spark.createDataFrame(
        [(d.strftime("%d/%m/") + f"{d.year:04d}", f"{d.year:04d}" + d.strftime("%m%d")) for d in days], "t string, e string"
    )
    got = df.select(strict_date(F.col("t")).alias("s"), lenient_date(F.col("t")).alias("l"), "e")
    assert got.where((F.col("s") != F.col("e")) | (F.col("l") != F.col("e"))).count() == 0


def test_kept_plus_rejected_equals_input(spark):
    for folder in (SMALL, ODD):
        if not os.path.isdir(folder):
            continue
        export = spark.read.parquet(f"{folder}/billing_export.parquet").select(*BILLING_EXPORT_COLUMNS)
        assert type_billing_export(export, "T").count() + billing_rejects(export).count() == export.count()
        directory = spark.read.schema(AGENCY_SCHEMA).parquet(f"{folder}/agency_directory.parquet")
        assert clean_agencies(directory).count() + agency_rejects(directory).count() == directory.count()


def test_lookup_keeps_row_count_when_codes_are_unique(spark):
    export = spark.read.parquet(f"{SMALL}/billing_export.parquet").select(*BILLING_EXPORT_COLUMNS)
    agencies = clean_agencies(spark.read.schema(AGENCY_SCHEMA).parquet(f"{SMALL}/agency_directory.parquet"))
    unique = agencies.dropDuplicates(["CODE_ENTITE"])
    assert lookup_agency(export, unique, code_column="CODE_LIBELLE").count() == export.count()
    assert lookup_agency(export, agencies, code_column="CODE_LIBELLE").count() >= export.count()


def test_day_read_prunes_partitions(spark, scratch):
    txn = spark.read.parquet(f"{SMALL}/wallet_txn.parquet")
    path = os.path.join(scratch, "wallet")
    txn.write.partitionBy("PARTITION_DAY").parquet(path)
    day = dt.date(2024, 1, 18)
    read = read_day(spark.read.parquet(path), "PARTITION_DAY", day)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = read._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [isnotnull(PARTITION_DAY" in text and "2024-01-18" in text
    assert read.count() == txn.where(F.col("PARTITION_DAY") == F.lit(day)).count()
