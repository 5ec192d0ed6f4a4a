"""Join strategies give the same rows, and plans keep their shape: broadcasts, pushed filters, no Python."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerforge.operators.joins import join_on
from ledgerforge.plans import billing, orders, report_jobs
from tests.conftest import SMALL
from tests.multiset import assert_same_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_and_null_keys_match_alike_when_shuffled(spark):
    # One key holds most probe rows, some keys repeat on the right, some probe keys are NULL.
    probe = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("HOT")).when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))).alias("code"),
        F.col("id"),
    )
    right = spark.createDataFrame(
        [("HOT", "a"), ("HOT", "b"), ("k1", "c"), ("k2", "d"), ("k2", "e"), ("zz", "f")], "rk string, v string"
    )
    for how in ("left", "inner"):
        small = join_on(probe, right, "code", "rk", how=how, fixed_size=True)
        shuffled = join_on(probe.hint("merge"), right, "code", "rk", how=how)
        assert "BroadcastHashJoin" in plan(small) and "SortMergeJoin" in plan(shuffled)
        assert small.count() > 3000
        assert_same_rows(shuffled.collect(), small.collect())


def test_lookup_broadcasts_and_day_filter_reaches_scan(spark):
    ledger = orders.orders_day_ledger_job(spark, SMALL, dt.date(2024, 1, 18))
    text = ledger._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "BroadcastHashJoin" in text
    assert "EqualTo(SDADDJ,124018)" in text
    for python_exec in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_exec not in text


def test_reports_stay_in_the_jvm(spark):
    for job in (report_jobs.daily_channel_totals, report_jobs.top_agencies_by_month, report_jobs.feed_reconciliation):
        text = plan(job(spark, SMALL))
        assert "Python" not in text


def formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_wallet_partition_and_merchant_reach_the_scan(spark):
    from ledgerforge.plans import wallet

    text = formatted(wallet.wallet_day_extract_job(spark, SMALL, dt.date(2024, 1, 18)))
    assert "EqualTo(PARTITION_DAY,2024-01-18)" in text
    assert "EqualTo(RECEIVER_MSISDN,0990100000)" in text


def test_scans_read_only_needed_columns(spark):
    from ledgerforge.plans import report_jobs

    text = formatted(report_jobs.wallet_daily_renewals(spark, SMALL))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "TRANSACTION_ID" not in schema and "PARTITION_DAY" not in schema


def test_no_single_task_stands_before_a_join(spark):
    tables = billing.BillingTables.read(spark, SMALL)
    for df in (orders.orders_ledger_backfill_job(spark, SMALL), billing.billing_chain(tables)):
        assert "SinglePartition" not in formatted(df)
