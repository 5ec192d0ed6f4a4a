"""Publishing jobs return what they wrote, and deliver it to a search index and a warehouse table."""

import json
import os
from ledgerforge.plans import operator_jobs, orders
from ledgerforge.plans.billing import billing_export_table_ledger_job
from tests.conftest import SMALL
from tests.multiset import bag

DAY = "20240115"


def test_preview_shows_rows_of_the_ledger(spark):
    shown, ledger = bag(operator_jobs.ledger_preview(spark, SMALL, 7).collect()), bag(billing_export_table_ledger_job(spark, SMALL).collect())
    assert shown.total() == 7 and shown <= ledger
