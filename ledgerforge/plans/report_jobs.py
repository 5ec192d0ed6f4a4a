"""Reports and audits run over the source tables of a tables folder.

The sales reports read the published history: the orders ledger of every run day
from 1 January 2023 to 31 December 2024 and the billing export's ledger, conformed
to whole-unit amounts and tagged with their feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.amounts import whole_units
from ledgerforge.functions.text import normalize_name, resolve_entity_code
from ledgerforge.operators import quality, renewals, reports
from ledgerforge.operators.churn import churn_scores, renewal_days
from ledgerforge.operators.components import connected_components, with_component_size
from ledgerforge.operators.filters import keep_equipment_lines, keep_merchant
from ledgerforge.operators.forecast import recent_mean_forecast
from ledgerforge.operators.joins import join_on
from ledgerforge.operators.sketches import amount_quantiles
from ledgerforge.operators.suggestions import suggest_agencies, unmatched_outlets
from ledgerforge.params import DEFAULT_PARAMS, DEFAULT_RUN_DAY, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, FeedParams
from ledgerforge.plans import billing, orders
from ledgerforge.plans.combined import stacked_history
from ledgerforge.schema import ORDER_LINE_COLUMNS, WALLET_TXN_COLUMNS
from ledgerforge.sources.tables import read_day, read_table, workspace


def published_history(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = HISTORY_FIRST_DAY,
    last: dt.date = HISTORY_LAST_DAY,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Orders ledger of the run days from ``first`` to ``last`` (``FEED = 'orders'``) stacked with the billing ledger."""
    backfill = orders.orders_ledger_backfill_job(spark, tables_dir, first, last, params)
    return stacked_history(backfill, billing.billing_export_table_ledger_job(spark, tables_dir, params))


def _wallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wallet_txn").select(*WALLET_TXN_COLUMNS)


# ---------------------------------------------------------------- quality


def unmatched_agency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet codes per feed whose sales find no agency, with their row count and day span."""
    return quality.unmatched_codes(published_history(spark, tables_dir))


def unmatched_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets whose sales find no agency, with the directory entries they most likely mean."""
    directory = read_table(spark, tables_dir, "agency_directory")
    return suggest_agencies(unmatched_outlets(published_history(spark, tables_dir)), directory)


def duplicate_agency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency codes held by more than one cleaned directory row."""
    return quality.duplicate_codes(billing.read_agencies(spark, tables_dir))


def billing_overcount_audit(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS
) -> DataFrame:
    """Billed items the day extract repeats, with the extra net amount they add."""
    t = billing.BillingTables.read(spark, tables_dir)
    return quality.overcount_audit(billing.billing_day_chain(t, day, params.catalog_ids))


def feed_reconciliation(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Per orders run day of the history: lines picked up, ledger rows, unmatched rows, fan-out, gross."""
    lines, book, agencies = orders.load_sources(spark, tables_dir)
    extract = orders.extract_orders_range(lines, book, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, params)
    return quality.reconcile_orders(extract, agencies)


def order_lines_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines delivered more than once as identical rows."""
    return quality.exact_repeats(read_table(spark, tables_dir, "order_lines"), ORDER_LINE_COLUMNS)


def wallet_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet transaction ids delivered more than once."""
    return quality.repeated_keys(_wallet(spark, tables_dir), "TRANSACTION_ID", WALLET_TXN_COLUMNS, "PARTITION_DAY")


def wallet_late_arrivals(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """How late wallet rows land in their load partition, per receiver class."""
    return quality.late_arrivals(_wallet(spark, tables_dir), params.merchant)


def order_update_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between order and update date per normalised document type."""
    return quality.update_lag_profile(read_table(spark, tables_dir, "order_lines"))


def orders_never_published(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = HISTORY_FIRST_DAY,
    last: dt.date = HISTORY_LAST_DAY,
    params: FeedParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Equipment order lines missing from the ledger of every run day, with the reason."""
    lines, book, _ = orders.load_sources(spark, tables_dir)
    return quality.never_picked_up(keep_equipment_lines(lines, params.doc_types, params.item_labels), book, first, last)


# ---------------------------------------------------------------- sales reports


def daily_channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per feed and channel."""
    return reports.daily_channel_totals(published_history(spark, tables_dir))


def agency_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per outlet code and partner zone."""
    return reports.agency_monthly_sales(published_history(spark, tables_dir))


def equipment_daily_sales(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily equipment sales per item from the orders feed, each order line once."""
    lines, book, _ = orders.load_sources(spark, tables_dir)
    extract = orders.extract_orders_range(lines, book, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, params)
    return reports.equipment_daily_sales(extract)


def top_agencies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten outlets with the highest gross in each month."""
    return reports.top_outlets_by_month(published_history(spark, tables_dir), 10)


def seller_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per seller and feed."""
    return reports.seller_daily_totals(published_history(spark, tables_dir))


def channel_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the orders feed's gross per channel."""
    return reports.channel_day_over_day(reports.daily_channel_totals(published_history(spark, tables_dir)))


def agency_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative monthly gross per outlet."""
    return reports.outlet_running_totals(published_history(spark, tables_dir))


def sales_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rolled up from feed, channel and month to the grand total."""
    return reports.sales_rollup(published_history(spark, tables_dir))


def feed_match_rates(
    spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST_DAY, last: dt.date = HISTORY_LAST_DAY
) -> DataFrame:
    """Per feed and month, the share of ledger rows and gross attributed to an agency."""
    return reports.feed_match_rates(published_history(spark, tables_dir, first, last))


def partner_zone_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per partner zone with the number of selling outlets."""
    return reports.partner_zone_monthly_totals(published_history(spark, tables_dir))


def equipment_sell_through(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """What each outlet ordered and sold of each item, month by month, with a running balance."""
    lines, book, _ = orders.load_sources(spark, tables_dir)
    extract = orders.extract_orders_range(lines, book, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, params)
    ordered = extract.withColumn("ITEM", F.col("CODE_EQUIPEMENT")).withColumn("MONTANT_HT", whole_units(F.col("MONTANT_HT"), exact=True))
    items = F.create_map(*[F.lit(x) for pair in zip(params.catalog_ids, params.item_labels) for x in pair])
    catalog = read_table(spark, tables_dir, "bill_catalog").where(F.col("catalog_id").isin(list(params.catalog_ids)))
    codes = catalog.select("code", F.element_at(items, F.col("catalog_id").cast("int")).alias("ITEM")).distinct()
    typed = billing.billing_export_typing_job(spark, tables_dir, params)
    sold = join_on(typed, codes, "CODE_EQUIPEMENT", "code", how="inner", fixed_size=True)
    return reports.sell_through(ordered, sold.withColumn("MONTANT_HT", whole_units(F.col("MONTANT_HT"))))


# ---------------------------------------------------------------- renewals


def wallet_daily_renewals(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily renewals to the renewal merchant: count, amount and distinct subscribers."""
    return renewals.daily_renewals(_wallet(spark, tables_dir), params.merchant)


def wallet_distinct_senders_approx(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate distinct renewing subscribers per day."""
    return renewals.daily_distinct_senders_approx(_wallet(spark, tables_dir), params.merchant)


def wallet_renewal_gaps(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Time between consecutive renewals of each subscriber."""
    return renewals.renewal_gaps(_wallet(spark, tables_dir), params.merchant)


def wallet_new_vs_returning(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Per day, first-time and returning renewing subscribers."""
    return renewals.new_vs_returning(_wallet(spark, tables_dir), params.merchant)


def renewal_cohort_retention(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly cohorts of subscribers: how many renew in each later month, and what they pay."""
    return renewals.cohort_retention(_wallet(spark, tables_dir), params.merchant)


def equipment_buyer_renewals(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Each equipment buyer from the first purchase to renewals by mobile money."""
    sales = billing.billing_export_typing_job(spark, tables_dir, params)
    return renewals.buyer_renewals(sales, _wallet(spark, tables_dir), params.merchant)


def outlet_renewal_credit(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly renewals credited to the outlets that sold the subscribers their equipment."""
    sales = billing.billing_export_typing_job(spark, tables_dir, params)
    return renewals.outlet_credit(sales, _wallet(spark, tables_dir), params.merchant)


def subscriber_base_daily(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Active subscribers day by day, with those who joined, returned and lapsed."""
    return renewals.subscriber_base(_wallet(spark, tables_dir), params.merchant)


def wallet_partition_read(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """One load partition of the wallet ledger (pruned or pushed down to the scan)."""
    return read_day(_wallet(spark, tables_dir), "PARTITION_DAY", day)


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order line amounts per item."""
    return amount_quantiles(read_table(spark, tables_dir, "order_lines"))


def ledger_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240118) -> DataFrame:
    """A Bernoulli sample of the orders ledger history that depends on the rows and ``seed`` alone.

    A row is picked by a hash of its content and its number among identical rows, so
    neither file splits nor the order of rows matter.
    """
    ledger = orders.orders_ledger_backfill_job(spark, tables_dir)
    copies = ledger.groupBy(*ledger.columns).agg(F.count("*").cast("int").alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    picked = F.pmod(F.xxhash64(F.lit(seed), "_copy", *ledger.columns), F.lit(1 << 30)) < fraction * (1 << 30)
    return numbered.where(picked).select(ledger.columns)


# ---------------------------------------------------------------- identities and forecasts


def outlet_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-book parties grouped into outlets: linked by equal resolved code or equal normalised name."""
    workspace(spark, "components")  # makes sure the session has a shared checkpoint folder
    book = read_table(spark, tables_dir, "address_book")
    nodes = book.select(F.col("ABAN8").alias("node"))
    code = resolve_entity_code(F.col("ABALKY"), F.col("ABALPH"))
    name = normalize_name(F.col("ABALPH"))
    edges = book.select(F.col("ABAN8").alias("node"), F.concat(F.lit("code:"), code).alias("key")).unionByName(
        book.select(F.col("ABAN8").alias("node"), F.concat(F.lit("name:"), name).alias("key"))
    )
    parts = with_component_size(connected_components(nodes, edges))
    return parts.select(
        F.col("node").alias("ABAN8"), F.col("component").alias("COMPONENT"), F.col("size").alias("SIZE")
    )


def agency_sales_forecast(
    spark: SparkSession, tables_dir: str, last_day: dt.date = HISTORY_LAST_DAY, first_day: dt.date = HISTORY_FIRST_DAY
) -> DataFrame:
    """Each outlet's gross forecast for the month after that of ``last_day``, from its last twelve months."""
    monthly = reports.monthly_outlet_gross(published_history(spark, tables_dir, first_day, last_day))
    return recent_mean_forecast(monthly, f"{last_day:%Y%m}")


def wallet_renewal_churn(spark: SparkSession, tables_dir: str, params: FeedParams = DEFAULT_PARAMS) -> DataFrame:
    """Each renewing subscriber's chance of not renewing within the month after the last data day."""
    rows = keep_merchant(_wallet(spark, tables_dir), params.merchant).where(F.col("SENDER_MSISDN").isNotNull())
    days = renewal_days(rows)
    as_of = days.agg(F.max("DAY")).first()[0]
    return churn_scores(days, as_of)
