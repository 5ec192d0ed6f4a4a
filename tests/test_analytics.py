"""Components, forecasts, sketches and samples checked against brute force or their error bounds."""

import math
import os

from pyspark.sql import functions as F
from ledgerforge.operators.components import connected_components, with_component_size
from ledgerforge.operators.forecast import recent_mean_forecast
from ledgerforge.plans import report_jobs
from tests.conftest import SMALL, duck
from tests.multiset import assert_same_rows


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (comp[n], sizes[comp[n]]) for n in nodes}


def test_components_match_union_find_on_a_chain(spark):
    nodes = list(range(1, 41))
    # A long chain 1-2-...-20 through alternating keys, a hub key, isolated nodes and NULL keys.
    edges = [(i, f"c{i // 2}") for i in range(1, 21)] + [(i, f"n{(i + 1) // 2}") for i in range(1, 21)]
    edges += [(i, "hub") for i in range(25, 35)] + [(36, None), (37, None)]
    got = with_component_size(
        connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node bigint"),
            spark.createDataFrame(edges, "node bigint, key string"),
        )
    ).collect()
    assert {r.node: (r.component, r.size) for r in got} == union_find(nodes, edges)


def test_outlet_components_match_union_find(spark):
    con = duck(SMALL)
    rows = con.execute(
        "SELECT ABAN8, COALESCE(NULLIF(trim(upper(ABALKY), ' '), ''), NULLIF(trim(upper(ABALPH), ' '), '')), "
        "NULLIF(trim(upper(ABALPH), ' '), '') FROM address_book"
    ).fetchall()
    nodes = [r[0] for r in rows]
    edges = [(r[0], None if r[1] is None else "code:" + r[1]) for r in rows]
    edges += [(r[0], None if r[2] is None else "name:" + r[2]) for r in rows]
    got = report_jobs.outlet_identity_components(spark, SMALL).collect()
    assert {r.ABAN8: (r.COMPONENT, r.SIZE) for r in got} == union_find(nodes, edges)


def test_forecast_is_the_mean_of_recent_months(spark):
    rows = [("A", "202301", 900), ("A", "202302", 20), ("A", "202401", 40), ("B", "202312", -5), ("C", "002312", 7), ("D", "202402", 60)]
    monthly = spark.createDataFrame(rows, "CODE string, MONTH string, GROSS bigint")
    got = {tuple(r) for r in recent_mean_forecast(monthly, "202401").collect()}
    assert got == {
        ("A", 2, 60, "202402", 5.0),
        ("B", 1, -5, "202402", 0.0),
        ("C", 0, 0, "202402", 0.0),
        ("D", 0, 0, "202402", 0.0),
    }


def test_distinct_sender_estimates_within_bounds(spark):
    exact = {r.DAY: r.SENDERS for r in report_jobs.wallet_daily_renewals(spark, SMALL).collect()}
    approx = {r.DAY: r.APPROX_SENDERS for r in report_jobs.wallet_distinct_senders_approx(spark, SMALL).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.10 * n, 3)


def test_quantiles_have_the_right_rank(spark):
    got = report_jobs.order_amount_quantiles_approx(spark, SMALL).collect()
    con = duck(SMALL)
    values = {}
    for item, amount in con.execute(
        "SELECT trim(SDLITM, ' '), CAST(SDAEXP AS DOUBLE) FROM order_lines WHERE SDAEXP IS NOT NULL"
    ).fetchall():
        values.setdefault(item, []).append(amount)
    assert {r.ITEM for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.ITEM])
        n = len(vs)
        assert r.LINES == n
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert v in vs
            # With ties, v covers the ranks (count below v, count up to v]; one of them must be in the window.
            lowest = sum(1 for x in vs if x < v) + 1
            highest = sum(1 for x in vs if x <= v)
            assert lowest <= (q + 0.01) * n + 1 and highest >= (q - 0.01) * n


def test_sample_is_reproducible_and_near_one_percent(spark):
    a = report_jobs.ledger_sample(spark, SMALL, fraction=0.1, seed=7)
    b = report_jobs.ledger_sample(spark, SMALL, fraction=0.1, seed=7)
    assert_same_rows(a.collect(), b.collect())
    n = report_jobs.orders.orders_ledger_backfill_job(spark, SMALL).count()
    assert abs(a.count() - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_renewal_gaps_follow_each_subscriber(spark):
    gaps = report_jobs.wallet_renewal_gaps(spark, SMALL)
    firsts = gaps.where(F.col("PREV_TRANSACTION_ID").isNull()).count()
    senders = gaps.select("SENDER_MSISDN").distinct().count()
    assert firsts == senders
    assert gaps.where(F.col("GAP_SECONDS") < 0).count() == 0


def test_gap_seconds_are_complete_seconds(spark):
    import datetime as dt

    # Invented renewals of one subscriber, 0.9 s and then 1.2 s apart.
    rows = [
        (1, dt.datetime(2024, 1, 1, 12, 0, 0, 500000), "M", "S"),
        (2, dt.datetime(2024, 1, 1, 12, 0, 1, 400000), "M", "S"),
        (3, dt.datetime(2024, 1, 1, 12, 0, 2, 600000), "M", "S"),
        (3, dt.datetime(2024, 1, 1, 12, 0, 2, 600000), "M", "S"),
    ]
    txn = spark.createDataFrame(rows, "TRANSACTION_ID bigint, TRANSACTION_DATE_TIME timestamp_ntz, RECEIVER_MSISDN string, SENDER_MSISDN string")
    from ledgerforge.operators.renewals import renewal_gaps

    got = {r.TRANSACTION_ID: (r.PREV_TRANSACTION_ID, r.GAP_SECONDS) for r in renewal_gaps(txn, "M").collect()}
    assert got == {1: (None, None), 2: (1, 0), 3: (2, 1)}


def test_churn_model_beats_chance_on_a_later_cutoff(spark):
    import datetime as dt
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from ledgerforge.operators import churn
    from ledgerforge.operators.filters import keep_merchant
    from tests.conftest import DATA_DIR

    wallet = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "wallet_txn.parquet"))
    days = churn.renewal_days(keep_merchant(wallet, "0990100000").where(F.col("SENDER_MSISDN").isNotNull()))
    last = days.agg(F.max("DAY")).first()[0]
    held_out = last - dt.timedelta(days=30)
    model = churn.fit(churn.labelled(days, held_out - dt.timedelta(days=30)))
    scored = model.transform(churn.labelled(days, held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.55
    scores = churn.churn_scores(days, last).agg(F.min("CHURN_SCORE"), F.max("CHURN_SCORE")).first()
    assert 0.0 <= scores[0] <= scores[1] <= 1.0
