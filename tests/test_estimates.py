"""Estimates stay within their stated bounds of brute-force answers, and
entity resolution matches a union-find over the same links."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kilnmart.functions import days_to_complete, report_period
from kilnmart.operators.resolution import customer_clusters
from kilnmart.plans import reports
from kilnmart.schemas import WAREHOUSE_SCHEMAS
from tests.conftest import scale_dir


def test_distinct_customers_within_five_percent(spark):
    folder = scale_dir("0.01")
    est = {r.craftsman_id: r.n_customers_est for r in
           reports.approx_distinct_customers_per_craftsman(spark, folder).collect()}
    fact = reports.warehouse(spark, folder).f_order
    exact = {r.craftsman_id: r.n for r in
             fact.groupBy("craftsman_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.05 * n


def _rank_ok(values, v, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= q * n <= hi + tol * n


def test_price_quantiles_within_rank_error(spark):
    folder = scale_dir("0.01")
    wh = reports.warehouse(spark, folder)
    prices = defaultdict(list)
    for r in wh.f_order.join(wh.d_product, "product_id").select("product_type", "product_price").collect():
        prices[r.product_type].append(r.product_price)
    for r in reports.approx_price_quantiles_by_category(spark, folder).collect():
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(prices[r.product_type], v, q)


def test_frequent_products(spark):
    folder = scale_dir("0.01")
    fact = reports.warehouse(spark, folder).f_order
    counts = Counter(r.product_id for r in fact.select("product_id").collect())
    n = sum(counts.values())
    got = {r.product_id: r.n_orders_est for r in reports.approx_top_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


def test_median_completion_within_rank_error(spark):
    folder = scale_dir("0.01")
    fact = reports.warehouse(spark, folder).f_order
    days = defaultdict(list)
    for r in fact.select(report_period().alias("p"), days_to_complete().alias("d")).where("d is not null").collect():
        days[r.p].append(r.d)
    got = reports.approx_median_completion_by_month(spark, folder).collect()
    assert {r.report_period for r in got} == set(days)
    for r in got:
        assert r.n_completed == len(days[r.report_period])
        assert _rank_ok(days[r.report_period], r.median_days_est, 0.5)


def union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def canon(s):
        return None if s is None else " ".join(s.split()).lower()

    first = {}
    for cid, name, bday, email in rows:
        keys = []
        if canon(email) is not None:
            keys.append(("e", canon(email)))
        if canon(name) is not None and bday is not None:
            keys.append(("n", canon(name), bday))
        for k in keys:
            if k in first:
                a, b = find(cid), find(first[k])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = cid
    return {cid: find(cid) for cid in parent}


def test_entity_resolution_chains(spark):
    # Made-up people: 1-2 share an email, 2-3 share name and birthday, 4 stands alone.
    b = dt.date(1990, 1, 1)
    rows = [
        (1, "Ann Lee", "x", b, " ann@x.test", dt.datetime(2024, 1, 1)),
        (2, "Ann  Lee", "y", b, "ANN@x.test", dt.datetime(2024, 1, 1)),
        (3, "ann lee ", "z", b, "other@x.test", dt.datetime(2024, 1, 1)),
        (4, "Ann Lee", "z", None, "solo@x.test", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["d_customer"])
    out = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_clusters(df).collect()}
    assert out == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_entity_resolution_matches_union_find(spark):
    dim = reports.warehouse(spark, scale_dir("0.01")).d_customer
    rows = [(r.customer_id, r.customer_name, r.customer_birthday, r.customer_email) for r in dim.collect()]
    expected = union_find(rows)
    sizes = Counter(expected.values())
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_clusters(dim).collect()}
    assert got == {c: (k, sizes[k]) for c, k in expected.items()}
