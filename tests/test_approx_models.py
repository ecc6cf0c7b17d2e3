"""Approximate answers within their stated bounds, sampling, and model quality on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from data_folders import data_root
from tidewater.plans import approximate, mining
from tidewater.plans.gold import build_star
from tidewater.plans.reference_sql import _query
from tidewater.plans.sales_reports import with_category


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_customers_within_five_percent(spark, folder):
    got = {r.order_month: (r.lines, r.est_customers)
           for r in approximate.run_approx_distinct_customers_by_month(spark, folder).collect()}
    exact = duck_rows(folder, _query(["fact_sales"], """
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(*), count(DISTINCT customer_key) FROM fact_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"""))
    assert len(exact) == len(got)
    for month, lines, distinct in exact:
        assert got[month][0] == lines
        assert abs(got[month][1] - distinct) <= 0.05 * distinct


def test_order_value_quantiles_within_rank_error(spark, folder):
    got = {r.order_year: r for r in approximate.run_approx_order_value_quantiles(spark, folder).collect()}
    values = duck_rows(folder, _query(["silver_sales"], """
        SELECT year(min(sls_order_dt)), CAST(coalesce(sum(sls_sales), 0) AS BIGINT) FROM silver_sales
        WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY sls_ord_num"""))
    by_year = defaultdict(list)
    for year, v in values:
        by_year[year].append(v)
    for year, vals in by_year.items():
        vals.sort()
        n = len(vals)
        assert got[year].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = getattr(got[year], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark, folder):
    got = {r.product_number: r.est_lines for r in approximate.run_approx_top_products(spark, folder).collect()}
    counts = dict(duck_rows(folder, _query(["silver_sales"], """
        SELECT upper(rtrim(sls_prd_key)), count(*) FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1""")))
    n = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.01 * n / 2 and abs(est - counts[p]) <= 0.005 * n


def test_stratified_sample_is_reproducible_and_proportional(spark, folder):
    a = approximate.run_stratified_sales_sample(spark, folder, fraction=0.05, seed=9)
    b = approximate.run_stratified_sales_sample(spark, folder, fraction=0.05, seed=9)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    star = build_star(spark, folder)
    sizes = {r.category: r["count"] for r in with_category(star).groupBy("category").count().collect()}
    drawn = {r.category: r["count"] for r in a.groupBy("category").count().collect()}
    for cat, n in sizes.items():
        k = drawn.get(cat, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_copurchase_components_brute_force(spark):
    folder = str(data_root() / "sf0.001")
    got = {r.product_number: (r.component, r.component_size)
           for r in mining.run_product_copurchase_components(spark, folder).collect()}
    baskets = defaultdict(set)
    for o, p in duck_rows(folder, _query(["silver_sales"], """
            SELECT sls_ord_num, upper(rtrim(sls_prd_key)) FROM silver_sales
            WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL""")):
        baskets[o].add(p)
    pair_orders = defaultdict(int)
    for items in baskets.values():
        items = sorted(items)
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                pair_orders[(items[i], items[j])] += 1
    nodes = {p for items in baskets.values() for p in items}
    comp = _components(nodes, [e for e, c in pair_orders.items() if c >= 3])
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def test_identity_resolution_brute_force(spark):
    folder = str(data_root() / "odd")
    got = {(r.source, r.record_id): (r.entity_id, r.entity_key, r.crm_ids)
           for r in mining.run_customer_identity_resolution(spark, folder).collect()}

    def canon(x):
        c = x.upper().replace(" ", "").replace("-", "")
        return c[3:] if c.startswith("NAS") else c

    crm = duck_rows(folder, "SELECT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL")
    erp = [("demographics", c) for (c,) in duck_rows(folder, "SELECT cid FROM erp_cust_az12 WHERE cid IS NOT NULL")]
    erp += [("locations", c) for (c,) in duck_rows(folder, "SELECT cid FROM erp_loc_a101 WHERE cid IS NOT NULL")]
    nodes = {f"c:{i}" for i, _ in crm} | {f"k:{canon(c)}" for _, c in erp} | {f"k:{canon(k)}" for _, k in crm if k is not None}
    comp = _components(nodes, [(f"c:{i}", f"k:{canon(k)}") for i, k in crm if k is not None])
    members = defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)

    def entity(node):
        ms = members[comp[node]]
        ids = [int(m[2:]) for m in ms if m.startswith("c:")]
        keys = [m[2:] for m in ms if m.startswith("k:")]
        return (min(ids) if ids else None, min(keys) if keys else None, len(ids))

    want = {("crm", str(i)): entity(f"c:{i}") for i, _ in crm}
    want.update({(s, c): entity(f"k:{canon(c)}") for s, c in erp})
    assert got == want
