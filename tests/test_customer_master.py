"""Master customers: against a plain search of linked ids, and on made-up customers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from data_folders import data_root
from tidewater.plans import customer_master, merge_candidates
from tidewater.plans.silver import clean_sales
from tidewater.schemas import RAW_SCHEMAS
from tidewater.sources.layers import read_published
from tidewater.sources.tables import read_table

D = dt.date
AS_OF = dt.datetime(2026, 1, 1)


def people(ids, pairs):
    """Smallest linked id of each id, by walking along the pairs."""
    near, master = defaultdict(set), {}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    for start in sorted(ids):
        waiting = [start]
        while waiting:
            if (i := waiting.pop()) not in master:
                master[i] = start
                waiting += near[i]
    return master


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masters_equal_a_plain_search(spark, scratch, folder):
    path = str(data_root() / folder)
    merged = customer_master.run_customer_master_merge(spark, path, AS_OF, warehouse=scratch).collect()
    records = {r.cst_id: r for r in merge_candidates.recorded_customers(spark, path, AS_OF)[0].collect()}
    master = people(records, [tuple(r)[:2] for r in merge_candidates.run_customer_merge_candidates(spark, path, AS_OF).collect()])
    groups, orders, revenue = defaultdict(list), defaultdict(set), defaultdict(int)
    for i, m in master.items():
        groups[m].append(i)
    lines = clean_sales(read_table(spark, path, "crm_sales_details"), AS_OF).collect()
    for line in lines:
        if line.sls_cust_id in master:
            orders[master[line.sls_cust_id]] |= {line.sls_ord_num} - {None}
            revenue[master[line.sls_cust_id]] += line.sls_sales or 0
    expected = []
    for m, ids in groups.items():
        newest = records[min(ids, key=lambda i: (-(records[i].cst_create_date or D.min).toordinal(), i))]
        expected.append((m, sorted(ids), *[newest[c] for c in customer_master._ATTRIBUTES], len(orders[m]), revenue[m]))
    assert sorted(map(tuple, merged), key=lambda r: r[0]) == sorted(expected)
    stored = {r.cst_id: r.master_id for r in read_published(spark, scratch, "master", "customer_ids").collect()}
    assert stored == master
    moved = sorted(str(r.sls_cust_id) for r in read_published(spark, scratch, "master", "sales").collect())
    assert moved == sorted(str(master.get(r.sls_cust_id, r.sls_cust_id)) for r in lines)


def test_copies_and_chains_are_one_person(spark):
    """Made-up customers: twenty copies, a chain of small changes, and the same name under another identifier."""
    chain = ["Annika", "Annikaxx", "Annikaxxyy"]
    rows = [(100 + i, "CS-1", "Annika", "Berg", D(2024, 1, 1)) for i in range(20)]
    rows += [(50 - i, "NASCS1", name, "Berg", None) for i, name in enumerate(chain)]
    rows += [(7, "CS-2", "Annika", "Berg", D(2025, 1, 1)), (8, "CS-3", "Annika", "Berg", None), (9, "CS-3", "Annika", "Berg", None), (10, "CS-1", None, "Berg", None)]
    customers = spark.createDataFrame([(i, k, f, l, "n/a", "n/a", d) for i, k, f, l, d in rows], RAW_SCHEMAS["crm_cust_info"])
    ids = customer_master.master_ids(customers, spark.createDataFrame([("CS1",), ("CS2",)], "erp_identifier string"))
    expected = {i: 48 for i in [*range(100, 120), 48, 49, 50]} | {i: i for i in (7, 8, 9, 10)}
    assert {r.cst_id: r.master_id for r in ids.collect()} == expected
    sales = spark.createDataFrame([("a", 100, 5), ("a", 50, 6), (None, 119, None), ("b", 7, None), ("c", None, 3), ("d", 999, 4)],
                                  "sls_ord_num string, sls_cust_id long, sls_sales int")
    found = {r.master_id: r for r in customer_master.merged_customers(customers, ids, customer_master.move_sales(sales, ids)).collect()}
    assert {m: (r.orders, r.revenue, len(r.merged_ids)) for m, r in found.items()} == {48: (1, 11, 23), 7: (1, 0, 1), 8: (0, 0, 1), 9: (0, 0, 1), 10: (0, 0, 1)}
    assert found[48].cst_key == "CS-1" and found[48].cst_create_date == D(2024, 1, 1)
