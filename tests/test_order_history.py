"""Calendar reports and merge candidates: against plain SQL, and on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from compare import assert_same
from data_folders import data_root
from tidewater.plans import merge_candidates, order_history
from tidewater.plans.silver import clean_customers
from tidewater.sources.tables import read_table

D = dt.date
AS_OF = dt.datetime(2024, 5, 3)
JOBS = [(order_history.run_daily_order_backlog, order_history.DAILY_ORDER_BACKLOG_SQL),
        (order_history.run_customer_month_snapshot, order_history.CUSTOMER_MONTH_SNAPSHOT_SQL),
        (order_history.run_order_line_dedup_report, order_history.REPEATED_ORDER_LINES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_reports_match_sql(spark, folder, job, sql):
    path = str(data_root() / folder)
    assert_same(job(spark, path), path, sql)


def sales(spark, rows):
    return spark.createDataFrame(rows, "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_ship_dt date, sls_sales int")


def test_backlog_counts_open_lines_per_day(spark):
    rows = [(1, "a", D(2024, 4, 29), D(2024, 5, 1), 10), (1, "b", D(2024, 4, 30), None, None), (1, "c", D(2024, 4, 30), D(2024, 4, 30), 7),
            (1, "d", D(2024, 4, 30), D(2024, 9, 1), 5), (1, "e", D(2024, 6, 1), None, 99), (1, "f", None, None, 99)]
    found = [tuple(r) for r in order_history.daily_order_backlog(sales(spark, rows), AS_OF).orderBy("day").collect()]
    assert found == [(D(2024, 4, 29), 1, 10), (D(2024, 4, 30), 3, 15), (D(2024, 5, 1), 2, 5), (D(2024, 5, 2), 2, 5), (D(2024, 5, 3), 2, 5)]
    assert order_history.daily_order_backlog(sales(spark, []), AS_OF).count() == 0


def test_backlog_reads_the_sales_once(spark, sf0001):
    assert all("order-and-ship-days" in f for f in order_history.run_daily_order_backlog(spark, sf0001).inputFiles())


def test_quiet_months_carry_totals_forward(spark):
    rows = [(1, "a", D(2024, 1, 31), None, 10), (1, "a", D(2024, 4, 1), None, 5), (1, "b", D(2024, 4, 2), None, None),
            (2, "c", D(2024, 4, 30), None, -3), (2, "d", D(2024, 5, 1), None, 50), (None, "e", D(2024, 1, 1), None, 1)]
    found = [tuple(r) for r in order_history.customer_month_snapshot(sales(spark, rows), AS_OF).orderBy("customer_id", "month").collect()]
    assert found == [(1, D(2024, 1, 1), 1, 10, 0), (1, D(2024, 2, 1), 1, 10, 1), (1, D(2024, 3, 1), 1, 10, 2), (1, D(2024, 4, 1), 2, 15, 0),
                     (2, D(2024, 4, 1), 1, -3, 0)]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def all_pairs(names: dict[int, tuple[str, str]]) -> set[tuple]:
    """Pairs of (identifier, name) by id with equal identifiers, every name compared with every other."""
    return {(a, b, names[a][0], distance(names[a][1], names[b][1])) for a in names for b in names
            if a < b and names[a][0] == names[b][0] and distance(names[a][1], names[b][1]) <= 2}


def test_a_common_identifier_loses_no_pair(spark):
    """Made-up names under one identifier."""
    first = ["Ann", "Anne", "Anna", "Hanna", "An", "A", "Jo"]
    rows = [(i, "CS-1", f, last) for i, (f, last) in enumerate((f, last) for f in first for last in ("Li", "Lie", "Lindt", "Lind", "Löß"))]
    customers = spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, cst_lastname string")
    known = spark.createDataFrame([("CS1",)], "erp_identifier string")
    names = {i: ("CS1", f"{f} {last}".upper()) for i, _, f, last in rows}
    assert {tuple(r) for r in merge_candidates.merge_candidates(customers, known).collect()} == all_pairs(names)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_candidates_equal_all_pairs(spark, folder):
    path = str(data_root() / folder)
    canonical = lambda text: re.sub("^NAS", "", re.sub("[ -]", "", text.upper())) if text else None
    known = {canonical(r.cid) for t in ("erp_cust_az12", "erp_loc_a101") for r in read_table(spark, path, t).collect()}
    raw = read_table(spark, path, "crm_cust_info").unionByName(read_table(spark, path, "crm_cust_signup"))
    names = {r.cst_id: (canonical(r.cst_key), f"{r.cst_firstname} {r.cst_lastname}".upper()) for r in clean_customers(raw, AS_OF).collect()
             if r.cst_firstname and r.cst_lastname and canonical(r.cst_key) and canonical(r.cst_key) in known}
    groups = {}
    for i, (key, name) in names.items():
        groups.setdefault(key, {})[i] = (key, name)
    found = merge_candidates.run_customer_merge_candidates(spark, path)
    assert {tuple(r) for r in found.collect()} == set().union(*map(all_pairs, groups.values()))
