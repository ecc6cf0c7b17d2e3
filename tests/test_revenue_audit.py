"""Revenue followed from raw lines into the fact, and restated months: against plain SQL, and on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from data_folders import data_root
from tidewater.plans import revenue_audit
from tidewater.schemas import RAW_SCHEMAS

D = dt.date
AS_OF = dt.datetime(2026, 1, 1)
JOBS = [(revenue_audit.run_fact_revenue_reconciliation, revenue_audit.REVENUE_RECONCILIATION_SQL),
        (revenue_audit.run_revenue_restatement_history, revenue_audit.REVENUE_RESTATEMENTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_reports_match_sql(spark, folder, job, sql):
    path = str(data_root() / folder)
    assert_same(job(spark, path), path, sql)


def test_every_step_adds_up(spark):
    raw = spark.createDataFrame([("a", "P", 1, 20240105, 20240106, 20240107, 10, 1, 10), ("b", "p ", 2, 20240110, 20240111, 20240112, -5, 2, 7),
                                 ("c", "Q", None, None, 20240111, 20240112, None, 1, None), ("d", "X", 9, 20240201, 20240202, 20240203, 3, 1, 3)],
                                RAW_SCHEMAS["crm_sales_details"])
    customers = spark.createDataFrame([(1,), (2,), (2,), (2,)], "customer_id long")
    products = spark.createDataFrame([("P",), ("P",), ("Q",)], "product_number string")
    # Line a counts twice, line b (14 after its repair) six times.
    fact = spark.createDataFrame([(D(2024, 1, 5), 10)] * 2 + [(D(2024, 1, 10), 14)] * 6 + [(None, None), (D(2024, 2, 1), 3)], "order_date date, sales_amount int")
    found = {r.order_month: tuple(r)[1:] for r in revenue_audit.revenue_reconciliation(raw, customers, products, fact, AS_OF).collect()}
    assert found == {D(2024, 1, 1): (2, 5, 19, 28, 52, 8, 104), None: (1, 0, 0, 0, 0, 1, 0), D(2024, 2, 1): (1, 3, 0, 0, 0, 1, 3)}


def landed(spark, lines):
    """Accepted lines made up for the test: (day of May 2024, hour, line number, order, product, order date, amount)."""
    return spark.createDataFrame([(f"{day}-{hour}.csv", dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc), n, o, p, date, amount)
                                  for day, hour, n, o, p, date, amount in lines],
                                 "file_name string, arrived_at timestamp, line_no int, sls_ord_num string, sls_prd_key string, sls_order_dt int, sls_sales int")


def test_months_are_restated_by_corrections(spark):
    rows = [(1, 8, 2, "a", "P", 20240401, 10), (1, 9, 2, "A ", "p", 20240401, 12),  # replaced within the day
            (3, 8, 2, "a", "P", 20240501, 20),                                       # moved to May, April is left empty
            (3, 8, 3, None, "P", 20240501, 1), (3, 8, 4, None, "P", 20240501, None),  # without a number: all count
            (5, 8, 2, "a", "P", 20241341, 99)]                                       # not a date: taken out of May
    found = [tuple(r) for r in revenue_audit.revenue_restatements(landed(spark, rows), D(2024, 5, 6)).orderBy("order_month", "report_date").collect()]
    april, may = D(2024, 4, 1), D(2024, 5, 1)
    assert found == [(april, D(2024, 5, 1), 1, 12, 12), (april, D(2024, 5, 2), 1, 12, 0), (april, D(2024, 5, 3), 0, 0, -12), (april, D(2024, 5, 4), 0, 0, 0),
                     (april, D(2024, 5, 5), 0, 0, 0), (april, D(2024, 5, 6), 0, 0, 0),
                     (may, D(2024, 5, 3), 3, 21, 21), (may, D(2024, 5, 4), 3, 21, 0), (may, D(2024, 5, 5), 2, 1, -20), (may, D(2024, 5, 6), 2, 1, 0)]
    assert revenue_audit.revenue_restatements(landed(spark, []), None).count() == 0
