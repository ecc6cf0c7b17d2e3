"""Prices against the cost of the product version of the day, on invented rows."""

from __future__ import annotations

from tidewater.plans.sales_reports import product_version_price_drift, run_product_version_price_drift


def test_price_is_compared_with_the_version_of_the_day(spark, sf0001):
    sales = spark.sql("""select * from values ('A', 'p1 ', date'2024-01-05', 1, 12), ('B', 'P1', date'2024-03-05', 1, 12),
        ('C', 'P1', null, 1, 5), ('D', 'P1', date'2024-01-05', 1, null), ('E', 'P9', date'2024-01-05', 1, 5)
        as t(sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_price)""").selectExpr("*", "0 as sls_sales")
    products = spark.sql("""select * from values (1, 'P1', 'X', 10, date'2024-01-01', date'2024-01-31'), (2, 'P1', 'X', 12, date'2024-02-01', null)
        as t(prd_id, prd_key, cat_id, prd_cost, prd_start_dt, prd_end_dt)""")
    assert [(r.order_number, r.product_id, r.price_drift) for r in product_version_price_drift(sales, products).collect()] == [("A", 1, 2)]
    assert run_product_version_price_drift(spark, sf0001).dtypes == [
        ("order_number", "string"), ("product_number", "string"), ("order_date", "date"), ("quantity", "int"), ("price", "int"),
        ("product_id", "bigint"), ("cost", "int"), ("price_drift", "bigint")]
