"""Reports that follow sales lines over the calendar: open orders per day, customers per month, and repeated lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import month_start
from tidewater.plans.gold import dim_customers, dim_products, fact_sales
from tidewater.plans.reference_sql import _query
from tidewater.plans.silver import clean_all, clean_sales
from tidewater.schemas import RAW_SCHEMAS
from tidewater.sources.tables import materialised, read_raw_tables, read_table


def daily_order_backlog(sales: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Lines (and their amount) ordered but not shipped at the end of each day, from the first order date to ``as_of``.

    A line opens on its order date and closes on its ship date, so only two changes per line are added up; it is
    never copied to the days between. Lines shipped by their order date are never open. Lines with the same two dates are
    added up first and stored, so that the sales are read once. The running sum goes over days, whose number the calendar bounds.
    """
    last = F.lit(as_of.date())
    dated = materialised(sales.groupBy("sls_order_dt", "sls_ship_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount")), "order-and-ship-days").filter("sls_order_dt is not null")
    opened = dated.filter("sls_ship_dt is null or sls_ship_dt > sls_order_dt")
    changes = (opened.select(F.col("sls_order_dt").alias("day"), "lines", "amount")
               .unionByName(opened.filter("sls_ship_dt is not null").select(F.col("sls_ship_dt").alias("day"), (-F.col("lines")).alias("lines"), (-F.col("amount")).alias("amount"))))
    calendar = dated.agg(F.min("sls_order_dt").alias("first")).filter(F.col("first") <= last).select(
        F.explode(F.sequence("first", last)).alias("day"), F.lit(0).alias("lines"), F.lit(0).cast("long").alias("amount"))
    days = changes.filter(F.col("day") <= last).unionByName(calendar).groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", F.sum("lines").over(so_far).alias("open_lines"), F.sum("amount").over(so_far).alias("open_amount"))


DAILY_ORDER_BACKLOG_SQL = _query(["silver_sales"], """
SELECT CAST(d.day AS DATE) AS day, count(s.sls_order_dt) AS open_lines, CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS open_amount
FROM (SELECT unnest(generate_series(min(sls_order_dt), DATE '2026-01-01', INTERVAL 1 DAY)) AS day FROM silver_sales) d
LEFT JOIN silver_sales s ON s.sls_order_dt <= d.day AND (s.sls_ship_dt IS NULL OR s.sls_ship_dt > d.day)
GROUP BY d.day""")


def customer_month_snapshot(sales: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Orders and revenue to date of each customer at each month's end, from the first order to the month before ``as_of``.

    Sums are kept for months with sales only; each then stands for the quiet months up to the next one.
    """
    end = F.add_months(F.trunc(F.lit(as_of.date()), "month"), -1)
    lines = sales.filter("sls_cust_id is not null and sls_order_dt is not null").select(
        F.col("sls_cust_id").alias("customer_id"), month_start("sls_order_dt").alias("month"), "sls_ord_num", "sls_sales").filter(F.col("month") <= end)
    # An order counts in the first month that has a line of it; its later lines only add revenue.
    orders = lines.groupBy("customer_id", "sls_ord_num", "month").agg(F.sum("sls_sales").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id", "sls_ord_num"))
    new = (F.col("month") == first) & F.col("sls_ord_num").isNotNull()
    months = orders.withColumn("new", new).groupBy("customer_id", "month").agg(
        F.count(F.when(F.col("new"), 1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), end)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    filled = months.select("customer_id", F.col("month").alias("active"), F.sum("orders").over(so_far).alias("orders_to_date"),
                           F.sum("revenue").over(so_far).cast("long").alias("revenue_to_date"),
                           F.sequence("month", until, F.expr("interval 1 month")).alias("months"))
    return filled.withColumn("month", F.explode("months")).select(
        "customer_id", "month", "orders_to_date", "revenue_to_date", F.months_between("month", "active").cast("int").alias("months_since_order"))


CUSTOMER_MONTH_SNAPSHOT_SQL = _query(["silver_sales"], """,
l AS (SELECT sls_cust_id AS c, sls_ord_num AS o, sls_sales AS s, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m FROM silver_sales
  WHERE sls_cust_id IS NOT NULL AND sls_order_dt < DATE '2026-01-01'),
g AS (SELECT c, unnest(generate_series(min(m), DATE '2025-12-01', INTERVAL 1 MONTH)) AS month FROM l GROUP BY c)
SELECT g.c AS customer_id, CAST(g.month AS DATE) AS month, count(DISTINCT l.o) AS orders_to_date, CAST(coalesce(sum(l.s), 0) AS BIGINT) AS revenue_to_date,
  CAST(date_diff('month', max(l.m), CAST(g.month AS DATE)) AS INTEGER) AS months_since_order
FROM g JOIN l ON l.c = g.c AND l.m <= g.month GROUP BY g.c, g.month""")


def repeated_order_lines(raw_sales: DataFrame, customers: DataFrame, products: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Orders with identical raw lines: how many lines are surplus, and the fact rows and revenue that come from these.

    Identical lines become identical fact rows, so each repeated line is taken through the fact once and counted as often as it is surplus.
    """
    columns = [f.name for f in RAW_SCHEMAS["crm_sales_details"].fields]
    repeated = materialised(raw_sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                            .select(*columns, (F.col("n") - 1).alias("surplus")), "repeated-lines")
    rows = fact_sales(clean_sales(repeated, as_of, extra=("surplus",)), customers, products, extra=["surplus"])
    in_fact = rows.groupBy("order_number").agg(
        F.sum("surplus").alias("surplus_fact_rows"),
        F.coalesce(F.sum(F.col("sales_amount").cast("long") * F.col("surplus")), F.lit(0)).alias("surplus_revenue"))
    lines = repeated.groupBy(F.col("sls_ord_num").alias("order_number")).agg(F.count(F.lit(1)).alias("repeated_lines"), F.sum("surplus").alias("surplus_lines"))
    return lines.join(in_fact, "order_number").select("order_number", "repeated_lines", "surplus_lines", "surplus_fact_rows", "surplus_revenue")


# Surplus copies are numbered within their group and followed into the fact one by one.
REPEATED_ORDER_LINES_SQL = _query(["dim_customers", "dim_products"], f""",
copies AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(f.name for f in RAW_SCHEMAS["crm_sales_details"].fields)}) AS copy FROM crm_sales_details),
lines AS (SELECT sls_ord_num, count(*) FILTER (copy = 2) AS repeated_lines, count(*) AS surplus_lines FROM copies WHERE copy > 1 GROUP BY 1),
cleaned AS (SELECT sls_ord_num, sls_prd_key, sls_cust_id, CASE WHEN sls_sales IS NULL OR sls_sales < 0 OR sls_sales != abs(sls_price) * sls_quantity
  THEN abs(sls_price) * sls_quantity ELSE sls_sales END AS amount FROM copies WHERE copy > 1),
facts AS (SELECT s.sls_ord_num, count(*) AS n, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue FROM cleaned s
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id LEFT JOIN dim_products p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)) GROUP BY 1)
SELECT sls_ord_num AS order_number, repeated_lines, surplus_lines, n AS surplus_fact_rows, revenue AS surplus_revenue
FROM lines JOIN facts USING (sls_ord_num)""")


def _sales(spark: SparkSession, source_dir: str, as_of) -> tuple[DataFrame, _dt.datetime]:
    stamp = resolve_as_of(spark, as_of)
    return clean_sales(read_table(spark, source_dir, "crm_sales_details"), stamp), stamp


def run_daily_order_backlog(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return daily_order_backlog(*_sales(spark, source_dir, as_of))


def run_customer_month_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return customer_month_snapshot(*_sales(spark, source_dir, as_of))


def run_order_line_dedup_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    raw, stamp = read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of)
    silver = clean_all(raw, stamp)
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return repeated_order_lines(raw["crm_sales_details"], customers, products, stamp)
