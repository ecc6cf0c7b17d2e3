"""Where revenue figures come from: raw amounts followed into the sales fact, and months restated by late and corrected lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import fold, month_start, real_ymd_date, utc_date
from tidewater.operators.relational import resolve_dimension_keys
from tidewater.plans.gold import build_star
from tidewater.plans.reference_sql import _ORDER_DATE, _SALES, LANDING_CTE, _fold, _query
from tidewater.plans.silver import clean_sales
from tidewater.sources.landing import accepted_lines, earliest_deliveries, is_skipped, parse_lines
from tidewater.sources.tables import read_raw_tables, read_table

_STEPS = ("raw_lines", "raw_amount", "repair_change", "customer_copies", "product_copies", "fact_rows", "fact_amount")


def revenue_reconciliation(raw_sales: DataFrame, customers: DataFrame, products: DataFrame, fact: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per order month, every step from the raw amounts to the revenue in ``fact``; NULL amounts count as 0.

    ``repair_change`` is what cleaning changed. ``customer_copies`` and ``product_copies`` are amounts that count again because a line
    matches several rows of a dimension. The steps are taken from the raw lines and the fact's totals from the fact, so a
    month where ``raw_amount + repair_change + customer_copies + product_copies`` differs from ``fact_amount`` has a fault.
    """
    cleaned = clean_sales(raw_sales.withColumn("raw_amount", F.col("sls_sales")), as_of, extra=("raw_amount",))
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    lines = cleaned.groupBy(month_start("sls_order_dt").alias("order_month"), "sls_cust_id", fold("sls_prd_key").alias("product")).agg(
        F.count(F.lit(1)).alias("raw_lines"), amount("raw_amount").alias("raw_amount"), amount("sls_sales").alias("amount"))
    # Only keys that a dimension repeats change anything; they are few.
    repeated = lambda dim, key, name: dim.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)
    matched = resolve_dimension_keys(lines, [
        (repeated(customers, F.col("customer_id"), "c"), "sls_cust_id", "key", ["c"], False),
        (repeated(products, fold("product_number"), "p"), "product", "key", ["p"], False)]).fillna(1, ["c", "p"])
    zero = F.lit(0).cast("long")
    steps = matched.select("order_month", "raw_lines", "raw_amount", (F.col("amount") - F.col("raw_amount")).alias("repair_change"),
                           ((F.col("c") - 1) * F.col("amount")).alias("customer_copies"), (F.col("c") * (F.col("p") - 1) * F.col("amount")).alias("product_copies"),
                           zero.alias("fact_rows"), zero.alias("fact_amount"))
    stored = fact.groupBy(month_start("order_date").alias("order_month")).agg(F.count(F.lit(1)).alias("fact_rows"), amount("sales_amount").alias("fact_amount"))
    return (steps.unionByName(stored.select("order_month", *[zero.alias(c) for c in _STEPS[:5]], "fact_rows", "fact_amount"))
            .groupBy("order_month").agg(*[F.sum(c).alias(c) for c in _STEPS]))


# Each line's matches are counted one by one.
REVENUE_RECONCILIATION_SQL = _query(["fact_sales"], f""",
lines AS (
  SELECT CAST(date_trunc('month', {_ORDER_DATE}) AS DATE) AS order_month, coalesce(sls_sales, 0) AS raw, coalesce({_SALES}, 0) AS amount,
    greatest(1, coalesce(c.n, 0)) AS c, greatest(1, coalesce(p.n, 0)) AS p
  FROM crm_sales_details s
  LEFT JOIN (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY 1) c ON c.customer_id = s.sls_cust_id
  LEFT JOIN (SELECT {_fold('product_number')} AS k, count(*) AS n FROM dim_products GROUP BY 1) p ON p.k = {_fold('s.sls_prd_key')}),
l AS (SELECT order_month, count(*) AS raw_lines, sum(raw) AS raw_amount, sum(amount - raw) AS repair_change, sum((c - 1) * amount) AS customer_copies,
  sum(c * (p - 1) * amount) AS product_copies FROM lines GROUP BY 1),
f AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS fact_rows, coalesce(sum(sales_amount), 0) AS fact_amount FROM fact_sales GROUP BY 1)
SELECT l.order_month, raw_lines, CAST(raw_amount AS BIGINT) AS raw_amount, CAST(repair_change AS BIGINT) AS repair_change,
  CAST(customer_copies AS BIGINT) AS customer_copies, CAST(product_copies AS BIGINT) AS product_copies, fact_rows, CAST(fact_amount AS BIGINT) AS fact_amount
FROM l JOIN f ON l.order_month IS NOT DISTINCT FROM f.order_month""")


def run_fact_revenue_reconciliation(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Account for the difference between the raw sales extract and the sales fact built from it."""
    raw, stamp = read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of)
    star = build_star(spark, source_dir, stamp, raw=raw)
    return revenue_reconciliation(raw["crm_sales_details"], star.customers, star.products, star.fact, stamp)


def revenue_restatements(accepted: DataFrame, last_day: _dt.date | None) -> DataFrame:
    """Lines and revenue of each order month as reported at the end of each day (UTC) up to ``last_day``.

    ``accepted`` holds parsed landing lines. A report counts the latest line of each order and product number known that day; lines without
    one of these numbers all count. So a line adds to its month on the day it arrives and is taken back on the day that a
    later one replaces it. Only these changes are added up, never all lines for each day.
    """
    # The greatest version of a day is the one its report knows.
    version = F.struct("arrived_at", "line_no", "file_name", month_start(real_ymd_date("sls_order_dt")).alias("order_month"), "sls_sales")
    rows = accepted.select(fold("sls_ord_num").alias("o"), fold("sls_prd_key").alias("p"), utc_date("arrived_at").alias("day"), version.alias("v"))
    keyed = F.col("o").isNotNull() & F.col("p").isNotNull()
    known = rows.filter(keyed).groupBy("o", "p", "day").agg(F.max("v").alias("v"))
    until = F.lead("day").over(Window.partitionBy("o", "p").orderBy("day"))
    known = known.withColumn("until", until).unionByName(rows.filter(~keyed).withColumn("until", F.lit(None).cast("date")))
    amount = F.coalesce("v.sls_sales", F.lit(0)).cast("long")
    change = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).cast("long").alias("lines"), (amount * sign).alias("revenue"))
    changes = (known.filter("v.order_month is not null").select("v.order_month", F.explode(F.array(change("day", 1), change("until", -1))).alias("c"))
               .select("order_month", "c.*").filter("day is not null")
               .groupBy("order_month", "day").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    by_day = Window.partitionBy("order_month").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    quiet_until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    reports = changes.select("order_month", "day", F.sum("lines").over(so_far).alias("lines"), F.sum("revenue").over(so_far).alias("total"),
                             "revenue", F.sequence("day", quiet_until).alias("days"))
    return reports.withColumn("report_date", F.explode("days")).select(
        "order_month", "report_date", "lines", F.col("total").alias("revenue"),
        F.when(F.col("report_date") == F.col("day"), F.col("revenue")).otherwise(F.lit(0)).cast("long").alias("revenue_change"))


# Every day's report is made anew from all lines known by then.
REVENUE_RESTATEMENTS_SQL = f"""WITH {LANDING_CTE},
l AS (SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS day, CASE WHEN regexp_full_match(CAST(sls_order_dt AS VARCHAR), '[0-9]{{8}}')
    THEN CAST(date_trunc('month', try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS DATE) END AS m FROM accepted),
days AS (SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', arrived_at) AS DATE)), max(CAST(timezone('UTC', arrived_at) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d
  FROM sales_landing),
known AS (SELECT d, m, sls_sales, sls_ord_num IS NULL OR sls_prd_key IS NULL OR row_number() OVER (PARTITION BY d, {_fold('sls_ord_num')}, {_fold('sls_prd_key')}
    ORDER BY arrived_at DESC, line_no DESC, file_name DESC) = 1 AS counts FROM days JOIN l ON l.day <= d),
reports AS (SELECT d, m, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue FROM known WHERE counts AND m IS NOT NULL GROUP BY d, m),
filled AS (SELECT f.m, days.d, coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue
  FROM (SELECT m, min(d) AS first FROM reports GROUP BY m) f JOIN days ON days.d >= f.first LEFT JOIN reports r ON r.m = f.m AND r.d = days.d)
SELECT m AS order_month, d AS report_date, lines, revenue, revenue - coalesce(lag(revenue) OVER (PARTITION BY m ORDER BY d), 0) AS revenue_change FROM filled"""


def run_revenue_restatement_history(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How each order month's revenue was reported from day to day while sales files arrived."""
    landing = read_table(spark, source_dir, "sales_landing")
    lines = earliest_deliveries(landing).filter(~is_skipped(F.col("line"), F.col("line_no")))
    last_day = landing.agg(F.max(utc_date("arrived_at"))).first()[0]
    return revenue_restatements(accepted_lines(parse_lines(lines)), last_day)
