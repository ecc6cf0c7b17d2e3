"""Plain-SQL statements of what the warehouse queries return, used by the tests as an independent
check of the Spark jobs. They run in DuckDB over the raw tables registered as views under their
own names, with the run date fixed at 2026-01-01 00:00:00.

Each cleaned or star-schema table is one named common table expression; a query's statement is
the expressions it needs followed by its final SELECT.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidewater.schemas import RAW_SCHEMAS

AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"


def _fold(c: str) -> str:
    return f"upper(rtrim({c}))"


def _ymd(c: str) -> str:
    text = f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END"


_ORDER_DATE = ("CASE WHEN sls_order_dt IS NULL OR length(CAST(sls_order_dt AS VARCHAR)) < 8 THEN NULL "
               f"ELSE {_ymd('sls_order_dt')} END")
_SALES = ("CASE WHEN sls_sales IS NULL OR sls_sales < 0 OR sls_sales != abs(sls_price) * sls_quantity "
          "THEN abs(sls_price) * sls_quantity ELSE sls_sales END")
_PRICE = ("CASE WHEN sls_price IS NULL THEN CAST(trunc(abs(sls_sales) / nullif(sls_quantity, 0)) AS INTEGER) "
          "ELSE sls_price END")

CTES: dict[str, str] = {
    "silver_customers": f"""silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE {_fold('cst_material_status')} WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_material_status,
    CASE {_fold('cst_gndr')} WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
    cst_create_date, {AS_OF_SQL} AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
          cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
          cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1)""",
    "silver_products": f"""silver_products AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY {_fold('prd_key')} ORDER BY prd_start_dt, prd_id) AS DATE) - 1
      AS prd_end_dt,
    {AS_OF_SQL} AS dwh_create_date
  FROM crm_prd_info)""",
    "silver_sales": f"""silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    {_ORDER_DATE} AS sls_order_dt,
    {_ymd('sls_ship_dt')} AS sls_ship_dt,
    {_ymd('sls_due_dt')} AS sls_due_dt,
    {_SALES} AS sls_sales,
    sls_quantity,
    {_PRICE} AS sls_price,
    {AS_OF_SQL} AS dwh_create_date
  FROM crm_sales_details)""",
    "silver_demographics": f"""silver_demographics AS (
  SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN gen IS NULL OR trim(gen) = '' THEN 'n/a' WHEN {_fold('gen')} = 'M' THEN 'Male'
      WHEN {_fold('gen')} = 'F' THEN 'Female' ELSE gen END AS gen,
    {AS_OF_SQL} AS dwh_create_date
  FROM erp_cust_az12)""",
    "silver_locations": f"""silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a' WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
      WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States' ELSE trim(cntry) END AS cntry,
    {AS_OF_SQL} AS dwh_create_date
  FROM erp_loc_a101)""",
    "silver_categories": f"""silver_categories AS (
  SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2)""",
    "customer_rows": f"""customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, c.cst_material_status AS marital_status, coalesce(c.cst_gndr, d.gen, 'n/a') AS gender,
    d.bdate AS birthdate, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON {_fold('d.cid')} = {_fold('c.cst_key')}
  LEFT JOIN silver_locations l ON {_fold('l.cid')} = {_fold('c.cst_key')})""",
    "dim_customers": """dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
      last_name NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
      country NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows)""",
    "product_rows": f"""product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON {_fold('c.id')} = {_fold('p.cat_id')}
  WHERE p.prd_end_dt IS NULL)""",
    "dim_products": """dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_id NULLS FIRST) AS BIGINT) AS product_key, *
  FROM product_rows)""",
    "fact_sales": f"""fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_id, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
  LEFT JOIN dim_products p ON {_fold('p.product_number')} = {_fold('s.sls_prd_key')})""",
    "fact_ccy": """fact_ccy AS (
  SELECT f.*, c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year
  FROM fact_sales f
  LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  LEFT JOIN dim_products p ON p.product_id = f.product_id)""",
}

_DEPENDS = {
    "customer_rows": ["silver_customers", "silver_demographics", "silver_locations"],
    "dim_customers": ["customer_rows"],
    "product_rows": ["silver_products", "silver_categories"],
    "dim_products": ["product_rows"],
    "fact_sales": ["silver_sales", "dim_customers", "dim_products"],
    "fact_ccy": ["fact_sales"],
}


def _query(needs: list[str], body: str) -> str:
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in _DEPENDS.get(name, []):
            visit(dep)
        if name not in order:
            order.append(name)

    for n in needs:
        visit(n)
    return "WITH " + ",\n".join(CTES[n] for n in order) + "\n" + body


SILVER_CUSTOMERS_SQL = _query(["silver_customers"], "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = _query(["silver_products"], "SELECT * FROM silver_products")
SILVER_SALES_SQL = _query(["silver_sales"], "SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS_SQL = _query(["silver_demographics"], "SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = _query(["silver_locations"], "SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = _query(["silver_categories"], "SELECT * FROM silver_categories")
DIM_CUSTOMERS_SQL = _query(["dim_customers"], "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _query(["dim_products"], "SELECT * FROM dim_products")
FACT_SALES_SQL = _query(["fact_sales"], "SELECT * FROM fact_sales")

CURRENT_PRODUCTS_BY_CATEGORY_SQL = _query(["product_rows"], """
SELECT category, count(*) AS products, CAST(sum(cost) AS BIGINT) AS total_cost FROM product_rows GROUP BY category""")

REVENUE_BY_COUNTRY_CATEGORY_YEAR_SQL = _query(["fact_ccy"], """
SELECT country, category, order_year, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue,
  CAST(sum(quantity) AS BIGINT) AS units
FROM fact_ccy GROUP BY country, category, order_year""")

REVENUE_ROLLUP_SQL = _query(["fact_ccy"], """
SELECT CAST(CASE grouping(country, category, order_year) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
    AS level, country, category, order_year, count(*) AS lines, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_ccy GROUP BY ROLLUP (country, category, order_year)""")

MONTHLY_SALES_TREND_SQL = _query(["fact_sales"], """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
  count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1""")

TOP_PRODUCTS_BY_REVENUE_SQL = _query(["fact_sales"], """
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, revenue FROM (
  SELECT p.category, r.product_id, p.product_name, r.revenue,
    row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, r.product_id) AS rnk
  FROM (SELECT product_id, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_sales
        WHERE product_id IS NOT NULL GROUP BY product_id) r
  JOIN dim_products p ON p.product_id = r.product_id) t
WHERE rnk <= 10""")

CUSTOMER_LIFETIME_VALUE_SQL = _query(["fact_sales"], """
SELECT customer_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, min(order_date) AS first_order, max(order_date) AS last_order,
  CASE WHEN count(DISTINCT order_number) > 0
    THEN CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) / count(DISTINCT order_number) END AS avg_order_value
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key""")

RFM_SEGMENTS_SQL = _query(["fact_sales"], """
SELECT customer_key, recency_days, frequency, monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
FROM (SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) t""")

ORDER_FULFILLMENT_TIMES_SQL = _query(["fact_ccy"], """
SELECT category, count(*) AS lines, avg(shipping_date - order_date) AS avg_days_to_ship,
  CAST(max(shipping_date - order_date) AS INTEGER) AS max_days_to_ship, avg(due_date - order_date) AS avg_days_to_due
FROM fact_ccy WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY category""")

LATE_SHIPMENTS_SQL = _query(["silver_sales"], """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
  count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) AS lines,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
  CASE WHEN count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) > 0 THEN
    count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) * 1.0 /
    count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) END AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""")

REPEAT_PURCHASE_RATE_SQL = _query(["fact_sales"], """
SELECT cohort_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  count(*) FILTER (WHERE orders >= 2) * 1.0 / count(*) AS repeat_rate
FROM (SELECT customer_key, CAST(year(min(order_date)) AS INTEGER) AS cohort_year, count(DISTINCT order_number) AS orders
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_number IS NOT NULL AND order_date IS NOT NULL
      GROUP BY customer_key) t
GROUP BY cohort_year""")

COHORT_RETENTION_SQL = _query(["fact_sales"], """
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.order_month) AS INTEGER) AS month_offset,
  count(DISTINCT a.customer_key) AS customers, max(s.cohort_size) AS cohort_size
FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) a
JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) f USING (customer_key)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM fact_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) x GROUP BY cohort_month) s
  ON s.cohort_month = f.cohort_month
GROUP BY 1, 2""")

YOY_CATEGORY_GROWTH_SQL = _query(["fact_ccy"], """
SELECT y.category, y.order_year, y.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue IS NOT NULL AND p.revenue != 0 THEN (y.revenue - p.revenue) * 1.0 / p.revenue END AS growth
FROM (SELECT category, order_year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_ccy
      WHERE order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT category, order_year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_ccy
      WHERE order_date IS NOT NULL GROUP BY 1, 2) p
  ON p.category IS NOT DISTINCT FROM y.category AND p.order_year = y.order_year - 1""")

PARETO_CUSTOMERS_SQL = _query(["fact_sales"], """
SELECT customer_key, rnk AS rank, revenue, cum * 1.0 / total AS cum_share FROM (
  SELECT customer_key, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS BIGINT) AS rnk,
    sum(revenue) OVER (ORDER BY revenue DESC, customer_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(revenue) OVER () AS total
  FROM (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_sales
        WHERE customer_key IS NOT NULL GROUP BY customer_key) r) t
WHERE cum - revenue < 0.8 * total""")

SALES_BY_AGE_GENDER_SQL = _query(["fact_sales"], """
SELECT age_band, gender, count(*) AS lines, count(DISTINCT customer_key) AS customers,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM (SELECT f.customer_key, f.sales_amount, c.gender,
        CASE WHEN c.birthdate IS NULL THEN 'unknown'
          WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
          WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band
      FROM fact_sales f JOIN (
        SELECT *, 2026 - year(birthdate) - CASE WHEN (1 < month(birthdate)) OR (1 = month(birthdate) AND 1 < day(birthdate))
          THEN 1 ELSE 0 END AS age FROM dim_customers) c ON c.customer_key = f.customer_key) t
GROUP BY 1, 2""")

BASKET_SIZE_DISTRIBUTION_SQL = _query(["silver_sales"], f"""
SELECT basket_size, count(*) AS orders, avg(amount) AS avg_order_amount FROM (
  SELECT sls_ord_num, CAST(count(DISTINCT {_fold('sls_prd_key')}) AS INTEGER) AS basket_size,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS amount
  FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num) t
GROUP BY basket_size""")

NEW_VS_RETURNING_CUSTOMERS_SQL = _query(["fact_sales"], """
SELECT order_month,
  count(DISTINCT customer_key) FILTER (WHERE is_new) AS new_customers,
  count(DISTINCT customer_key) FILTER (WHERE NOT is_new) AS returning_customers,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE is_new), 0) AS BIGINT) AS new_revenue,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_revenue
FROM (SELECT f.customer_key, f.sales_amount, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
        CAST(date_trunc('month', f.order_date) AS DATE) = m.cohort_month AS is_new
      FROM fact_sales f JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
        FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) m
      USING (customer_key)
      WHERE f.order_date IS NOT NULL) t
GROUP BY order_month""")

RUNNING_TOTAL_REVENUE_SQL = _query(["fact_sales"], """
SELECT order_date, revenue,
  CAST(sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_revenue,
  CAST(sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_revenue
FROM (SELECT order_date, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_sales
      WHERE order_date IS NOT NULL GROUP BY order_date) d""")

CATEGORY_MIX_BY_COUNTRY_SQL = _query(["fact_ccy"], """
SELECT country, category, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY country) != 0
    THEN revenue * 1.0 / sum(revenue) OVER (PARTITION BY country) END AS share
FROM (SELECT country, category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_ccy
      GROUP BY 1, 2) t""")

CUSTOMER_ORDER_GAPS_SQL = _query(["silver_sales", "silver_customers"], """
SELECT cst_id, count(*) AS gaps, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days FROM (
  SELECT sls_cust_id AS cst_id, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
  FROM (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM silver_customers)) d) g
WHERE gap IS NOT NULL GROUP BY cst_id""")

MARGIN_BY_PRODUCT_LINE_SQL = _query(["fact_sales"], """
SELECT p.product_line, count(*) AS lines, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CAST(f.quantity AS BIGINT) * p.cost), 0) AS BIGINT) AS cost_of_goods,
  CAST(coalesce(sum(f.sales_amount), 0) - coalesce(sum(CAST(f.quantity AS BIGINT) * p.cost), 0) AS BIGINT) AS margin
FROM fact_sales f JOIN dim_products p ON p.product_id = f.product_id
GROUP BY p.product_line""")

CUSTOMER_360_SQL = _query(["fact_sales"], """
SELECT c.*, coalesce(t.orders, 0) AS orders, CAST(coalesce(t.revenue, 0) AS BIGINT) AS revenue, t.last_order
FROM dim_customers c LEFT JOIN (
  SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue, max(order_date) AS last_order
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) t USING (customer_key)""")

PRODUCT_PRICE_SPREAD_SQL = _query(["silver_sales"], f"""
SELECT {_fold('sls_prd_key')} AS product_number, count(*) AS lines, count(DISTINCT sls_price) AS distinct_prices,
  min(sls_price) AS min_price, max(sls_price) AS max_price, count(*) FILTER (WHERE sls_price < 0) AS negative_price_lines
FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL GROUP BY 1""")

ORDER_HEADER_ROLLUP_SQL = _query(["silver_sales"], f"""
SELECT sls_ord_num, min(sls_cust_id) AS cst_id, count(DISTINCT sls_cust_id) AS customers_on_order,
  min(sls_order_dt) AS order_date, count(*) AS lines, count(DISTINCT {_fold('sls_prd_key')}) AS products,
  CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS order_amount
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num""")

POINT_IN_TIME_FACT_SQL = _query(["silver_sales", "silver_products"], f"""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
  s.sls_sales AS sales_amount, s.sls_quantity AS quantity, p.prd_id AS product_id, p.cat_id AS category_id,
  p.prd_cost AS cost
FROM silver_sales s LEFT JOIN silver_products p
  ON {_fold('p.prd_key')} = {_fold('s.sls_prd_key')} AND p.prd_start_dt <= s.sls_order_dt
  AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)""")

KEY_VIOLATIONS_SQL = _query(["silver_demographics", "silver_locations", "product_rows"], """
SELECT * FROM (
  SELECT 'raw_customer_id' AS "check", CAST(cst_id AS VARCHAR) AS key_value, count(*) AS rows FROM crm_cust_info GROUP BY 2
  UNION ALL SELECT 'raw_product_id', CAST(prd_id AS VARCHAR), count(*) FROM crm_prd_info GROUP BY 2
  UNION ALL SELECT 'demographics_cid', cid, count(*) FROM silver_demographics GROUP BY 2
  UNION ALL SELECT 'location_cid', cid, count(*) FROM silver_locations GROUP BY 2
  UNION ALL SELECT 'category_id', id, count(*) FROM erp_px_cat_g1v2 GROUP BY 2
  UNION ALL SELECT 'current_product_number', product_number, count(*) FROM product_rows GROUP BY 2) t
WHERE key_value IS NULL OR rows > 1""")

PRODUCT_VALIDITY_ANOMALIES_SQL = f"""
WITH p AS (
  SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, CAST(prd_start_dt AS DATE) AS start_date,
    CAST(lead(prd_start_dt) OVER (PARTITION BY {_fold('prd_key')} ORDER BY prd_start_dt, prd_id) AS DATE) - 1 AS rebuilt_end,
    count(*) OVER (PARTITION BY {_fold('prd_key')}, CAST(prd_start_dt AS DATE)) AS tied
  FROM crm_prd_info)
SELECT prd_id, prd_key, start_date, 'source_end_before_start' AS issue FROM p WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT prd_id, prd_key, start_date, 'tied_start' FROM p WHERE tied > 1
UNION ALL SELECT prd_id, prd_key, start_date, 'rebuilt_end_before_start' FROM p WHERE rebuilt_end < start_date"""

SALES_REPAIR_AUDIT_SQL = f"""
WITH pairs AS (
  SELECT sls_order_dt AS raw_order, sls_sales AS raw_sales, sls_price AS raw_price,
    {_ORDER_DATE} AS new_order, {_SALES} AS new_sales, {_PRICE} AS new_price
  FROM crm_sales_details)
SELECT 'order_date' AS rule, count(*) FILTER (WHERE raw_order IS NOT NULL AND new_order IS NULL) AS rows_changed,
  count(*) FILTER (WHERE new_order IS NULL) AS rows_null_after FROM pairs
UNION ALL SELECT 'sales', count(*) FILTER (WHERE raw_sales IS DISTINCT FROM new_sales),
  count(*) FILTER (WHERE new_sales IS NULL) FROM pairs
UNION ALL SELECT 'price', count(*) FILTER (WHERE raw_price IS NULL AND new_price IS NOT NULL),
  count(*) FILTER (WHERE new_price IS NULL) FROM pairs"""

GENDER_CONFLICTS_SQL = _query(["silver_customers", "silver_demographics"], f"""
SELECT DISTINCT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON {_fold('d.cid')} = {_fold('c.cst_key')}
WHERE d.gen IN ('Male', 'Female') AND c.cst_gndr != d.gen""")

ERP_ID_CONFLICTS_SQL = _query(["silver_demographics", "silver_locations"], """
SELECT 'demographics' AS source, cid, count(*) AS rows, count(DISTINCT (bdate, gen)) AS variants
FROM silver_demographics WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'locations', cid, count(*), count(DISTINCT (cntry,)) FROM silver_locations WHERE cid IS NOT NULL
GROUP BY cid HAVING count(*) > 1""")

FUTURE_BIRTH_DATES_SQL = """
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid, cid AS raw_cid, bdate
FROM erp_cust_az12 WHERE bdate > DATE '2026-01-01'"""

COUNTRY_VALUE_MAPPING_SQL = """
SELECT cntry AS raw_value,
  CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a' WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
    WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States' ELSE trim(cntry) END AS standard,
  count(*) AS rows
FROM erp_loc_a101 GROUP BY cntry"""

CATEGORY_ORPHANS_SQL = _query(["product_rows"], f"""
SELECT category_id AS id, 'no_category' AS issue, count(*) AS products FROM product_rows
WHERE {_fold('category_id')} NOT IN (SELECT {_fold('id')} FROM erp_px_cat_g1v2 WHERE id IS NOT NULL)
GROUP BY category_id
UNION ALL
SELECT id, 'unused_category', 0 FROM erp_px_cat_g1v2
WHERE {_fold('id')} NOT IN (SELECT {_fold('category_id')} FROM product_rows WHERE category_id IS NOT NULL)""")

SHARED_PRODUCT_NUMBERS_SQL = _query(["product_rows", "silver_sales"], f"""
SELECT g.product_number, g.category_ids, g.current_rows, coalesce(l.sales_lines, 0) AS sales_lines
FROM (SELECT {_fold('product_number')} AS k, min(product_number) AS product_number,
        list_sort(list_distinct(list(category_id))) AS category_ids, count(*) AS current_rows
      FROM product_rows GROUP BY 1 HAVING count(*) > 1) g
LEFT JOIN (SELECT {_fold('sls_prd_key')} AS k, count(*) AS sales_lines FROM silver_sales GROUP BY 1) l USING (k)""")

UNMATCHED_CUSTOMERS_SQL = _query(["silver_customers", "silver_demographics", "silver_locations"], f"""
SELECT * FROM (
  SELECT cst_id, cst_key,
    coalesce({_fold('cst_key')} IN (SELECT {_fold('cid')} FROM silver_demographics WHERE cid IS NOT NULL), false)
      AS has_demographics,
    coalesce({_fold('cst_key')} IN (SELECT {_fold('cid')} FROM silver_locations WHERE cid IS NOT NULL), false)
      AS has_location
  FROM silver_customers) t
WHERE NOT (has_demographics AND has_location)""")

DATE_ORDER_VIOLATIONS_SQL = _query(["silver_sales"], """
SELECT * FROM (
  SELECT sls_ord_num, sls_prd_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    coalesce(sls_ship_dt < sls_order_dt, false) AS ship_before_order,
    coalesce(sls_due_dt < sls_ship_dt, false) AS due_before_ship,
    coalesce(sls_due_dt < sls_order_dt, false) AS due_before_order
  FROM silver_sales) t
WHERE ship_before_order OR due_before_ship OR due_before_order""")

ORPHAN_SALES_SQL = _query(["silver_sales", "silver_customers", "product_rows"], f"""
SELECT * FROM (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt AS order_date,
    NOT coalesce(sls_cust_id IN (SELECT cst_id FROM silver_customers), false) AS missing_customer,
    NOT coalesce({_fold('sls_prd_key')} IN (SELECT {_fold('product_number')} FROM product_rows
      WHERE product_number IS NOT NULL), false) AS missing_product
  FROM silver_sales) t
WHERE missing_customer OR missing_product""")

GENDER_FALLBACK_SQL = _query(["silver_customers", "silver_demographics", "silver_locations"], f"""
, fb_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, c.cst_material_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), nullif(d.gen, 'n/a'), 'n/a') AS gender, d.bdate AS birthdate, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON {_fold('d.cid')} = {_fold('c.cst_key')}
  LEFT JOIN silver_locations l ON {_fold('l.cid')} = {_fold('c.cst_key')})
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
    last_name NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
    country NULLS FIRST) AS BIGINT) AS customer_key, *
FROM fb_rows""")

SILVER_SALES_LENIENT_SQL = SILVER_SALES_SQL


_SALES_FIELDS = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
                 "sls_quantity", "sls_price")
_FIELD_TYPES = ("VARCHAR", "VARCHAR", "BIGINT", "INTEGER", "INTEGER", "INTEGER", "INTEGER", "INTEGER", "INTEGER")


def _landing_field(i: int) -> str:
    part = f"parts[{i + 1}]"
    if _FIELD_TYPES[i] == "VARCHAR":
        return f"CASE WHEN {part} = '' THEN NULL ELSE {part} END AS {_SALES_FIELDS[i]}"
    return (f"CASE WHEN {part} = '' THEN NULL WHEN regexp_full_match({part}, '-?[0-9]+') "
            f"THEN TRY_CAST({part} AS {_FIELD_TYPES[i]}) END AS {_SALES_FIELDS[i]}")


def _landing_ok(i: int) -> str:
    part = f"parts[{i + 1}]"
    return (f"({part} = '' OR (regexp_full_match({part}, '-?[0-9]+') "
            f"AND TRY_CAST({part} AS {_FIELD_TYPES[i]}) IS NOT NULL))")


LANDING_CTE = f"""parsed AS (
  SELECT l.file_name, l.arrived_at, l.line_no, l.line, string_split(regexp_replace(l.line, '\\r$', ''), ',') AS parts
  FROM sales_landing l
  JOIN (SELECT file_name, min(arrived_at) AS first_at FROM sales_landing GROUP BY file_name) f
    ON f.file_name = l.file_name AND f.first_at = l.arrived_at
  WHERE NOT (l.line_no = 1 OR regexp_replace(l.line, '\\r$', '') = '{",".join(_SALES_FIELDS)}'
             OR trim(regexp_replace(l.line, '\\r$', '')) = '')),
checked AS (
  SELECT *, CASE WHEN len(parts) != 9 THEN 'field_count'
    WHEN NOT ({" AND ".join(_landing_ok(i) for i in range(2, 9))}) THEN 'bad_number' END AS reason
  FROM parsed),
accepted AS (
  SELECT file_name, arrived_at, line_no, {", ".join(_landing_field(i) for i in range(9))}
  FROM checked WHERE reason IS NULL)"""

LANDING_INGEST_SQL = f"WITH {LANDING_CTE}\nSELECT * FROM accepted"

LANDING_QUARANTINE_SQL = f"""WITH {LANDING_CTE}
SELECT file_name, arrived_at, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

_FIELDS = ", ".join(_SALES_FIELDS)
MERGED_SALES_CTE = f"""{LANDING_CTE},
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_fold('sls_ord_num')}, {_fold('sls_prd_key')}
      ORDER BY arrived_at DESC, line_no DESC, file_name DESC) AS rn
    FROM accepted WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL) t WHERE rn = 1),
merged AS (
  SELECT {_FIELDS} FROM crm_sales_details t
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {_fold('w.sls_ord_num')} = {_fold('t.sls_ord_num')}
    AND {_fold('w.sls_prd_key')} = {_fold('t.sls_prd_key')})
  UNION ALL SELECT {_FIELDS} FROM winners
  UNION ALL SELECT {_FIELDS} FROM accepted WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL)"""

SALES_UPSERT_SQL = f"WITH {MERGED_SALES_CTE}\nSELECT * FROM merged"


CUSTOMER_HISTORY_CTE = """history AS (
  SELECT cst_id, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date) AS INTEGER) AS version, cst_key,
    trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(rtrim(cst_material_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
      AS cst_material_status,
    CASE upper(rtrim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
    cst_create_date AS valid_from,
    lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
    lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key ASC NULLS FIRST,
          cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_material_status ASC NULLS FIRST,
          cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) t
  WHERE rn = 1)"""

CUSTOMER_HISTORY_SCD2_SQL = f"WITH {CUSTOMER_HISTORY_CTE}\nSELECT * FROM history"

CUSTOMER_SNAPSHOT_AS_OF_SQL = f"""WITH {CUSTOMER_HISTORY_CTE}
SELECT cst_id, version, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, valid_from FROM history
WHERE valid_from <= DATE '2023-06-30' AND (valid_to IS NULL OR DATE '2023-06-30' <= valid_to)"""

_CHANGE_PARTS = "\nUNION ALL ".join(
    f"SELECT cst_id, valid_from AS changed_on, '{c}' AS column_name, prev_{c} AS old_value, {c} AS new_value "
    f"FROM prev WHERE version > 1 AND {c} IS DISTINCT FROM prev_{c}"
    for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"))

CUSTOMER_CHANGE_LOG_SQL = f"""WITH {CUSTOMER_HISTORY_CTE},
prev AS (SELECT *, {", ".join(f"lag({c}) OVER (PARTITION BY cst_id ORDER BY version) AS prev_{c}"
                              for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"))}
  FROM history)
{_CHANGE_PARTS}"""

_SILVER_CTE_OF = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
                  "crm_sales_details": "silver_sales", "erp_cust_az12": "silver_demographics",
                  "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories"}

SILVER_LOAD_SQL = _query(list(_SILVER_CTE_OF.values()), "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {c}" for t, c in _SILVER_CTE_OF.items()))

ITEMSETS_CTE = f"""baskets AS (
  SELECT DISTINCT sls_ord_num AS o, {_fold('sls_prd_key')} AS p FROM silver_sales
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
total AS (SELECT count(DISTINCT sls_ord_num) AS t FROM silver_sales WHERE sls_ord_num IS NOT NULL),
sets AS (
  SELECT [p] AS items, count(*) AS orders FROM baskets GROUP BY p
  UNION ALL SELECT [a.p, b.p], count(*) FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p GROUP BY a.p, b.p
  UNION ALL SELECT [a.p, b.p, c.p], count(*) FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p
    JOIN baskets c ON c.o = a.o AND b.p < c.p GROUP BY a.p, b.p, c.p),
frequent AS (
  SELECT items, CAST(len(items) AS INTEGER) AS size, orders, orders / t AS support FROM sets, total
  WHERE orders >= 0.001 * t)"""

FREQUENT_ITEMSETS_SQL = _query(["silver_sales"], f", {ITEMSETS_CTE}\nSELECT * FROM frequent")

ASSOCIATION_RULES_SQL = _query(["silver_sales"], f""", {ITEMSETS_CTE},
split AS (SELECT f.items, f.orders, y.consequent, list_sort(list_filter(f.items, lambda x: x != y.consequent)) AS antecedent
          FROM frequent f, unnest(f.items) AS y(consequent) WHERE f.size >= 2)
SELECT s.antecedent, s.consequent, s.orders / t AS support, s.orders / x.orders AS confidence,
  (s.orders / x.orders) / (one.orders / t) AS lift
FROM split s JOIN frequent x ON x.items = s.antecedent JOIN frequent one ON one.items = [s.consequent], total
WHERE s.orders / x.orders >= 0.05""")


def _profile_part(table: str, column: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE trim({column}) = '')" if text else "0"
    padded = f"count(*) FILTER (WHERE {column} LIKE ' %' OR {column} LIKE '% ')" if text else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"CAST({padded} AS BIGINT) AS padded, count(DISTINCT {column}) AS distinct_values FROM {table}")


def _column_profile_sql() -> str:
    return "\nUNION ALL ".join(_profile_part(t, f.name, isinstance(f.dataType, T.StringType))
                               for t, schema in RAW_SCHEMAS.items() for f in schema.fields)


# Nulls, blanks, padding and exact distinct values of every raw column.
COLUMN_PROFILE_SQL = _column_profile_sql()

PRODUCT_COST_HISTORY_SQL = _query(["silver_products"], f"""
SELECT s.prd_id, s.prd_key, s.cat_id, v.version, s.prd_start_dt, s.prd_end_dt, s.prd_cost AS cost, v.prev_cost,
  s.prd_cost - v.prev_cost AS cost_change
FROM silver_products s JOIN (
  SELECT prd_id, CAST(row_number() OVER w AS INTEGER) AS version, lag(coalesce(prd_cost, 0)) OVER w AS prev_cost
  FROM crm_prd_info WINDOW w AS (PARTITION BY {_fold('prd_key')} ORDER BY prd_start_dt, prd_id)) v USING (prd_id)""")

def reference_sql() -> dict[str, str]:
    """Reference statements keyed by query name."""
    return {
        "silver_customers": SILVER_CUSTOMERS_SQL,
        "silver_products": SILVER_PRODUCTS_SQL,
        "silver_sales": SILVER_SALES_SQL,
        "silver_sales_lenient": SILVER_SALES_LENIENT_SQL,
        "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
        "silver_locations": SILVER_LOCATIONS_SQL,
        "silver_categories": SILVER_CATEGORIES_SQL,
        "gold_dim_customers": DIM_CUSTOMERS_SQL,
        "gold_dim_products": DIM_PRODUCTS_SQL,
        "gold_fact_sales": FACT_SALES_SQL,
        "gender_fallback": GENDER_FALLBACK_SQL,
        "current_products_by_category": CURRENT_PRODUCTS_BY_CATEGORY_SQL,
        "revenue_by_country_category_year": REVENUE_BY_COUNTRY_CATEGORY_YEAR_SQL,
        "revenue_rollup": REVENUE_ROLLUP_SQL,
        "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
        "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
        "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
        "rfm_segments": RFM_SEGMENTS_SQL,
        "order_fulfillment_times": ORDER_FULFILLMENT_TIMES_SQL,
        "late_shipments": LATE_SHIPMENTS_SQL,
        "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "yoy_category_growth": YOY_CATEGORY_GROWTH_SQL,
        "pareto_customers": PARETO_CUSTOMERS_SQL,
        "sales_by_age_gender": SALES_BY_AGE_GENDER_SQL,
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
        "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS_SQL,
        "running_total_revenue": RUNNING_TOTAL_REVENUE_SQL,
        "category_mix_by_country": CATEGORY_MIX_BY_COUNTRY_SQL,
        "customer_order_gaps": CUSTOMER_ORDER_GAPS_SQL,
        "margin_by_product_line": MARGIN_BY_PRODUCT_LINE_SQL,
        "customer_360": CUSTOMER_360_SQL,
        "product_price_spread": PRODUCT_PRICE_SPREAD_SQL,
        "order_header_rollup": ORDER_HEADER_ROLLUP_SQL,
        "point_in_time_fact": POINT_IN_TIME_FACT_SQL,
        "key_violations": KEY_VIOLATIONS_SQL,
        "product_validity_anomalies": PRODUCT_VALIDITY_ANOMALIES_SQL,
        "sales_repair_audit": SALES_REPAIR_AUDIT_SQL,
        "gender_conflicts": GENDER_CONFLICTS_SQL,
        "erp_id_conflicts": ERP_ID_CONFLICTS_SQL,
        "future_birth_dates": FUTURE_BIRTH_DATES_SQL,
        "country_value_mapping": COUNTRY_VALUE_MAPPING_SQL,
        "category_orphans": CATEGORY_ORPHANS_SQL,
        "shared_product_numbers": SHARED_PRODUCT_NUMBERS_SQL,
        "unmatched_customers": UNMATCHED_CUSTOMERS_SQL,
        "date_order_violations": DATE_ORDER_VIOLATIONS_SQL,
        "orphan_sales": ORPHAN_SALES_SQL,
        "customer_history_scd2": CUSTOMER_HISTORY_SCD2_SQL,
        "customer_snapshot_as_of": CUSTOMER_SNAPSHOT_AS_OF_SQL,
        "customer_change_log": CUSTOMER_CHANGE_LOG_SQL,
        "silver_load": SILVER_LOAD_SQL,
        "frequent_itemsets": FREQUENT_ITEMSETS_SQL,
        "association_rules": ASSOCIATION_RULES_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "product_cost_history": PRODUCT_COST_HISTORY_SQL,
    }
