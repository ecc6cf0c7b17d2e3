"""Sales analytics over the star schema and the cleaned sales table.

Every report is a keyed aggregation with map-side partial aggregation, so a hot customer or
product collapses to one partial row per task before the shuffle. Rankings over all customers use
``dense_keys`` (range partitioning plus offsets) instead of a single-partition window; windows
that remain run over small aggregated tables (days, years, categories) or are partitioned by a
bounded key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import fold, month_start, whole_years_between
from tidewater.operators.joins import checked_broadcast
from tidewater.operators.keys import dense_keys, running_total
from tidewater.plans.gold import Star, build_star, product_rows
from tidewater.plans.silver import clean_all, clean_products, clean_sales
from tidewater.sources.tables import read_raw_tables, read_table


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def with_category(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the category of their product (NULL when unmatched). ``product_id`` is
    unique in the product dimension, so the join keeps the row count."""
    fact = star.fact if fact is None else fact
    cats = checked_broadcast(star.products.select(F.col("product_id").alias("__pid"), "category"))
    return fact.join(cats, fact["product_id"] == cats["__pid"], "left").drop("__pid")


def with_country(star: Star, fact: DataFrame) -> DataFrame:
    """Fact rows with the country of their customer-dimension row (``customer_key`` is unique)."""
    countries = checked_broadcast(star.customers.select(F.col("customer_key").alias("__ck"), "country"))
    return fact.join(countries, fact["customer_key"] == countries["__ck"], "left").drop("__ck")


def current_products_by_category(products: DataFrame) -> DataFrame:
    """Current products and their total cost per category (NULL category included)."""
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("products"),
                                            F.sum("cost").cast("long").alias("total_cost"))


def run_current_products_by_category(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))
    return current_products_by_category(product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def country_category_year(star: Star) -> DataFrame:
    """Fact rows with country, category and order year attached."""
    f = with_country(star, with_category(star))
    return f.withColumn("order_year", F.year("order_date"))


def revenue_by_country_category_year(star: Star) -> DataFrame:
    """Lines, revenue and units per (country, category, order year), NULL groups included."""
    return (country_category_year(star).groupBy("country", "category", "order_year")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").cast("long").alias("revenue"),
                 F.sum("quantity").cast("long").alias("units")))


def run_revenue_by_country_category_year(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_by_country_category_year(build_star(spark, source_dir, as_of))


def revenue_rollup(star: Star) -> DataFrame:
    """Revenue with subtotals by country, then category, then year, and a grand total.

    ``ROLLUP`` computes all four levels in one aggregation; ``grouping_id`` tells a subtotal row
    from a real NULL group.
    """
    f = country_category_year(star)
    agg = (f.rollup("country", "category", "order_year")
           .agg(F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("revenue")))
    level = (F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3))
    return agg.select(level.cast("int").alias("level"), "country", "category", F.col("order_year").cast("int"),
                      "lines", "revenue")


def run_revenue_rollup(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_rollup(build_star(spark, source_dir, as_of))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers"), _sum0("quantity").alias("units"),
                 _sum0("sales_amount").alias("revenue")))


def run_monthly_sales_trend(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return monthly_sales_trend(build_star(spark, source_dir, as_of).fact)


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` best-selling current products per category (ties broken by product id).

    Revenue is aggregated per product first; the ranking window then runs over one row per
    product, partitioned by category, and Spark applies the top-k limit before the shuffle.
    """
    revenue = (star.fact.filter(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(_sum0("sales_amount").alias("revenue")))
    products = star.products.select("product_id", "category", "product_name")
    ranked = revenue.join(products, "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")))
    return ranked.filter(F.col("rank") <= k).select("category", F.col("rank").cast("int"), "product_id",
                                                    "product_name", "revenue")


def run_top_products_by_revenue(spark: SparkSession, source_dir: str, as_of=None, k: int = 10) -> DataFrame:
    return top_products_by_revenue(build_star(spark, source_dir, as_of), k)


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    agg = (fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(F.countDistinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
                _sum0("sales_amount").alias("revenue"), F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order")))
    return agg.withColumn("avg_order_value",
                          F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")))


def run_customer_lifetime_value(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return customer_lifetime_value(build_star(spark, source_dir, as_of).fact)


def ntile_of_rank(rank: F.Column, n: F.Column, groups: int) -> F.Column:
    """``ntile(groups)`` from a dense 1-based rank and the row count: group sizes differ by at most
    one, earlier groups taking the extra rows."""
    base = F.floor(n / groups)
    extra = n % groups
    big = extra * (base + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((rank - 1 - big) / base) + 1).cast("int")


def rfm_segments(fact: DataFrame, as_of_date: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer (5 = most recent, most
    frequent, highest spend). Each score is an ntile over a distributed dense ranking."""
    base = (fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_key")
            .agg(F.datediff(F.lit(as_of_date).cast("date"), F.max("order_date")).alias("recency_days"),
                 F.countDistinct("order_number").alias("frequency"), _sum0("sales_amount").alias("monetary")))
    r = dense_keys(base, [F.col("recency_days").desc(), F.col("customer_key").asc()], "__r")
    n = r.count()
    r = r.withColumn("r_score", ntile_of_rank(F.col("__r"), F.lit(n), 5)).drop("__r")
    f = dense_keys(r, [F.col("frequency").asc(), F.col("customer_key").asc()], "__f")
    f = f.withColumn("f_score", ntile_of_rank(F.col("__f"), F.lit(n), 5)).drop("__f")
    m = dense_keys(f, [F.col("monetary").asc(), F.col("customer_key").asc()], "__m")
    m = m.withColumn("m_score", ntile_of_rank(F.col("__m"), F.lit(n), 5)).drop("__m")
    return m.select("customer_key", F.col("recency_days").cast("int"), "frequency", "monetary",
                    "r_score", "f_score", "m_score")


def run_rfm_segments(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    star = build_star(spark, source_dir, as_of)
    return rfm_segments(star.fact, star.as_of.date().isoformat())


def order_fulfillment_times(star: Star) -> DataFrame:
    f = with_category(star).filter(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    to_ship = F.datediff("shipping_date", "order_date")
    return f.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(to_ship).alias("avg_days_to_ship"),
        F.max(to_ship).cast("int").alias("max_days_to_ship"),
        F.avg(F.datediff("due_date", "order_date")).alias("avg_days_to_due"))


def run_order_fulfillment_times(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return order_fulfillment_times(build_star(spark, source_dir, as_of))


def late_shipments(sales: DataFrame) -> DataFrame:
    s = sales.filter(F.col("sls_order_dt").isNotNull())
    dated = F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
    agg = s.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.when(dated, 1)).alias("lines"),
        F.count(F.when(dated & (F.col("sls_ship_dt") > F.col("sls_due_dt")), 1)).alias("late_lines"))
    return agg.withColumn("late_share", F.when(F.col("lines") > 0, F.col("late_lines") / F.col("lines")))


def _silver_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))


def run_late_shipments(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return late_shipments(_silver_sales(spark, source_dir, as_of))


def _customer_orders(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    per_customer = (_customer_orders(fact).filter(F.col("order_number").isNotNull()).groupBy("customer_key")
                    .agg(F.year(F.min("order_date")).alias("cohort_year"),
                         F.countDistinct("order_number").alias("__orders")))
    agg = per_customer.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("__orders") >= 2, 1)).alias("repeat_customers"))
    return agg.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def run_repeat_purchase_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return repeat_purchase_rate(build_star(spark, source_dir, as_of).fact)


def _first_month(fact: DataFrame) -> DataFrame:
    return (_customer_orders(fact).groupBy("customer_key")
            .agg(month_start(F.min("order_date")).alias("cohort_month")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order month ordering again ``month_offset`` months later."""
    active = _customer_orders(fact).select("customer_key", month_start("order_date").alias("order_month")).distinct()
    first = _first_month(fact)
    joined = active.join(first, "customer_key").withColumn(
        "month_offset", F.months_between("order_month", "cohort_month").cast("int"))
    counts = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "customers", "cohort_size")


def run_cohort_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return cohort_retention(build_star(spark, source_dir, as_of).fact)


def yoy_category_growth(star: Star) -> DataFrame:
    yearly = (with_category(star).filter(F.col("order_date").isNotNull())
              .groupBy("category", F.year("order_date").alias("order_year"))
              .agg(_sum0("sales_amount").alias("revenue")))
    prev = yearly.select(F.col("category").alias("__c"), (F.col("order_year") + 1).alias("__y"),
                         F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, yearly["category"].eqNullSafe(prev["__c"]) & (yearly["order_year"] == prev["__y"]),
                         "left")
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("category", F.col("order_year").cast("int"), "revenue", "prev_revenue",
                         growth.cast("double").alias("growth"))


def run_yoy_category_growth(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return yoy_category_growth(build_star(spark, source_dir, as_of))


def pareto_customers(fact: DataFrame, share: float = 0.8) -> DataFrame:
    """Top customers that together bring the first ``share`` of revenue.

    Customers are ranked with ``dense_keys`` and their cumulative revenue comes from a blocked
    prefix sum, so no step holds all customers in one task.
    """
    per_customer = (fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
                    .agg(_sum0("sales_amount").alias("revenue")))
    ranked = dense_keys(per_customer, [F.col("revenue").desc(), F.col("customer_key").asc()], "rank")
    total = ranked.agg(F.sum("revenue")).first()[0] or 0
    cum = running_total(ranked, "rank", "revenue", "__cum")
    out = cum.filter((F.col("__cum") - F.col("revenue")) < F.lit(share) * F.lit(total))
    return out.select("customer_key", "rank", "revenue",
                      (F.col("__cum") / F.lit(total) if total else F.lit(None)).cast("double").alias("cum_share"))


def run_pareto_customers(spark: SparkSession, source_dir: str, as_of=None, share: float = 0.8) -> DataFrame:
    return pareto_customers(build_star(spark, source_dir, as_of).fact, share)


AGE_BANDS = ((25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64"))


def age_band(age: F.Column) -> F.Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65_plus"))


def sales_by_age_gender(star: Star) -> DataFrame:
    as_of_date = F.lit(star.as_of.date().isoformat()).cast("date")
    people = checked_broadcast(star.customers.select(F.col("customer_key").alias("__ck"), "birthdate", "gender"))
    f = star.fact.filter(F.col("customer_key").isNotNull())
    joined = f.join(people, f["customer_key"] == people["__ck"])
    banded = joined.withColumn("age_band", age_band(whole_years_between("birthdate", as_of_date)))
    return banded.groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_key").alias("customers"),
        _sum0("sales_amount").alias("revenue"))


def run_sales_by_age_gender(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return sales_by_age_gender(build_star(spark, source_dir, as_of))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    orders = (sales.filter(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num")
              .agg(F.countDistinct(fold("sls_prd_key")).cast("int").alias("basket_size"),
                   _sum0("sls_sales").alias("__amount")))
    return orders.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"),
                                             F.avg("__amount").alias("avg_order_amount"))


def run_basket_size_distribution(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return basket_size_distribution(_silver_sales(spark, source_dir, as_of))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    lines = _customer_orders(fact).withColumn("order_month", month_start("order_date"))
    tagged = lines.join(_first_month(fact), "customer_key").withColumn("__new", F.col("order_month") == F.col("cohort_month"))
    return tagged.groupBy("order_month").agg(
        F.countDistinct(F.when(F.col("__new"), F.col("customer_key"))).alias("new_customers"),
        F.countDistinct(F.when(~F.col("__new"), F.col("customer_key"))).alias("returning_customers"),
        _sum0(F.when(F.col("__new"), F.col("sales_amount"))).alias("new_revenue"),
        _sum0(F.when(~F.col("__new"), F.col("sales_amount"))).alias("returning_revenue"))


def run_new_vs_returning_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return new_vs_returning_customers(build_star(spark, source_dir, as_of).fact)


def running_total_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue with year-to-date and all-time running totals.

    The year-to-date window is partitioned by year; the all-time total adds the totals of earlier
    years, a table with one row per year.
    """
    daily = (fact.filter(F.col("order_date").isNotNull()).groupBy("order_date")
             .agg(_sum0("sales_amount").alias("revenue")).withColumn("__year", F.year("order_date")))
    ytd = daily.withColumn("ytd_revenue", F.sum("revenue").over(
        Window.partitionBy("__year").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)))
    yearly = daily.groupBy("__year").agg(F.sum("revenue").alias("__ytotal"))
    before = yearly.select("__year", F.coalesce(F.sum("__ytotal").over(
        Window.orderBy("__year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__prior"))
    return ytd.join(F.broadcast(before), "__year").select(
        "order_date", "revenue", (F.col("__prior") + F.col("ytd_revenue")).cast("long").alias("running_revenue"),
        F.col("ytd_revenue").cast("long"))


def run_running_total_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return running_total_revenue(build_star(spark, source_dir, as_of).fact)


def category_mix_by_country(star: Star) -> DataFrame:
    mix = (with_country(star, with_category(star)).groupBy("country", "category")
           .agg(_sum0("sales_amount").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("country"))
    return mix.withColumn("share", F.when(total != 0, F.col("revenue") / total).cast("double"))


def run_category_mix_by_country(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return category_mix_by_country(build_star(spark, source_dir, as_of))


def customer_order_gaps(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Gaps in days between a customer's consecutive distinct order dates.

    Lines are first reduced to distinct (customer, date) pairs, so even the busiest account holds
    at most one row per calendar day in its window partition.
    """
    known = customers.select(F.col("cst_id").alias("sls_cust_id"))
    # Distinct (customer, day) pairs first: the busiest account shrinks to one row per day before
    # the semi-join with the customer list.
    days = (sales.filter(F.col("sls_order_dt").isNotNull()).select("sls_cust_id", "sls_order_dt").distinct()
            .join(known, "sls_cust_id", "left_semi"))
    w = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    gaps = days.withColumn("__gap", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(w))).filter(
        F.col("__gap").isNotNull())
    return gaps.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("__gap").alias("avg_gap_days"),
        F.max("__gap").cast("int").alias("max_gap_days"))


def run_customer_order_gaps(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))
    return customer_order_gaps(s["crm_sales_details"], s["crm_cust_info"])


def margin_by_product_line(star: Star) -> DataFrame:
    products = checked_broadcast(star.products.select(F.col("product_id").alias("__pid"), "product_line", "cost"))
    f = star.fact.filter(F.col("product_id").isNotNull())
    joined = f.join(products, f["product_id"] == products["__pid"])
    cogs = F.when(F.col("quantity").isNotNull(), F.col("quantity").cast("long") * F.col("cost"))
    agg = joined.groupBy("product_line").agg(F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("revenue"),
                                             _sum0(cogs).alias("cost_of_goods"))
    return agg.withColumn("margin", F.col("revenue") - F.col("cost_of_goods"))


def run_margin_by_product_line(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return margin_by_product_line(build_star(spark, source_dir, as_of))


def customer_360(star: Star) -> DataFrame:
    totals = (star.fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
              .agg(F.countDistinct("order_number").alias("orders"), _sum0("sales_amount").alias("revenue"),
                   F.max("order_date").alias("last_order")))
    joined = star.customers.join(totals, "customer_key", "left")
    return joined.select(*star.customers.columns, F.coalesce("orders", F.lit(0)).alias("orders"),
                         F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"), "last_order")


def run_customer_360(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return customer_360(build_star(spark, source_dir, as_of))


def product_price_spread(sales: DataFrame) -> DataFrame:
    s = sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull())
    return s.groupBy(fold("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("sls_price").alias("distinct_prices"),
        F.min("sls_price").alias("min_price"), F.max("sls_price").alias("max_price"),
        F.count(F.when(F.col("sls_price") < 0, 1)).alias("negative_price_lines"))


def run_product_price_spread(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return product_price_spread(_silver_sales(spark, source_dir, as_of))


def order_header_rollup(sales: DataFrame) -> DataFrame:
    s = sales.filter(F.col("sls_ord_num").isNotNull())
    return s.groupBy("sls_ord_num").agg(
        F.min("sls_cust_id").alias("cst_id"), F.countDistinct("sls_cust_id").alias("customers_on_order"),
        F.min("sls_order_dt").alias("order_date"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct(fold("sls_prd_key")).alias("products"), _sum0("sls_quantity").alias("units"),
        _sum0("sls_sales").alias("order_amount"))


def run_order_header_rollup(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return order_header_rollup(_silver_sales(spark, source_dir, as_of))


def with_valid_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned sales line with the columns of the product versions valid on its order date, NULL without one.

    An equi-join on the folded product number plus a date-range condition: every line meets only
    the few versions of its own product, never a cross product.
    """
    versions = products.select(fold("prd_key").alias("__vk"), "prd_start_dt", "prd_end_dt", "prd_id", "cat_id",
                               "prd_cost")
    s = sales.withColumn("__sk", fold("sls_prd_key"))
    cond = ((s["__sk"] == versions["__vk"]) & (versions["prd_start_dt"] <= s["sls_order_dt"])
            & (versions["prd_end_dt"].isNull() | (versions["prd_end_dt"] >= s["sls_order_dt"])))
    return s.join(checked_broadcast(versions), cond, "left")


def point_in_time_fact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date (not the current one)."""
    joined = with_valid_versions(sales, products)
    return joined.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
                         F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
                         F.col("sls_quantity").alias("quantity"), F.col("prd_id").alias("product_id"),
                         F.col("cat_id").alias("category_id"), F.col("prd_cost").alias("cost"))


def run_point_in_time_fact(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))
    return point_in_time_fact(s["crm_sales_details"], s["crm_prd_info"])


def product_version_price_drift(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose unit price differs from the cost of a product version valid on the order date."""
    drifted = with_valid_versions(sales, products).filter(F.col("sls_price") != F.col("prd_cost"))
    return drifted.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
                          F.col("sls_order_dt").alias("order_date"), F.col("sls_quantity").alias("quantity"),
                          F.col("sls_price").alias("price"), F.col("prd_id").alias("product_id"), F.col("prd_cost").alias("cost"),
                          (F.col("sls_price").cast("long") - F.col("prd_cost")).alias("price_drift"))


def run_product_version_price_drift(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))
    return product_version_price_drift(s["crm_sales_details"], s["crm_prd_info"])


def product_cost_history(raw_products: DataFrame, as_of) -> DataFrame:
    """Cost per product version with the previous version's cost and the change.

    Versions of a product share the full raw key (folded) and are ordered by raw start time then
    id, as in the cleaned product table; the window is partitioned by that key, so a partition
    holds one product's few versions.
    """
    w = Window.partitionBy(fold("prd_key")).orderBy("prd_start_dt", "prd_id")
    cost = F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int")
    versions = raw_products.select(F.col("prd_id").alias("__id"), F.row_number().over(w).cast("int").alias("version"),
                                   F.lag(cost).over(w).alias("prev_cost"))
    cleaned = clean_products(raw_products, as_of)
    joined = cleaned.join(versions, cleaned["prd_id"] == versions["__id"])
    return joined.select("prd_id", "prd_key", "cat_id", "version", "prd_start_dt", "prd_end_dt",
                         F.col("prd_cost").alias("cost"), "prev_cost",
                         (F.col("prd_cost") - F.col("prev_cost")).cast("int").alias("cost_change"))


def run_product_cost_history(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return product_cost_history(read_table(spark, source_dir, "crm_prd_info"), resolve_as_of(spark, as_of))
