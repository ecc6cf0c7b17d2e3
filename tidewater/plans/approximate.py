"""Approximate and sampled answers with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``: both are mergeable partial aggregates, so
memory per group is bounded whatever the data size. Heavy hitters are counted exactly with a
partial aggregation, which is cheaper than a sketch when products number in the millions and
always within any stated error. Sampling hashes a stable line identity with the seed, so the
same seed and input keep the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import fold, month_start
from tidewater.operators.joins import checked_broadcast
from tidewater.plans.gold import build_star, fact_sales
from tidewater.plans.silver import clean_sales
from tidewater.schemas import RAW_SCHEMAS
from tidewater.sources.tables import read_table


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and estimated distinct customers per order month (relative standard
    deviation ``rsd``; 0.01 keeps every month well inside a 5% error)."""
    f = fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    return f.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("est_customers"))


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return approx_distinct_customers_by_month(build_star(spark, source_dir, as_of).fact)


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per order year; rank error at
    most n / ``accuracy`` (0.0001 n by default)."""
    orders = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull())
              .groupBy("sls_ord_num")
              .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("value"),
                   F.year(F.min("sls_order_dt")).alias("order_year")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("order_year").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return agg.select("order_year", "orders", *[F.col("__q")[i].cast("long").alias(n)
                                                for i, n in enumerate(("p50", "p90", "p99"))])


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    sales = clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))
    return approx_order_value_quantiles(sales)


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the lines that carry a product number, with their line
    counts (counted exactly, so well within the allowed error)."""
    lines = sales.filter(F.col("sls_prd_key").isNotNull()).select(fold("sls_prd_key").alias("product_number"))
    counts = lines.groupBy("product_number").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.filter(F.col("est_lines") >= F.lit(share * total))


def run_approx_top_products(spark: SparkSession, source_dir: str, as_of=None, share: float = 0.01) -> DataFrame:
    sales = clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))
    return approx_top_products(sales, share)


def uniform_from_hash(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) derived from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(fact: DataFrame, categories: DataFrame, fraction: float, seed: int, line_id: str) -> DataFrame:
    """Keep each fact row with probability ``fraction``, independently, with its category.

    Every row gets its own hash-based draw from the seed, its source line id and its dimension
    keys, so rows multiplied by a join draw separately and every stratum keeps the same expected
    fraction. No stratum is collected or counted on the driver.
    """
    f = fact.join(categories, fact["product_id"] == categories["__pid"], "left")
    u = uniform_from_hash(seed, F.col(line_id), F.col("product_id"), F.col("customer_key"))
    return f.filter(u < fraction).select("category", "order_number", "product_id", "customer_key", "order_date",
                                         "sales_amount", "quantity", "price")


def run_stratified_sales_sample(spark: SparkSession, source_dir: str, as_of=None, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    star = build_star(spark, source_dir, as_of)
    path = f"{source_dir.rstrip('/')}/crm_sales_details.parquet"
    # A line is known by its file and its place in it, however the scan is split.
    raw = (spark.read.schema(RAW_SCHEMAS["crm_sales_details"]).parquet(path)
           .withColumn("__line", F.struct("_metadata.file_name", "_metadata.row_index")))
    sales = clean_sales(raw, star.as_of, extra=("__line",))
    fact = fact_sales(sales, star.customers, star.products, extra=("__line",))
    cats = checked_broadcast(star.products.select(F.col("product_id").alias("__pid"), "category"))
    return stratified_sample(fact, cats, fraction, seed, "__line")
