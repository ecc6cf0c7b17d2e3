"""The star schema (gold): customer and product dimensions and the sales fact.

Dimensions are numbered with a dense surrogate key computed without a global single-partition
window (``operators.keys.dense_keys``), which also materialises them once in the checkpoint
folder. The fact is built from the same materialised dimensions, so fact and dimensions come from
one snapshot of the cleaned tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import resolve_as_of, scratch_path
from tidewater.functions import prefer_source
from tidewater.operators.history import current_rows
from tidewater.operators.relational import (enrich_entity, lookup_reference, resolve_dimension_keys, select_rename,
                                            surrogate_key)
from tidewater.plans.silver import clean_all, clean_sales
from tidewater.schemas import DIM_CUSTOMERS_COLUMNS, RAW_TABLES
from tidewater.sources.layers import publish_layer, publish_table, read_published
from tidewater.sources.tables import read_raw_tables


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  gender_missing: Sequence[str] = ()) -> DataFrame:
    """Customer dimension rows without the surrogate key: cleaned CRM customers with ERP birth
    date and country.

    Customers match every demographics and location row whose ``cid`` equals ``cst_key``
    ignoring case and trailing spaces; repeated ERP ids multiply rows. Gender is the CRM gender,
    then the ERP gender, then ``n/a``, skipping values listed in ``gender_missing`` (empty by
    default, so an ``n/a`` CRM gender wins). Both joins shuffle on the folded key: every side
    grows with the customer count, so none is broadcast.
    """
    enriched = enrich_entity(customers, "cst_key", [(demographics, "cid", ["bdate", "gen"]),
                                                    (locations, "cid", ["cntry"])])
    return select_rename(enriched, {
        "customer_id": "cst_id", "customer_number": "cst_key", "first_name": "cst_firstname",
        "last_name": "cst_lastname", "marital_status": "cst_material_status",
        "gender": prefer_source("cst_gndr", "gen", missing=gender_missing), "birthdate": "bdate",
        "country": "cntry"})


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  gender_missing: Sequence[str] = ()) -> DataFrame:
    """Customer dimension: ``customer_rows`` numbered 1..N by customer id, then every other
    column (ascending, NULLs first)."""
    rows = customer_rows(customers, demographics, locations, gender_missing)
    return surrogate_key(rows, list(DIM_CUSTOMERS_COLUMNS[1:]), "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current-product dimension rows without the surrogate key: open versions with category
    attributes (NULL when the category id is not listed).

    The current-version filter runs first; the category list is broadcast after a row-count
    check.
    """
    joined = lookup_reference(current_rows(products, "prd_end_dt"), categories, "cat_id", "id",
                              ["cat", "subcat", "maintenance"])
    return select_rename(joined, {
        "product_id": "prd_id", "product_number": "prd_key", "product_name": "prd_nm", "category_id": "cat_id",
        "category": "cat", "subcategory": "subcat", "maintenance": "maintenance", "cost": "prd_cost",
        "product_line": "prd_line", "start_date": "prd_start_dt"})


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current-product dimension: ``product_rows`` numbered by start date then product id."""
    return surrogate_key(product_rows(products, categories), ["start_date", "product_id"], "product_key")


def fact_sales(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
               extra: Sequence[str] = ()) -> DataFrame:
    """Sales fact: each cleaned line with its customer's surrogate key and the current product's
    id. Unmatched lines keep NULL keys; several matches multiply the line.

    Only two columns of each dimension take part. Each projection is broadcast when its row count
    is under the limit; otherwise the joins shuffle and AQE splits skewed keys (one product number
    can sit on a tenth of all lines).
    """
    joined = resolve_dimension_keys(sales, [
        (customers_dim, "sls_cust_id", "customer_id", ["customer_key"], False),
        (products_dim, "sls_prd_key", "product_number", ["product_id"], True)],
        spread_by=("sls_ord_num", "sls_prd_key", "sls_quantity"))
    return select_rename(joined, {
        "order_number": "sls_ord_num", "product_id": "product_id", "customer_key": "customer_key",
        "order_date": "sls_order_dt", "shipping_date": "sls_ship_dt", "due_date": "sls_due_dt",
        "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price", **{c: c for c in extra}})


@dataclass
class Star:
    """One snapshot of the warehouse: cleaned tables, dimensions and fact."""

    silver: dict[str, DataFrame]
    customers: DataFrame
    products: DataFrame
    fact: DataFrame
    as_of: _dt.datetime


def build_star(spark: SparkSession, source_dir: str, as_of=None, sales_on_error: str = "raise",
               raw: dict[str, DataFrame] | None = None) -> Star:
    """Clean the raw extracts in ``source_dir`` (or the given ``raw`` frames) and build the star."""
    stamp = resolve_as_of(spark, as_of)
    raw = raw or read_raw_tables(spark, source_dir)
    silver = clean_all(raw, stamp)
    if sales_on_error != "raise":
        silver["crm_sales_details"] = clean_sales(raw["crm_sales_details"], stamp, on_error=sales_on_error)
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], customers, products)
    return Star(silver, customers, products, fact, stamp)


def stored_star(spark: SparkSession, warehouse: str, as_of=None) -> Star:
    """The star schema and cleaned tables last published in ``warehouse``, for reports that needn't rebuild them."""
    silver = {t: read_published(spark, warehouse, "silver", t) for t in RAW_TABLES}
    customers, products, fact = (read_published(spark, warehouse, "gold", t) for t in ("dim_customers", "dim_products", "fact_sales"))
    return Star(silver, customers, products, fact, resolve_as_of(spark, as_of))


def run_gold_dim_customers(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The customer dimension, published in ``warehouse``."""
    s = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))
    return publish_table(dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]), "gold", "dim_customers", warehouse)


def run_gender_fallback(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customer dimension with the ERP gender used when the CRM gender is unknown (the opt-in fix)."""
    stamp = resolve_as_of(spark, as_of)
    s = clean_all(read_raw_tables(spark, source_dir), stamp)
    return dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], gender_missing=("n/a",))


def run_gold_dim_products(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The current-product dimension, published in ``warehouse``."""
    s = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))
    return publish_table(dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), "gold", "dim_products", warehouse)


def run_gold_fact_sales(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The sales fact, published in ``warehouse`` in one load with the dimensions it refers to."""
    star = build_star(spark, source_dir, as_of)
    root = warehouse or scratch_path(spark, "warehouse")
    load_id, _ = publish_layer(spark, root, "gold", {"dim_customers": star.customers, "dim_products": star.products, "fact_sales": star.fact})
    return read_published(spark, root, "gold", "fact_sales", load_id)
