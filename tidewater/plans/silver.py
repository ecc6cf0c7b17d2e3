"""The cleaned (silver) layer: one transform per raw extract.

Each ``clean_*`` function is a pure DataFrame transform of a raw table; the ``run_*`` functions read
the raw table from a folder of Parquet extracts and apply it. Only the customer and product
transforms shuffle (once each, for their keyed windows); sales, demographics, locations and
categories are single ``select`` projections that stream through one stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import (COUNTRY_SYNONYMS, GENDER_CODES, MARITAL_CODES, PRODUCT_LINE_CODES, decode_codes,
                                 decode_normalized, derive_price, expand_codes, fill_default, fold, int_date,
                                 merge_synonyms, null_after, reconcile_amount, split_category_key, strip_char,
                                 strip_prefix, trim_spaces)
from tidewater.operators.history import close_validity, latest_per_key
from tidewater.operators.relational import drop_null_keys
from tidewater.sources.layers import publish_table
from tidewater.sources.tables import read_table


def stamp_load_time(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Add ``dwh_create_date``, the run timestamp, to every row (a wall-clock value, the same in
    every session time zone)."""
    return df.withColumn("dwh_create_date", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))


def clean_customers(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per customer id: the newest record (NULL dates lose; ties go to the smallest
    remaining columns, NULLs first), names trimmed, marital status and gender spelled out."""
    keyed = drop_null_keys(raw, ["cst_id"])
    latest = latest_per_key(keyed, ["cst_id"], "cst_create_date",
                            tiebreak=["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"])
    out = latest.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_material_status", MARITAL_CODES).alias("cst_material_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date")
    return stamp_load_time(out, as_of)


def clean_products(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every product version: category id split from the key, line decoded, missing cost 0, and
    validity rebuilt from start dates. The window runs on the *full* raw key (folded) before the
    split, ordered by raw start timestamp then ``prd_id``; the raw end dates are ignored."""
    with_end = close_validity(raw.withColumn("__key", fold("prd_key")), ["__key"], "prd_start_dt", "__end",
                              tiebreak=["prd_id"])
    cat_id, number = split_category_key("prd_key")
    out = with_end.select(
        "prd_id",
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).cast("int").alias("prd_cost"),
        decode_normalized("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"))
    return stamp_load_time(out, as_of)


def clean_sales(raw: DataFrame, as_of: _dt.datetime, on_error: str = "raise", extra: tuple[str, ...] = ()) -> DataFrame:
    """Every sales line, none dropped: integer dates parsed, amount and price repaired from the
    raw columns in a single projection.

    Order dates shorter than eight characters become NULL; any other value that is not a real
    ``yyyyMMdd`` date fails the job, or becomes NULL with ``on_error="null"``. Columns named in
    ``extra`` (a line identity, say) are carried through unchanged.
    """
    out = raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        int_date("sls_order_dt", on_error=on_error, min_length=8).alias("sls_order_dt"),
        int_date("sls_ship_dt", on_error=on_error).alias("sls_ship_dt"),
        int_date("sls_due_dt", on_error=on_error).alias("sls_due_dt"),
        reconcile_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derive_price("sls_price", "sls_sales", "sls_quantity").alias("sls_price"),
        *extra)
    return stamp_load_time(out, as_of)


def clean_demographics(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Joinable customer number (one leading NAS removed), future birth dates blanked, gender
    spelled out; other gender values kept exactly as given."""
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of.date().isoformat()).alias("bdate"),
        expand_codes("gen", GENDER_CODES).alias("gen"))
    return stamp_load_time(out, as_of)


def clean_locations(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Hyphens removed from customer numbers; country codes and synonyms standardised."""
    out = raw.select(strip_char("cid", "-").alias("cid"), merge_synonyms("cntry", COUNTRY_SYNONYMS).alias("cntry"))
    return stamp_load_time(out, as_of)


def clean_categories(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Unchanged copy of the category list."""
    return stamp_load_time(raw.select("id", "cat", "subcat", "maintenance"), as_of)


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def clean_all(raw: dict[str, DataFrame], as_of: _dt.datetime) -> dict[str, DataFrame]:
    """The six cleaned tables, under their raw names, all stamped with one ``as_of``."""
    return {name: CLEANERS[name](raw[name], as_of) for name in CLEANERS}


def _run(name: str, spark: SparkSession, source_dir: str, as_of, warehouse: str | None) -> DataFrame:
    """Clean one raw table, publish it in the cleaned layer of ``warehouse`` and return the stored rows."""
    cleaned = CLEANERS[name](read_table(spark, source_dir, name), resolve_as_of(spark, as_of))
    return publish_table(cleaned, "silver", name, warehouse)


def run_silver_customers(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return _run("crm_cust_info", spark, source_dir, as_of, warehouse)


def run_silver_products(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return _run("crm_prd_info", spark, source_dir, as_of, warehouse)


def run_silver_sales(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return _run("crm_sales_details", spark, source_dir, as_of, warehouse)


def run_silver_sales_lenient(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Cleaned sales where an invalid date becomes NULL instead of failing the load."""
    cleaned = clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of), on_error="null")
    return publish_table(cleaned, "silver", "crm_sales_details", warehouse)


def run_silver_demographics(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return _run("erp_cust_az12", spark, source_dir, as_of, warehouse)


def run_silver_locations(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return _run("erp_loc_a101", spark, source_dir, as_of, warehouse)


def run_silver_categories(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return _run("erp_px_cat_g1v2", spark, source_dir, as_of, warehouse)
