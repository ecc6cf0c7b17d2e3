"""Data-quality reports: key checks, profiles, orphans, conflicts and repair audits.

All checks are keyed aggregations or semi/anti joins over whole tables. Where a report matches
against a set of keys (customers, current products), the key set is reduced to distinct folded
keys first so repeated keys cannot multiply rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.config import resolve_as_of
from tidewater.functions import (COUNTRY_SYNONYMS, derive_price, fold, int_date, merge_synonyms, reconcile_amount,
                                 strip_prefix)
from tidewater.operators.history import close_validity
from tidewater.operators.joins import checked_broadcast
from tidewater.plans.gold import product_rows
from tidewater.plans.silver import clean_all, clean_sales
from tidewater.schemas import RAW_SCHEMAS
from tidewater.sources.tables import read_raw_tables, read_table


def _silver(spark: SparkSession, source_dir: str, as_of=None) -> dict[str, DataFrame]:
    return clean_all(read_raw_tables(spark, source_dir), resolve_as_of(spark, as_of))


def key_counts(df: DataFrame, check: str, key: F.Column) -> DataFrame:
    """Keys that are NULL or occur on more than one row, with their row counts."""
    counted = df.groupBy(key.cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(check).alias("check"), "key_value", "rows")


def key_violations(raw: dict[str, DataFrame], silver: dict[str, DataFrame], current_products: DataFrame) -> DataFrame:
    """Missing or repeated business keys across the warehouse's key columns (exact comparison)."""
    checks = [
        key_counts(raw["crm_cust_info"], "raw_customer_id", F.col("cst_id")),
        key_counts(raw["crm_prd_info"], "raw_product_id", F.col("prd_id")),
        key_counts(silver["erp_cust_az12"], "demographics_cid", F.col("cid")),
        key_counts(silver["erp_loc_a101"], "location_cid", F.col("cid")),
        key_counts(raw["erp_px_cat_g1v2"], "category_id", F.col("id")),
        key_counts(current_products, "current_product_number", F.col("product_number")),
    ]
    return reduce(DataFrame.unionByName, checks)


def run_key_violations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    silver = clean_all(raw, resolve_as_of(spark, as_of))
    return key_violations(raw, silver, product_rows(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))


def _issue_rows(df: DataFrame, id_cols: list[str], flags: dict[str, F.Column]) -> DataFrame:
    """One row per input row and true flag, naming the flag in ``issue``."""
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])
    return (df.select(*id_cols, F.explode(F.array_compact(issues)).alias("issue")))


def product_validity_anomalies(raw_products: DataFrame) -> DataFrame:
    """Versions whose source end precedes the start, that tie on a start day with another version
    of the same key, or whose rebuilt end precedes the start."""
    p = raw_products.withColumn("__key", fold("prd_key")).withColumn("start_date", F.col("prd_start_dt").cast("date"))
    p = close_validity(p, ["__key"], "prd_start_dt", "__rebuilt_end", tiebreak=["prd_id"])
    p = p.withColumn("__tied", F.count(F.lit(1)).over(Window.partitionBy("__key", "start_date")))
    flags = {
        "source_end_before_start": F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)),
        "tied_start": F.col("__tied") > 1,
        "rebuilt_end_before_start": F.coalesce(F.col("__rebuilt_end") < F.col("start_date"), F.lit(False)),
    }
    return _issue_rows(p, ["prd_id", "prd_key", "start_date"], flags)


def run_product_validity_anomalies(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return product_validity_anomalies(read_table(spark, source_dir, "crm_prd_info"))


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """How many lines each sales repair changed or left empty, from one pass over the raw and
    cleaned columns side by side (the same expressions the cleaned table uses)."""
    both = raw_sales.select(
        F.col("sls_order_dt").alias("raw_order"), F.col("sls_sales").alias("raw_sales"),
        F.col("sls_price").alias("raw_price"),
        int_date("sls_order_dt", min_length=8).alias("new_order"),
        reconcile_amount("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        derive_price("sls_price", "sls_sales", "sls_quantity").alias("new_price"))
    agg = both.agg(
        F.count(F.when(F.col("raw_order").isNotNull() & F.col("new_order").isNull(), 1)).alias("order_date_changed"),
        F.count(F.when(F.col("new_order").isNull(), 1)).alias("order_date_null"),
        F.count(F.when(~F.col("raw_sales").eqNullSafe(F.col("new_sales")), 1)).alias("sales_changed"),
        F.count(F.when(F.col("new_sales").isNull(), 1)).alias("sales_null"),
        F.count(F.when(F.col("raw_price").isNull() & F.col("new_price").isNotNull(), 1)).alias("price_changed"),
        F.count(F.when(F.col("new_price").isNull(), 1)).alias("price_null"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_changed").alias("rows_changed"),
                      F.col(f"{rule}_null").alias("rows_null_after")) for rule in ("order_date", "sales", "price")]
    return agg.select(F.explode(F.array(*rules)).alias("r")).select("r.*")


def run_sales_repair_audit(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return sales_repair_audit(read_table(spark, source_dir, "crm_sales_details"))


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose CRM gender differs from a definite (Male or Female) ERP gender."""
    d = demographics.filter(F.col("gen").isin("Male", "Female")).select(fold("cid").alias("__dk"), "gen")
    c = customers.select("cst_id", "cst_key", "cst_gndr", fold("cst_key").alias("__ck"))
    joined = c.join(d, c["__ck"] == d["__dk"]).filter(F.col("cst_gndr") != F.col("gen"))
    return joined.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"),
                         F.col("gen").alias("erp_gender")).distinct()


def run_gender_conflicts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, source_dir, as_of)
    return gender_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def erp_id_conflicts(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned ERP ids occurring more than once, with the number of distinct value combinations."""
    def repeats(df: DataFrame, source: str, value_cols: list[str]) -> DataFrame:
        agg = (df.filter(F.col("cid").isNotNull()).groupBy("cid")
               .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*value_cols)).alias("variants")))
        return agg.filter(F.col("rows") > 1).select(F.lit(source).alias("source"), "cid", "rows", "variants")
    return repeats(demographics, "demographics", ["bdate", "gen"]).unionByName(
        repeats(locations, "locations", ["cntry"]))


def run_erp_id_conflicts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, source_dir, as_of)
    return erp_id_conflicts(s["erp_cust_az12"], s["erp_loc_a101"])


def future_birth_dates(raw_demographics: DataFrame, as_of_date: str) -> DataFrame:
    future = raw_demographics.filter(F.col("bdate") > F.lit(as_of_date).cast("date"))
    return future.select(strip_prefix("cid", "NAS").alias("cid"), F.col("cid").alias("raw_cid"), "bdate")


def run_future_birth_dates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return future_birth_dates(read_table(spark, source_dir, "erp_cust_az12"),
                              resolve_as_of(spark, as_of).date().isoformat())


PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("nulls", T.LongType()), T.StructField("blanks", T.LongType()),
    T.StructField("padded", T.LongType()), T.StructField("distinct_values", T.LongType())])


def profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    """Nulls, blanks, padding and exact distinct values of one column.

    Values are first counted per distinct value (partial aggregation on the map side), then the
    per-value counts are summed, so each column costs one scan of that column and one shuffle of
    its distinct values.
    """
    is_text = isinstance(df.schema[column].dataType, T.StringType)
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    v = F.col("v")
    blank = (F.trim(v) == "") if is_text else F.lit(False)
    padded = (v.startswith(" ") | v.endswith(" ")) if is_text else F.lit(False)
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).alias("padded"),
        F.count(v).alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "blanks",
             "padded", "distinct_values")


def column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [profile_column(raw[t], t, f.name) for t in RAW_SCHEMAS for f in RAW_SCHEMAS[t].fields]
    return reduce(DataFrame.unionByName, parts)


def run_column_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return column_profile(read_raw_tables(spark, source_dir))


def country_value_mapping(raw_locations: DataFrame) -> DataFrame:
    return raw_locations.groupBy(F.col("cntry").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_value", merge_synonyms("raw_value", COUNTRY_SYNONYMS).alias("standard"), "rows")


def run_country_value_mapping(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return country_value_mapping(read_table(spark, source_dir, "erp_loc_a101"))


def category_orphans(current_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of current products missing from the list, and listed ids no product uses."""
    used = current_products.groupBy("category_id").agg(F.count(F.lit(1)).alias("products")).withColumn(
        "__k", fold("category_id"))
    listed = categories.select("id", fold("id").alias("__k"))
    missing = used.join(listed.select("__k").distinct(), "__k", "left_anti").select(
        F.col("category_id").alias("id"), F.lit("no_category").alias("issue"), "products")
    unused = listed.join(used.select("__k").distinct(), "__k", "left_anti").select(
        "id", F.lit("unused_category").alias("issue"), F.lit(0).cast("long").alias("products"))
    return missing.unionByName(unused)


def run_category_orphans(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, source_dir, as_of)
    return category_orphans(product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]), s["erp_px_cat_g1v2"])


def shared_product_numbers(current_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product numbers held by several current products, with the sales lines they double."""
    shared = (current_products.groupBy(fold("product_number").alias("__k"))
              .agg(F.min("product_number").alias("product_number"),
                   F.sort_array(F.collect_set("category_id")).alias("category_ids"),
                   F.count(F.lit(1)).alias("current_rows"))
              .filter(F.col("current_rows") > 1))
    lines = sales.groupBy(fold("sls_prd_key").alias("__k")).agg(F.count(F.lit(1)).alias("sales_lines"))
    return shared.join(lines, "__k", "left").select(
        "product_number", "category_ids", "current_rows", F.coalesce("sales_lines", F.lit(0)).alias("sales_lines"))


def run_shared_product_numbers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, source_dir, as_of)
    return shared_product_numbers(product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]), s["crm_sales_details"])


def unmatched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    d = demographics.select(fold("cid").alias("__dk")).distinct()
    loc = locations.select(fold("cid").alias("__lk")).distinct()
    c = customers.select("cst_id", "cst_key", fold("cst_key").alias("__ck"))
    joined = c.join(d, c["__ck"] == d["__dk"], "left").join(loc, c["__ck"] == loc["__lk"], "left")
    out = joined.select("cst_id", "cst_key", F.col("__dk").isNotNull().alias("has_demographics"),
                        F.col("__lk").isNotNull().alias("has_location"))
    return out.filter(~(F.col("has_demographics") & F.col("has_location")))


def run_unmatched_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, source_dir, as_of)
    return unmatched_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def date_order_violations(sales: DataFrame) -> DataFrame:
    o, sh, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    flagged = sales.select(
        "sls_ord_num", "sls_prd_key", o.alias("order_date"), sh.alias("shipping_date"), d.alias("due_date"),
        F.coalesce(sh < o, F.lit(False)).alias("ship_before_order"),
        F.coalesce(d < sh, F.lit(False)).alias("due_before_ship"),
        F.coalesce(d < o, F.lit(False)).alias("due_before_order"))
    return flagged.filter(F.col("ship_before_order") | F.col("due_before_ship") | F.col("due_before_order"))


def run_date_order_violations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return date_order_violations(clean_sales(read_table(spark, source_dir, "crm_sales_details"),
                                             resolve_as_of(spark, as_of)))


def orphan_sales(sales: DataFrame, customers: DataFrame, current_products: DataFrame) -> DataFrame:
    """Sales lines whose customer or current product is unknown (NULL never matches)."""
    # Key sets are one row per customer or product; broadcast after a size check so a hot
    # customer or product on the sales side is never gathered into one join task.
    known_c = checked_broadcast(customers.select(F.col("cst_id").alias("__cid")).distinct())
    known_p = checked_broadcast(current_products.select(fold("product_number").alias("__pk")).distinct())
    s = sales.withColumn("__sk", fold("sls_prd_key"))
    joined = s.join(known_c, s["sls_cust_id"] == known_c["__cid"], "left").join(
        known_p, s["__sk"] == known_p["__pk"], "left")
    out = joined.select("sls_ord_num", "sls_prd_key", "sls_cust_id", F.col("sls_order_dt").alias("order_date"),
                        F.col("__cid").isNull().alias("missing_customer"),
                        F.col("__pk").isNull().alias("missing_product"))
    return out.filter(F.col("missing_customer") | F.col("missing_product"))


def run_orphan_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, source_dir, as_of)
    return orphan_sales(s["crm_sales_details"], s["crm_cust_info"],
                        product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]))
