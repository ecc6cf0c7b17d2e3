"""One master customer for each person on record, with the sales of all of the person's ids.

Merge candidates link ids directly; ids linked through others are one person too. Records that agree in identifier and name are one
node of that graph, so many copies of a customer make no pairs among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of, scratch_path
from tidewater.operators.graph import connected_components
from tidewater.operators.relational import resolve_dimension_keys
from tidewater.plans.merge_candidates import identified_records, near_names, recorded_customers
from tidewater.plans.silver import clean_sales
from tidewater.sources.layers import publish_layer, read_published
from tidewater.sources.tables import materialised, read_table

_ATTRIBUTES = ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr", "cst_create_date")


def master_ids(customers: DataFrame, identifiers: DataFrame, max_distance: int = 2) -> DataFrame:
    """(cst_id, master_id) of all cleaned ``customers``: the smallest id of the person, an id without a merge candidate being its own."""
    copies = materialised(identified_records(customers, identifiers), "identified-records")
    nodes = materialised(copies.groupBy("erp_identifier", "name").agg(F.min("cst_id").alias("cst_id")), "distinct-names")
    pairs = materialised(near_names(nodes, max_distance), "near-names")
    found = connected_components(nodes.select("cst_id"), pairs, "cst_id", "cst_id_a", "cst_id_b")
    person = copies.join(nodes.withColumnRenamed("cst_id", "node"), ["erp_identifier", "name"]).select("cst_id", "node").join(
        found.withColumnRenamed("cst_id", "node"), "node").select("cst_id", F.col("component").alias("master_id"))
    return customers.select("cst_id").join(person, "cst_id", "left").select("cst_id", F.coalesce("master_id", "cst_id").alias("master_id"))


def move_sales(sales: DataFrame, ids: DataFrame) -> DataFrame:
    """Cleaned ``sales`` under their master ids. Lines of unknown customers, or without one, stay as they are."""
    moved = ids.filter("cst_id != master_id")
    resolved = resolve_dimension_keys(sales, [(moved, "sls_cust_id", "cst_id", ["master_id"], False)])
    return resolved.withColumn("sls_cust_id", F.coalesce("master_id", "sls_cust_id")).select(*sales.columns)


def merged_customers(customers: DataFrame, ids: DataFrame, moved_sales: DataFrame) -> DataFrame:
    """One row per person: all ids, the attributes of the newest record, and orders and revenue of ``moved_sales``.

    Records without a creation date count as oldest; among equally new ones the smallest id is taken.
    """
    newest = F.struct("cst_create_date", (-F.col("cst_id")).alias("first"))
    people = customers.join(ids, "cst_id").groupBy("master_id").agg(
        F.sort_array(F.collect_list("cst_id")).alias("merged_ids"), F.max_by(F.struct(*_ATTRIBUTES), newest).alias("record"))
    # Orders are told apart before they are counted, so a customer with very many lines is spread over tasks.
    orders = moved_sales.filter("sls_cust_id is not null").groupBy("sls_cust_id", "sls_ord_num").agg(F.sum("sls_sales").alias("revenue"))
    totals = orders.groupBy(F.col("sls_cust_id").alias("master_id")).agg(F.count("sls_ord_num").alias("orders"), F.sum("revenue").alias("revenue"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return people.join(totals, "master_id", "left").select("master_id", "merged_ids", *[F.col(f"record.{c}").alias(c) for c in _ATTRIBUTES], count("orders"), count("revenue"))


def run_customer_master_merge(spark: SparkSession, source_dir: str, as_of=None, max_distance: int = 2, warehouse: str | None = None) -> DataFrame:
    """Merge customers recorded twice. The layer ``master`` of ``warehouse`` gets the merged customers, the master of every id and the
    sales lines under their master ids, all in one load; the merged customers are returned."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    customers, identifiers = recorded_customers(spark, source_dir, as_of)
    customers = materialised(customers, "recorded-customers")
    ids = materialised(master_ids(customers, identifiers, max_distance), "master-ids")
    sales = materialised(move_sales(clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of)), ids), "moved-sales")
    load_id, _ = publish_layer(spark, warehouse, "master", {"customers": merged_customers(customers, ids, sales), "customer_ids": ids, "sales": sales})
    return read_published(spark, warehouse, "master", "customers", load_id)
