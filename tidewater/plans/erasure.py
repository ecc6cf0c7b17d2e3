"""Erases customers who asked for it from the raw, cleaned and star layers of a warehouse, and keeps their sales anonymous.

A new load of every layer is published without them, and all superseded loads of these layers are emptied, as they still hold the erased
rows. The receipt and the identifiers to look for are stored before anything changes, so a run that was stopped goes on with the same ones
when it is started again; the identifiers are emptied at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import canonical_identifier
from tidewater.operators.joins import checked_broadcast
from tidewater.plans.warehouse import gold_load, read_layer, silver_load
from tidewater.schemas import RAW_TABLES
from tidewater.sources.layers import (commit_load, commits, committed_loads, new_load_id, publish_layer, read_published,
                                      write_table)

LAYERS = ("bronze", "silver", "gold")
_PLANS, _RECEIPTS = "erasure_plans", "erasure_receipts"
_ERP_TABLES = {"demographics_rows": "erp_cust_az12", "location_rows": "erp_loc_a101"}


def identifiers_of(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, identifier): the canonical customer numbers on the raw customer rows of each request."""
    found = customers.join(checked_broadcast(requests), F.col("cst_id") == F.col("customer_id")).select("customer_id", canonical_identifier("cst_key").alias("identifier"))
    return found.filter("identifier != ''").distinct()


def receipt_of(requests: DataFrame, identifiers: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """How many raw rows each request erases, and how many sales lines it makes anonymous. Rows are counted by key before they meet the requests."""
    def counted(rows: DataFrame, key, name: str, to: DataFrame, by: str) -> DataFrame:
        sizes = rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
        return to.join(sizes, F.col(by) == F.col("key")).groupBy("customer_id").agg(F.sum("n").alias(name))

    customers, number = raw["crm_cust_info"], canonical_identifier
    parts = [counted(customers, F.col("cst_id"), "own_rows", requests, "customer_id"),
             counted(customers.filter("cst_id is null"), number("cst_key"), "keyed_rows", identifiers, "identifier"),
             counted(raw["crm_sales_details"], F.col("sls_cust_id"), "sales_lines", requests, "customer_id"),
             *[counted(raw[table], number("cid"), name, identifiers, "identifier") for name, table in _ERP_TABLES.items()]]
    out = requests
    for part in parts:
        out = out.join(part, "customer_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return out.select("customer_id", (count("own_rows") + count("keyed_rows")).alias("crm_rows"), *[count(c).alias(c) for c in (*_ERP_TABLES, "sales_lines")])


def without_customers(raw: dict[str, DataFrame], requests: DataFrame, identifiers: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without the rows of the customers; their sales lines stay, without a customer id."""
    ids = checked_broadcast(requests)
    numbers = checked_broadcast(identifiers.select("identifier").distinct())
    customers = (raw["crm_cust_info"].join(ids, F.col("cst_id") == F.col("customer_id"), "left_anti")
                 .join(numbers, F.col("cst_id").isNull() & (canonical_identifier("cst_key") == F.col("identifier")), "left_anti"))
    sales = raw["crm_sales_details"].join(ids, F.col("sls_cust_id") == F.col("customer_id"), "left").withColumn(
        "sls_cust_id", F.when(F.col("customer_id").isNull(), F.col("sls_cust_id"))).drop("customer_id")
    erp = {t: raw[t].join(numbers, canonical_identifier("cid") == F.col("identifier"), "left_anti") for t in _ERP_TABLES.values()}
    return raw | erp | {"crm_cust_info": customers, "crm_sales_details": sales}


def empty_load(spark: SparkSession, warehouse: str, layer: str, load_id: str) -> None:
    """Replace the rows of every table of one load by none; the load stays in the commit log."""
    tables = [r.table_name for r in commits(spark, warehouse, layer).filter(F.col("load_id") == load_id).collect()]
    for table in tables:
        # The newest load gives the columns: this one may have been half emptied when a run stopped.
        write_table(read_published(spark, warehouse, layer, table).limit(0), warehouse, layer, table, load_id)
    commit_load(spark, warehouse, layer, load_id, dict.fromkeys(tables, 0))


def erase_customers(spark: SparkSession, requests: DataFrame, warehouse: str, as_of=None) -> DataFrame:
    """Erase the customers in ``requests`` (customer_id) from ``warehouse`` and return the stored receipt, one row for each.

    Afterwards no load of the raw, cleaned and star layers holds their rows or ids. A run that finds an unfinished erasure finishes
    that one first, with its own requests, and then serves ``requests``.
    """
    unfinished = sorted(set(committed_loads(spark, warehouse, _PLANS)) - set(committed_loads(spark, warehouse, _RECEIPTS)))
    asked = requests.select(F.col("customer_id").cast("long").alias("customer_id")).filter("customer_id is not null").distinct()
    for plan in unfinished:
        finished = _carry_out(spark, plan, warehouse, as_of)
        if asked.exceptAll(finished.select("customer_id")).isEmpty() and finished.select("customer_id").exceptAll(asked).isEmpty():
            return finished
    raw = read_layer(spark, warehouse, "bronze", RAW_TABLES)
    identifiers = identifiers_of(asked, raw["crm_cust_info"])
    plan, _ = publish_layer(spark, warehouse, _PLANS, {"identifiers": identifiers, "receipt": receipt_of(asked, identifiers, raw)}, new_load_id())
    return _carry_out(spark, plan, warehouse, as_of)


def _carry_out(spark: SparkSession, plan: str, warehouse: str, as_of) -> DataFrame:
    identifiers, receipt = (read_published(spark, warehouse, _PLANS, t, plan) for t in ("identifiers", "receipt"))
    raw = read_layer(spark, warehouse, "bronze", RAW_TABLES)
    kept = {"bronze": publish_layer(spark, warehouse, "bronze", without_customers(raw, receipt.select("customer_id"), identifiers))[0]}
    kept["silver"] = silver_load(spark, read_layer(spark, warehouse, "bronze", RAW_TABLES, kept["bronze"]), warehouse, as_of)[0]
    kept["gold"] = gold_load(spark, read_layer(spark, warehouse, "silver", RAW_TABLES, kept["silver"]), warehouse)[0]
    for layer in LAYERS:
        for load_id in committed_loads(spark, warehouse, layer):
            if load_id != kept[layer]:
                empty_load(spark, warehouse, layer, load_id)
    publish_layer(spark, warehouse, _RECEIPTS, {"receipt": receipt}, plan)
    write_table(identifiers.limit(0), warehouse, _PLANS, "identifiers", plan)
    return read_published(spark, warehouse, _RECEIPTS, "receipt", plan)
