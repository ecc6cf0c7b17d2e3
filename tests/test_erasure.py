"""Erasure of customers from every stored load, also when a run stops half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions import canonical_identifier
from tidewater.plans import erasure
from tidewater.plans.warehouse import gold_load, read_layer, silver_load
from tidewater.schemas import RAW_TABLES
from tidewater.sources.layers import publish_layer, read_published
from tidewater.sources.tables import read_raw_tables


def load_twice(spark, folder, warehouse):
    for _ in range(2):
        publish_layer(spark, warehouse, "bronze", read_raw_tables(spark, folder))
    silver_load(spark, read_layer(spark, warehouse, "bronze", RAW_TABLES), warehouse)
    gold_load(spark, read_layer(spark, warehouse, "silver", RAW_TABLES), warehouse)


def test_no_stored_load_keeps_an_erased_customer(spark, sf0001, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    load_twice(spark, sf0001, warehouse)
    raw = read_raw_tables(spark, sf0001)
    requests = raw["crm_cust_info"].selectExpr("cst_id as customer_id").filter("customer_id % 100 = 7").unionByName(spark.range(1).selectExpr("-5L as customer_id"))
    ids = {r.customer_id for r in requests.collect()}
    numbers = {r[0] for r in raw["crm_cust_info"].filter(F.col("cst_id").isin(ids)).select(canonical_identifier("cst_key")).collect() if r[0]}

    # The first run stops before the star schema is rebuilt.
    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(erasure, "gold_load", stop)
    with pytest.raises(RuntimeError):
        erasure.erase_customers(spark, requests, warehouse)
    monkeypatch.undo()
    receipt = {r.customer_id: tuple(r)[1:] for r in erasure.erase_customers(spark, requests, warehouse).collect()}

    assert set(receipt) == ids and receipt[-5] == (0, 0, 0, 0)
    sold = {r.sls_cust_id: r["count"] for r in raw["crm_sales_details"].groupBy("sls_cust_id").count().collect()}
    assert {i: n[3] for i, n in receipt.items()} == {i: sold.get(i, 0) for i in ids}
    assert sum(n[0] for n in receipt.values()) >= raw["crm_cust_info"].filter(F.col("cst_id").isin(ids)).count() > 0
    # All files of all loads, superseded ones included.
    for layer, table, columns in [("bronze", "crm_cust_info", ["cst_id"]), ("silver", "crm_cust_info", ["cst_id"]), ("gold", "dim_customers", ["customer_id"]),
                                  ("bronze", "crm_sales_details", ["sls_cust_id"]), ("silver", "crm_sales_details", ["sls_cust_id"])]:
        stored = spark.read.parquet(f"{warehouse}/{layer}/{table}")
        assert stored.count() and stored.filter(F.col(columns[0]).isin(ids)).isEmpty()
    for layer in ("bronze", "silver"):
        for table in ("erp_cust_az12", "erp_loc_a101"):
            assert spark.read.parquet(f"{warehouse}/{layer}/{table}").filter(canonical_identifier("cid").isin(numbers)).isEmpty()
    assert spark.read.parquet(f"{warehouse}/erasure_plans/identifiers").isEmpty()
    assert read_published(spark, warehouse, "gold", "fact_sales").count() >= raw["crm_sales_details"].count()
    # Asked again, nothing is left to erase.
    assert {tuple(r)[1:] for r in erasure.erase_customers(spark, requests, warehouse).collect()} == {(0, 0, 0, 0)}
