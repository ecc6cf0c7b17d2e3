"""Extract-file loads, atomic publishing and idempotent reruns on small invented files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans.warehouse import bronze_load, csv_ingest, warehouse_refresh
from tidewater.schemas import RAW_SCHEMAS, RAW_TABLES
from tidewater.sources.layers import current_load_id, read_published

# Made-up extract lines for the test, one folder per table.
GOOD = {
    "crm_cust_info": ["cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date",
                      "1,CS1, Ada ,Lovelace,M,F,2024-01-01", "1,CS1,Ada,Lovelace,S,F,2024-02-01",
                      "2,cs2,Bo,,,M ,", ",CS3,Cy,Dee,S,M,2024-01-01"],
    "crm_prd_info": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                     "1,AB-CD-X-1,Tent,10,R ,2020-01-01T00:00:00,", "2,AB-CD-X-1,Tent,,r,2021-01-01T00:00:00,2019-01-01T00:00:00"],
    "crm_sales_details": ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
                          "SO1,X-1,1,20240105,20240110,20240115,60,3,20", "SO2,X-1,9,0,20240110,20240115,,3,20",
                          "SO3,x-1 ,2,20210105,20210110,20210115,-60,3,"],
    "erp_cust_az12": ["cid,bdate,gen", "NASCS1,1990-05-01,F", "CS2,2999-01-01,"],
    "erp_loc_a101": ["cid,cntry", "CS-1,DE", "C-S2, Peru "],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "AB_CD,Camping,Tents,Yes"],
}


def write_files(root, tables):
    for table, lines in tables.items():
        os.makedirs(f"{root}/{table}", exist_ok=True)
        with open(f"{root}/{table}/part-0.csv", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_csv_keeps_spaces_and_empty_is_null(spark, scratch):
    src = write_files(f"{scratch}/src", GOOD)
    rows = csv_ingest(spark, f"{src}/crm_cust_info", RAW_SCHEMAS["crm_cust_info"]).collect()
    assert rows[0].cst_firstname == " Ada " and rows[2].cst_lastname is None and rows[3].cst_id is None


@pytest.mark.parametrize("bad_line", ["SO9,X-1,1,20240105,20240110,20240115,60,3",
                                      "SO9,X-1,1,20240105,20240110,20240115,60,3,20,7",
                                      "SO9,X-1,one,20240105,20240110,20240115,60,3,20"])
def test_malformed_line_fails_and_publishes_nothing(spark, scratch, bad_line):
    src = write_files(f"{scratch}/src", GOOD)
    wh = f"{scratch}/wh"
    first, _ = bronze_load(spark, src, wh)
    broken = dict(GOOD, crm_sales_details=GOOD["crm_sales_details"] + [bad_line])
    src2 = write_files(f"{scratch}/src2", broken)
    with pytest.raises(Exception):
        bronze_load(spark, src2, wh)
    assert current_load_id(spark, wh, "bronze") == first
    assert read_published(spark, wh, "bronze", "crm_sales_details").count() == 3


def test_refresh_twice_gives_same_tables(spark, scratch):
    src = write_files(f"{scratch}/src", GOOD)
    wh = f"{scratch}/wh"
    a = {(r.layer, r.table_name): r.rows for r in warehouse_refresh(spark, src, wh, "2026-01-01").collect()}
    fact1 = sorted(map(tuple, read_published(spark, wh, "gold", "fact_sales").collect()), key=str)
    b = {(r.layer, r.table_name): r.rows for r in warehouse_refresh(spark, src, wh, "2026-01-01").collect()}
    fact2 = sorted(map(tuple, read_published(spark, wh, "gold", "fact_sales").collect()), key=str)
    assert a == b and fact1 == fact2
    assert a[("bronze", "crm_cust_info")] == 4 and a[("silver", "crm_cust_info")] == 2
    assert a[("gold", "dim_products")] == 1 and a[("gold", "fact_sales")] == 3
    assert set(t for _, t in a) >= set(RAW_TABLES)
    silver = read_published(spark, wh, "silver", "crm_sales_details")
    repaired = {r.sls_ord_num: (r.sls_order_dt, r.sls_sales, r.sls_price) for r in silver.collect()}
    assert repaired["SO2"][0] is None and repaired["SO2"][1] == 60 and repaired["SO3"][1:] == (None, 20)
    fact = read_published(spark, wh, "gold", "fact_sales").filter(F.col("order_number") == "SO3").first()
    assert fact.product_id == 2  # folded product number matches the current version
