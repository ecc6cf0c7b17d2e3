"""Declared schemas of the raw, cleaned and star-schema tables.

Raw (bronze) schemas are the extract layouts: CSV files bind to them by position. Cleaned
(silver) tables gain ``dwh_create_date``; the product table gains ``cat_id`` and real dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TN = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
                             ("cst_material_status", _S), ("cst_gndr", _S), ("cst_create_date", _D)),
    "crm_prd_info": _schema(("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
                            ("prd_start_dt", _TN), ("prd_end_dt", _TN)),
    "crm_sales_details": _schema(("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _I),
                                 ("sls_ship_dt", _I), ("sls_due_dt", _I), ("sls_sales", _I), ("sls_quantity", _I),
                                 ("sls_price", _I)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

# The six extracts in load order; cleaned tables keep the raw names.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Customers signed up in the stores come in the layout of the customer extract.
SIGNUP_SCHEMA = RAW_SCHEMAS["crm_cust_info"]
LANDING_SCHEMA = _schema(("file_name", _S), ("arrived_at", T.TimestampType()), ("line_no", _I), ("line", _S))

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in RAW_SCHEMAS["crm_cust_info"].fields],
                             ("dwh_create_date", _TN)),
    "crm_prd_info": _schema(("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
                            ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D), ("dwh_create_date", _TN)),
    "crm_sales_details": _schema(("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _D),
                                 ("sls_ship_dt", _D), ("sls_due_dt", _D), ("sls_sales", _I), ("sls_quantity", _I),
                                 ("sls_price", _I), ("dwh_create_date", _TN)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TN)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S), ("dwh_create_date", _TN)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_date", _TN)),
}

DIM_CUSTOMERS_COLUMNS = ("customer_key", "customer_id", "customer_number", "first_name", "last_name",
                         "marital_status", "gender", "birthdate", "country")
DIM_PRODUCTS_COLUMNS = ("product_key", "product_id", "product_number", "product_name", "category_id", "category",
                        "subcategory", "maintenance", "cost", "product_line", "start_date")
FACT_SALES_COLUMNS = ("order_number", "product_id", "customer_key", "order_date", "shipping_date", "due_date",
                      "sales_amount", "quantity", "price")
