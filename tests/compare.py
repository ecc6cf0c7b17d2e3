"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2", "sales_landing", "crm_cust_signup")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = Counter(tuple(norm(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
                                       f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
