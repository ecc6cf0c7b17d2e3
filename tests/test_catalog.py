"""Catalog sinks: recreate, refresh, append by name and views, on a table in a scratch folder."""

from __future__ import annotations

from tidewater.operators.relational import drop_null_keys, enrich_entity, select_rename, surrogate_key
from tidewater.schemas import RAW_SCHEMAS
from tidewater.sources.catalog import append_select, full_refresh, publish_view, recreate_table, scan_table


def test_refresh_replaces_and_append_matches_names(spark, scratch):
    name = "categories_sink_test"
    recreate_table(spark, name, RAW_SCHEMAS["erp_px_cat_g1v2"], location=f"{scratch}/cats")
    rows = spark.createDataFrame([("AB_CD", "Camping", "Tents", "Yes")], "id string, cat string, subcat string, maintenance string")
    full_refresh(spark, rows, name)
    full_refresh(spark, rows, name)
    assert scan_table(spark, name).count() == 1
    append_select(spark, spark.createDataFrame([("Bikes", "XY_ZW")], "cat string, id string"), name)
    got = sorted(tuple(r) for r in scan_table(spark, name).collect())
    assert got == [("AB_CD", "Camping", "Tents", "Yes"), ("XY_ZW", "Bikes", None, None)]
    assert scan_table(spark, name).schema == RAW_SCHEMAS["erp_px_cat_g1v2"]
    spark.sql(f"DROP TABLE {name}")


def test_relational_steps(spark):
    master = spark.createDataFrame([(1, "CS1 "), (2, "cs2"), (None, "CS3"), (4, None)], "id int, k string")
    loc = spark.createDataFrame([("cs1", "DE"), ("CS1", "FR"), ("CS2  ", "US")], "cid string, c string")
    kept = drop_null_keys(master, ["id"])
    enriched = enrich_entity(kept, "k", [(loc, "cid", ["c"])])
    assert sorted((r.id, r.c) for r in enriched.collect()) == [(1, "DE"), (1, "FR"), (2, "US"), (4, None)]
    renamed = select_rename(enriched, {"customer_id": "id", "country": "c"})
    keyed = surrogate_key(renamed, ["customer_id", "country"], "customer_key")
    assert keyed.columns == ["customer_key", "customer_id", "country"]
    assert [tuple(r) for r in keyed.orderBy("customer_key").collect()] == [(1, 1, "DE"), (2, 1, "FR"), (3, 2, "US"),
                                                                           (4, 4, None)]
    publish_view(spark, "keyed_view_test", keyed)
    assert scan_table(spark, "keyed_view_test").count() == 4
