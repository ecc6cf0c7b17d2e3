"""Itemsets of large baskets, and joins and samples that don't depend on how rows are spread."""

from __future__ import annotations

from math import comb

from tidewater.operators.joins import salted_left_join
from tidewater.plans import approximate, mining


def test_large_baskets_give_no_larger_sets_than_asked_for(spark):
    sales = spark.createDataFrame([(f"SO{o}", f"P{p:02d}") for o in range(3) for p in range(30)], "sls_ord_num string, sls_prd_key string")
    got = mining.frequent_itemsets(sales, 1.0, 3).groupBy("size", "orders").count().collect()
    assert {tuple(r) for r in got} == {(k, 3, comb(30, k)) for k in (1, 2, 3)}
    assert mining.frequent_itemsets(sales.limit(0), 0.1, 3).count() == 0


def test_rows_without_a_key_keep_nulls_in_a_salted_join(spark):
    left = spark.createDataFrame([(k, i) for i, k in enumerate([None] * 50 + [1] * 50 + [2, 3])], "k long, i long")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "r long, v string")
    got = {r.i: r.v for r in salted_left_join(left, right, "k", "r").collect()}
    assert got == {i: None if i < 50 or i == 101 else "b" if i == 100 else "a" for i in range(102)}


def test_sample_does_not_depend_on_splits(spark, sf0001):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for split in ("128m", "16k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found.append(sorted(map(str, approximate.run_stratified_sales_sample(spark, sf0001, fraction=0.1).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0] == found[1] and found[0]
