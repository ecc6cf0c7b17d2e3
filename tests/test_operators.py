"""Windows, dense keys, running totals and connected components against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from data_folders import data_root
from tidewater.config import resolve_as_of
from tidewater.functions import fold
from tidewater.operators.graph import connected_components
from tidewater.operators.history import close_validity, latest_per_key
from tidewater.operators.keys import dense_keys, running_total
from tidewater.plans.customer_history import assign_stable_keys
from tidewater.plans.silver import clean_products
from tidewater.sources.tables import read_table


def test_latest_per_key_nulls_lose(spark):
    rows = [(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 2, 1), "b"), (1, None, "c"), (2, None, "d"),
            (2, None, "c")]
    df = spark.createDataFrame(rows, "id int, d date, v string")
    got = sorted((r.id, r.v) for r in latest_per_key(df, ["id"], "d", tiebreak=["v"]).collect())
    assert got == [(1, "b"), (2, "c")]


def test_close_validity_and_tied_starts(spark):
    rows = [("K", dt.date(2023, 1, 1), 3), ("K", dt.date(2024, 3, 1), 4), ("K", dt.date(2025, 1, 1), 5),
            ("T", dt.date(2024, 1, 1), 1), ("T", dt.date(2024, 1, 1), 2)]
    df = spark.createDataFrame(rows, "k string, s date, id int")
    got = {r.id: r.e for r in close_validity(df, ["k"], "s", "e", tiebreak=["id"]).collect()}
    assert got == {3: dt.date(2024, 2, 29), 4: dt.date(2024, 12, 31), 5: None, 1: dt.date(2023, 12, 31), 2: None}


def test_dense_keys_match_global_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None, "c"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "x int, y string, z int").repartition(7)
    got = {r.z: r.k for r in dense_keys(df, ["x", "y", "z"], "k", partitions=5).collect()}
    w = Window.orderBy(F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first(), "z")
    want = {r.z: r.k for r in df.withColumn("k", F.row_number().over(w)).collect()}
    assert got == want


def test_running_total_blocks(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(1, 1001)], "rank long, v long")
    got = {r["rank"]: r.c for r in running_total(df, "rank", "v", "c", block_rows=37).collect()}
    assert all(got[i] == i * (i + 1) for i in range(1, 1001))


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_connected_components_brute_force(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    # a long chain tests convergence over many hops
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150, 199)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_stable_keys_never_change(spark):
    key_map = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "customer_id long, customer_key long")
    current = spark.createDataFrame([(5,), (20,), (30,), (40,), (40,)], "customer_id long")
    got = {r.customer_id: (r.customer_key, r.is_new) for r in assign_stable_keys(current, key_map).collect()}
    assert got == {20: (2, False), 30: (3, False), 5: (4, True), 40: (5, True)}


def test_each_product_key_has_one_open_version(spark):
    raw = read_table(spark, str(data_root() / "odd"), "crm_prd_info")
    cleaned = clean_products(raw, resolve_as_of(spark))
    joined = cleaned.join(raw.select("prd_id", fold("prd_key").alias("k")), "prd_id")
    open_per_key = joined.groupBy("k").agg(F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open"))
    assert {r.open for r in open_per_key.collect()} == {1}
    assert cleaned.count() == raw.count()


def test_salted_left_join_equals_plain_join(spark):
    from collections import Counter

    from tidewater.operators.joins import hot_keys, salted_left_join
    from tidewater.operators.relational import resolve_dimension_keys

    # One key carries about a third of the left rows; NULL and unknown keys must survive.
    left = spark.createDataFrame([("HOT" if i % 3 == 0 else (None if i % 11 == 0 else f"k{i % 40}"), i)
                                  for i in range(3000)] + [("nope", -1)], "k string, v int")
    right = spark.createDataFrame([("HOT", "a"), ("HOT", "b"), ("k1", "c"), ("k2", "d"), (None, "z")],
                                  "rk string, attr string")
    assert hot_keys(left, "k", 0.1) == ["HOT"]
    salted = salted_left_join(left, right, "k", "rk", share=0.1, salts=8).select("k", "v", "attr")
    plain = left.join(right, left["k"] == right["rk"], "left").select("k", "v", "attr")
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
    fact = left.select(F.col("k").alias("pk"), "v")
    via_lookup = resolve_dimension_keys(fact, [(right, "pk", "rk", ["attr"], True)], max_broadcast_rows=0)
    assert Counter(map(tuple, via_lookup.collect())) == Counter(map(tuple, plain.collect()))


def test_large_lookup_is_joined_after_small_ones(spark):
    """Text keys of small lookups are resolved first, so that they don't travel with the rows a large lookup shuffles."""
    from tidewater.operators.relational import resolve_dimension_keys

    fact = spark.range(60).select(F.when(F.col("id") % 7 > 0, F.col("id") % 20).alias("buyer"), F.concat(F.lit("p"), F.col("id") % 4).alias("item"), "id")
    buyers = spark.range(15).select(F.col("id").alias("buyer_id"), (F.col("id") + 100).alias("buyer_key"))
    items = spark.createDataFrame([("P0 ", 1), ("P1", 2), ("p1", 3)], "number string, item_id int")
    got = resolve_dimension_keys(fact, [(buyers, "buyer", "buyer_id", ["buyer_key"], False), (items, "item", "number", ["item_id"], True)],
                                 max_broadcast_rows=5, spread_by=("id",))
    assert got.columns == ["buyer", "item", "id", "buyer_key", "item_id"]
    want = []
    for i in range(60):
        buyer = i % 20 if i % 7 else None
        key = buyer + 100 if buyer is not None and buyer < 15 else None
        want += [(i, key, item) for item in {0: [1], 1: [2, 3]}.get(i % 4, [None])]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.select("id", "buyer_key", "item_id").collect())
    plan = got.select("id", "buyer_key", "item_id")._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    shuffled = plan.children().apply(0).output().toString()
    assert "item_id" in shuffled and "item#" not in shuffled
