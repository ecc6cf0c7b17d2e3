"""Generated inputs (made up for the test, with NULLs, padding, repeats and ties) against plain
Python versions of the same rules; the results must not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.plans.gold import customer_rows
from tidewater.plans.silver import clean_customers
from tidewater.schemas import RAW_SCHEMAS
from tidewater.operators.keys import dense_keys

AS_OF = dt.datetime(2026, 1, 1)
codes = st.sampled_from(["M", "m", "M ", " M", "S", "F", "f ", "X", "", None])
names = st.sampled_from([" Ada ", "Ada", "Bo\t", "", None, "ÉLODIE"])
dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["CS1", "cs2 ", None, "CS3"]),
                          names, names, codes, codes, dates), min_size=1, max_size=40)


def python_clean(raw):
    def order(r):
        # newest date first with NULL dates last, then the smallest remaining columns, NULLs first
        newest = (0, -r[6].toordinal()) if r[6] is not None else (1, 0)
        return newest, tuple((v is not None, v or "") for v in r[1:6])

    best = {}
    for r in sorted((r for r in raw if r[0] is not None), key=order):
        best.setdefault(r[0], r)

    def decode(v, table):
        return "n/a" if v is None else table.get(v.rstrip(" ").upper(), "n/a")

    def strip(v):
        return None if v is None else v.strip(" ")

    return {(r[0], r[1], strip(r[2]), strip(r[3]), decode(r[4], {"M": "Married", "S": "Single"}),
             decode(r[5], {"M": "Male", "F": "Female"}), r[6]) for r in best.values()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_clean_customers_matches_python(spark, raw):
    df = spark.createDataFrame(raw, RAW_SCHEMAS["crm_cust_info"]).repartition(3)
    got = {tuple(r)[:-1] for r in clean_customers(df, AS_OF).collect()}
    assert got == python_clean(raw)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 5))
def test_customer_keys_ignore_input_order(spark, raw, parts):
    df = spark.createDataFrame(raw, RAW_SCHEMAS["crm_cust_info"])
    cleaned = clean_customers(df, AS_OF)
    empty = spark.createDataFrame([], "cid string, bdate date, gen string, dwh_create_date timestamp_ntz")
    empty_loc = spark.createDataFrame([], "cid string, cntry string, dwh_create_date timestamp_ntz")
    base = customer_rows(cleaned, empty, empty_loc)
    a = dense_keys(base, list(base.columns), "k").collect()
    b = dense_keys(base.repartition(parts).sortWithinPartitions("first_name"), list(base.columns), "k",
                   partitions=parts).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r.k for r in a) == list(range(1, len(a) + 1))
