"""Jobs that keep their tables in a warehouse: reruns replace, repeated deliveries change nothing."""

from __future__ import annotations

import datetime as dt

from tidewater.plans import silver
from tidewater.sources.layers import committed_loads, read_published


def test_rerun_replaces_the_cleaned_table(spark, sf0001, scratch):
    first = silver.run_silver_categories(spark, sf0001, warehouse=scratch).count()
    assert silver.run_silver_categories(spark, sf0001, warehouse=scratch).count() == first
    silver.run_silver_locations(spark, sf0001, warehouse=scratch)
    assert read_published(spark, scratch, "silver", "erp_px_cat_g1v2").count() == first
    assert len(committed_loads(spark, scratch, "silver", "erp_px_cat_g1v2")) == 2
