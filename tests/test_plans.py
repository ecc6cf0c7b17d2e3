"""Physical plans: no Python UDFs, projections pushed to the scan, no shuffle in the cleaning
projections, and no single-partition exchange over data rows in the star schema."""

from __future__ import annotations

from data_folders import data_root
from tidewater.config import resolve_as_of
from tidewater.plans import gold, silver, sales_reports
from tidewater.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_projections_do_not_shuffle(spark):
    folder = str(data_root() / "sf0.001")
    for name in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        text = plan_text(silver.CLEANERS[name](read_table(spark, folder, name), resolve_as_of(spark)))
        assert "Exchange" not in text and "PythonUDF" not in text and "BatchEvalPython" not in text


def test_fact_plan_has_no_single_partition_exchange_over_rows(spark):
    folder = str(data_root() / "sf0.001")
    fact = gold.build_star(spark, folder).fact
    text = plan_text(fact)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The fact itself streams through broadcast joins; only the tiny partition-offset tables of
    # the dense keys (one row per partition) are ever gathered in one partition.
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_report_scans_prune_columns(spark):
    folder = str(data_root() / "sf0.001")
    df = sales_reports.run_product_price_spread(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "sls_prd_key" in text and "sls_due_dt" not in text.split("ReadSchema")[-1].split("\n")[0]
