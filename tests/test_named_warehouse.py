"""Permanent tables, one path per extract, malformed lines, and comparison of stored loads."""

from __future__ import annotations

import pytest
from tidewater.plans import sales_reports
from tidewater.plans.gold import build_star, stored_star
from tidewater.plans.named_warehouse import OBJECTS, build_named_warehouse, describe_named_warehouse
from tidewater.plans.warehouse import csv_ingest
from tidewater.schemas import RAW_SCHEMAS, RAW_TABLES
from tidewater.sources.tables import read_table


@pytest.fixture
def extracts(spark, sf0001, tmp_path) -> dict[str, str]:
    """The test tables as extract files, each at a path of its own."""
    paths = {t: str(tmp_path / f"{t}-files" / "today") for t in RAW_TABLES}
    for table, path in paths.items():
        read_table(spark, sf0001, table).write.options(header=True, quote="", escape="", nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False,
                                                       ignoreTrailingWhiteSpace=False).csv(path)
    return paths


def test_a_later_session_reads_all_tables_and_a_failed_run_changes_none(spark, sf0001, extracts, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    build_named_warehouse(spark, extracts, warehouse)
    first = sorted(map(tuple, describe_named_warehouse(spark).collect()))
    assert [(s, n) for s, n, *_ in first] == sorted((s, n) for s, names in OBJECTS.items() for n in names)
    assert spark.table("bronze.crm_sales_details").exceptAll(read_table(spark, sf0001, "crm_sales_details")).isEmpty()

    broken = tmp_path / "broken.csv"
    broken.write_text("id,cat,subcat,maintenance\nCY_FR,Cycling\n")
    with pytest.raises(Exception):
        build_named_warehouse(spark, extracts | {"erp_px_cat_g1v2": str(broken)}, warehouse)
    assert sorted(map(tuple, describe_named_warehouse(spark).collect())) == first

    one = tmp_path / "one.csv"
    one.write_text("id,cat,subcat,maintenance\nCY_FR,Cycling,Frames,Yes\n")
    build_named_warehouse(spark, extracts | {"erp_px_cat_g1v2": str(one)}, warehouse)
    assert spark.newSession().table("silver.erp_px_cat_g1v2").count() == 1
    assert [r for r in sorted(map(tuple, describe_named_warehouse(spark).collect())) if r[1] != "erp_px_cat_g1v2"] == [r for r in first if r[1] != "erp_px_cat_g1v2"]

    # Reports read the stored star.
    build_named_warehouse(spark, extracts, warehouse)
    stored = sales_reports.revenue_by_country_category_year(stored_star(spark, warehouse))
    assert sorted(map(str, stored.collect())) == sorted(map(str, sales_reports.revenue_by_country_category_year(build_star(spark, sf0001)).collect()))
    with pytest.raises(ValueError, match="no path"):
        build_named_warehouse(spark, {"crm_cust_info": str(one)}, warehouse)


@pytest.mark.parametrize("line", ["\t", " \t ", "1,CY-FR-A,n,1,M,2024,", "1,CY-FR-A,n,1,M,2024-03,", "1,CY-FR-A,n,1,M,2024-03-01T,"])
def test_blank_lines_and_partial_timestamps_fail(spark, tmp_path, line):
    header = ",".join(f.name for f in RAW_SCHEMAS["crm_prd_info"].fields)
    good = "1,CY-FR-A,n,1,M,2024-03-01T10:00:00.000,\n2,CY-FR-A,n,1,M,2024-03-01 10:00:00,2024-03-02\n"
    path = tmp_path / "products.csv"
    path.write_text(f"{header}\n{good}")
    assert [str(r.prd_start_dt) for r in csv_ingest(spark, str(path), RAW_SCHEMAS["crm_prd_info"]).collect()] == ["2024-03-01 10:00:00"] * 2
    path.write_text(f"{header}\n{good}{line}\n")
    with pytest.raises(Exception):
        csv_ingest(spark, str(path), RAW_SCHEMAS["crm_prd_info"]).collect()
