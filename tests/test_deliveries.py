"""Deliveries that span several landing files, and input that a load has to refuse. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.plans.warehouse import csv_ingest
from tidewater.sources.catalog import append_select


@pytest.mark.parametrize("text", ["2024", "2024-01-05 junk", "   "])
def test_malformed_dates_and_blank_lines_fail_the_load(spark, tmp_path, text):
    (tmp_path / "x.csv").write_text(f"d\n2024-01-05\n{text}\n")
    schema = spark.createDataFrame([], "d date").schema
    with pytest.raises(Exception, match="blank line|MALFORMED|FAILED_READ"):
        csv_ingest(spark, str(tmp_path / "x.csv"), schema).collect()


def test_columns_are_matched_ignoring_case_and_unknown_ones_refused(spark):
    spark.sql("drop table if exists matched_columns")
    spark.sql("create table matched_columns (id long, name string) using parquet")
    try:
        append_select(spark, spark.sql("select 1 as ID"), "matched_columns")
        assert [tuple(r) for r in spark.table("matched_columns").collect()] == [(1, None)]
        with pytest.raises(ValueError, match="other"):
            append_select(spark, spark.sql("select 1 as id, 2 as other"), "matched_columns")
    finally:
        spark.sql("drop table matched_columns")
