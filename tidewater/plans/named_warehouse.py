"""The warehouse as permanent catalog tables: schemas bronze, silver and gold, queried by name from any later session.

All files of a load are written before the first name changes. Each table then moves to its new files with one catalog
operation, so a failed load leaves every name on the files it had. Names outlive the session where its catalog does (a Hive metastore, say).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import scratch_path
from tidewater.plans.warehouse import warehouse_refresh
from tidewater.schemas import RAW_TABLES
from tidewater.sources.layers import current_load_id, read_published, table_path

STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")
OBJECTS = {"bronze": RAW_TABLES, "silver": RAW_TABLES, "gold": STAR_TABLES}


def name_stored_table(spark: SparkSession, name: str, stored: DataFrame, location: str) -> None:
    """Let the catalog table ``name`` hold the rows stored at ``location``; its earlier files stay where they are."""
    columns = [(f.name.lower(), f.dataType) for f in stored.schema.fields]
    if spark.catalog.tableExists(name) and [(f.name.lower(), f.dataType) for f in spark.table(name).schema.fields] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    # A table of other columns is replaced; being external, it leaves its files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    listed = ", ".join(f"`{column}` {kind.simpleString()}" for column, kind in columns)
    spark.sql(f"CREATE TABLE {name} ({listed}) USING parquet LOCATION '{location}'")


def build_named_warehouse(spark: SparkSession, extracts: Mapping[str, str], warehouse: str, as_of=None) -> None:
    """Load the extracts (a path for each raw table), clean them, build the star schema from the stored cleaned tables, and name all 15."""
    warehouse_refresh(spark, extracts, warehouse, as_of)
    for layer, tables in OBJECTS.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{warehouse.rstrip('/')}/catalog/{layer}'")
        for table in tables:
            load = current_load_id(spark, warehouse, layer, table)
            name_stored_table(spark, f"{layer}.{table}", read_published(spark, warehouse, layer, table, load),
                              f"{table_path(warehouse, layer, table)}/load_id={load}")


def describe_named_warehouse(spark: SparkSession) -> DataFrame:
    """Every named table as a new session finds it: schema_name, object_name, column_names, rows."""
    later = spark.newSession()
    rows = []
    for layer, tables in OBJECTS.items():
        for name in tables:
            table = later.table(f"{layer}.{name}")
            rows.append((layer, name, [c.lower() for c in table.columns], table.count()))
    return spark.createDataFrame(rows, "schema_name string, object_name string, column_names array<string>, rows bigint")


def run_warehouse_catalog(spark: SparkSession, extracts: Mapping[str, str], as_of=None, warehouse: str | None = None) -> DataFrame:
    build_named_warehouse(spark, extracts, warehouse or scratch_path(spark, "warehouse"), as_of)
    return describe_named_warehouse(spark)
