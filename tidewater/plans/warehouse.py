"""Warehouse runs: raw load from extract files, cleaned layer, star schema, all published atomically.

``bronze_load`` binds comma-separated extract files to the declared raw schemas and fails on the
first malformed line; ``silver_load`` cleans the six raw tables; ``warehouse_refresh`` runs both
and then builds and publishes the dimensions and the fact from that one snapshot. Each layer is
published with ``sources.layers.publish_layer``: everything is written first and committed with
one record, so readers see a layer wholly old or wholly new.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.config import resolve_as_of, scratch_path
from tidewater.plans.gold import dim_customers, dim_products, fact_sales
from tidewater.plans.silver import clean_all
from tidewater.schemas import RAW_SCHEMAS, RAW_TABLES
from tidewater.sources.layers import publish_layer, read_published
from tidewater.sources.tables import read_raw_tables

_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
_LAYER_COUNTS = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                              T.StructField("rows", T.LongType())])


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read delimited text by position into the declared types, skipping one header line.

    Empty fields become NULL, spaces inside fields are kept, quotes are ordinary characters, and
    a line with the wrong number of fields or an unparsable value fails the read. So does a line of
    blanks, tabs included, which Spark's CSV reader would skip. Timestamps are whole: at least a full date.
    """
    if not spark.read.text(path).filter(F.col("value").rlike(r"^[\x00-\x20]*$")).isEmpty():
        raise ValueError(f"blank line in {path}")
    return (spark.read.schema(schema)
            .options(header=True, sep=sep, quote="", escape="", mode="FAILFAST", enforceSchema=True,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="",
                     dateFormat="yyyy-MM-dd", timestampNTZFormat="yyyy-MM-dd[['T'][' ']HH:mm:ss[.SSSSSS]]", enableDateTimeParsingFallback=False)
            .csv(path))


def extract_path(source_dir: str, table: str) -> str:
    """Folder holding the extract files of one table."""
    return f"{source_dir.rstrip('/')}/{table}"


def read_extracts(spark: SparkSession, source: str | Mapping[str, str]) -> dict[str, DataFrame]:
    """The six extracts, from one folder that holds a folder for each table, or from a path given for each table."""
    paths = {t: extract_path(source, t) for t in RAW_TABLES} if isinstance(source, str) else source
    if missing := set(RAW_TABLES) - set(paths):
        raise ValueError(f"no path for {sorted(missing)}")
    return {t: csv_ingest(spark, paths[t], RAW_SCHEMAS[t]) for t in RAW_TABLES}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], _COUNTS)


def bronze_load(spark: SparkSession, source: str | Mapping[str, str], warehouse: str) -> tuple[str, dict[str, int]]:
    """Load the six extracts into a new raw-layer load and publish it; returns (load id, counts).

    A malformed line fails its table's write, so nothing is committed and the previously
    published raw layer stays visible.
    """
    return publish_layer(spark, warehouse, "bronze", read_extracts(spark, source))


def silver_load(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str, as_of=None) -> tuple[str, dict[str, int]]:
    """Clean the six raw tables with one ``as_of`` and publish them together."""
    return publish_layer(spark, warehouse, "silver", clean_all(raw, resolve_as_of(spark, as_of)))


def gold_load(spark: SparkSession, silver: dict[str, DataFrame], warehouse: str) -> tuple[str, dict[str, int]]:
    """Build the dimensions and the fact from one snapshot of the cleaned layer and publish them; see ``gold.stored_star``."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], customers, products)
    return publish_layer(spark, warehouse, "gold",
                         {"dim_customers": customers, "dim_products": products, "fact_sales": fact})


def read_layer(spark: SparkSession, warehouse: str, layer: str, tables, load_id: str | None = None) -> dict[str, DataFrame]:
    return {t: read_published(spark, warehouse, layer, t, load_id) for t in tables}


def warehouse_refresh(spark: SparkSession, source: str | Mapping[str, str], warehouse: str, as_of=None) -> DataFrame:
    """Extract files to star schema: raw load, cleaned layer, then dimensions and fact.

    Each step reads the load the previous step just committed, so one run works on one
    snapshot; rerunning on the same files publishes identical contents under new load ids.
    """
    bronze_id, bronze_counts = bronze_load(spark, source, warehouse)
    raw = read_layer(spark, warehouse, "bronze", RAW_TABLES, bronze_id)
    silver_id, silver_counts = silver_load(spark, raw, warehouse, as_of)
    silver = read_layer(spark, warehouse, "silver", RAW_TABLES, silver_id)
    _, gold_counts = gold_load(spark, silver, warehouse)
    rows = ([("bronze", t, n) for t, n in bronze_counts.items()] + [("silver", t, n) for t, n in silver_counts.items()]
            + [("gold", t, n) for t, n in gold_counts.items()])
    return spark.createDataFrame(rows, _LAYER_COUNTS)


def run_silver_load(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Clean the raw Parquet extracts in ``source_dir`` into a published silver layer; returns the
    published row count of each table."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    _, counts = silver_load(spark, read_raw_tables(spark, source_dir), warehouse, as_of)
    return _counts_frame(spark, counts)


def run_bronze_load(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Load the extract files under ``source_dir`` (one folder per table) and return row counts."""
    _, counts = bronze_load(spark, source_dir, warehouse)
    return _counts_frame(spark, counts)
