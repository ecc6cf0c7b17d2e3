"""Reading the raw extract tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import scratch_path
from tidewater.schemas import LANDING_SCHEMA, RAW_SCHEMAS, SIGNUP_SCHEMA

_OTHER_SCHEMAS = {"sales_landing": LANDING_SCHEMA, "crm_cust_signup": SIGNUP_SCHEMA}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of that table.

    The schema is given to the reader, so no file footer is opened to infer it, and Parquet column
    pruning and filter pushdown still apply to whatever a job selects later.
    """
    schema = RAW_SCHEMAS.get(name) or _OTHER_SCHEMAS.get(name)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again, for results that several steps use."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw extracts as lazily read DataFrames keyed by table name."""
    return {name: read_table(spark, folder, name) for name in RAW_SCHEMAS}
