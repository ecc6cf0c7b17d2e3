"""Catalog tables and views for teams that keep the warehouse in a Spark metastore.

These are the table-level sinks: recreate a table with a declared schema, replace its rows,
append a query result by column name, publish a view, and read a table or view by name. Schemas
never change on a refresh: rows are written into the declared columns with ``insertInto``
(``saveAsTable`` with overwrite would replace the declared schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view by (layer-qualified) name."""
    return spark.table(name)


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Drop the table if present and create it empty as a Parquet table with ``schema``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{where}")


def _in_table_order(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` with the table's columns in table order; columns ``df`` lacks become NULL.

    Names are matched ignoring case; a column that the table lacks is an error.
    """
    fields = spark.table(name).schema.fields
    given = {c.lower(): c for c in df.columns}
    unknown = sorted(set(given) - {f.name.lower() for f in fields})
    if unknown or len(given) < len(df.columns):
        raise ValueError(f"columns that {name} lacks or that repeat: {unknown or df.columns}")
    return df.select(*[(F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in fields])


def full_refresh(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace every row of the table with ``df``, keeping the declared schema."""
    _in_table_order(spark, df, name).write.insertInto(name, overwrite=True)


def append_select(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` matching columns by name; table columns it lacks are NULL."""
    _in_table_order(spark, df, name).write.insertInto(name, overwrite=False)


def publish_view(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Create or replace a session view over ``df`` (a lazily evaluated query)."""
    df.createOrReplaceTempView(name)
