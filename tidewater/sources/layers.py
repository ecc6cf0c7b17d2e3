"""Versioned storage of warehouse layers with all-or-nothing publishing.

Parquet tables have no transactions, so each load of a layer writes every table into a new
``load_id=<id>`` partition and only then appends one record to the layer's commit log. Readers
resolve the newest committed load id once and read that partition of each table (partition
pruning keeps the scan to it). A load that fails part-way never writes its commit record, so
readers keep seeing the previous load in full; a load that is restarted simply writes a new
load id.

Layout under the warehouse root::

    <root>/<layer>/<table>/load_id=<id>/part-*.parquet
    <root>/<layer>/_commits/load_id=<id>/part-*.json
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.config import scratch_path

_COMMIT_SCHEMA = T.StructType([T.StructField("load_id", T.StringType()), T.StructField("committed_at", T.StringType()),
                               T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def new_load_id() -> str:
    """A load id that sorts after every earlier one: UTC time to the microsecond plus a random tail."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_table(df: DataFrame, root: str, layer: str, table: str, load_id: str) -> None:
    """Write one table of a load into its own partition folder (replacing a partial earlier try)."""
    df.write.mode("overwrite").parquet(f"{table_path(root, layer, table)}/load_id={load_id}")


def commit_load(spark: SparkSession, root: str, layer: str, load_id: str, counts: dict[str, int]) -> None:
    """Publish a load: one small JSON write naming its tables and row counts."""
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    rows = [(load_id, now, name, int(n)) for name, n in counts.items()]
    (spark.createDataFrame(rows, _COMMIT_SCHEMA).drop("load_id").coalesce(1)
     .write.mode("overwrite").json(f"{table_path(root, layer, '_commits')}/load_id={load_id}"))


def commits(spark: SparkSession, root: str, layer: str) -> DataFrame | None:
    """The commit log of a layer, or None before the first commit. Other read errors are raised."""
    path = table_path(root, layer, "_commits")
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_loads(spark: SparkSession, root: str, layer: str, table: str | None = None) -> list[str]:
    """The ids of all committed loads of a layer (of those that hold ``table``, if given), oldest first."""
    log = commits(spark, root, layer)
    if log is None:
        return []
    if table is not None:
        log = log.filter(F.col("table_name") == table)
    return sorted(r.load_id for r in log.select("load_id").distinct().collect())


def current_load_id(spark: SparkSession, root: str, layer: str, table: str | None = None) -> str | None:
    """The newest committed load id of a layer (or of one of its tables), or None before the first commit."""
    return max(committed_loads(spark, root, layer, table), default=None)


def read_published(spark: SparkSession, root: str, layer: str, table: str, load_id: str | None = None) -> DataFrame:
    """The published version of a table (the given load id, else the newest load that holds the table)."""
    load_id = load_id or current_load_id(spark, root, layer, table)
    if load_id is None:
        raise FileNotFoundError(f"table {table!r} of layer {layer!r} under {root} has no published load")
    return spark.read.parquet(f"{table_path(root, layer, table)}/load_id={load_id}")


def read_loads(spark: SparkSession, root: str, layer: str, table: str, load_ids: list[str]) -> DataFrame:
    """The rows of several loads of a table together, for tables whose loads each add rows."""
    path = table_path(root, layer, table)
    return spark.read.parquet(*[f"{path}/load_id={i}" for i in load_ids])


def publish_layer(spark: SparkSession, root: str, layer: str, frames: dict[str, DataFrame],
                  load_id: str | None = None) -> tuple[str, dict[str, int]]:
    """Write every frame as a table of a new load, then commit them together.

    Row counts are read back from the written files (Parquet footers), so the commit records what
    readers will see. Any failure before the commit leaves the previous load published.
    """
    load_id = load_id or new_load_id()
    for table, df in frames.items():
        write_table(df, root, layer, table, load_id)
    counts = {table: spark.read.parquet(f"{table_path(root, layer, table)}/load_id={load_id}").count()
              for table in frames}
    commit_load(spark, root, layer, load_id, counts)
    return load_id, counts


def publish_table(df: DataFrame, layer: str, table: str, warehouse: str | None = None) -> DataFrame:
    """Publish ``df`` as a new load of one table and return the stored rows.

    Without a ``warehouse`` folder the table goes to a new one under the shared checkpoint folder.
    """
    spark = df.sparkSession
    root = warehouse or scratch_path(spark, "warehouse")
    load_id, _ = publish_layer(spark, root, layer, {table: df})
    return read_published(spark, root, layer, table, load_id)
