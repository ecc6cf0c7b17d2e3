"""Customer history: type-2 versions, snapshots as of a date, change logs and stable keys.

Versions are built with windows partitioned by customer id; a customer has a handful of
versions, so no partition grows with the data beyond one customer's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import GENDER_CODES, MARITAL_CODES, decode_codes, trim_spaces
from tidewater.operators.keys import dense_keys
from tidewater.sources.layers import publish_table
from tidewater.sources.tables import read_table

ATTRIBUTES = ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")


def customer_history_scd2(raw_customers: DataFrame) -> DataFrame:
    """Every cleaned version of each customer with its validity range.

    One row per (id, record date) is kept: the smallest by the remaining columns, NULLs first.
    ``valid_to`` is the day before the next version starts; only the last version is current.
    """
    dated = raw_customers.filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    pick = Window.partitionBy("cst_id", "cst_create_date").orderBy(*[F.col(c).asc_nulls_first() for c in ATTRIBUTES])
    one = dated.withColumn("__rn", F.row_number().over(pick)).filter(F.col("__rn") == 1)
    order = Window.partitionBy("cst_id").orderBy("cst_create_date")
    nxt = F.lead("cst_create_date").over(order)
    return one.select(
        "cst_id", F.row_number().over(order).cast("int").alias("version"), "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"), trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_material_status", MARITAL_CODES).alias("cst_material_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"), F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def run_customer_history_scd2(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The customer history, published in ``warehouse``."""
    history = customer_history_scd2(read_table(spark, source_dir, "crm_cust_info"))
    return publish_table(history, "history", "customer_history", warehouse)


def customer_snapshot_as_of(history: DataFrame, snapshot_date: str) -> DataFrame:
    """The version of each customer valid on ``snapshot_date``; later customers are absent."""
    d = F.lit(snapshot_date).cast("date")
    valid = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d <= F.col("valid_to")))
    return history.filter(valid).select("cst_id", "version", *ATTRIBUTES, "valid_from")


def run_customer_snapshot_as_of(spark: SparkSession, source_dir: str, as_of=None,
                                snapshot_date: str = "2023-06-30") -> DataFrame:
    return customer_snapshot_as_of(customer_history_scd2(read_table(spark, source_dir, "crm_cust_info")), snapshot_date)


def customer_change_log(history: DataFrame) -> DataFrame:
    """One row per attribute that changed between consecutive versions (NULL equals NULL)."""
    w = Window.partitionBy("cst_id").orderBy("version")
    with_prev = history.select("cst_id", "version", "valid_from", *ATTRIBUTES,
                               *[F.lag(c).over(w).alias(f"__prev_{c}") for c in ATTRIBUTES])
    changes = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"__prev_{c}")),
                      F.struct(F.lit(c).alias("column_name"), F.col(f"__prev_{c}").alias("old_value"),
                               F.col(c).alias("new_value")))
               for c in ATTRIBUTES]
    exploded = with_prev.select("cst_id", F.col("valid_from").alias("changed_on"),
                                F.explode(F.array_compact(F.array(*changes))).alias("c"))
    return exploded.select("cst_id", "changed_on", "c.column_name", "c.old_value", "c.new_value")


def run_customer_change_log(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return customer_change_log(customer_history_scd2(read_table(spark, source_dir, "crm_cust_info")))


def assign_stable_keys(current_ids: DataFrame, key_map: DataFrame, id_col: str = "customer_id",
                       key_col: str = "customer_key") -> DataFrame:
    """Keep every id's stored key; number new ids after the largest stored key, in id order.

    ``key_map`` holds (id, key) from earlier loads. New ids are found with an anti-join and
    numbered with ``dense_keys``, so existing keys never change and no step is global.
    """
    ids = current_ids.select(id_col).distinct()
    known = ids.join(key_map.select(id_col, key_col), id_col)
    top = key_map.agg(F.max(key_col)).first()[0] or 0
    fresh = dense_keys(ids.join(key_map.select(id_col), id_col, "left_anti"), [id_col], "__n")
    new = fresh.select(id_col, (F.col("__n") + F.lit(top)).cast("long").alias(key_col))
    return (known.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def update_key_map(spark: SparkSession, current_ids: DataFrame, key_map_path: str, output_path: str) -> DataFrame:
    """Read the stored key map, assign keys to the current ids and write the updated map.

    The new map, which also keeps ids no longer present, goes to ``output_path`` (a new folder per
    load), so a failed run never damages the stored map it read. Returns the current ids' keys.
    """
    key_map = spark.read.parquet(key_map_path)
    assigned = assign_stable_keys(current_ids, key_map)
    retired = key_map.join(assigned.select("customer_id"), "customer_id", "left_anti").withColumn("is_new", F.lit(False))
    assigned.unionByName(retired.select(*assigned.columns)).write.mode("overwrite").parquet(output_path)
    stored = spark.read.parquet(output_path)
    return stored.join(current_ids.select("customer_id").distinct(), "customer_id", "left_semi")


def initial_key_map(customers: DataFrame, id_col: str = "cst_id") -> DataFrame:
    """A first key map: ids numbered 1..M in ascending order."""
    ids = customers.select(F.col(id_col).alias("customer_id")).distinct()
    return dense_keys(ids, ["customer_id"], "customer_key")
