"""Customers who may be on record twice: the same ERP identifier and nearly the same name.

An identifier can be shared by very many records (a wholesale account, a till's default number), so names aren't compared in all
pairs. A name cut into one piece more than the edits allowed keeps at least one piece whole. Records therefore meet on identifier, piece and
the piece's place, give or take the edits before it, which finds every pair and spreads a common identifier over many join keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import canonical_identifier
from tidewater.plans.silver import clean_customers
from tidewater.sources.tables import materialised, read_table


def _piece(number, length, pieces: int):
    """Start and length of piece ``number`` of a name of ``length`` characters."""
    start = F.floor(length * number / pieces)
    return start, F.floor(length * (number + 1) / pieces) - start


def identified_records(customers: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Cleaned ``customers`` with a full name (``name``) and an ``erp_identifier`` found in ``identifiers``; others can't be told to be anybody else."""
    named = customers.filter("cst_firstname != '' and cst_lastname != ''").select(
        "cst_id", canonical_identifier("cst_key").alias("erp_identifier"), F.upper(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name"))
    return named.join(identifiers.filter("erp_identifier != ''").distinct(), "erp_identifier", "left_semi")


def merge_candidates(customers: DataFrame, identifiers: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of cleaned ``customers`` with one ERP identifier whose full names are at most ``max_distance`` edits apart.

    ``identifiers`` lists the canonical identifiers known to the ERP (column ``erp_identifier``); others link nobody. Records
    without an identifier, first or last name are in no pair.
    """
    return near_names(identified_records(customers, identifiers), max_distance)


def near_names(named: DataFrame, max_distance: int = 2) -> DataFrame:
    """The pairs of ``merge_candidates`` among records with cst_id, erp_identifier and name."""
    pieces = max_distance + 1
    # A record alone with its identifier has no partner.
    shared = named.groupBy("erp_identifier").count().filter("count > 1").select("erp_identifier")
    records = materialised(named.join(shared, "erp_identifier", "left_semi").withColumn("size", F.char_length("name")), "named-records")

    numbers = F.array(*[F.lit(k) for k in range(pieces)])
    start, width = _piece(F.col("number"), F.col("size"), pieces)
    shorter = (records.withColumn("number", F.explode(numbers)).withColumn("at", start).withColumn("width", width)
               .select("erp_identifier", F.col("size").alias("base"), "number", F.substring("name", F.col("at") + 1, F.col("width")).alias("piece"),
                       F.col("cst_id").alias("a"), F.col("name").alias("a_name")))
    # The longer name of a pair is read as a partner of each length that the shorter may have, with the piece moved by up to max_distance.
    start, width = _piece(F.col("number"), F.col("base"), pieces)
    longer = (records.withColumn("base", F.explode(F.sequence(F.greatest(F.lit(1), F.col("size") - max_distance), F.col("size"))))
              .withColumn("number", F.explode(numbers)).withColumn("at", start).withColumn("width", width)
              .withColumn("at", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - max_distance), F.least(F.col("size") - F.col("width"), F.col("at") + max_distance))))
              .select("erp_identifier", "base", "number", F.substring("name", F.col("at") + 1, F.col("width")).alias("piece"),
                      F.col("cst_id").alias("b"), F.col("name").alias("b_name"), F.col("size").alias("b_size"))
              .distinct())
    once = (F.col("b_size") > F.col("base")) | (F.col("a") < F.col("b"))
    distance = F.levenshtein("a_name", "b_name", max_distance)
    pairs = shorter.join(longer, ["erp_identifier", "base", "number", "piece"]).filter(once & (F.col("a") != F.col("b")) & (distance >= 0))
    return pairs.select(F.least("a", "b").alias("cst_id_a"), F.greatest("a", "b").alias("cst_id_b"), "erp_identifier", distance.alias("name_distance")).distinct()


def recorded_customers(spark: SparkSession, source_dir: str, as_of: _dt.datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned customers on record (``crm_cust_info``) and signed up in the stores (``crm_cust_signup``), and the identifiers known to the ERP."""
    raw = read_table(spark, source_dir, "crm_cust_info").unionByName(read_table(spark, source_dir, "crm_cust_signup"))
    identifiers = (read_table(spark, source_dir, "erp_cust_az12").select("cid").unionByName(read_table(spark, source_dir, "erp_loc_a101").select("cid"))
                   .select(canonical_identifier("cid").alias("erp_identifier")))
    return clean_customers(raw, resolve_as_of(spark, as_of)), identifiers


def run_customer_merge_candidates(spark: SparkSession, source_dir: str, as_of: _dt.datetime | str | None = None, max_distance: int = 2) -> DataFrame:
    """Merge candidates among the customers on record and those signed up in the stores."""
    return merge_candidates(*recorded_customers(spark, source_dir, as_of), max_distance)
