"""Basket mining and entity linking: frequent itemsets, association rules, co-purchase clusters and
customer identity resolution.

Itemsets are counted level by level: sets of frequent products grow by one product at a time, up to the
size asked for, and only from sets that are frequent themselves. Rules and clusters are
joins over the (small) frequent-itemset table; clusters and identities are connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import resolve_as_of
from tidewater.functions import canonical_identifier, fold
from tidewater.operators.graph import connected_components
from tidewater.plans.silver import clean_sales
from tidewater.sources.tables import materialised, read_table


def order_items(sales: DataFrame) -> DataFrame:
    """(sls_ord_num, item): the distinct non-NULL product numbers of each order, folded."""
    lines = sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    return lines.select("sls_ord_num", fold("sls_prd_key").alias("item")).distinct()


def itemset_counts(items: DataFrame, min_orders: float, max_size: int) -> DataFrame:
    """(items, orders): sets of 1..``max_size`` products that at least ``min_orders`` orders contain.

    ``items`` has one row for each order and product. An order's frequent sets grow by each of its products that
    sorts behind the set's last one, if the products without the first form a frequent set too.
    """
    counted = lambda sets: sets.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    sets = materialised(items.select("sls_ord_num", F.array("item").alias("items")), "order-items")
    level = materialised(counted(sets), "itemsets")
    sets = sets.join(level.select("items"), "items", "left_semi")
    singles, found = sets.select("sls_ord_num", F.col("items")[0].alias("next")), level
    for size in range(2, max_size + 1):
        grown = (sets.join(singles, "sls_ord_num").filter(F.col("next") > F.element_at("items", -1))
                 .select("sls_ord_num", F.concat("items", F.array("next")).alias("items")))
        if size > 2:
            tails = level.select(F.col("items").alias("tail"))
            grown = grown.join(tails, F.slice("items", 2, size - 1) == F.col("tail"), "left_semi")
        level = materialised(counted(grown), "itemsets")
        sets = grown.join(level.select("items"), "items", "left_semi")
        found = found.unionByName(level)
    return found


def _all_orders(sales: DataFrame) -> int:
    return sales.filter(F.col("sls_ord_num").isNotNull()).select("sls_ord_num").distinct().count()


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001, max_size: int = 3) -> DataFrame:
    """Itemsets of 1..``max_size`` products contained in at least ``min_support`` x T orders,
    where T counts every order (also those without a product number)."""
    total = _all_orders(sales)
    return (itemset_counts(order_items(sales), min_support * total, max_size)
            .select("items", F.size("items").cast("int").alias("size"), "orders", (F.col("orders") / F.lit(total)).alias("support")))


def run_frequent_itemsets(spark: SparkSession, source_dir: str, as_of=None, min_support: float = 0.001,
                          max_size: int = 3) -> DataFrame:
    sales = clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))
    return frequent_itemsets(sales, min_support, max_size)


def association_rules(itemsets: DataFrame, total_orders: int, min_confidence: float = 0.05) -> DataFrame:
    """Rules X -> y from frequent itemsets S of two or more items (X = S without y).

    Each itemset is split into its (at most ``max_size``) choices of consequent; the antecedent's
    count comes from the itemset table itself (every subset of a frequent set is frequent).
    """
    counts = itemsets.select(F.col("items").alias("__x"), F.col("orders").alias("__x_orders"))
    singles = itemsets.filter(F.col("size") == 1).select(F.col("items")[0].alias("__y"),
                                                         F.col("orders").alias("__y_orders"))
    split = (itemsets.filter(F.col("size") >= 2)
             .select("items", "orders", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_sort(F.array_remove("items", F.col("consequent")))))
    joined = (split.join(counts, split["antecedent"] == counts["__x"])
              .join(singles, F.col("consequent") == F.col("__y")))
    confidence = F.col("orders") / F.col("__x_orders")
    rules = joined.select("antecedent", "consequent", (F.col("orders") / F.lit(total_orders)).alias("support"),
                          confidence.alias("confidence"),
                          (confidence / (F.col("__y_orders") / F.lit(total_orders))).alias("lift"))
    return rules.filter(F.col("confidence") >= min_confidence)


def run_association_rules(spark: SparkSession, source_dir: str, as_of=None, min_support: float = 0.001,
                          max_size: int = 3, min_confidence: float = 0.05) -> DataFrame:
    sales = clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))
    itemsets = frequent_itemsets(sales, min_support, max_size)
    return association_rules(itemsets, _all_orders(sales), min_confidence)


def copurchase_components(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Clusters of products bought together: two products are linked when at least ``min_orders``
    distinct orders contain both; every product is in exactly one component.

    Linked pairs are the itemsets of two products at an absolute threshold of ``min_orders``.
    """
    items = order_items(sales)
    products = items.select(F.col("item").alias("node")).distinct()
    pairs = (itemset_counts(items, min_orders, 2).filter(F.size("items") == 2)
             .select(F.col("items")[0].alias("src"), F.col("items")[1].alias("dst")))
    comp = connected_components(products, pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("product_number"), "component", "component_size")


def run_product_copurchase_components(spark: SparkSession, source_dir: str, as_of=None, min_orders: int = 3) -> DataFrame:
    sales = clean_sales(read_table(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))
    return copurchase_components(sales, min_orders)


def identity_resolution(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Link CRM ids and ERP identifiers that denote the same customer into entities.

    Nodes are CRM ids and canonical identifier forms; each CRM row links its id to its key's
    canonical form, and each ERP identifier is its canonical form. Entities are connected
    components; each reports its smallest CRM id, smallest canonical form and number of CRM ids.
    """
    crm = customers.filter(F.col("cst_id").isNotNull()).select(
        F.concat(F.lit("c:"), F.col("cst_id").cast("string")).alias("id_node"), "cst_id",
        F.when(F.col("cst_key").isNotNull(), F.concat(F.lit("k:"), canonical_identifier("cst_key"))).alias("key_node"))
    erp = (demographics.select(F.lit("demographics").alias("source"), "cid")
           .unionByName(locations.select(F.lit("locations").alias("source"), "cid"))
           .filter(F.col("cid").isNotNull())
           .withColumn("node", F.concat(F.lit("k:"), canonical_identifier("cid"))))
    nodes = (crm.select(F.col("id_node").alias("node")).unionByName(erp.select("node")))
    edges = crm.filter(F.col("key_node").isNotNull()).select(F.col("id_node").alias("src"), F.col("key_node").alias("dst"))
    comp = connected_components(nodes, edges)
    members = comp.select(
        "component",
        F.when(F.col("node").startswith("c:"), F.expr("substring(node, 3)").cast("long")).alias("__id"),
        F.when(F.col("node").startswith("k:"), F.expr("substring(node, 3)")).alias("__key"))
    entity = members.groupBy("component").agg(F.min("__id").alias("entity_id"), F.min("__key").alias("entity_key"),
                                              F.count("__id").alias("crm_ids"))
    labelled = comp.join(entity, "component")
    crm_rows = (crm.select("id_node", F.col("cst_id").cast("string").alias("record_id")).distinct()
                .join(labelled, F.col("id_node") == F.col("node"))
                .select(F.lit("crm").alias("source"), "record_id", "entity_id", "entity_key", "crm_ids"))
    erp_rows = (erp.select("source", F.col("cid").alias("record_id"), F.col("node").alias("__n")).distinct()
                .join(labelled, F.col("__n") == F.col("node"))
                .select("source", "record_id", "entity_id", "entity_key", "crm_ids"))
    return crm_rows.unionByName(erp_rows)


def run_customer_identity_resolution(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return identity_resolution(read_table(spark, source_dir, "crm_cust_info"),
                               read_table(spark, source_dir, "erp_cust_az12"),
                               read_table(spark, source_dir, "erp_loc_a101"))
