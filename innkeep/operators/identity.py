"""Finding customer records that describe the same person or household.

Text is compared in normal form: trimmed, inner white-space runs made one
space, Unicode lower case.

:func:`linked_customer_clusters` computes connected components of the
"shares a normal address or a normal full name" relation without emitting
the pairs of a group: every customer is linked to at most two key nodes
(its address and its name), and labels (the smallest customer id reached so
far) are propagated customer -> key -> customer until nothing changes.  Each
round is two grouped minimums; a key shared by a huge share of customers is
just a large group with map-side partial aggregation.  Each customer also takes
over the label of its label, which shortens long chains; state is checkpointed
between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import normal_text
from innkeep.session import cut_lineage
from innkeep.sources.tables import Lodging


def duplicate_customer_groups(db: Lodging) -> DataFrame:
    """Customer ids registering the same normalised first name, last name and
    address; one row per id in a group of two or more ids."""
    c = db.customers.select(
        "customerid",
        normal_text("firstname").alias("f"),
        normal_text("lastname").alias("l"),
        normal_text("address").alias("a"),
    ).where(F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("a").isNotNull())
    c = c.distinct()
    groups = c.groupBy("f", "l", "a").agg(
        F.min("customerid").alias("group_id"), F.count_distinct("customerid").alias("size")
    ).where(F.col("size") >= 2)
    return c.join(groups, ["f", "l", "a"]).select("customerid", "group_id", "size").distinct()


def merge_duplicate_customers(db: Lodging) -> tuple[DataFrame, Lodging, DataFrame]:
    """Make each group of :func:`duplicate_customer_groups` one customer.

    The smallest id remains, with the names and address stored under it and the
    earliest registration day of the group; bookings and rentings follow.  Returns
    ``(summary, tables, id_map)``: each remaining customer with the ids merged into
    it and its numbers of bookings and rentings, the three new tables, and
    ``merged_id, customerid`` for every id given up.
    """
    groups = cut_lineage(duplicate_customer_groups(db).select("customerid", F.col("group_id").alias("_into")))
    id_map = groups.where("customerid <> _into").select(F.col("customerid").alias("merged_id"), F.col("_into").alias("customerid"))

    stored = db.customers.distinct()
    since = stored.select("customerid", "dateofregistration").join(groups, "customerid").groupBy(F.col("_into").alias("customerid")).agg(
        F.min("dateofregistration").alias("_since"),
        F.array_sort(F.collect_set(F.when(F.col("customerid") != F.col("_into"), F.col("customerid")))).alias("merged_ids"),
    )
    left = stored.join(id_map.select(F.col("merged_id").alias("customerid")), "customerid", "left_anti").join(since, "customerid", "left")
    left = left.withColumn("dateofregistration", F.coalesce("_since", "dateofregistration")).drop("_since")

    def follow(stays: DataFrame) -> DataFrame:
        ids = id_map.select(F.col("merged_id").alias("customerid"), F.col("customerid").alias("_into"))
        return stays.distinct().join(ids, "customerid", "left").withColumn("customerid", F.coalesce("_into", "customerid")).select(*stays.columns)

    tables = db.replace(customers=left.select(*stored.columns), bookings=follow(db.bookings), rentings=follow(db.rentings))

    def count(stays: DataFrame, key: str, name: str) -> DataFrame:
        return stays.select("customerid", key).distinct().groupBy("customerid").agg(F.count(F.lit(1)).alias(name))

    summary = (
        left.join(count(tables.bookings, "bookingid", "bookings"), "customerid", "left")
        .join(count(tables.rentings, "rentingid", "rentings"), "customerid", "left")
        .withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<bigint>")))
        .fillna(0, ["bookings", "rentings"])
    )
    return summary.select(*stored.columns, "merged_ids", "bookings", "rentings"), tables, id_map


def customer_links(db: Lodging) -> DataFrame:
    """(customerid, key) edges: the normal address, and the normal full name
    when both parts are non-empty."""
    c = db.customers.select(
        "customerid",
        normal_text("address").alias("a"),
        normal_text("firstname").alias("f"),
        normal_text("lastname").alias("l"),
    )
    by_addr = c.where(F.col("a").isNotNull()).select("customerid", F.concat(F.lit("a:"), "a").alias("key"))
    named = F.col("f").isNotNull() & F.col("l").isNotNull() & (F.col("f") != "") & (F.col("l") != "")
    by_name = c.where(named).select(
        "customerid", F.concat(F.lit("n:"), F.to_json(F.array("f", "l"))).alias("key")
    )
    return by_addr.unionByName(by_name).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in a node-key bipartite graph.

    ``edges``: ``customerid, key``.  Returns ``customerid, label``.  Each round
    takes the smallest label next to a node or that of its label's own node, so
    that labels cross a long chain in ever longer steps.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.groupBy("customerid").agg(F.col("customerid").alias("label")).select("customerid", "label"))
    while True:
        key_min = edges.join(labels, "customerid").groupBy("key").agg(F.min("label").alias("k_label"))
        pulled = edges.join(key_min, "key").groupBy("customerid").agg(F.min("k_label").alias("pulled"))
        above = labels.select(F.col("customerid").alias("label"), F.col("label").alias("above"))
        best = F.least("label", "pulled", "above")
        nxt = labels.join(pulled, "customerid", "left").join(above, "label", "left").select(
            "customerid", best.alias("label"), (best < F.col("label")).alias("_moved")
        )
        nxt = cut_lineage(nxt)
        moved = nxt.where("_moved").limit(1).count() > 0
        labels = nxt.drop("_moved")
        if not moved:
            return labels


def linked_customer_clusters(db: Lodging) -> DataFrame:
    """Clusters of customers linked by a shared normal address or full name,
    transitively; one row per customer in a cluster of two or more ids."""
    labels = connected_labels(customer_links(db))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return labels.join(sizes, "label").select("customerid", F.col("label").alias("cluster_id"), "size")


DUPLICATE_CUSTOMER_GROUPS_SQL = """
WITH c AS (
  SELECT DISTINCT customerid,
    lower(trim(regexp_replace(firstname, '\\s+', ' ', 'g'))) AS f,
    lower(trim(regexp_replace(lastname, '\\s+', ' ', 'g'))) AS l,
    lower(trim(regexp_replace(address, '\\s+', ' ', 'g'))) AS a
  FROM customers
  WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND address IS NOT NULL
),
g AS (SELECT f, l, a, min(customerid) AS group_id, count(DISTINCT customerid) AS size FROM c GROUP BY f, l, a
      HAVING count(DISTINCT customerid) >= 2)
SELECT DISTINCT c.customerid, g.group_id, CAST(g.size AS BIGINT) AS size FROM c JOIN g USING (f, l, a)
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH g AS ({DUPLICATE_CUSTOMER_GROUPS_SQL}),
b AS (SELECT coalesce(group_id, b.customerid) AS id, count(DISTINCT bookingid) AS n FROM bookings b LEFT JOIN g USING (customerid) GROUP BY 1),
r AS (SELECT coalesce(group_id, r.customerid) AS id, count(DISTINCT rentingid) AS n FROM rentings r LEFT JOIN g USING (customerid) GROUP BY 1),
m AS (SELECT group_id, list(DISTINCT g.customerid ORDER BY g.customerid) FILTER (g.customerid <> group_id) AS merged_ids,
             min(c.dateofregistration) AS since FROM g JOIN customers c USING (customerid) GROUP BY group_id)
SELECT DISTINCT c.customerid, c.firstname, c.lastname, c.address, coalesce(m.since, c.dateofregistration) AS dateofregistration,
       coalesce(m.merged_ids, []) AS merged_ids, coalesce(b.n, 0) AS bookings, coalesce(r.n, 0) AS rentings
FROM customers c LEFT JOIN m ON m.group_id = c.customerid LEFT JOIN b ON b.id = c.customerid LEFT JOIN r ON r.id = c.customerid
WHERE c.customerid NOT IN (SELECT customerid FROM g WHERE customerid <> group_id)
"""
