"""Clusters of billing customers and CRM accounts linked through the account map.

Connected components of the bipartite customer-account graph by min-label
propagation: every node repeatedly takes the smallest account id among its
neighbours' labels until nothing changes.  Each round is two joins and two
partial aggregates over the edges; rounds grow with the graph's diameter,
not its size.  Lineage is cut every round with a reliable checkpoint in the
session's checkpoint folder, so a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compclose.sources.sinks import workspace_root


def customer_account_clusters(account_map: DataFrame) -> DataFrame:
    """One row per node: node_type, node_id, cluster_id (smallest account id), cluster_size.

    Labels only ever decrease, so propagation stops after at most as many
    rounds as the longest shortest path in a cluster; no round limit is needed.
    """
    spark = account_map.sparkSession
    workspace_root(spark)  # makes sure a checkpoint folder is set
    edges = (
        account_map.where(
            F.col("customer_external_id").isNotNull() & F.col("account_id").isNotNull()
        )
        .select(F.col("customer_external_id").alias("c"), F.col("account_id").alias("a"))
        .distinct()
        .checkpoint()
    )
    # Round 0: a customer's label is its smallest account.
    cust = edges.groupBy("c").agg(F.min("a").alias("label"))
    while True:
        acct = (
            edges.join(cust, "c").groupBy("a").agg(F.min("label").alias("label"))
        )
        new_cust = (
            edges.join(acct, "a").groupBy("c").agg(F.min("label").alias("label")).checkpoint()
        )
        changed = (
            new_cust.join(cust.withColumnRenamed("label", "_old"), "c")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        cust = new_cust
        if not changed:
            break
    acct = edges.join(cust, "c").groupBy("a").agg(F.min("label").alias("label"))
    nodes = cust.select(F.lit("customer").alias("node_type"), F.col("c").alias("node_id"),
                        F.col("label").alias("cluster_id")).unionByName(
        acct.select(F.lit("account").alias("node_type"), F.col("a").alias("node_id"),
                    F.col("label").alias("cluster_id"))
    )
    sizes = nodes.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return nodes.join(sizes, "cluster_id").select("node_type", "node_id", "cluster_id",
                                                  "cluster_size")
