"""Clustering customer records that belong to one person.

Two records are linked when their canonical emails are equal, or their
canonical names and birthdays are. Every link key ties its records to the
smallest of them, and clusters are the connected components of these ties,
which take few rounds however long a chain of links is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.functions import canonical_text
from kilnmart.operators.components import connected_components
from kilnmart.sources.store import cut_lineage


def link_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) pairs: one key per canonical email, one per name and birthday."""
    canon = customers.select(
        "customer_id",
        canonical_text("customer_email").alias("email"),
        canonical_text("customer_name").alias("name"),
        "customer_birthday",
    )
    by_email = canon.where(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), "email").alias("key")
    )
    by_name = canon.where(
        F.col("name").isNotNull() & F.col("customer_birthday").isNotNull()
    ).select(
        "customer_id",
        F.concat(F.lit("n:"), "name", F.lit("|"), F.col("customer_birthday").cast("string")).alias(
            "key"
        ),
    )
    return by_email.unionByName(by_name).distinct()


def customer_clusters(customers: DataFrame) -> DataFrame:
    """Per customer_id: cluster_id (smallest id in its cluster) and cluster_size."""
    keys = cut_lineage(link_keys(customers))
    least = keys.groupBy("key").agg(F.min("customer_id").alias("b"))
    ties = keys.join(least, "key").select(F.col("customer_id").alias("a"), "b")
    found = connected_components(ties).withColumnRenamed("node", "customer_id")
    labels = cut_lineage(
        customers.select("customer_id")
        .distinct()
        .join(found, "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
