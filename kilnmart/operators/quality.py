"""Data-quality checks on the warehouse tables.

Each check returns the offending rows or keys, never a sample: a check that
passes returns an empty DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.functions import canonical_text, joined_names, key_text
from kilnmart.operators.merge import CRAFTSMAN, CUSTOMER, PRODUCT
from kilnmart.schemas import FACT_KEY, STATUSES
from kilnmart.sources.tables import Warehouse


def orphan_facts(wh: Warehouse) -> DataFrame:
    """Fact rows whose customer, product or craftsman id has no dimension row."""
    fact = wh.f_order.select("order_id", "customer_id", "product_id", "craftsman_id")
    flags = []
    for name, dim, id_col in [
        ("customer", wh.d_customer, "customer_id"),
        ("product", wh.d_product, "product_id"),
        ("craftsman", wh.d_craftsman, "craftsman_id"),
    ]:
        present = dim.select(id_col).distinct().withColumn(f"has_{name}", F.lit(True))
        fact = fact.join(present, id_col, "left")
        flags.append((name, F.col(f"has_{name}").isNull()))
    missing = reduce(lambda a, b: a | b, [cond for _, cond in flags])
    return fact.where(missing).select("order_id", joined_names(flags).alias("missing"))


def invalid_order_dates(fact: DataFrame) -> DataFrame:
    """One row per fact row and broken date rule."""
    created, completed, status = (
        F.col("order_created_date"),
        F.col("order_completion_date"),
        F.col("order_status"),
    )
    rules = [
        ("completed_before_created", completed < created),
        ("done_without_completion", (status == "done") & completed.isNull()),
        ("completion_not_done", completed.isNotNull() & ~status.eqNullSafe("done")),
        ("created_after_load", created > F.to_date("load_dttm")),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return fact.select("order_id", F.explode(broken).alias("rule"))


def status_profile(df: DataFrame, source: str) -> DataFrame:
    """Rows per distinct status, NULL included, marking the four recognised values."""
    return (
        df.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(source).alias("source"),
            "order_status",
            "n_rows",
            F.coalesce(F.col("order_status").isin(STATUSES), F.lit(False)).alias("recognised"),
        )
    )


def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(*FACT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("order_id").alias("min_order_id"),
            F.max("order_id").alias("max_order_id"),
        )
        .where(F.col("n_rows") >= 2)
    )


def duplicate_dimension_keys(wh: Warehouse) -> DataFrame:
    """Natural keys held by two or more rows of their dimension, with the ids."""
    parts = []
    for entity in (CRAFTSMAN, PRODUCT, CUSTOMER):
        dim = wh.table(entity.table)
        counts = dim.groupBy(*entity.key).agg(F.count(F.lit(1)).alias("n_rows"))
        dup_keys = counts.where(F.col("n_rows") >= 2)
        ids = (
            dim.join(dup_keys, entity.key, "left_semi")
            .groupBy(*entity.key)
            .agg(F.array_sort(F.collect_list(entity.id_col)).alias("ids"))
        )
        parts.append(
            dup_keys.join(ids, entity.key).select(
                F.lit(entity.name).alias("entity"),
                key_text(*entity.key).alias("natural_key"),
                "n_rows",
                "ids",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def customer_twins(customers: DataFrame) -> DataFrame:
    """Canonical (name, email) pairs held by two or more customer ids."""
    canon = customers.select(
        "customer_id",
        canonical_text("customer_name").alias("canonical_name"),
        canonical_text("customer_email").alias("canonical_email"),
    )
    per_key = canon.groupBy("canonical_name", "canonical_email").agg(
        F.count_distinct("customer_id").alias("n_ids")
    )
    twins = per_key.where(F.col("n_ids") >= 2)
    ids = (
        canon.join(twins, ["canonical_name", "canonical_email"], "left_semi")
        .groupBy("canonical_name", "canonical_email")
        .agg(F.array_sort(F.collect_set("customer_id")).alias("ids"))
    )
    return ids.join(twins, ["canonical_name", "canonical_email"]).select(
        "canonical_name", "canonical_email", "ids", "n_ids"
    )
