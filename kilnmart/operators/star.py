"""Flattening the star schema into order units.

One fact row is one order unit; its price and category come from the product
dimension. All joins are inner equi-joins, so a fact row whose customer,
product or craftsman is missing drops out of every report.

Join order matters at scale. Product and craftsman are joined first; the
customer dimension is joined last, and report builders join it only after
aggregating by customer, so the largest dimension meets one row per group
rather than one per order, and a customer holding a large share of all
orders never lands in a single join task. Spark broadcasts a dimension only
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``;
otherwise it shuffles, and adaptive execution splits a hot craftsman or
product key.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.functions import days_to_complete, report_period
from kilnmart.sources.tables import Warehouse

CUSTOMER_ATTRS = [
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
]


def order_units(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with product and craftsman attributes, month and completion days.

    The customer dimension is not joined here; see ``with_customers``.
    """
    fact = wh.f_order if fact is None else fact
    product = wh.d_product.select(
        "product_id",
        "product_type",
        "product_price",
        F.col("load_dttm").alias("product_load"),
    )
    craftsman = wh.d_craftsman.select(
        "craftsman_id",
        "craftsman_name",
        F.col("load_dttm").alias("craftsman_load"),
    )
    return (
        fact.select(
            "order_id",
            "customer_id",
            "craftsman_id",
            "product_id",
            "order_status",
            report_period().alias("report_period"),
            days_to_complete().alias("days_to_complete"),
            F.col("load_dttm").alias("fact_load"),
        )
        .join(product, "product_id")
        .join(craftsman, "craftsman_id")
    )


# Order units that one task groups by customer at a time.
UNITS_PER_TASK = 1_000_000


def units_by_customer(
    wh: Warehouse, fact: DataFrame | None = None, per_task: int = UNITS_PER_TASK
) -> DataFrame:
    """Order units with each customer's in one partition, in as many partitions as they need.

    A customer has few orders a month, so adding them up before the shuffle saves
    nothing, and the table of sums would hold nearly every order of a task's files.
    Gathered first, a task holds the groups of its own partition, which stays the
    same size however many orders there are.
    """
    fact = wh.f_order if fact is None else fact
    units, needed = order_units(wh, fact), ceil(fact.count() / per_task)
    if needed > int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return units.repartition(needed, "customer_id")
    return units.repartition("customer_id")


def customers(wh: Warehouse) -> DataFrame:
    return wh.d_customer.select(
        "customer_id", *CUSTOMER_ATTRS, F.col("load_dttm").alias("customer_load")
    )


def with_customers(df: DataFrame, wh: Warehouse) -> DataFrame:
    """Inner join to the customer dimension, which also drops orphan customers."""
    return df.join(customers(wh), "customer_id")


def order_detail(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """One row per joined order unit with every input the customer report needs."""
    return with_customers(order_units(wh, fact), wh).select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        *CUSTOMER_ATTRS,
        "product_type",
        "product_price",
        "craftsman_name",
        "order_status",
        "report_period",
        "days_to_complete",
        "customer_load",
        "product_load",
        "craftsman_load",
    )


def known_customers(df: DataFrame, wh: Warehouse) -> DataFrame:
    """Keep rows whose customer exists, without adding its columns.

    Applied after aggregating by customer, this drops orphan customers at the
    cost of one row per group instead of one per order.
    """
    return df.join(wh.d_customer.select("customer_id"), "customer_id", "left_semi")
