"""The monthly customer report and its building blocks.

A *group* is one ``(customer_id, report_period)`` pair. Every metric of a
group but one comes out of a single hash aggregation over the order units:
sums and counters combine map-side, the exact median keeps a small map of day
counts per group, and the top category uses ``mode`` with deterministic ties.
The top craftsman has an aggregation of its own, which counts per craftsman
first: a customer may buy from any number of craftsmen in a month, and no
buffer has to hold them all. The customer dimension is joined to the
aggregated groups afterwards.

``mode`` is only ever applied to scalar columns: over a struct it proved
unreliable when partial buffers are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnmart.functions import decimal_places, fee_split, mean_price, status_counts
from kilnmart.operators.star import CUSTOMER_ATTRS, order_units, with_customers
from kilnmart.schemas import MART_COLS, MART_GROUP
from kilnmart.sources.tables import Warehouse

STATUS_COUNT_COLS = [
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
    "count_order_done",
    "count_order_not_done",
]


def gross() -> Column:
    """Exact decimal sum of unit prices."""
    return F.sum("product_price").alias("gross")


def median_days(days: str = "days_to_complete") -> Column:
    """Exact interpolated median of completion days, one decimal, NULL if none."""
    return decimal_places(F.median(days), 10, 1)


def top_by_count(value: str | Column) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value."""
    return F.mode(value, True)


# Sorts after every other text, so that a missing category comes last in ties.
_LAST_TEXT = "\U0010ffff"


def top_category(product_type: str = "product_type") -> Column:
    """Most frequent category, a missing one included; ties go to the smallest, NULL last."""
    return F.nullif(top_by_count(F.coalesce(product_type, F.lit(_LAST_TEXT))), F.lit(_LAST_TEXT))


def group_metrics(units: DataFrame, by: list[str] = MART_GROUP) -> DataFrame:
    """All report metrics of each group, before customer attributes."""
    metrics = units.groupBy(*by).agg(
        gross(),
        F.count(F.lit(1)).alias("count_order"),
        median_days().alias("median_time_order_completed"),
        *status_counts(),
        top_category().alias("top_product_category"),
        F.greatest(F.max("product_load"), F.max("craftsman_load")).alias("dim_load"),
        F.max("fact_load").alias("fact_load"),
    )
    return metrics.join(top_craftsman(units, by), by, "left")


def top_craftsman(units: DataFrame, by: list[str] = MART_GROUP) -> DataFrame:
    """Per group, the id of the craftsman with the most units, ties to the lowest id."""
    counts = units.groupBy(*by, "craftsman_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), "craftsman_id"))
    return counts.groupBy(*by).agg(best["craftsman_id"].alias("top_craftsman_id"))


# Extra column of report rows built with ``stamp=True``: the newest fact or
# dimension stamp behind the group, from which a full build takes its watermark.
STAMP = "_stamp"


def finish_report(
    metrics: DataFrame, wh: Warehouse, stamp: bool = False, net_of_fee: bool = True
) -> DataFrame:
    """Attach customer attributes and derive the stored report columns (no id yet).

    ``customer_money`` is the spend net of the platform fee; with
    ``net_of_fee=False`` it is the gross spend instead.
    """
    customer_money, platform_money = fee_split(F.col("gross"))
    if not net_of_fee:
        customer_money = decimal_places(F.col("gross"), 15, 2)
    names = wh.d_craftsman.select(
        F.col("craftsman_id").alias("top_craftsman_id"), F.col("craftsman_name").alias("top_name")
    )
    named = metrics.join(names, "top_craftsman_id", "left")
    return with_customers(named, wh).select(
        F.lit(None).cast("long").alias("id"),
        "customer_id",
        *CUSTOMER_ATTRS,
        customer_money.alias("customer_money"),
        platform_money.alias("platform_money"),
        "count_order",
        mean_price(F.col("gross"), F.col("count_order")).alias("avg_price_order"),
        "median_time_order_completed",
        "top_product_category",
        F.coalesce(F.col("top_name"), F.lit("")).alias("top_master"),
        *STATUS_COUNT_COLS,
        "report_period",
        F.greatest("dim_load", "customer_load").alias("load_dttm"),
        *([F.greatest("dim_load", "customer_load", "fact_load").alias(STAMP)] if stamp else []),
    )


def customer_report(
    wh: Warehouse, fact: DataFrame | None = None, stamp: bool = False, net_of_fee: bool = True
) -> DataFrame:
    """Report rows for every group of ``fact`` (default: the whole fact), ids unset.

    The top category is chosen per month, one winner per group.
    """
    return finish_report(group_metrics(order_units(wh, fact)), wh, stamp, net_of_fee)


def customer_category_ties(units: DataFrame) -> DataFrame:
    """Per customer over all months, every category tied for the most units."""
    counts = units.groupBy("customer_id", "product_type").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    best = Window.partitionBy("customer_id")
    return (
        counts.withColumn("top", F.max("n_orders").over(best))
        .where(F.col("n_orders") == F.col("top"))
        .select(
            "customer_id",
            F.col("product_type").alias("top_product_category"),
            "n_orders",
        )
    )


def customer_report_as_written(wh: Warehouse) -> DataFrame:
    """The report with its top category ranked per customer, ties kept.

    The top category is ranked per customer across all months and ties are
    kept, so a customer with k tied categories gets k rows in every month.
    """
    units = order_units(wh)
    rows = finish_report(group_metrics(units), wh).drop("top_product_category")
    ties = customer_category_ties(units).drop("n_orders")
    return rows.join(ties, "customer_id").select(*MART_COLS)


def category_counts(units: DataFrame) -> DataFrame:
    return units.groupBy(*MART_GROUP, "product_type").agg(F.count(F.lit(1)).alias("n_orders"))


def top_category_month(units: DataFrame) -> DataFrame:
    """Per group, the category bought most often, ties to the smallest by code point, NULL last."""
    order = F.struct((-F.col("n_orders")).alias("neg"), F.isnull("product_type").alias("missing"), "product_type")
    ranked = category_counts(units).groupBy(*MART_GROUP).agg(F.min(order).alias("best"))
    return ranked.select(
        *MART_GROUP,
        F.col("best.product_type").alias("top_product_category"),
        (-F.col("best.neg")).alias("n_orders"),
    )


def craftsman_counts(units: DataFrame) -> DataFrame:
    return units.groupBy(*MART_GROUP, "craftsman_id", "craftsman_name").agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def top_master(units: DataFrame) -> DataFrame:
    """Per group, the craftsman with the most units, ties to the lowest id, by name."""
    ranked = craftsman_counts(units).groupBy(*MART_GROUP).agg(
        F.min(
            F.struct((-F.col("n_orders")).alias("neg"), "craftsman_id", "craftsman_name")
        ).alias("best")
    )
    return ranked.select(
        *MART_GROUP,
        F.col("best.craftsman_name").alias("top_master"),
        (-F.col("best.neg")).alias("n_orders"),
    )


def monthly_money(units: DataFrame) -> DataFrame:
    customer_money, platform_money = fee_split(F.col("gross"))
    return (
        units.groupBy(*MART_GROUP)
        .agg(gross())
        .select(
            *MART_GROUP,
            "gross",
            customer_money.alias("customer_money"),
            platform_money.alias("platform_money"),
        )
    )


def monthly_order_stats(units: DataFrame) -> DataFrame:
    return (
        units.groupBy(*MART_GROUP)
        .agg(gross(), F.count(F.lit(1)).alias("count_order"))
        .select(
            *MART_GROUP,
            "count_order",
            mean_price(F.col("gross"), F.col("count_order")).alias("avg_price_order"),
        )
    )


def monthly_median_completion(units: DataFrame) -> DataFrame:
    return units.groupBy(*MART_GROUP).agg(
        median_days().alias("median_time_order_completed")
    )


def monthly_status_counts(units: DataFrame) -> DataFrame:
    return units.groupBy(*MART_GROUP).agg(*status_counts())


def group_freshness(units: DataFrame, wh: Warehouse) -> DataFrame:
    """Newest dimension stamp behind each group; the fact's own stamp is ignored."""
    per_group = units.groupBy(*MART_GROUP).agg(
        F.greatest(F.max("product_load"), F.max("craftsman_load")).alias("dim_load")
    )
    return with_customers(per_group, wh).select(
        *MART_GROUP, F.greatest("dim_load", "customer_load").alias("load_dttm")
    )
