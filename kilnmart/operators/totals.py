"""Sales totals that new orders can be added to.

The stored state holds, for each category, craftsman, month and number of days
to completion, how many orders there are, their price and how many are done.
All of these are plain sums, so states are added by summing, and the days form
the histogram from which an exact median is read at any level.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnmart.operators.star import known_customers, units_by_customer
from kilnmart.sources.tables import Warehouse

STATE_KEY = ["product_type", "craftsman_id", "report_period", "days_to_complete"]


def sales_state(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """The state of the given orders: one row for each value of ``STATE_KEY``."""
    # The customer is only checked, on rows that its orders share.
    units = units_by_customer(wh, fact).groupBy("customer_id", *STATE_KEY).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("product_price").alias("gross"),
        F.count_if(F.col("order_status") == "done").alias("n_done"),
    )
    return added(known_customers(units, wh))


def added(states: DataFrame) -> DataFrame:
    """States that may repeat a key, summed to one row for each."""
    return states.groupBy(*STATE_KEY).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("gross").cast("decimal(25,2)").alias("gross"),
        F.sum("n_done").alias("n_done"),
    )


def _periods() -> Column:
    """The month, quarter, year and whole time that a state row belongs to."""
    year, month = F.substring("report_period", 1, 4), F.substring("report_period", 6, 2).cast("int")
    quarter = F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string"))
    return F.array("report_period", quarter, year, F.lit("all"))


# State rows whose levels one task adds up at a time.
STATES_PER_TASK = 150_000


def totals(states: DataFrame, per_task: int = STATES_PER_TASK) -> DataFrame:
    """Totals by category, craftsman and period at every level.

    NULL stands for all categories or all craftsmen; orders of products without
    a category count there only. Each craftsman's levels are added up where its
    states are gathered. The levels of all craftsmen have few rows, because
    categories, months and days are few.
    """
    parts = max(1, ceil(states.count() / per_task))
    craftsmen = states.where("craftsman_id IS NOT NULL").repartition(parts, "craftsman_id")
    everyone = F.lit(None).cast(states.schema["craftsman_id"].dataType)
    return _levels(added(craftsmen)).unionByName(_levels(added(states.withColumn("craftsman_id", everyone))))


def _levels(states: DataFrame) -> DataFrame:
    """Totals of each craftsman by category and all categories, for every period."""
    category = F.col("product_type")
    everything = F.lit(None).cast(states.schema["product_type"].dataType)
    choices = F.when(category.isNull(), F.array(everything)).otherwise(F.array(category, everything))
    levels = states.withColumn("period", F.explode(_periods())).withColumn("product_type", F.explode(choices))
    key = ["product_type", "craftsman_id", "period"]
    # The histogram of a level is summed first: it stays small however many orders there are.
    summed = levels.groupBy(*key, "days_to_complete").agg(
        *(F.sum(c).alias(c) for c in ("n_orders", "gross", "n_done"))
    )
    median = F.percentile("days_to_complete", F.lit(0.5), F.col("n_orders"))
    return summed.groupBy(*key).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("gross").cast("decimal(25,2)").alias("gross"),
        F.sum("n_done").alias("n_done"),
        F.round(median, 1).cast("decimal(10,1)").alias("median_days"),
    )
