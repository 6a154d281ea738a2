"""Approximate aggregates with stated error bounds.

Sketch-based aggregates (theta sketches and the Greenwald-Khanna quantile
summary behind ``percentile_approx``) combine map-side and keep a fixed-size
state per group, so a hot craftsman or category costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.functions import days_to_complete, report_period

# Rank error of percentile_approx is 1 / ACCURACY of the group's size.
ACCURACY = 10_000
# A sketch keeps up to 2 ** SKETCH_BITS hashes.
SKETCH_BITS = 14


def approx_distinct_customers(fact: DataFrame) -> DataFrame:
    """Per craftsman, an estimate of distinct customers within 5% relative error.

    A theta sketch counts exactly until it is full; beyond, its standard error
    is one over the square root of its size, under 1%.
    """
    sketch = F.theta_sketch_agg("customer_id", SKETCH_BITS)
    return fact.groupBy("craftsman_id").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("n_customers_est")
    )


def approx_price_quantiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, p50, p90 and p99 of sold unit prices, each a price that occurs."""
    sold = fact.select("product_id").join(
        products.select("product_id", "product_type", "product_price"), "product_id"
    )
    q = F.percentile_approx("product_price", [0.5, 0.9, 0.99], ACCURACY)
    return (
        sold.groupBy("product_type")
        .agg(q.alias("q"))
        .select(
            "product_type",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def frequent_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order units, with their counts.

    Counting combines map-side, so each partition ships one row per product
    it saw; the total is one number read on the driver.
    """
    total = fact.count()
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders_est"))
    return counts.where(F.col("n_orders_est") >= F.lit(share * total))


def approx_median_completion(fact: DataFrame) -> DataFrame:
    """Per creation month, a median of completion days with rank error 1/ACCURACY."""
    days = fact.select(report_period().alias("report_period"), days_to_complete().alias("d"))
    return (
        days.where(F.col("d").isNotNull())
        .groupBy("report_period")
        .agg(
            F.percentile_approx("d", 0.5, ACCURACY).cast("int").alias("median_days_est"),
            F.count(F.lit(1)).alias("n_completed"),
        )
    )
