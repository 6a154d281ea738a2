"""Sales and customer analytics over the star schema.

All of these take order units (see ``star.order_units``) already restricted
to rows whose three dimensions exist, and aggregate them with built-in
expressions. Rankings use per-key windows with a row-number limit, which
Spark turns into a partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnmart.functions import fee_split, mean_price
from kilnmart.operators.report import gross, median_days, top_by_count


def craftsman_monthly_report(units: DataFrame, craftsmen: DataFrame) -> DataFrame:
    """Per craftsman and month: earnings after fee, fee, counts, mean price,
    median completion days, top category and distinct customers."""
    group = ["craftsman_id", "report_period"]
    metrics = units.groupBy(*group).agg(
        gross(),
        F.count(F.lit(1)).alias("count_order"),
        median_days().alias("median_time_order_completed"),
        top_by_count("product_type").alias("top_product_category"),
        F.count_if(F.col("order_status") == "done").alias("count_order_done"),
        F.count_if(F.col("order_status") != "done").alias("count_order_not_done"),
    )
    # Distinct customers in their own two-level aggregation: mixed with the
    # median and mode above, a distinct count would duplicate every row first.
    customers = (
        units.select(*group, "customer_id")
        .distinct()
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("count_customers"))
        .withColumnRenamed("craftsman_id", "_c")
        .withColumnRenamed("report_period", "_p")
    )
    # NULL-safe on both keys, so a group with a NULL month keeps its count.
    same_group = F.col("craftsman_id").eqNullSafe(F.col("_c")) & F.col(
        "report_period"
    ).eqNullSafe(F.col("_p"))
    metrics = metrics.join(customers, same_group).drop("_c", "_p")
    craftsman_money, platform_money = fee_split(F.col("gross"))
    return metrics.join(
        craftsmen.select("craftsman_id", "craftsman_name", "craftsman_email"), "craftsman_id"
    ).select(
        "craftsman_id",
        "report_period",
        "craftsman_name",
        "craftsman_email",
        craftsman_money.alias("craftsman_money"),
        platform_money.alias("platform_money"),
        "count_order",
        mean_price(F.col("gross"), F.col("count_order")).alias("avg_price_order"),
        "median_time_order_completed",
        "top_product_category",
        "count_customers",
        "count_order_done",
        "count_order_not_done",
    )


def category_monthly_sales(units: DataFrame) -> DataFrame:
    return units.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("n_orders"),
        gross(),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("craftsman_id").alias("n_craftsmen"),
    )


def customer_lifetime_summary(units: DataFrame) -> DataFrame:
    return units.groupBy("customer_id").agg(
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count_distinct("report_period").alias("n_months"),
        F.count(F.lit(1)).alias("count_order"),
        gross(),
        F.count_if(F.col("order_status") == "done").alias("count_order_done"),
    )


def _month_index(period: str) -> F.Column:
    """Months since year 0 of a ``yyyy-MM`` period, for whole-month differences."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def active_months(units: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with each customer's first month as cohort."""
    pairs = units.select("customer_id", "report_period").distinct()
    first = pairs.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    return pairs.join(first, "customer_id")


def customer_cohort_retention(units: DataFrame) -> DataFrame:
    months = active_months(units)
    sizes = months.where(F.col("report_period") == F.col("cohort")).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = (
        months.withColumn(
            "month_offset",
            (_month_index("report_period") - _month_index("cohort")).cast("int"),
        )
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    return active.join(sizes, "cohort").select("cohort", "month_offset", "n_active", "cohort_size")


def repeat_customer_rate(units: DataFrame) -> DataFrame:
    return (
        active_months(units)
        .groupBy("report_period")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if(F.col("report_period") > F.col("cohort")).alias("n_returning"),
            F.count_if(F.col("report_period") == F.col("cohort")).alias("n_first"),
        )
    )


def top_craftsmen_monthly(units: DataFrame, k: int = 10) -> DataFrame:
    """Per month the ``k`` craftsmen with the highest gross, ties to the lower id."""
    per = units.groupBy("report_period", "craftsman_id").agg(
        gross(), F.first("craftsman_name").alias("craftsman_name")
    )
    totals = per.groupBy("report_period").agg(F.sum("gross").alias("month_gross"))
    order = Window.partitionBy("report_period").orderBy(
        F.col("gross").desc(), F.col("craftsman_id").asc()
    )
    top = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, "report_period").select(
        "report_period",
        F.col("rank").cast("int"),
        "craftsman_id",
        "craftsman_name",
        "gross",
        (F.col("gross").cast("double") / F.col("month_gross").cast("double")).alias("share"),
    )


def top_products_per_category(units: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Per category the ``k`` products sold most, ties to the lower product id."""
    per = units.groupBy("product_type", "product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    order = Window.partitionBy("product_type").orderBy(
        F.col("n_orders").desc(), F.col("product_id").asc()
    )
    top = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(products.select("product_id", "product_name", "product_price"), "product_id").select(
        "product_type",
        F.col("rank").cast("int"),
        "product_id",
        "product_name",
        "product_price",
        "n_orders",
    )


def completion_time_by_category(units: DataFrame) -> DataFrame:
    return (
        units.where(F.col("days_to_complete").isNotNull())
        .groupBy("product_type", "report_period")
        .agg(
            F.count(F.lit(1)).alias("n_completed"),
            median_days().alias("median_days"),
            F.max("days_to_complete").alias("max_days"),
        )
    )


AGE_BANDS = [(7, "0-7"), (30, "8-30"), (90, "31-90")]
LAG_BANDS = [(1, "0-1"), (7, "2-7"), (30, "8-30"), (90, "31-90")]


def band(days: F.Column, bands: list[tuple[int, str]], top: str = ">90") -> F.Column:
    """Label a day count with the first band whose upper bound it does not exceed."""
    expr = F.when(days <= bands[0][0], bands[0][1])
    for upper, label in bands[1:]:
        expr = expr.when(days <= upper, label)
    return expr.otherwise(top)


def open_order_backlog(fact: DataFrame, craftsmen: DataFrame, as_of) -> DataFrame:
    """Orders not exactly ``done`` (NULL and unknown included) by craftsman,
    status and age band at ``as_of``."""
    open_orders = fact.where(~F.col("order_status").eqNullSafe("done")).join(
        craftsmen.select("craftsman_id"), "craftsman_id", "left_semi"
    )
    age = F.datediff(F.lit(as_of), F.col("order_created_date"))
    return (
        open_orders.withColumn("band", band(age, AGE_BANDS))
        .groupBy("craftsman_id", "order_status", "band")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def daily_orders_rolling(fact: DataFrame, window_days: int = 7) -> DataFrame:
    """Units created per calendar day with a trailing ``window_days`` total.

    Each day's count is spread to the days it contributes to, then summed:
    a distributed aggregation instead of one ordered window over all days.
    """
    daily = fact.groupBy(F.col("order_created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    span = fact.agg(
        F.min("order_created_date").alias("lo"), F.max("order_created_date").alias("hi")
    )
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    spread = (
        daily.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .select(F.date_add("day", F.col("k")).alias("day"), "n_orders")
        .groupBy("day")
        .agg(F.sum("n_orders").alias("n_orders_7d"))
    )
    return (
        calendar.join(daily, "day", "left")
        .join(spread, "day", "left")
        .select(
            "day",
            F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
            F.coalesce("n_orders_7d", F.lit(0)).cast("long").alias("n_orders_7d"),
        )
    )


def late_orders(fact: DataFrame) -> DataFrame:
    """Orders per creation month and lateness band (days from creation to load)."""
    lag = F.datediff(F.to_date("load_dttm"), F.col("order_created_date"))
    return (
        fact.select(
            F.date_format("order_created_date", "yyyy-MM").alias("report_period"),
            band(lag, LAG_BANDS).alias("band"),
        )
        .groupBy("report_period", "band")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


__all__ = [
    "category_monthly_sales",
    "completion_time_by_category",
    "craftsman_monthly_report",
    "customer_cohort_retention",
    "customer_lifetime_summary",
    "daily_orders_rolling",
    "late_orders",
    "open_order_backlog",
    "repeat_customer_rate",
    "top_craftsmen_monthly",
    "top_products_per_category",
]
