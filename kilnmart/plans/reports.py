"""Report jobs over a warehouse folder: each takes ``(spark, folder)`` and
returns a DataFrame over the tables ``<folder>/<name>.parquet``.

These jobs only read. The customer report jobs that write the report live in
``kilnmart.plans.mart_jobs``; the load jobs in ``kilnmart.plans.load_jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnmart.operators import analytics, approx, models, quality, report, resolution
from kilnmart.operators.baskets import bought_together
from kilnmart.operators.delta import EPOCH, delta_facts, delta_orders, delta_stamp, facts_of_groups
from kilnmart.operators.delta import affected_history as history_of_affected
from kilnmart.operators.forecast import forecast_demand as forecast_units
from kilnmart.operators.keys import assign_ids
from kilnmart.operators.star import known_customers, order_units, units_by_customer
from kilnmart.operators.star import order_detail as flatten
from kilnmart.schemas import MART_COLS, MART_GROUP
from kilnmart.sources.conform import union_sources
from kilnmart.sources.tables import Warehouse, given_tables, read_feeds, read_warehouse


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return read_warehouse(spark, given_tables(folder))


def units_of(wh: Warehouse) -> DataFrame:
    """Order units whose customer, product and craftsman all exist."""
    return known_customers(order_units(wh), wh)


def customer_units_of(wh: Warehouse) -> DataFrame:
    """The units of ``units_of``, each customer's in one partition."""
    return known_customers(units_by_customer(wh), wh)


def last_load_date(wh: Warehouse) -> dt.date:
    """Date of the newest fact stamp: when the warehouse was last loaded."""
    return wh.f_order.agg(F.to_date(F.max("load_dttm")).alias("d")).first()["d"]


def default_since(wh: Warehouse) -> dt.datetime:
    """Start of the month of the newest fact stamp: changes made this month."""
    d = last_load_date(wh)
    return dt.datetime(d.year, d.month, 1) if d else EPOCH


# ---- the report and its building blocks ----------------------------------


def order_detail(spark: SparkSession, folder: str) -> DataFrame:
    return flatten(warehouse(spark, folder))


def monthly_money(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.monthly_money(units_by_customer(wh)), wh)


def monthly_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.monthly_order_stats(units_by_customer(wh)), wh)


def monthly_median_completion(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.monthly_median_completion(order_units(wh)), wh)


def monthly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.monthly_status_counts(order_units(wh)), wh)


def group_freshness(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return report.group_freshness(order_units(wh), wh)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.category_counts(order_units(wh)), wh)


def top_category_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.top_category_month(order_units(wh)), wh)


def top_category_customer_ties(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.customer_category_ties(order_units(wh)), wh)


def craftsman_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.craftsman_counts(order_units(wh)), wh)


def top_master(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(report.top_master(order_units(wh)), wh)


def customer_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The full monthly customer report, numbered in group order, not written."""
    wh = warehouse(spark, folder)
    return assign_ids(report.customer_report(wh), MART_GROUP, "id").select(*MART_COLS)


def customer_mart_as_written(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    rows = report.customer_report_as_written(wh)
    return assign_ids(rows, [*MART_GROUP, "top_product_category"], "id").select(*MART_COLS)


# ---- change detection -----------------------------------------------------


def detect_delta(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """Orders changed after ``since`` (default: the start of the last load's month)."""
    wh = warehouse(spark, folder)
    return delta_orders(wh, since or default_since(wh))


def affected_history(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    wh = warehouse(spark, folder)
    return history_of_affected(wh, delta_orders(wh, since or default_since(wh)))


def recompute_groups(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """Report rows of every group with a delta row, from the group's full history."""
    wh = warehouse(spark, folder)
    groups = delta_orders(wh, since or default_since(wh)).select(*MART_GROUP).distinct()
    rows = report.customer_report(wh, facts_of_groups(wh.f_order, groups))
    return assign_ids(rows, MART_GROUP, "id").select(*MART_COLS)


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark a first refresh records; no row when nothing is in the delta."""
    wh = warehouse(spark, folder)
    return delta_stamp(wh, delta_facts(wh, EPOCH)).where(F.col("n_delta") > 0)


# ---- analytics ------------------------------------------------------------


def craftsman_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return analytics.craftsman_monthly_report(customer_units_of(wh), wh.d_craftsman)


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_monthly_sales(units_of(warehouse(spark, folder)))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return known_customers(analytics.customer_lifetime_summary(order_units(wh)), wh)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohort_retention(customer_units_of(warehouse(spark, folder)))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_customer_rate(customer_units_of(warehouse(spark, folder)))


def top_craftsmen_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_craftsmen_monthly(units_of(warehouse(spark, folder)))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return analytics.top_products_per_category(units_of(wh), wh.d_product)


def completion_time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.completion_time_by_category(units_of(warehouse(spark, folder)))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders by craftsman, status and age at the date of the last load."""
    wh = warehouse(spark, folder)
    return analytics.open_order_backlog(wh.f_order, wh.d_craftsman, last_load_date(wh))


def daily_orders_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_orders_rolling(warehouse(spark, folder).f_order)


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_orders(warehouse(spark, folder).f_order)


# ---- estimates and entity resolution ---------------------------------------


def approx_distinct_customers_per_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(warehouse(spark, folder).f_order)


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return approx.approx_price_quantiles(wh.f_order, wh.d_product)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_products(warehouse(spark, folder).f_order)


def approx_median_completion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median_completion(warehouse(spark, folder).f_order)


def customer_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return resolution.customer_clusters(warehouse(spark, folder).d_customer)


# ---- learned models -----------------------------------------------------------


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments(customer_units_of(warehouse(spark, folder)))


def completion_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted completion days of open orders, and of held-out ones beside the actual days."""
    return models.completion_days_predictions(units_of(warehouse(spark, folder)))


def product_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Categories learned from d_product, applied to all products of the feeds, ordered or not."""
    wh = warehouse(spark, folder)
    feeds = read_feeds(spark, given_tables(folder))
    columns = ["product_name", "product_description", "product_price", "product_type"]
    listed = feeds["craft_market_masters_products"].select(*columns)
    listings = union_sources(feeds).select(*columns).unionByName(listed).distinct()
    return models.classify_listings(wh.d_product, listings)


def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Units ordered and forecast for each product, over the last seven months."""
    wh = warehouse(spark, folder)
    return forecast_units(wh.f_order, wh.d_product)


# ---- warehouse checks -----------------------------------------------------


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_facts(warehouse(spark, folder))


def invalid_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_order_dates(warehouse(spark, folder).f_order)


def duplicate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_fact_keys(warehouse(spark, folder).f_order)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_dimension_keys(warehouse(spark, folder))


def customer_twins(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_twins(warehouse(spark, folder).d_customer)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten others with which it shares the most customers."""
    return bought_together(warehouse(spark, folder).f_order)
