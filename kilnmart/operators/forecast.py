"""How many units of each product a month will bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 7
TREND_MONTHS = 6
CELLS = "array<struct<report_period:string,n_orders:bigint,forecast:double>>"


def _month_number(day: Column | str) -> Column:
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def expected_total(totals: dict[int, int], month: int) -> float:
    """Orders expected in ``month`` from the straight line through the six months before it.

    Months before the first order don't count; with a single month its total
    is expected again, and with none nothing.
    """
    known = [m for m in range(month - TREND_MONTHS, month) if m >= min(totals, default=month)]
    if not known:
        return 0.0
    mean_m, mean_n = sum(known) / len(known), sum(totals.get(m, 0) for m in known) / len(known)
    spread = sum((m - mean_m) ** 2 for m in known)
    slope = sum((m - mean_m) * (totals.get(m, 0) - mean_n) for m in known) / spread if spread else 0.0
    return max(mean_n + slope * (month - mean_m), 0.0)


def forecast_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units ordered and forecast for each product, in the newest month with orders and the six before it.

    A product's forecast for a month is its share of all orders created before
    that month, times the orders expected in the month as a whole. Single
    products sell too few units a month for a trend of their own. Orders are
    read twice and counted before they are shuffled; only one total for each
    month comes to the driver. Orders without a creation date don't count, and
    without any dated order there is no row.
    """
    dated = fact.where(F.col("order_created_date").isNotNull())
    months = dated.groupBy(_month_number("order_created_date").alias("month")).count().collect()
    totals = {r["month"]: r["count"] for r in months}
    if not totals:
        return _unpacked(products.select("product_id", F.array().cast(CELLS).alias("cells")))
    targets = range(max(totals) - MONTHS + 1, max(totals) + 1)
    month = _month_number("order_created_date")
    counts = dated.groupBy("product_id").agg(
        *(F.count(F.when(month == m, 1)).alias(f"in_{m}") for m in targets),
        *(F.count(F.when(month < m, 1)).alias(f"before_{m}") for m in targets),
    )

    def cell(m: int) -> Column:
        earlier = sum(n for other, n in totals.items() if other < m)
        units = F.coalesce(f"before_{m}", F.lit(0)) * F.lit(expected_total(totals, m) / max(earlier, 1))
        period = dt.date(m // 12, m % 12 + 1, 1).strftime("%Y-%m")
        return F.struct(F.lit(period), F.coalesce(f"in_{m}", F.lit(0)).cast("long"), units.cast("double"))

    joined = products.select("product_id").join(counts, "product_id", "left")
    return _unpacked(joined.select("product_id", F.array(*(cell(m) for m in targets)).cast(CELLS).alias("cells")))


def _unpacked(rows: DataFrame) -> DataFrame:
    return rows.select("product_id", F.inline("cells"))
