"""Conforming the four order feeds to one 19-column order line.

Each feed delivers the same order line in a different shape; these functions
join each feed's tables on its own local ids and project the result onto
``LINE_COLS``. Source ids are only meaningful inside one feed. Values are
copied unchanged: no trimming, case folding or type coercion beyond the
declared schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.schemas import (
    CRAFTSMAN_COLS,
    CUSTOMER_COLS,
    LINE_COLS,
    LINE_KEY_COLS,
    ORDER_COLS,
    PRODUCT_COLS,
)
from kilnmart.functions import joined_names

# Labels of the four conformed feeds.
FEED_LABELS = ["wide", "listings", "registry", "external"]


def conform_wide(wide: DataFrame) -> DataFrame:
    """Feed 1 is already denormalised: select the line columns in order."""
    return wide.select(*LINE_COLS)


def conform_listings_orders(listings: DataFrame, orders: DataFrame) -> DataFrame:
    """Feed 2: orders with customers, joined to craftsman-product listings on both ids."""
    o = orders.alias("o")
    l = listings.alias("l")
    joined = o.join(
        l,
        (F.col("o.craftsman_id") == F.col("l.craftsman_id"))
        & (F.col("o.product_id") == F.col("l.product_id")),
    )
    return joined.select(
        *[F.col(f"o.{c}") for c in ORDER_COLS],
        *[F.col(f"l.{c}") for c in CRAFTSMAN_COLS],
        *[F.col(f"l.{c}") for c in PRODUCT_COLS],
        *[F.col(f"o.{c}") for c in CUSTOMER_COLS],
    )


def conform_registry_orders(
    orders: DataFrame, craftsmen: DataFrame, customers: DataFrame
) -> DataFrame:
    """Feed 3: orders with products, joined to the craftsman and customer registries."""
    o = orders.alias("o")
    joined = o.join(
        craftsmen.alias("c"), F.col("o.craftsman_id") == F.col("c.craftsman_id")
    ).join(customers.alias("u"), F.col("o.customer_id") == F.col("u.customer_id"))
    return joined.select(
        *[F.col(f"o.{c}") for c in ORDER_COLS],
        *[F.col(f"c.{c}") for c in CRAFTSMAN_COLS],
        *[F.col(f"o.{c}") for c in PRODUCT_COLS],
        *[F.col(f"u.{c}") for c in CUSTOMER_COLS],
    )


def conform_external(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External feed: orders with craftsman and product, joined to its customer list."""
    o = orders.alias("o")
    joined = o.join(customers.alias("u"), F.col("o.customer_id") == F.col("u.customer_id"))
    return joined.select(
        *[F.col(f"o.{c}") for c in ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS],
        *[F.col(f"u.{c}") for c in CUSTOMER_COLS],
    )


def conformed_feeds(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four feeds as order lines, by label."""
    return {
        "wide": conform_wide(feeds["craft_market_wide"]),
        "listings": conform_listings_orders(
            feeds["craft_market_masters_products"], feeds["craft_market_orders_customers"]
        ),
        "registry": conform_registry_orders(
            feeds["craft_market_orders"],
            feeds["craft_market_craftsmans"],
            feeds["craft_market_customers"],
        ),
        "external": conform_external(
            feeds["craft_products_orders"], feeds["external_customers"]
        ),
    }


def union_lines(*lines: DataFrame) -> DataFrame:
    """Distinct order lines over all 19 columns, NULL equal to NULL.

    Source ids count, so one order sent under two ids stays twice.
    """
    return reduce(DataFrame.unionByName, lines).distinct()


def union_sources(feeds: dict[str, DataFrame]) -> DataFrame:
    return union_lines(*conformed_feeds(feeds).values())


def key_is_null(cols: list[str] = LINE_KEY_COLS):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with a NULL natural-key part, with the NULL parts named in ``null_keys``."""
    return lines.where(key_is_null()).withColumn(
        "null_keys", joined_names([(c, F.col(c).isNull()) for c in LINE_KEY_COLS])
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines whose natural keys are all present; only these enter the warehouse."""
    return lines.where(~key_is_null())
