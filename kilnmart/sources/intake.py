"""Profiles of the incoming feeds: row counts, repeats, missing ids and join losses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.schemas import FEED_COLUMNS, LINE_COLS, LINE_KEY_COLS
from kilnmart.sources.conform import FEED_LABELS, conformed_feeds


def _any_null(cols: list[str]):
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def feed_profile(name: str, feed: DataFrame) -> DataFrame:
    """One row: row count, repeated rows, rows lacking an id or a natural-key part.

    Rows are first counted per distinct value (NULLs equal), so the repeats
    and the NULL counts come out of one shuffle.
    """
    cols = FEED_COLUMNS[name]
    id_cols = [c for c in cols if c.endswith("_id")]
    key_cols = [c for c in LINE_KEY_COLS if c in cols]
    per_row = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return per_row.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        rows_where(_any_null(id_cols)).alias("null_id_rows"),
        rows_where(_any_null(key_cols)).alias("null_key_rows"),
    )


def source_intake_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """One profile row per feed, eight rows even when a feed is empty."""
    return reduce(DataFrame.unionByName, [feed_profile(n, df) for n, df in feeds.items()])


def _losses(table: str, lines_per_order: DataFrame) -> DataFrame:
    """Order rows of a feed, and those its joins lose or multiply."""
    return lines_per_order.agg(
        F.lit(table).alias("table"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("n_lines") == 0).alias("n_lost"),
        F.count_if(F.col("n_lines") >= 2).alias("n_multiplied"),
    )


def _lines_per_row(orders: DataFrame, matches: dict) -> DataFrame:
    """Lines each order row yields: the product of its match counts in each table.

    Match counts come from per-id aggregates, one row per id, so no line is
    materialised and a repeated id cannot fan out.
    """
    n = F.lit(1).cast("long")
    for id_cols, table in matches.items():
        keys = list(id_cols) if isinstance(id_cols, tuple) else [id_cols]
        name = "_m_" + "_".join(keys)
        counts = table.where(_all_present(keys)).groupBy(*keys).agg(
            F.count(F.lit(1)).alias(name)
        )
        orders = orders.join(counts, keys, "left")
        n = n * F.coalesce(F.col(name), F.lit(0))
    return orders.select(n.alias("n_lines"))


def _all_present(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def source_join_losses(feeds: dict[str, DataFrame]) -> DataFrame:
    """Order rows each feed loses, or multiplies, in its own joins."""
    listings = feeds["craft_market_orders_customers"]
    registry = feeds["craft_market_orders"]
    external = feeds["craft_products_orders"]
    parts = [
        _losses(
            "craft_market_orders_customers",
            _lines_per_row(
                listings,
                {("craftsman_id", "product_id"): feeds["craft_market_masters_products"]},
            ),
        ),
        _losses(
            "craft_market_orders",
            _lines_per_row(
                registry,
                {
                    "craftsman_id": feeds["craft_market_craftsmans"],
                    "customer_id": feeds["craft_market_customers"],
                },
            ),
        ),
        _losses(
            "craft_products_orders",
            _lines_per_row(external, {"customer_id": feeds["external_customers"]}),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def cross_source_duplicates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Line identities (19 columns without order_id) shared by two or more feeds.

    Per identity the set of feeds and of order ids is aggregated; identities
    are then counted per feed set. Both sets are bounded by the number of
    feeds and of copies of one line.
    """
    identity = [c for c in LINE_COLS if c != "order_id"]
    labelled = [
        df.select(F.lit(label).alias("feed"), *LINE_COLS)
        for label, df in conformed_feeds(feeds).items()
    ]
    lines = reduce(DataFrame.unionByName, labelled)
    # Distinct (identity, feed, order id) first: the sets below stay small.
    distinct = lines.select(*identity, "feed", "order_id").distinct()
    per_identity = distinct.groupBy(*identity).agg(
        F.array_sort(F.collect_set("feed")).alias("feeds"),
        F.size(F.collect_set(F.coalesce(F.col("order_id").cast("string"), F.lit("")))).alias("n_ids"),
    )
    shared = per_identity.where(F.size("feeds") >= 2)
    same_id = F.col("n_ids") == 1
    return shared.groupBy(F.array_join("feeds", "+").alias("feeds")).agg(
        F.count(F.lit(1)).alias("n_identities"),
        F.count_if(same_id).alias("n_same_order_id"),
    )


__all__ = [
    "FEED_LABELS",
    "cross_source_duplicates",
    "source_intake_report",
    "source_join_losses",
]
