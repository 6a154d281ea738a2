"""What became of every order row that the feeds delivered.

Each row gets a number, which travels through the feed's joins in place of its
order id, so a row can be followed into all the lines it yields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.functions import key_digest
from kilnmart.operators.merge import ENTITIES, FACT_ATTRS
from kilnmart.schemas import FACT_KEY
from kilnmart.sources.conform import conformed_feeds, key_is_null
from kilnmart.sources.store import cut_lineage
from kilnmart.sources.tables import Warehouse

# The table that delivers each conformed feed's orders.
ORDER_TABLES = {
    "wide": "craft_market_wide",
    "listings": "craft_market_orders_customers",
    "registry": "craft_market_orders",
    "external": "craft_products_orders",
}
# An order as the feeds know it: its three natural keys, as digests, and a creation date.
ENTITY_KEYS = [f"{e.name}_key" for e in ENTITIES.values()]
NATURAL_FACT_KEY = ENTITY_KEYS + ["order_created_date"]
# From the best outcome of a row's lines to the worst; a row without lines is lost.
OUTCOMES = ["updated", "inserted", "overruled", "rejected", "lost"]


def known_orders(keys: DataFrame, wh: Warehouse) -> DataFrame:
    """The natural fact keys among ``keys`` that the warehouse holds, each once.

    The keys are given their ids, not the warehouse's orders their keys: a delivery
    is small beside all orders, which then move once and only with their ids.
    """
    for entity, key in zip(ENTITIES.values(), ENTITY_KEYS):
        ids = wh.table(entity.table).select(entity.id_col, key_digest(*entity.key).alias(key))
        keys = keys.join(ids, key)
    return keys.join(wh.f_order.select(*FACT_KEY), FACT_KEY, "left_semi").select(*NATURAL_FACT_KEY).distinct()


def trace_order_rows(feeds: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """(table, order_id, outcome): one row for each order row of the four feeds.

    ``wh`` is the warehouse before the load.
    """
    # Stored, because the numbers must not change when the rows are read again.
    numbered = {
        table: cut_lineage(feeds[table].withColumn("_row", F.monotonically_increasing_id()))
        for table in ORDER_TABLES.values()
    }
    followed = {t: df.withColumn("order_id", F.col("_row")).drop("_row") for t, df in numbered.items()}
    # Stored too, as the lines are read three times and come from several joins.
    lines = cut_lineage(
        reduce(
            DataFrame.unionByName,
            [
                df.select(
                    F.lit(ORDER_TABLES[feed]).alias("table"),
                    F.col("order_id").alias("_row"),
                    *[key_digest(*e.key).alias(key) for e, key in zip(ENTITIES.values(), ENTITY_KEYS)],
                    "order_created_date",
                    F.struct(*FACT_ATTRS).alias("version"),
                )
                for feed, df in conformed_feeds(feeds | followed).items()
            ],
        )
    )
    accepted = lines.where(~key_is_null(ENTITY_KEYS))
    # The version that the fact takes; greatest first combines within each task.
    chosen = accepted.groupBy(*NATURAL_FACT_KEY).agg(F.max("version").alias("chosen"))
    known = known_orders(chosen.select(*NATURAL_FACT_KEY), wh)
    judged = chosen.join(known.withColumn("known", F.lit(True)), NATURAL_FACT_KEY, "left")
    wins = F.col("version").eqNullSafe(F.col("chosen"))
    ranks = (
        accepted.join(judged, NATURAL_FACT_KEY)
        .select("table", "_row", F.when(~wins, 2).when(F.col("known"), 0).otherwise(1).alias("rank"))
        .unionByName(lines.where(key_is_null(ENTITY_KEYS)).select("table", "_row", F.lit(3).alias("rank")))
    )
    best = ranks.groupBy("table", "_row").agg(F.min("rank").alias("rank"))
    rows = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(t).alias("table"), "order_id", "_row") for t, df in numbered.items()],
    )
    outcome = F.element_at(F.array(*map(F.lit, OUTCOMES)), F.coalesce("rank", F.lit(4)) + 1)
    return rows.join(best, ["table", "_row"], "left").select("table", "order_id", outcome.alias("outcome"))
