"""A hand-worked case: two batches of a few orders through load, report and refresh.

The rows are made up for the test; expected values were worked out by hand.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from kilnmart.plans.load import WarehouseLoad, install_warehouse
from kilnmart.schemas import FEED_SCHEMAS, FEEDS, LINE_COLS, WAREHOUSE_SCHEMAS
from kilnmart.sources.tables import TableSet, given_tables, read_warehouse

D = dt.date
T1 = dt.datetime(2024, 3, 1, 10, 0)
T2 = dt.datetime(2024, 3, 2, 10, 0)

CRAFTSMEN = {"A": "Maker A", "B": "Maker B"}
PRODUCTS = {
    "Vase": ("ceramics", Decimal("100.05")),
    "Scarf": ("clothes", Decimal("25.00")),
    "Hat": ("clothes", Decimal("40.00")),
}


def line(order_id, customer, product, craftsman, created, completed, status):
    ptype, price = PRODUCTS[product]
    cname = CRAFTSMEN[craftsman]
    return (
        order_id, created, completed, status,
        100 + order_id, cname, "Workshop St 1", D(1980, 1, 1), f"{cname[-1].lower()}@makers.test",
        200 + order_id, product, f"A {product.lower()}", ptype, price,
        300 + order_id, customer, "Home St 1", D(1990, 1, 1), f"{customer.lower()}@buyers.test",
    )


BATCH_1 = [
    line(1, "C1", "Vase", "A", D(2024, 1, 5), D(2024, 1, 8), "done"),
    line(2, "C1", "Scarf", "B", D(2024, 1, 10), D(2024, 1, 14), "done"),
    line(3, "C1", "Hat", "B", D(2024, 1, 20), None, "delivery"),
    line(4, "C1", "Scarf", "A", D(2024, 1, 25), None, "in progress"),
    line(5, "C1", "Vase", "B", D(2024, 2, 2), None, "created"),
    line(6, "C2", "Scarf", "A", D(2024, 1, 7), None, None),
    line(7, "C3", "Vase", "B", D(2024, 2, 10), D(2024, 2, 11), "done"),
    line(8, "C3", "Hat", "A", D(2024, 2, 12), None, "created"),
]
BATCH_2 = [
    line(3, "C1", "Hat", "B", D(2024, 1, 20), D(2024, 1, 30), "done"),
    line(9, "C2", "Hat", "B", D(2024, 3, 1), None, "created"),
]


def write_inputs(spark, folder, lines):
    """An empty warehouse and the feeds, with every line in the wide feed."""
    for name, schema in WAREHOUSE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in FEEDS:
        rows = lines if name == "craft_market_wide" else []
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )


def report(store):
    rows = store.read().collect()
    return {
        (r.customer_name, r.report_period): (
            r.id,
            str(r.customer_money),
            r.platform_money,
            r.count_order,
            str(r.avg_price_order),
            None if r.median_time_order_completed is None else str(r.median_time_order_completed),
            r.top_product_category,
            r.top_master,
            (
                r.count_order_created,
                r.count_order_in_progress,
                r.count_order_delivery,
                r.count_order_done,
                r.count_order_not_done,
            ),
            r.load_dttm,
        )
        for r in rows
    }


def test_lines_are_the_19_columns():
    assert len(LINE_COLS) == 19


def test_duplicate_fact_key_stops_a_strict_load(spark):
    import pytest as _pytest

    from kilnmart.plans.load import DuplicateKeys

    root = tempfile.mkdtemp(prefix="strict-")
    # Made-up conflict: order 1 sent twice with two statuses.
    twice = BATCH_1 + [line(1, "C1", "Vase", "A", D(2024, 1, 5), D(2024, 1, 8), "delivery")]
    write_inputs(spark, f"{root}/in", twice)
    install_warehouse(spark, given_tables(f"{root}/in"), f"{root}/wh")
    load = WarehouseLoad(spark, given_tables(f"{root}/in"), f"{root}/wh", T1, on_duplicate="error")
    with _pytest.raises(DuplicateKeys):
        load.run()
    assert read_warehouse(spark, TableSet(f"{root}/wh")).f_order.count() == 0
