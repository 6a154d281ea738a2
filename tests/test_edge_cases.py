"""Edge cases of load and refresh on top of the hand-worked first batch.

All rows are made up for the test; expected values were worked out by hand.
"""

import datetime as dt
import tempfile

import pytest
from kilnmart.schemas import LINE_COLS
from kilnmart.sources.conform import conform_listings_orders
from tests.test_golden import D, line

T2 = dt.datetime(2024, 3, 2, 10, 0)
T3 = dt.datetime(2024, 3, 3, 10, 0)


def moved(row, **changes):
    """A copy of a line with some columns replaced."""
    values = dict(zip(LINE_COLS, row))
    values.update(changes)
    return tuple(values[c] for c in LINE_COLS)


BATCH_2 = [
    # Order 3 re-sent with a NULL status, order 4 now done: both in C1's January.
    moved(line(3, "C1", "Hat", "B", D(2024, 1, 20), None, None), customer_address="New St 9"),
    moved(
        line(4, "C1", "Scarf", "A", D(2024, 1, 25), D(2024, 1, 27), "done"),
        customer_address="New St 9",
        product_type="ceramics",
    ),
    # A new order whose customer has no email: rejected, no fact row.
    moved(line(10, "C4", "Vase", "A", D(2024, 3, 1), None, "created"), customer_email=None),
]


def test_listing_join_needs_both_ids(spark):
    # Made-up feed rows: the order's product is listed, but by another craftsman.
    listings = spark.createDataFrame(
        [(1, "Maker A", "St", D(1980, 1, 1), "a@x.test", 5, "Cup", "A cup", "ceramics", None)],
        "craftsman_id long, craftsman_name string, craftsman_address string, "
        "craftsman_birthday date, craftsman_email string, product_id long, product_name string, "
        "product_description string, product_type string, product_price decimal(15,2)",
    )
    orders = spark.createDataFrame(
        [(9, D(2024, 1, 1), None, "created", 2, 5, 7, "C", "St", D(1990, 1, 1), "c@x.test")],
        "order_id long, order_created_date date, order_completion_date date, order_status string, "
        "craftsman_id long, product_id long, customer_id long, customer_name string, "
        "customer_address string, customer_birthday date, customer_email string",
    )
    assert conform_listings_orders(listings, orders).count() == 0
