"""Table schemas of the order feeds, the star schema and the customer report.

Every table is read with one of these explicit schemas, so a file whose
columns do not fit fails at read time instead of producing silently coerced
values deep inside a join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(15, 2)

# An order line is four column groups, always in this order.
ORDER_COLS = ["order_id", "order_created_date", "order_completion_date", "order_status"]
CRAFTSMAN_COLS = [
    "craftsman_id",
    "craftsman_name",
    "craftsman_address",
    "craftsman_birthday",
    "craftsman_email",
]
PRODUCT_COLS = [
    "product_id",
    "product_name",
    "product_description",
    "product_type",
    "product_price",
]
CUSTOMER_COLS = [
    "customer_id",
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
]
LINE_COLS = ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + CUSTOMER_COLS

_TYPES = {
    "order_id": LongType(),
    "order_created_date": DateType(),
    "order_completion_date": DateType(),
    "order_status": StringType(),
    "craftsman_id": LongType(),
    "craftsman_name": StringType(),
    "craftsman_address": StringType(),
    "craftsman_birthday": DateType(),
    "craftsman_email": StringType(),
    "product_id": LongType(),
    "product_name": StringType(),
    "product_description": StringType(),
    "product_type": StringType(),
    "product_price": PRICE,
    "customer_id": LongType(),
    "customer_name": StringType(),
    "customer_address": StringType(),
    "customer_birthday": DateType(),
    "customer_email": StringType(),
    "load_dttm": TimestampNTZType(),
}


def struct_of(cols: list[str]) -> StructType:
    """A nullable StructType for the named line or warehouse columns."""
    return StructType([StructField(c, _TYPES[c], True) for c in cols])


LINE_SCHEMA = struct_of(LINE_COLS)

# Natural keys: how an entity is recognised across feeds and loads.
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
CUSTOMER_KEY = ["customer_name", "customer_email"]
# Every natural-key column a line must carry to enter the warehouse, in report order.
LINE_KEY_COLS = CRAFTSMAN_KEY + PRODUCT_KEY + CUSTOMER_KEY
FACT_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]

# The eight feeds, with the column groups each one carries.
FEED_COLUMNS: dict[str, list[str]] = {
    "craft_market_wide": LINE_COLS,
    "craft_market_masters_products": CRAFTSMAN_COLS + PRODUCT_COLS,
    "craft_market_orders_customers": ORDER_COLS
    + ["craftsman_id", "product_id"]
    + CUSTOMER_COLS,
    "craft_market_orders": ORDER_COLS + ["craftsman_id"] + PRODUCT_COLS + ["customer_id"],
    "craft_market_craftsmans": CRAFTSMAN_COLS,
    "craft_market_customers": CUSTOMER_COLS,
    "craft_products_orders": ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + ["customer_id"],
    "external_customers": CUSTOMER_COLS,
}
FEED_SCHEMAS = {name: struct_of(cols) for name, cols in FEED_COLUMNS.items()}
FEEDS = list(FEED_COLUMNS)

D_CRAFTSMAN_COLS = CRAFTSMAN_COLS + ["load_dttm"]
D_PRODUCT_COLS = PRODUCT_COLS + ["load_dttm"]
D_CUSTOMER_COLS = CUSTOMER_COLS + ["load_dttm"]
F_ORDER_COLS = [
    "order_id",
    "product_id",
    "craftsman_id",
    "customer_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "load_dttm",
]
WAREHOUSE_COLUMNS = {
    "d_craftsman": D_CRAFTSMAN_COLS,
    "d_product": D_PRODUCT_COLS,
    "d_customer": D_CUSTOMER_COLS,
    "f_order": F_ORDER_COLS,
}
WAREHOUSE_SCHEMAS = {name: struct_of(cols) for name, cols in WAREHOUSE_COLUMNS.items()}
DIMENSIONS = ["d_craftsman", "d_product", "d_customer"]

# The monthly customer report, column by column as it is stored.
MART_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("customer_id", LongType(), True),
        StructField("customer_name", StringType(), True),
        StructField("customer_address", StringType(), True),
        StructField("customer_birthday", DateType(), True),
        StructField("customer_email", StringType(), True),
        StructField("customer_money", DecimalType(15, 2), True),
        StructField("platform_money", LongType(), True),
        StructField("count_order", LongType(), True),
        StructField("avg_price_order", DecimalType(10, 2), True),
        StructField("median_time_order_completed", DecimalType(10, 1), True),
        StructField("top_product_category", StringType(), True),
        StructField("top_master", StringType(), True),
        StructField("count_order_created", LongType(), True),
        StructField("count_order_in_progress", LongType(), True),
        StructField("count_order_delivery", LongType(), True),
        StructField("count_order_done", LongType(), True),
        StructField("count_order_not_done", LongType(), True),
        StructField("report_period", StringType(), True),
        StructField("load_dttm", TimestampNTZType(), True),
    ]
)
MART_COLS = [f.name for f in MART_SCHEMA.fields]
MART_GROUP = ["customer_id", "report_period"]
# The only report column allowed to be NULL.
MART_NULLABLE = {"median_time_order_completed"}

# Groups that a refresh could not write, and the required columns they lack.
HELD_BACK_SCHEMA = StructType(
    [
        StructField("customer_id", LongType(), True),
        StructField("report_period", StringType(), True),
        StructField("null_columns", StringType(), True),
    ]
)

# Report values whose changes are kept, each with its old and new value.
HISTORY_VALUES = [
    c
    for c in MART_COLS
    if c not in ("id", "customer_id", "customer_name", "customer_email", "report_period", "load_dttm")
]
HISTORY_SCHEMA = StructType(
    [
        StructField("refresh_no", IntegerType(), True),
        *(MART_SCHEMA[c] for c in ("customer_id", "customer_name", "customer_email", "report_period")),
        *(
            StructField(f"{side}_{c}", MART_SCHEMA[c].dataType, True)
            for c in HISTORY_VALUES
            for side in ("old", "new")
        ),
    ]
)

# One entry per completed refresh: the newest stamp the refresh consumed.
WATERMARK_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("load_dttm", TimestampNTZType(), True),
    ]
)

# What each delivery did to each warehouse table.
LEDGER_SCHEMA = StructType(
    [
        StructField("delivery_no", IntegerType(), True),
        StructField("table", StringType(), True),
        StructField("repeat_of", IntegerType(), True),
        StructField("n_lines", LongType(), True),
        StructField("n_inserted", LongType(), True),
        StructField("n_updated", LongType(), True),
        StructField("load_dttm", TimestampNTZType(), True),
        StructField("content", StringType(), True),
        StructField("run", StringType(), True),
    ]
)

# Progress of a multi-step job, one row per finished step.
JOURNAL_SCHEMA = StructType(
    [
        StructField("job_id", StringType(), True),
        StructField("step", StringType(), True),
        StructField("phase", StringType(), True),
        StructField("done", BooleanType(), True),
    ]
)

# Recognised order statuses.
STATUSES = ["created", "in progress", "delivery", "done"]
