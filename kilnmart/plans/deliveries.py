"""Loading deliveries one after the other, with a ledger of what each one did.

A delivery is recognised by its content: a set of order lines that was loaded
before is a repeat and changes nothing, even where later deliveries changed its
orders. Deliveries of one load time are stamped a microsecond apart, so a report
refresh between them sees each. The ledger is kept under ``load_ledger/``, one
folder for each delivery; a delivery that stops is resumed by delivering it
again and gets one entry.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnmart.functions import wall_time
from kilnmart.plans.load import WarehouseLoad, content_digest
from kilnmart.schemas import LEDGER_SCHEMA, WAREHOUSE_COLUMNS
from kilnmart.sources.conform import union_lines
from kilnmart.sources.store import Journal, read_or_empty, write_snapshot
from kilnmart.sources.tables import TableSet


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each delivery and warehouse table."""
    return read_or_empty(spark, f"{root}/load_ledger", LEDGER_SCHEMA).select(*LEDGER_SCHEMA.names)


def _rows_written(load: WarehouseLoad, table: str) -> DataFrame:
    """How many rows of a table a finished load inserted and updated."""
    row_id = F.col(WAREHOUSE_COLUMNS[table][0])
    staged = load.spark.read.parquet(load.stage(table))
    stamped = row_id.isNotNull() & (F.col("load_dttm") == wall_time(load.load_ts))
    return staged.agg(
        F.lit(table).alias("table"),
        F.count_if(row_id.isNull()).alias("n_inserted"),
        F.count_if(stamped).alias("n_updated"),
    )


def load_delivery(spark: SparkSession, root: str, lines: DataFrame, load_ts: dt.datetime) -> int:
    """Load order lines into the warehouse under ``root``; returns the delivery's number."""
    load = WarehouseLoad(spark, TableSet(root), root, load_ts, lines=lambda: union_lines(lines))
    content = content_digest(load.batch())
    journal = Journal(spark, f"{root}/_journal")
    run = journal.begin(f"delivery-{content}")
    # One row for each delivery and table: small enough for the driver.
    entries = ledger(spark, root).where("table = 'f_order'").collect()
    entered = [e.delivery_no for e in entries if e.run == run]
    if entered:
        journal.end(run)
        return entered[0]
    number = 1 + max([e.delivery_no for e in entries], default=0)
    first = min([e.delivery_no for e in entries if e.content == content], default=None)
    if first is None:
        load.name = run
        load.load_ts += dt.timedelta(microseconds=sum(e.load_dttm == load_ts for e in entries))
        load.run()
        written = reduce(DataFrame.unionByName, [_rows_written(load, t) for t in WAREHOUSE_COLUMNS])
    else:
        written = spark.createDataFrame([(t, 0, 0) for t in WAREHOUSE_COLUMNS], "table string, n_inserted long, n_updated long")
    entry = written.select(
        F.lit(number).alias("delivery_no"),
        "table",
        F.lit(first).cast("int").alias("repeat_of"),
        F.lit(load.batch().count()).cast("long").alias("n_lines"),
        "n_inserted",
        "n_updated",
        wall_time(load_ts).alias("load_dttm"),
        F.lit(content).alias("content"),
        F.lit(run).alias("run"),
    )
    write_snapshot(entry.coalesce(1), f"{root}/load_ledger/entry={number:09d}")
    journal.end(run)
    return number
