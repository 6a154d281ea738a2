"""Keeping sales totals current by adding only newly loaded orders.

Each run stores the state of the orders loaded since the last one, under
``states/until=<stamp>/``. Only runs that the journal knows as published are
read, so an order counts once however often a run is stopped and repeated. An
order that is loaded again with a newer status is a changed order, not a new
one: totals that must follow such changes are rebuilt in a fresh folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnmart.functions import wall_time
from kilnmart.operators.delta import EPOCH
from kilnmart.operators.totals import sales_state, totals
from kilnmart.plans.reports import default_since, warehouse
from kilnmart.sources.store import Journal, staged_write, work_folder, write_snapshot
from kilnmart.sources.tables import Warehouse

JOB = "sales_totals"


def _folder(root: str, until: str) -> str:
    return f"{root}/states/until={until.replace(':', '')}"


def add_new_orders(spark: SparkSession, wh: Warehouse, root: str, until: dt.datetime | None = None) -> bool:
    """Add the orders loaded after the last run, up to ``until``; False if there are none."""
    journal = Journal(spark, f"{root}/_journal")
    done = journal.published_steps(JOB)
    since = dt.datetime.fromisoformat(done[-1]) if done else EPOCH
    new = wh.f_order.where(F.col("load_dttm") > wall_time(since))
    if until is not None:
        new = new.where(F.col("load_dttm") <= wall_time(until))
    newest = new.agg(F.max("load_dttm")).first()[0]
    if newest is None:
        return False
    step = newest.isoformat(timespec="microseconds")
    new = new.where(F.col("load_dttm") <= wall_time(newest))
    staging = f"{root}/_staging/{step.replace(':', '')}"
    staged_write(
        journal, JOB, step, lambda: sales_state(wh, new), staging, lambda df: write_snapshot(df, _folder(root, step))
    )
    return True


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals over all orders added so far."""
    done = Journal(spark, f"{root}/_journal").published_steps(JOB)
    return totals(spark.read.parquet(*(_folder(root, step) for step in done)))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the orders loaded before the newest month, with the later ones added."""
    wh, root = warehouse(spark, folder), work_folder(spark, JOB)
    add_new_orders(spark, wh, root, default_since(wh))
    add_new_orders(spark, wh, root)
    return stored_totals(spark, root)
