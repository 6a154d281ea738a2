"""Load jobs over a folder holding the warehouse and the eight feeds.

Each job takes ``(spark, folder)``, copies the warehouse into a fresh work
folder under the session's checkpoint folder (the given tables are never
written), runs the load or the part of it the job is about, and returns the
result read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnmart.functions import wall_time
from kilnmart.operators import merge, quality, trace
from kilnmart.plans.load import (
    WarehouseLoad,
    default_load_time,
    install_warehouse,
    natural_key_fact,
)
from kilnmart.schemas import WAREHOUSE_COLUMNS
from kilnmart.sources import conform, intake
from kilnmart.sources.store import work_folder
from kilnmart.sources.tables import given_tables, read_feeds, read_warehouse


def prepared_load(
    spark: SparkSession,
    folder: str,
    job: str,
    touch: str = "always",
    load_ts: dt.datetime | None = None,
    with_fact: bool = True,
) -> WarehouseLoad:
    """A load of the folder's feeds into a private copy of the folder's warehouse.

    Jobs that never write the fact leave it empty in the copy.
    """
    source = given_tables(folder)
    root = work_folder(spark, job)
    install_warehouse(spark, source, root, with_fact)
    return WarehouseLoad(spark, source, root, load_ts or default_load_time(spark, source), touch)


def feeds_of(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_feeds(spark, given_tables(folder))


# ---- feeds ----------------------------------------------------------------


def source_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    return intake.source_intake_report(feeds_of(spark, folder))


def conform_wide(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conformed_feeds(feeds_of(spark, folder))["wide"]


def conform_listings_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conformed_feeds(feeds_of(spark, folder))["listings"]


def conform_registry_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conformed_feeds(feeds_of(spark, folder))["registry"]


def conform_external(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conformed_feeds(feeds_of(spark, folder))["external"]


def _staged_batch(spark: SparkSession, folder: str, job: str) -> WarehouseLoad:
    """A load that has staged its batch; it needs no warehouse."""
    feeds = given_tables(folder)
    load = WarehouseLoad(spark, feeds, work_folder(spark, job), default_load_time(spark, feeds))
    load.run(["batch"])
    return load


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The staged batch: conformed, distinct lines kept for the merges."""
    return _staged_batch(spark, folder, "union_sources").batch()


def source_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the staged batch that a load refuses for a NULL natural-key part."""
    return conform.rejected_lines(_staged_batch(spark, folder, "source_line_rejects").batch())


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return intake.cross_source_duplicates(feeds_of(spark, folder))


def source_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    return intake.source_join_losses(feeds_of(spark, folder))


def trace_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered order row with its outcome in a load of the folder's feeds."""
    wh = read_warehouse(spark, given_tables(folder))
    return trace.trace_order_rows(feeds_of(spark, folder), wh)


def natural_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    lines = conform.accepted_lines(conform.union_sources(feeds_of(spark, folder)))
    return merge.natural_key_conflicts(lines)


def status_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status values in the warehouse and in the batch, recognised or not."""
    wh = read_warehouse(spark, given_tables(folder))
    batch = conform.union_sources(feeds_of(spark, folder))
    return quality.status_profile(wh.f_order, "warehouse").unionByName(
        quality.status_profile(batch, "batch")
    )


# ---- merges ---------------------------------------------------------------


def _merged_dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    load = prepared_load(spark, folder, f"merge_{table}", with_fact=False)
    load.run(["batch", "reports", table])
    return load.warehouse().table(table).select(*WAREHOUSE_COLUMNS[table])


def merge_dim_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_dimension(spark, folder, "d_craftsman")


def merge_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_dimension(spark, folder, "d_product")


def merge_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_dimension(spark, folder, "d_customer")


def _keyed_load(spark: SparkSession, folder: str, job: str) -> WarehouseLoad:
    load = prepared_load(spark, folder, job, with_fact=False)
    load.run(["batch", "d_craftsman", "d_product", "d_customer"])
    return load


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_load(spark, folder, "resolve_keys").resolved()


def fact_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return merge.fact_key_conflicts(_keyed_load(spark, folder, "fact_key_conflicts").resolved())


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    load = _keyed_load(spark, folder, "status_transitions")
    given = read_warehouse(spark, given_tables(folder))
    return merge.status_transitions(given.f_order, load.resolved())


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids a load would give the batch's customers that are new to d_customer."""
    wh = read_warehouse(spark, given_tables(folder))
    lines = conform.accepted_lines(conform.union_sources(feeds_of(spark, folder)))
    return merge.new_entity_ids(wh.d_customer, lines, merge.CUSTOMER)


def dimension_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute changes the batch makes, as appended to the change history."""
    load = prepared_load(spark, folder, "dimension_change_log", with_fact=False)
    load.run(["batch", "reports"])
    return spark.read.parquet(f"{load.root}/dimension_changes/load={load.load_id}")


def merge_fact_order(spark: SparkSession, folder: str) -> DataFrame:
    load = prepared_load(spark, folder, "merge_fact_order")
    load.run()
    return load.warehouse().f_order


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after one full load, with natural keys in place of ids."""
    load = prepared_load(spark, folder, "load_warehouse")
    load.run()
    return natural_key_fact(load.warehouse())


def _stamp_report(load: WarehouseLoad, stamp: dt.datetime, label: str) -> DataFrame:
    wh = load.warehouse()
    parts = [
        wh.table(name).agg(
            F.lit(name).alias("table"),
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(F.col("load_dttm") == wall_time(stamp)).alias(label),
        )
        for name in ("d_craftsman", "d_product", "d_customer", "f_order")
    ]
    return reduce(DataFrame.unionByName, parts)


def load_replay(spark: SparkSession, folder: str, touch: str = "always") -> DataFrame:
    """Load the batch, load the identical batch a day later, count restamped rows."""
    first = prepared_load(spark, folder, f"load_replay_{touch}", touch)
    first.run()
    second = WarehouseLoad(
        spark, first.feeds, first.root, first.load_ts + dt.timedelta(days=1), touch
    )
    second.run()
    return _stamp_report(second, second.load_ts, "rows_restamped")


def merge_touch_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Load restamping only rows whose values change; count stamped rows per table."""
    load = prepared_load(spark, folder, "merge_touch_changed", "changed")
    load.run()
    return _stamp_report(load, load.load_ts, "rows_stamped")
