"""Reading the order feeds and the warehouse tables with explicit schemas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kilnmart.schemas import F_ORDER_COLS, FEED_SCHEMAS, FEEDS, WAREHOUSE_SCHEMAS
from kilnmart.sources.store import Journal

# Partition column of the stored fact table: the month an order was created in.
ORDER_MONTH = "order_month"
STORED_FACT_SCHEMA = StructType(
    WAREHOUSE_SCHEMAS["f_order"].fields + [StructField(ORDER_MONTH, StringType(), True)]
)


@dataclass(frozen=True)
class TableSet:
    """A folder of Parquet tables, one file or folder per table name."""

    root: str
    suffix: str = ""

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def stream_path(self, name: str) -> str:
        """Where a file stream finds the table: its folder, or a glob that
        matches only its file (file streams only watch folders and globs)."""
        if not self.suffix:
            return self.path(name)
        return f"{self.root.rstrip('/')}/{name}[{self.suffix[0]}]{self.suffix[1:]}"


def given_tables(folder: str) -> TableSet:
    """Tables delivered as ``<folder>/<name>.parquet``."""
    return TableSet(folder, ".parquet")


def read_table(spark: SparkSession, tables: TableSet, name: str, schema) -> DataFrame:
    """Scan one table with a declared schema; a column of the wrong type fails the read."""
    return spark.read.schema(schema).parquet(tables.path(name))


def read_feed(spark: SparkSession, tables: TableSet, name: str) -> DataFrame:
    return read_table(spark, tables, name, FEED_SCHEMAS[name])


def read_feeds(spark: SparkSession, tables: TableSet) -> dict[str, DataFrame]:
    """All eight order feeds by name."""
    return {name: read_feed(spark, tables, name) for name in FEEDS}


@dataclass(frozen=True)
class Warehouse:
    """The star schema: three dimensions and the order fact."""

    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame
    # The fact with its ``order_month`` partition column (NULL when the fact
    # is one unpartitioned file), for reads that can skip whole months.
    f_order_by_month: DataFrame | None = None
    # Tells the time of a load that has not published its orders yet.
    unfinished_load: Callable[[], dt.datetime | None] = lambda: None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def fact_of_months(self, months: list[str]) -> DataFrame:
        """Fact rows created in the given months; a partitioned fact reads only those."""
        if self.f_order_by_month is None:
            return self.f_order
        stored = self.f_order_by_month
        in_months = F.col(ORDER_MONTH).isin(months) | F.col(ORDER_MONTH).isNull()
        return stored.where(in_months).select(*F_ORDER_COLS)


def read_warehouse(spark: SparkSession, tables: TableSet) -> Warehouse:
    """Read the three dimensions and the fact.

    A fact stored partitioned by order month has its partition column dropped
    here, so both layouts give the same columns.
    """
    dims = {
        name: read_table(spark, tables, name, WAREHOUSE_SCHEMAS[name])
        for name in ("d_craftsman", "d_product", "d_customer")
    }
    stored = read_stored_fact(spark, tables)
    return Warehouse(
        f_order=stored.select(*F_ORDER_COLS),
        f_order_by_month=stored,
        unfinished_load=lambda: Journal(spark, tables.path("_journal")).unfinished_load(),
        **dims,
    )


def read_stored_fact(spark: SparkSession, tables: TableSet) -> DataFrame:
    """The fact with its ``order_month`` partition column (NULL for an unpartitioned file)."""
    return read_table(spark, tables, "f_order", STORED_FACT_SCHEMA)
