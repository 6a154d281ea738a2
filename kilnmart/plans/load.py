"""Loading one batch from the four order feeds into the star schema.

Layout under a warehouse root folder:

* ``d_craftsman/``, ``d_product/``, ``d_customer/`` - dimension snapshots;
* ``f_order/`` - the fact, partitioned by ``order_month`` (``yyyy-MM`` of creation);
* ``rejects/load=<id>/`` - lines refused for a NULL natural-key part;
* ``conflicts/`` and ``dimension_changes/`` - per-load reports, partitioned by load;
* ``_journal/``, ``_staging/<load>/`` - progress of the current load.

The steps, each staged then published (see ``kilnmart.sources.store``):

1. ``batch`` - conform and union the feeds once; every merge reads this copy.
2. ``reports`` - quarantine rejected lines, record key conflicts and the
   dimension values about to be overwritten.
3. ``d_craftsman``, ``d_product``, ``d_customer`` - type-1 merges.
4. ``f_order`` - resolve surrogate keys against the merged dimensions and
   upsert; only the months the batch touches are read and rewritten.

A load is identified by its load time and the content of its batch, so two
batches that share a load time are two loads. Running a load again after a stop
skips published steps and republishes staged ones, so the warehouse ends as if
it had run once; ids already given never change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnmart.functions import report_period
from kilnmart.operators import merge
from kilnmart.operators.keys import fill_ids, max_id
from kilnmart.schemas import (
    DIMENSIONS,
    F_ORDER_COLS,
    FACT_KEY,
    LINE_COLS,
    LINE_SCHEMA,
    WAREHOUSE_COLUMNS,
)
from kilnmart.sources.conform import accepted_lines, rejected_lines, union_sources
from kilnmart.sources.store import (
    LOAD_TIME,
    Journal,
    cut_lineage,
    staged_write,
    write_partitions,
    write_snapshot,
)
from kilnmart.sources.tables import (
    ORDER_MONTH,
    TableSet,
    Warehouse,
    read_feeds,
    read_stored_fact,
    read_warehouse,
)

STEPS = ["batch", "reports", "d_craftsman", "d_product", "d_customer", "f_order"]


class DuplicateKeys(Exception):
    """The batch sends keys with several versions and the load was asked to stop."""


def install_warehouse(spark: SparkSession, source: TableSet, root: str, with_fact: bool = True) -> None:
    """Copy a warehouse given as plain tables into the load layout under ``root``.

    ``with_fact=False`` leaves the fact empty.
    """
    wh = read_warehouse(spark, source)
    for name in DIMENSIONS:
        write_snapshot(wh.table(name), f"{root}/{name}")
    fact = (wh.f_order if with_fact else wh.f_order.limit(0)).withColumn(ORDER_MONTH, report_period())
    fact.write.mode("overwrite").partitionBy(ORDER_MONTH).parquet(f"{root}/f_order")


def default_load_time(spark: SparkSession, feeds: TableSet) -> dt.datetime:
    """Midnight after the newest order date in the feeds: a daily load of that day."""
    dated = [df for df in read_feeds(spark, feeds).values() if "order_created_date" in df.columns]
    newest = [r["d"] for r in (df.agg(F.max("order_created_date").alias("d")).first() for df in dated)]
    day = max([d for d in newest if d is not None], default=dt.date(1900, 1, 1))
    return dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)


def content_digest(lines: DataFrame) -> str:
    """A name for a set of distinct lines, whatever their order. NULLs count by their column."""
    values = F.xxhash64(*LINE_COLS, *(F.isnull(c) for c in LINE_COLS)).cast("decimal(38,0)")
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(values), F.lit(0)).alias("sum")).first()
    return f"{row['n']}-{int(row['sum']) % 2**96:024x}"


@dataclass
class WarehouseLoad:
    """One batch load into the warehouse under ``root``."""

    spark: SparkSession
    feeds: TableSet
    root: str
    load_ts: dt.datetime
    touch: str = "always"
    # Lines to load instead of the conformed feeds, and a fixed load id.
    lines: Callable[[], DataFrame] | None = None
    name: str | None = None
    # 'pick' settles keys sent with several versions and reports them;
    # 'error' stops the load before any table is written.
    on_duplicate: str = "pick"

    @cached_property
    def batch_path(self) -> str:
        """Where this run keeps its conformed, distinct lines; written when first asked for."""
        path = f"{self.root}/_staging/batch-{uuid.uuid4().hex[:12]}"
        lines = self.lines() if self.lines else union_sources(read_feeds(self.spark, self.feeds))
        lines.write.parquet(path)
        return path

    @cached_property
    def load_id(self) -> str:
        time = self.load_ts.strftime("%Y%m%dT%H%M%S%f")
        return self.name or f"load-{time}-{content_digest(self.batch())}"

    @property
    def tables(self) -> TableSet:
        return TableSet(self.root)

    @cached_property
    def journal(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_journal")

    def stage(self, name: str) -> str:
        return f"{self.root}/_staging/{self.load_id}/{name}"

    def warehouse(self) -> Warehouse:
        return read_warehouse(self.spark, self.tables)

    def batch(self) -> DataFrame:
        """The conformed, distinct lines of this load, as staged."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.batch_path).select(*LINE_COLS)

    def accepted(self) -> DataFrame:
        return accepted_lines(self.batch())

    def run(self, steps: list[str] | None = None) -> None:
        """Run the load, or only the named steps in load order."""
        todo = [s for s in STEPS if steps is None or s in steps]
        if not self.journal.phases(self.load_id, LOAD_TIME):
            self.journal.mark(self.load_id, LOAD_TIME, self.load_ts.isoformat())
        for step in todo:
            getattr(self, f"_step_{step}")()

    # ---- steps -----------------------------------------------------------

    def _step_batch(self) -> None:
        self.batch()

    def _step_reports(self) -> None:
        def compute() -> DataFrame:
            return rejected_lines(self.batch())

        def publish(rejects: DataFrame) -> None:
            rejects.write.mode("overwrite").parquet(f"{self.root}/rejects/load={self.load_id}")
            wh = self.warehouse()
            lines = self.accepted()
            conflicts = merge.natural_key_conflicts(lines)
            conflicts.write.mode("overwrite").parquet(
                f"{self.root}/conflicts/load={self.load_id}/natural_keys"
            )
            if self.on_duplicate == "error":
                stored = self.spark.read.parquet(
                    f"{self.root}/conflicts/load={self.load_id}/natural_keys"
                )
                if not stored.isEmpty():
                    raise DuplicateKeys("natural keys with several versions", stored.count())
                fact_conflicts = merge.fact_key_conflicts(self.resolved_against_batch())
                if not fact_conflicts.isEmpty():
                    raise DuplicateKeys("fact keys with several versions", fact_conflicts.count())
            changes = None
            for entity in merge.ENTITIES.values():
                part = merge.dimension_changes(wh.table(entity.table), lines, entity)
                changes = part if changes is None else changes.unionByName(part)
            changes.write.mode("overwrite").parquet(
                f"{self.root}/dimension_changes/load={self.load_id}"
            )

        staged_write(
            self.journal, self.load_id, "reports", compute, self.stage("rejects"), publish
        )

    def _merge_dimension(self, table: str) -> None:
        entity = merge.ENTITIES[table]

        def compute() -> DataFrame:
            dim = self.warehouse().table(table)
            return merge.merge_dimension_pending(
                dim, self.accepted(), entity, self.load_ts, self.touch
            )

        def publish(staged: DataFrame) -> None:
            numbered = fill_ids(staged, entity.key, entity.id_col)
            write_snapshot(numbered.select(*WAREHOUSE_COLUMNS[table]), f"{self.root}/{table}")

        staged_write(self.journal, self.load_id, table, compute, self.stage(table), publish)

    def _step_d_craftsman(self) -> None:
        self._merge_dimension("d_craftsman")

    def _step_d_product(self) -> None:
        self._merge_dimension("d_product")

    def _step_d_customer(self) -> None:
        self._merge_dimension("d_customer")

    def resolved_against_batch(self) -> DataFrame:
        """Accepted lines keyed by natural keys alone, before any id exists.

        Fact keys are compared on the natural keys of their three entities, so
        conflicts are found before the dimensions are merged.
        """
        lines = self.accepted()
        keyed = lines.select(
            F.concat_ws("|", *merge.CRAFTSMAN.key).alias("craftsman_id"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in merge.PRODUCT.key]).alias("product_id"),
            F.concat_ws("|", *merge.CUSTOMER.key).alias("customer_id"),
            "order_created_date",
            "order_completion_date",
            "order_status",
            F.col("order_id").alias("source_order_id"),
        )
        return keyed

    def resolved(self) -> DataFrame:
        """Accepted lines with surrogate ids from the current dimensions."""
        wh = self.warehouse()
        return merge.resolve_keys(self.accepted(), wh.d_craftsman, wh.d_product, wh.d_customer)

    def _step_f_order(self) -> None:
        spark = self.spark

        def compute() -> DataFrame:
            # Materialised once: the conflict report, the touched months and
            # the merge all read it.
            resolved = cut_lineage(self.resolved())
            merge.fact_key_conflicts(resolved).write.mode("overwrite").parquet(
                f"{self.root}/conflicts/load={self.load_id}/fact_keys"
            )
            months = [
                r.m
                for r in resolved.select(report_period().alias("m")).distinct().collect()
            ]
            fact_all = read_stored_fact(spark, self.tables)
            start = max_id(fact_all, "order_id")
            touched = fact_all.where(F.col(ORDER_MONTH).isin(months)).select(*F_ORDER_COLS)
            merged = merge.merge_fact_pending(touched, resolved, self.load_ts, self.touch, start)
            return merged.withColumn(ORDER_MONTH, report_period())

        def publish(staged: DataFrame) -> None:
            numbered = fill_ids(staged, FACT_KEY, "order_id")
            write_partitions(
                numbered.select(*F_ORDER_COLS, ORDER_MONTH), f"{self.root}/f_order", ORDER_MONTH
            )

        staged_write(
            self.journal,
            self.load_id,
            "f_order",
            compute,
            self.stage("f_order"),
            publish,
        )


def natural_key_fact(wh: Warehouse) -> DataFrame:
    """The fact with surrogate ids replaced by the natural keys of the dimensions."""
    return (
        wh.f_order.join(
            wh.d_customer.select("customer_id", "customer_name", "customer_email"),
            "customer_id",
            "left",
        )
        .join(
            wh.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email"),
            "craftsman_id",
            "left",
        )
        .join(
            wh.d_product.select(
                "product_id", "product_name", "product_description", "product_price"
            ),
            "product_id",
            "left",
        )
        .select(
            "order_id",
            "customer_name",
            "customer_email",
            "craftsman_name",
            "craftsman_email",
            "product_name",
            "product_description",
            "product_price",
            "order_created_date",
            "order_completion_date",
            "order_status",
            "load_dttm",
        )
    )
