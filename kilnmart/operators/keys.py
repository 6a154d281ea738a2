"""Surrogate ids that are unique, dense and independent of partitioning.

New rows are numbered ``start + 1, start + 2, ...`` in the order of their
natural key, where ``start`` is the largest id already in the table. The
numbering never funnels rows through one task: rows are range-partitioned by
key and sorted within each partition; each partition counts its rows, and
the small table of per-partition counts (one row per partition) gives each
partition its offset. Because the ids follow the key order alone, the same
input gets the same ids on any number of machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnmart.sources.store import cut_lineage


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in a table, 0 when it is empty."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]


# Column carried by staged rows: the largest id in the table when they were staged.
ID_BASE = "_id_base"


def assign_ids(
    rows: DataFrame,
    key: list[str | Column],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` from ``start + 1`` in ascending key order.

    Key columns sort ascending with NULLs first. Rows with equal keys get
    distinct ids in an unspecified order, so give a unique key for stable ids.

    Partition numbers and positions are materialised once before counting:
    two evaluations of a range shuffle need not agree (sampled bounds, and
    adaptive execution may coalesce each differently), which would give
    duplicate ids. Range sampling reads the input once more, so an input
    that is not ``stored`` (a plain file scan) is materialised first rather
    than computed twice.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [(F.col(k) if isinstance(k, str) else k).asc_nulls_first() for k in key]
    if not stored:
        rows = cut_lineage(rows)
    tagged = cut_lineage(
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: a bounded table, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    new_id = F.lit(start) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(id_col, new_id.cast("long")).drop(
        "_part", "_pos", "_offset", "_first"
    )


def fill_ids(rows: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Number the rows whose ``id_col`` is NULL after the staged ``_id_base``.

    ``rows`` are staged rows read from files: rows that already have an id
    keep it, and new rows are numbered in key order from the base recorded
    when they were staged, so publishing the same staged rows twice gives
    the same ids.
    """
    cols = [c for c in rows.columns if c != ID_BASE]
    start = rows.agg(F.coalesce(F.max(ID_BASE), F.lit(0)).alias("b")).first()["b"]
    old = rows.where(F.col(id_col).isNotNull()).select(*cols)
    new = rows.where(F.col(id_col).isNull()).drop(id_col, ID_BASE)
    numbered = assign_ids(new, key, id_col, start, stored=True)
    return old.unionByName(numbered.select(*cols))
