"""Shuffling documents into training shards of equal row counts.

A table larger than memory is shuffled in two passes. The first scatters the
rows uniformly over buckets of about ``bucket_bytes`` by a seeded hash of
their place in the table; the second puts each bucket in random order in
memory (numpy's permutation is a Fisher-Yates shuffle) and writes it. The
buckets one after the other are the shuffled table. It is cut into shards
whose row counts differ by one at most, so a bucket ends up in one or two.

The place in the table, not a column, decides the bucket: rows that repeat a
key or a text a million times spread like any others.

Defined cases: a missing text has size 8 and the checksum of an empty one; an
empty table gives no rows. For the same stored table and seed the order is
the same each time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnmart.llm.text import stored

BUCKET_BYTES = 32 << 20
# What a row takes besides its text.
ROW_BYTES = 8


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The columns of ``docs`` with shard (from 0) and slot (gapless from 0 in a shard).

    Columns of ``docs`` named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    place = F.monotonically_increasing_id()
    row = docs.select(F.struct("*").alias("row"), place.alias("place")).withColumn(
        "bucket", F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(buckets))
    )

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("place")
        number = bucket["bucket"][0].as_py()
        order = np.random.default_rng([seed, number]).permutation(bucket.num_rows)
        return bucket.select(["row", "bucket"]).take(pa.array(order)).append_column(
            "index", pa.array(np.arange(bucket.num_rows))
        )

    fields = row.select("row", "bucket").schema.add("index", "long")
    shuffled = stored(row.groupBy("bucket").applyInArrow(shuffle, fields), "shuffled")
    counts = shuffled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "bucket",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"),
        F.sum("n").over(Window.partitionBy()).alias("rows"),
    )
    # The first shards take one row more when the rows do not divide evenly.
    least = F.expr(f"rows div {shards}")
    larger = (F.col("rows") % shards) * (least + 1)
    at = F.col("base") + F.col("index")
    late = F.greatest(least, F.lit(1))
    shard = F.when(at < larger, F.expr(f"(base + index) div (rows div {shards} + 1)")).otherwise(
        F.col("rows") % shards + F.floor((at - larger) / late)
    )
    first = F.col("shard") * least + F.least("shard", F.col("rows") % shards)
    # One row per bucket of fixed size: a bounded table, safe to broadcast.
    placed = shuffled.join(F.broadcast(bases), "bucket").withColumn("shard", shard.cast("int"))
    return placed.select("row.*", "shard", (at - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to a folder of its own, in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
