"""Type-1 merge rules, key resolution and surrogate ids on small built rows.

All names and addresses are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from kilnmart.operators import merge
from kilnmart.operators.keys import assign_ids
from kilnmart.schemas import LINE_SCHEMA, WAREHOUSE_SCHEMAS
from kilnmart.sources.conform import accepted_lines, rejected_lines, union_lines

D = dt.date
OLD = dt.datetime(2024, 1, 1)
T = dt.datetime(2024, 2, 1)


def customers(spark, rows):
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["d_customer"])


def lines(spark, people):
    """Order lines carrying the given (name, email, address, birthday) customers."""
    rows = [
        (i, D(2024, 1, 2), None, "created", 1, "Maker", "Addr", D(1980, 1, 1), "m@x.test",
         1, "Cup", "A cup", "ceramics", None, i, name, addr, bday, email)
        for i, (name, email, addr, bday) in enumerate(people, start=1)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA).withColumn(
        "product_price", F.lit(1).cast("decimal(15,2)")
    )


def test_merge_overwrites_inserts_and_keeps(spark):
    dim = customers(spark, [
        (5, "Ann", "Old St", D(1990, 1, 1), "ann@x.test", OLD),
        (9, "Bob", "Bob St", D(1991, 1, 1), "bob@x.test", OLD),
        (7, "Ann", "Dup St", D(1990, 1, 1), "ann@x.test", OLD),
    ])
    batch = lines(spark, [
        ("Ann", "ann@x.test", None, D(1990, 1, 1)),
        ("Cat", "cat@x.test", "Cat St", D(1992, 1, 1)),
        ("Ann", "ann@x.test", "New St", D(1990, 1, 1)),
    ])
    out = {r.customer_id: r for r in merge.merge_dimension(dim, batch, merge.CUSTOMER, T).collect()}
    assert sorted(out) == [5, 7, 9, 10]
    # The greatest candidate wins (NULL lowest), and both rows with the key take it.
    assert out[5].customer_address == out[7].customer_address == "New St"
    assert out[5].load_dttm == out[7].load_dttm == T
    assert out[9].customer_address == "Bob St" and out[9].load_dttm == OLD
    assert out[10].customer_name == "Cat" and out[10].load_dttm == T


def test_null_from_batch_overwrites(spark):
    dim = customers(spark, [(1, "Ann", "Old St", D(1990, 1, 1), "ann@x.test", OLD)])
    batch = lines(spark, [("Ann", "ann@x.test", None, None)])
    (row,) = merge.merge_dimension(dim, batch, merge.CUSTOMER, T).collect()
    assert row.customer_address is None and row.customer_birthday is None


def test_touch_changed_keeps_stamp_of_unchanged_rows(spark):
    dim = customers(spark, [
        (1, "Ann", "Same St", D(1990, 1, 1), "ann@x.test", OLD),
        (2, "Bob", "Old St", D(1991, 1, 1), "bob@x.test", OLD),
    ])
    batch = lines(spark, [
        ("Ann", "ann@x.test", "Same St", D(1990, 1, 1)),
        ("Bob", "bob@x.test", "New St", D(1991, 1, 1)),
    ])
    out = {r.customer_id: r.load_dttm for r in
           merge.merge_dimension(dim, batch, merge.CUSTOMER, T, touch="changed").collect()}
    assert out == {1: OLD, 2: T}


def test_keys_compare_exactly(spark):
    dim = customers(spark, [(1, "Ann", "St", D(1990, 1, 1), "ann@x.test", OLD)])
    # Made-up near copies: case and surrounding spaces make new keys.
    batch = lines(spark, [("Ann ", "ann@x.test", "St", D(1990, 1, 1)),
                          ("Ann", "ANN@x.test", "St", D(1990, 1, 1))])
    out = merge.merge_dimension(dim, batch, merge.CUSTOMER, T)
    assert out.count() == 3


def test_rejects_name_the_null_key_parts(spark):
    batch = lines(spark, [("Ann", None, "St", D(1990, 1, 1)), ("Bob", "b@x.test", "St", None)])
    batch = batch.withColumn(
        "product_price", F.when(F.col("customer_name") == "Ann", None).otherwise(F.col("product_price"))
    )
    rejected = {r.customer_name: r.null_keys for r in rejected_lines(batch).collect()}
    assert rejected == {"Ann": "product_price,customer_email"}
    assert [r.customer_name for r in accepted_lines(batch).collect()] == ["Bob"]


def test_union_keeps_lines_under_other_ids_and_nulls_equal(spark):
    a = lines(spark, [("Ann", "a@x.test", None, None)])
    b = a.withColumn("order_id", F.lit(99).cast("long"))
    assert union_lines(a, a, b).count() == 2


def test_fact_merge_picks_latest_completion_then_status(spark):
    fact = spark.createDataFrame(
        [(1, 10, 20, 30, D(2024, 1, 1), None, "created", OLD),
         (2, 11, 20, 30, D(2024, 1, 1), None, "created", OLD)],
        WAREHOUSE_SCHEMAS["f_order"],
    )
    resolved = spark.createDataFrame(
        [(10, 20, 30, D(2024, 1, 1), D(2024, 1, 5), "delivery", 7),
         (10, 20, 30, D(2024, 1, 1), D(2024, 1, 5), "done", 8),
         (10, 20, 30, D(2024, 1, 1), None, "zzz", 9),
         (12, 20, 30, D(2024, 1, 3), None, None, 10)],
        "product_id long, craftsman_id long, customer_id long, order_created_date date, "
        "order_completion_date date, order_status string, source_order_id long",
    )
    out = {r.order_id: r for r in merge.merge_fact(fact, resolved, T).collect()}
    assert sorted(out) == [1, 2, 3]
    assert (out[1].order_completion_date, out[1].order_status, out[1].load_dttm) == (
        D(2024, 1, 5), "done", T)
    assert out[2].load_dttm == OLD
    assert out[3].product_id == 12 and out[3].order_status is None
    conflicts = merge.fact_key_conflicts(resolved).collect()
    assert [(r.n_lines, r.n_order_ids, r.n_versions) for r in conflicts] == [(3, 3, 3)]


def test_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 500).select(
        (F.col("id") * 7919 % 500).alias("k"), F.lit("x").alias("v")
    )
    results = []
    for parts in (1, 3, 16):
        df = keys.repartition(parts)
        ids = assign_ids(df, ["k"], "id", start=100, partitions=parts)
        results.append(sorted((r.k, r.id) for r in ids.collect()))
    assert results[0] == results[1] == results[2]
    assert [i for _, i in results[0]] == list(range(101, 601))


def test_a_merge_reads_the_table_once(spark, tmp_path):
    held = [(5, "Ann", "Old St", D(1990, 1, 1), "ann@x.test", OLD)]
    customers(spark, held).write.parquet(f"{tmp_path}/held")
    dim = spark.read.parquet(f"{tmp_path}/held")
    batch = lines(spark, [("Ann", "ann@x.test", "New St", D(1990, 1, 1)), ("Cat", "cat@x.test", None, None)])
    pending = merge.merge_dimension_pending(dim, batch, merge.CUSTOMER, T, "changed")
    assert pending._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    rows = {(r.customer_id, r.customer_name, r.customer_address, r.load_dttm, r._id_base) for r in pending.collect()}
    assert rows == {(5, "Ann", "New St", T, 5), (None, "Cat", None, T, 5)}
