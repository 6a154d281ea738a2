"""The daily run, repairs, traces and co-purchases. All rows are made up for the test."""

import dataclasses
import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from kilnmart.functions import key_digest
from kilnmart.operators.report import customer_report, top_category_month
from kilnmart.operators.star import order_units
from kilnmart.plans import load_jobs, reference_sql
from kilnmart.sources.tables import given_tables, read_warehouse
from tests.conftest import assert_same_rows, scale_dir
from tests.test_golden import  line

T2, T3 = dt.datetime(2024, 3, 2, 10, 0), dt.datetime(2024, 3, 3, 10, 0)


def rows_by_group(df):
    return {(r.customer_id, r.report_period): r.asDict() for r in df.collect()}


def test_missing_categories_count_and_come_last_in_ties(spark):
    wh = read_warehouse(spark, given_tables(scale_dir("0.001")))
    wh = dataclasses.replace(wh, d_product=wh.d_product.withColumn(
        "product_type", F.when(F.col("product_id") % 2 == 0, F.col("product_type"))
    ))
    units = order_units(wh)
    counts = {}
    for r in units.groupBy("customer_id", "report_period", "product_type").count().collect():
        counts.setdefault((r[0], r[1]), []).append((-r[3], r[2] is None, r[2] or ""))
    expected = {k: None if min(v)[1] else min(v)[2] for k, v in counts.items()}
    assert None in expected.values()
    for df in (top_category_month(units), customer_report(wh)):
        assert {k: v["top_product_category"] for k, v in rows_by_group(df).items()} == expected


def test_traces_match_reference_sql(spark):
    for folder in (scale_dir("0.01"), scale_dir("0.001").replace("sf0.001", "odd")):
        assert_same_rows(load_jobs.trace_order_rows(spark, folder), folder, reference_sql("trace_order_rows"))


def test_traced_orders_are_shuffled_without_their_texts(spark):
    plan = load_jobs.trace_order_rows(spark, scale_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "_name#" in line or "_email#" in line]


def test_key_digests_differ_where_keys_do(spark):
    keys = [("a", "bc"), ("ab", "c"), ("a:1", "b"), ("a", "1:b"), ("", "abc"), ("abc", "")]
    df = spark.createDataFrame([*keys, (None, "abc"), ("abc", None)], "x string, y string")
    digests = [r[0] for r in df.select(key_digest("x", "y")).collect()]
    assert len(set(digests[:-2])) == len(keys) and digests[-2:] == [None, None]
