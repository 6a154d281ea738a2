"""Physical plans keep the work in the JVM and push filters to the scans."""

import datetime as dt

from pyspark.sql import functions as F
from kilnmart.operators.report import customer_report
from kilnmart.operators.star import units_by_customer
from kilnmart.operators.totals import sales_state, totals
from kilnmart.plans import reports
from kilnmart.sources.tables import given_tables, read_warehouse
from tests.conftest import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_python_and_no_buffer_of_craftsmen(spark):
    wh = read_warehouse(spark, given_tables(scale_dir("0.01")))
    plan = plan_of(customer_report(wh))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Metrics by group, craftsman counts, and the best of these by group; joining them needs no other.
    assert plan.count("Exchange hashpartitioning(customer_id") == 3
    assert "mode(craftsman_id" not in plan
    assert "partial_sum" in plan or "partial_count" in plan


def test_reports_use_no_unpartitioned_window_over_rows(spark):
    folder = scale_dir("0.01")
    for job in ["top_craftsmen_monthly", "top_products_per_category", "customer_cohort_retention",
                "daily_orders_rolling", "craftsman_monthly_report", "monthly_money"]:
        lines = plan_of(getattr(reports, job)(spark, folder)).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only keyless partial aggregates (one row per partition) may meet in one task.
                assert "Aggregate(keys=[]" in lines[i + 1], (job, lines[i + 1])
        assert not any("Python" in line for line in lines), job


def test_customer_reports_gather_orders_before_adding_them_up(spark):
    folder = scale_dir("0.01")
    for job in ["monthly_money", "monthly_order_stats", "repeat_customer_rate",
                "customer_cohort_retention", "craftsman_monthly_report"]:
        plan = plan_of(getattr(reports, job)(spark, folder))
        assert "Exchange hashpartitioning(customer_id" in plan and "REPARTITION_BY_COL" in plan, job


def test_partitions_grow_with_the_orders(spark):
    wh = read_warehouse(spark, given_tables(scale_dir("0.01")))
    n = wh.f_order.count()
    units = units_by_customer(wh, per_task=n // 40)
    assert units.rdd.getNumPartitions() >= 40
    homes = units.select("customer_id", F.spark_partition_id().alias("home")).distinct()
    assert homes.count() == units.select("customer_id").distinct().count()


def test_sales_totals_add_up_the_levels_where_states_are_gathered(spark):
    wh = read_warehouse(spark, given_tables(scale_dir("0.01")))
    states = sales_state(wh, wh.f_order).localCheckpoint()
    few, many = totals(states), totals(states, per_task=states.count() // 40)
    gathering = [x for x in plan_of(many).splitlines() if "Exchange hashpartitioning(craftsman_id" in x]
    assert len(gathering) == 1 and "REPARTITION_BY_NUM" in gathering[0]
    assert many.rdd.getNumPartitions() >= 40
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()


def test_segments_read_the_orders_once(spark):
    plan = plan_of(reports.customer_segments(spark, scale_dir("0.01")))
    # Scaling, clustering and scoring read the stored features of each customer.
    assert "FileScan" not in plan
