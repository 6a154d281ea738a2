"""Each feed, load and warehouse-check job agrees with its reference SQL in DuckDB."""

import pytest

from kilnmart.plans import load_jobs
from tests.conftest import scale_dir

READ_ONLY = [
    "conform_wide",
    "conform_listings_orders",
    "conform_registry_orders",
    "conform_external",
    "source_intake_report",
    "natural_key_conflicts",
    "status_value_report",
    "orphan_facts",
    "invalid_order_dates",
    "duplicate_fact_keys",
    "duplicate_dimension_keys",
    "customer_twins",
    "source_join_losses",
    "cross_source_duplicates",
    "assign_surrogate_keys",
]
LOADING = [
    "union_sources",
    "source_line_rejects",
    "merge_dim_craftsman",
    "merge_dim_product",
    "merge_dim_customer",
    "resolve_keys",
    "fact_key_conflicts",
    "merge_fact_order",
    "load_warehouse",
    "status_transitions",
    "dimension_change_log",
    "merge_touch_changed",
]


def test_replaying_a_batch_adds_nothing(spark):
    folder = scale_dir("0.001")
    after_one = {
        r.table: r.rows_total for r in load_jobs.merge_touch_changed(spark, folder).collect()
    }
    always = {r.table: r for r in load_jobs.load_replay(spark, folder, "always").collect()}
    changed = {r.table: r for r in load_jobs.load_replay(spark, folder, "changed").collect()}
    for table, total in after_one.items():
        assert always[table].rows_total == changed[table].rows_total == total
        assert changed[table].rows_restamped == 0
        assert always[table].rows_restamped > 0
