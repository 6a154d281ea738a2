"""Loads and refreshes read stored tables once and move no more than they must."""

import datetime as dt

import pytest
from kilnmart.operators.merge import resolve_keys
from kilnmart.sources.conform import conformed_feeds
from kilnmart.sources.tables import given_tables, read_feeds, read_warehouse
from tests.conftest import scale_dir

SINCE = dt.datetime(2024, 6, 1)


def reads(df, first_column):
    """How often the plan of ``df`` reads a stored table that starts with ``first_column``."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(f"Relation [{first_column}#")


@pytest.fixture
def large_joins(spark):
    """Joins as between tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_resolved_without_moving_their_texts(spark, large_joins):
    wh = read_warehouse(spark, given_tables(scale_dir("0.001")))
    lines = conformed_feeds(read_feeds(spark, given_tables(scale_dir("0.001"))))["wide"]
    resolved = resolve_keys(lines, wh.d_craftsman, wh.d_product, wh.d_customer)
    plan = resolved._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "_name#" in line]
