"""Resets, unfinished loads and empty batches leave the report and the warehouse right.

The rows are made up for the test.
"""

import datetime as dt
import tempfile

import pytest

from kilnmart.functions import wall_time
from kilnmart.operators.resolution import customer_clusters
from kilnmart.plans.load import WarehouseLoad, install_warehouse
from kilnmart.schemas import LINE_SCHEMA, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMAS
from kilnmart.sources.tables import TableSet, given_tables, read_warehouse
from tests.test_edge_cases import BATCH_2, T2
from tests.test_golden import BATCH_1, T1, report, write_inputs


@pytest.fixture
def loaded(spark):
    """A warehouse holding the first batch, and the folder of the second."""
    root = tempfile.mkdtemp(prefix="restarts-")
    for name, batch in (("b1", BATCH_1), ("b2", BATCH_2)):
        write_inputs(spark, f"{root}/{name}", batch)
    install_warehouse(spark, given_tables(f"{root}/b1"), f"{root}/wh")
    WarehouseLoad(spark, given_tables(f"{root}/b1"), f"{root}/wh", T1).run()
    return root


def warehouse_of(spark, root):
    return read_warehouse(spark, TableSet(f"{root}/wh"))


def without_ids(rows):
    return {key: row[1:] for key, row in rows.items()}


def test_empty_batch_changes_nothing(loaded, spark):
    def tables():
        wh = warehouse_of(spark, loaded)
        return [sorted(map(repr, wh.table(t).collect())) for t in WAREHOUSE_COLUMNS]

    before = tables()
    lines = spark.createDataFrame([], LINE_SCHEMA)
    WarehouseLoad(spark, given_tables(f"{loaded}/b2"), f"{loaded}/wh", T2, lines=lambda: lines).run()
    assert tables() == before


def test_load_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    time = dt.datetime(2024, 6, 1, 0, 0, 0, 5)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(wall_time(time).alias("t")).first().t == time
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_chains_of_links_form_one_cluster(spark):
    # Neighbours share an e-mail address or a name in turn.
    birthday = dt.date(1990, 1, 1)
    people = [(i, f"Name {(i + 1) // 2}", "St", birthday, f"m{i // 2}@x.test", T1) for i in range(5000)]
    rows = [dict(zip(WAREHOUSE_COLUMNS["d_customer"], p)) for p in people]
    clusters = customer_clusters(spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["d_customer"]))
    assert clusters.select("cluster_id", "cluster_size").distinct().collect() == [(0, 5000)]
