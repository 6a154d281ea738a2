"""Deliveries with one load time, and totals that grow. All rows are made up for the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kilnmart.plans import reference_sql, totals
from kilnmart.plans.deliveries import ledger, load_delivery
from kilnmart.plans.load import WarehouseLoad, install_warehouse
from kilnmart.schemas import LINE_SCHEMA
from kilnmart.sources.tables import TableSet, given_tables, read_warehouse
from tests.conftest import assert_same_rows, scale_dir
from tests.test_golden import BATCH_1, D, T1, line, write_inputs


def test_no_delivery_is_lost_or_loaded_twice(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="deliveries-")
    write_inputs(spark, f"{root}/in", BATCH_1)
    install_warehouse(spark, given_tables(f"{root}/in"), f"{root}/wh")
    second = [line(3, "C1", "Hat", "B", D(2024, 1, 20), D(2024, 1, 22), "done"), line(30, "C2", "Hat", "B", D(2024, 1, 9), None, None)]

    def deliver(rows):
        return load_delivery(spark, f"{root}/wh", spark.createDataFrame(rows, LINE_SCHEMA), T1)

    assert deliver(BATCH_1 + BATCH_1[:2]) == 1

    # Stopped before its orders are written, then delivered again.
    with monkeypatch.context() as broken:
        broken.setattr(WarehouseLoad, "_step_f_order", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliver(second)
    assert deliver(second) == 2
    assert deliver(BATCH_1[::-1]) == 3

    orders = read_warehouse(spark, TableSet(f"{root}/wh")).f_order
    assert orders.count() == 9 and orders.where("order_status = 'done'").count() == 4
    assert orders.where(F.col("load_dttm") == F.lit(T1 + dt.timedelta(microseconds=1)).cast("timestamp_ntz")).count() == 2
    entries = {(r.delivery_no, r.table): (r.repeat_of, r.n_lines, r.n_inserted, r.n_updated) for r in ledger(spark, f"{root}/wh").collect()}
    assert len(entries) == 12
    assert entries[1, "f_order"] == (None, 8, 8, 0) and entries[1, "d_product"] == (None, 8, 3, 0)
    assert entries[2, "f_order"] == (None, 2, 1, 1) and entries[2, "d_customer"] == (None, 2, 0, 2)
    assert {entries[3, t] for t in ("d_craftsman", "d_product", "d_customer", "f_order")} == {(1, 8, 0, 0)}


def test_totals_match_reference_sql_and_count_once_after_a_stop(spark, monkeypatch):
    folder = scale_dir("0.001")
    assert_same_rows(totals.sales_totals(spark, folder), folder, reference_sql("sales_totals"))
    root, wh = tempfile.mkdtemp(prefix="totals-"), totals.warehouse(spark, folder)
    totals.add_new_orders(spark, wh, root, dt.datetime(2024, 3, 1))

    def written_then_stopped(df, path):
        df.write.parquet(path)
        raise RuntimeError

    with monkeypatch.context() as broken:
        broken.setattr(totals, "write_snapshot", written_then_stopped)
        with pytest.raises(RuntimeError):
            totals.add_new_orders(spark, wh, root, dt.datetime(2024, 5, 1))
    assert totals.add_new_orders(spark, wh, root) and not totals.add_new_orders(spark, wh, root)
    assert_same_rows(totals.stored_totals(spark, root), folder, reference_sql("sales_totals"))
