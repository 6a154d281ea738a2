import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilnmart.operators.forecast import expected_total, forecast_demand
from kilnmart.plans import reports
from tests.conftest import scale_dir, sql_rows

# Mean squared error of each product's mean over the six months before.
PLAIN_MEAN_SQL = """
WITH newest AS (SELECT date_trunc('month', max(order_created_date)) AS m FROM f_order),
months AS (SELECT m - to_months(i) AS month FROM newest, range(1, 13) r(i)),
counts AS (
    SELECT product_id, date_trunc('month', order_created_date) AS month, count(*) AS n FROM f_order GROUP BY ALL
),
filled AS (
    SELECT p.product_id, month, coalesce(n, 0) AS n
    FROM d_product p CROSS JOIN months LEFT JOIN counts USING (product_id, month)
),
means AS (
    SELECT month, n, avg(n) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS f
    FROM filled
)
SELECT avg((f - n) ** 2) FROM means, newest WHERE month >= m - to_months(6)
"""


@pytest.mark.parametrize("sf", ["0.001", "0.01", "0.1"])
def test_better_than_each_products_mean(spark, sf):
    rows = reports.forecast_demand(spark, scale_dir(sf)).cache()
    newest = rows.agg(F.max("report_period")).first()[0]
    error = rows.where(F.col("report_period") < newest).agg(F.avg((F.col("forecast") - F.col("n_orders")) ** 2))
    assert error.first()[0] < sql_rows(scale_dir(sf), PLAIN_MEAN_SQL)[1][0][0]
    products = spark.read.parquet(f"{scale_dir(sf)}/d_product.parquet").count()
    assert rows.count() == 7 * products and rows.where("forecast IS NULL OR forecast < 0").count() == 0


def test_hand_worked_rows(spark):
    days = [(1, dt.date(2024, 1, 5))] * 3 + [(2, dt.date(2024, 1, 9))] + [(1, dt.date(2024, 2, 1))] * 2
    fact = spark.createDataFrame([*days, (2, None), (None, dt.date(2024, 2, 2))], "product_id int, order_created_date date")
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id int")
    got = {(r.product_id, r.report_period): (r.n_orders, r.forecast) for r in forecast_demand(fact, products).collect()}
    assert len(got) == 21 and got[1, "2023-08"] == (0, 0.0)
    assert got[1, "2024-01"] == (3, 0.0)
    assert got[1, "2024-02"] == (2, 3.0) and got[2, "2024-02"] == (0, 1.0) and got[3, "2024-02"] == (0, 0.0)
    assert forecast_demand(fact.limit(0), products).count() == 0


def test_expected_total_follows_the_line():
    assert expected_total({1: 10, 2: 20, 3: 30}, 4) == 40
    assert expected_total({1: 10, 2: 0, 3: 0}, 4) == 0
    assert expected_total({}, 4) == 0
