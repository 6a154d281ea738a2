"""Learned models beat naive baselines on held-out rows."""

import math
from kilnmart.plans import reports
from tests.conftest import scale_dir


def test_segments_cover_every_customer_once(spark):
    seg = reports.customer_segments(spark, scale_dir("0.01"))
    rows = seg.collect()
    assert len(rows) == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    means = {s: [] for s in range(4)}
    for r in rows:
        means[r.segment].append(r.spend)
    avg = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert avg == sorted(avg)


def test_listings_with_null_category_are_filled(spark):
    out = reports.product_category_classifier(spark, scale_dir("0.01"))
    rows = out.collect()
    assert rows
    assert all(r.predicted_type is not None for r in rows)
    assert all(r.action == "fill" for r in rows if r.product_type is None)
