"""Quality of the delivery forecast and of the customer segments."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.jobs import models
from furrow.plans.model import OrderModel
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_usual_delivery_time(spark, folder):
    raw = data_dir(folder)
    rows = models.delivery_days_forecast(spark, raw).toPandas()
    orders = OrderModel.from_raw(spark, raw).silver_orders.select("order_date", "dispatch_time", "delivery_time").toPandas()
    orders = orders.dropna()
    cutoff = np.datetime64(OrderModel.from_raw(spark, raw).silver_orders.agg({"order_date": "max"}).first()[0]) - np.timedelta64(180, "D")
    delivered = orders.delivery_time.dt.normalize()
    past = (delivered - orders.dispatch_time.dt.normalize()).dt.days[delivered <= cutoff]
    known = rows.dropna()
    assert len(known) and rows.predicted_days.notna().all() and (rows.predicted_days >= 0).all()
    error = (known.predicted_days - known.actual_days).abs().mean()
    assert error <= 0.95 * (known.actual_days - past.median()).abs().mean()


def _cost(x: np.ndarray, group: np.ndarray) -> float:
    return sum(((x[group == g] - x[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


def test_segments_are_tight_and_ordered_by_value(spark):
    rows = models.customer_segments(spark, data_dir("sf0.001")).toPandas()
    assert sorted(rows.segment.unique()) == [1, 2, 3, 4, 5]
    value = rows.value.astype(float).fillna(0)
    assert value.groupby(rows.segment).mean().is_monotonic_decreasing
    x = np.log1p(np.column_stack([rows.days_since_last, rows.orders, value.clip(lower=0)]).astype(float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(50):
        centres = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(50):
            group = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(5)])
        best = min(best, _cost(x, group))
    assert _cost(x, rows.segment.to_numpy()) <= 1.1 * best
