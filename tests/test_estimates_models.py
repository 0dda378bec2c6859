"""Sketch-based estimates checked against exact answers (brute force in
DuckDB), and the two models checked against their naive baselines."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pandas as pd
import pytest

from furrow.jobs import estimates, models
from furrow.jobs.layers_sql import SILVER_CTES
from tests.conftest import data_dir
from tests.oracle import duck_rows

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values: list, estimate, q: float, eps: float = 0.01) -> bool:
    """Share strictly below <= q + eps and share at or below >= q - eps."""
    values = sorted(values)
    n = len(values)
    below = bisect.bisect_left(values, estimate) / n
    at_or_below = bisect.bisect_right(values, estimate) / n
    return below <= q + eps and at_or_below >= q - eps


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    raw = data_dir(folder)
    _, exact = duck_rows(raw, SILVER_CTES + """
        SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM silver_orders GROUP BY 1""")
    got = {r[0]: r[1] for r in estimates.approx_distinct_customers_by_month(spark, raw).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    raw = data_dir(folder)
    _, exact = duck_rows(raw, """
        SELECT ItemId, count(*) / sum(count(*)) OVER () FROM order_details WHERE ItemId IS NOT NULL GROUP BY 1""")
    share = dict(exact)
    got = {r[0]: r[1] for r in estimates.approx_item_heavy_hitters(spark, raw).collect()}
    assert {i for i, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[i] >= 0.005 for i in got)
    assert all(abs(got[i] - share[i]) <= 0.1 * share[i] for i in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_rank_error(spark, folder):
    raw = data_dir(folder)
    _, rows = duck_rows(raw, SILVER_CTES + """
        SELECT strftime(order_date, '%Y-%m'), order_revenue FROM orders_rev WHERE order_revenue IS NOT NULL""")
    by_month = defaultdict(list)
    for m, v in rows:
        by_month[m].append(v)
    got = estimates.approx_order_value_quantiles(spark, raw).collect()
    assert {r["order_month"] for r in got} == set(by_month)
    for r in got:
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(by_month[r["order_month"]], r[col], q), (r, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_percentiles_rank_error(spark, folder):
    raw = data_dir(folder)
    _, rows = duck_rows(raw, SILVER_CTES + "SELECT state, delivery_days FROM delivery")
    by_state = defaultdict(list)
    for s, v in rows:
        by_state[s].append(v)
    got = estimates.approx_delivery_days_percentiles_by_state(spark, raw).collect()
    assert {r["state"] for r in got} == set(by_state)
    for r in got:
        assert r["orders"] == len(by_state[r["state"]])
        assert _rank_ok(by_state[r["state"]], r["p50_days"], 0.5)
        assert _rank_ok(by_state[r["state"]], r["p90_days"], 0.9)


def _seasonal_naive_error(raw: str, forecast: pd.DataFrame) -> float:
    _, rows = duck_rows(raw, SILVER_CTES + """
        SELECT l.item_id, strftime(o.order_date, '%Y-%m') AS m, sum(l.quantity)
        FROM order_lines l JOIN silver_orders o ON l.order_id = o.id
        WHERE l.item_id IN (SELECT id FROM silver_items) AND l.quantity IS NOT NULL GROUP BY 1, 2""")
    units = {(i, m): int(u) for i, m, u in rows}

    def year_before(m: str) -> str:
        return f"{int(m[:4]) - 1:04d}-{m[5:]}"

    naive = forecast.apply(lambda r: units.get((r.item_id, year_before(r.order_month)), 0), axis=1)
    return (naive - forecast.actual_units).abs().sum() / forecast.actual_units.sum()


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_beats_seasonal_naive(spark, folder):
    raw = data_dir(folder)
    f = models.inventory_demand_forecast(spark, raw).toPandas()
    months = sorted(f.order_month.unique())
    assert len(months) == 3
    assert (f.forecast_units >= 0).all()
    assert len(f) == f.item_id.nunique() * 3
    ours = (f.forecast_units - f.actual_units).abs().sum() / f.actual_units.sum()
    assert ours <= _seasonal_naive_error(raw, f)


def _auc(score: pd.Series, label: pd.Series) -> float:
    ranks = score.rank(method="average")
    n1 = int(label.sum())
    n0 = len(label) - n1
    return (ranks[label].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_churn_beats_order_count_baseline(spark, folder):
    raw = data_dir(folder)
    c = models.churn_prediction(spark, raw).toPandas()
    _, rows = duck_rows(raw, SILVER_CTES + """
        SELECT customer_id, count(*) FROM silver_orders
        WHERE customer_id IN (SELECT id FROM customers)
          AND order_date <= (SELECT max(order_date) FROM silver_orders) - 180
        GROUP BY 1""")
    before = dict(rows)
    assert set(c.customer_id) == set(before)
    assert c.churn_probability.between(0, 1).all()
    baseline = -c.customer_id.map(before)
    labels = c.churned_actual.astype(bool)
    assert _auc(c.churn_probability, labels) >= _auc(baseline, labels)
