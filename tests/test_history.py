"""The order history and the backlog against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.jobs import history, storage
from furrow.plans.history import add_exports
from furrow.plans.model import OrderModel
from furrow.sources import lake as lakes
from furrow.sources.raw import read_raw
from tests.conftest import data_dir


def test_extract_moves_orders_between_silver_and_quarantine(spark):
    """Against the layers of the old and the merged orders, each derived from scratch."""
    raw = data_dir("sf0.001")
    old = read_raw(spark, raw, "order_headers")
    new = read_raw(spark, raw, "order_updates")
    merged = new.unionByName(old.join(new.select("id"), "id", "left_anti"))
    was, now = OrderModel.from_raw(spark, raw), OrderModel.from_raw(spark, raw, orders=merged)
    want = set()
    for source, target, rows in (("dlq", "silver", now.silver_orders), ("silver", "dlq", now.dlq_orders)):
        before = {r.id for r in getattr(was, f"{source}_orders").select("id").collect()}
        want |= {(r.id, target, r.order_type, r.delivery_time) for r in rows.collect() if r.id in before}
    got = storage.quarantined_orders_release(spark, raw).collect()
    assert want and len(got) == len(want)
    assert {(r.id, r.moved_to, r.order_type, r.delivery_time) for r in got} == want


def test_exports_touch_only_their_range_of_orders(spark, scratch, monkeypatch):
    monkeypatch.setattr(lakes, "IDS_PER_PART", 10)
    lake = lakes.Lake(spark, scratch)

    def export(row, night, *ids):
        rows = [(row + k, f"2025-07-{night:02d} 23:00:00", i, i * night, 1, None, None, None) for k, i in enumerate(ids)]
        times = "createdOn string, deliveryDate string, deliveredOn string"
        df = spark.createDataFrame(rows, f"exportRow long, exportedOn string, id long, customerId long, addressId long, {times}")
        add_exports(lake, df.withColumns({c: df[c].cast("timestamp_ntz") for c in df.columns if c.endswith(("On", "Date"))}))

    files = lambda: dict(lake.read("silver", "order_history").select("id", F.input_file_name()).collect())
    export(0, 1, 3, 15, 27)
    before = files()
    export(10, 3, 15)
    export(20, 2, 15)  # archived late
    after = files()
    assert {k for k in before if before[k] == after[k]} == {3, 27}
    versions = lake.read("silver", "order_history").where("id = 15").orderBy("valid_from").select("customerId").collect()
    assert [r[0] for r in versions] == [15, 30, 45]
