"""Streaming helpers and a small end-to-end order stream with a restart."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from furrow.session import run_together
from furrow.sources.lake import Lake
from furrow.sources.schemas import RAW_SCHEMAS
from furrow.streaming import feeds, jobs


def test_latest_per_key_takes_greatest_arrival(spark):
    df = spark.createDataFrame(
        [(1, "a", (1, "f1", 0)), (1, "b", (1, "f1", 5)), (2, "c", (0, "f0", 9)), (1, "d", (0, "f9", 99))],
        "id long, v string, _arrival struct<mtime:int, path:string, row:int>",
    )
    assert dict(feeds.latest_per_key(df, ["id"]).collect()) == {1: "b", 2: "c"}


def test_latest_rows_are_sorted_in_tasks_of_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 10)
    arrival = F.struct(F.lit(1).alias("mtime"), F.lit("f1").alias("path"), F.col("id").alias("row"))
    df = spark.range(0, 400, 1, 1).select((F.col("id") % 7).alias("id"), F.col("id").alias("v"), arrival.alias("_arrival"))
    latest = feeds.latest_per_key(df, ["id"])
    assert "hashpartitioning(_arrival" in (plan := latest._jdf.queryExecution().toString()) and ", 40), REPARTITION_BY_NUM" in plan
    assert dict(latest.collect()) == {k % 7: k for k in range(393, 400)}


def test_line_sums_are_added_up_in_tasks_of_a_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "deal", partial(jobs.deal, per_task=10))
    lake = Lake(spark, scratch)
    for batch in range(2):
        sums = spark.range(0, 200, 1, 1).selectExpr("id order_id", "if(id = 0, null, 1L) item_id", "id quantity")
        sums.write.parquet(f"{lake.table_path('silver', jobs.LINE_SUMS)}/stream/{batch}")
    lines = jobs.consolidated_lines(lake)
    assert {(r.order_id, r.quantity) for r in lines.collect()} == {(k, 2 * k) for k in range(200)}
    assert max(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()) < 30


def test_wall_clock_days_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 1, 0, 0, 1),), (dt.datetime(2024, 3, 1, 23, 59, 59),)], "t timestamp_ntz"
        )
        days = [r[0] for r in df.select(feeds.instant_day(feeds.wall_clock_instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 1)]


def test_run_together_returns_results_and_raises(spark):
    assert run_together(lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_together(lambda: 1, lambda: 1 / 0)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["order_headers"]).coalesce(1).write.parquet(folder)


def test_order_stream_upserts_and_survives_restart(spark, scratch):
    t = dt.datetime(2024, 5, 1, 9, 0)
    landing = os.path.join(scratch, "landing")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    checkpoint = os.path.join(scratch, "checkpoint")
    # Made-up orders for the test; id 2 arrives twice in the first file, the
    # later copy must win.
    _land(spark, f"{landing}/000", [(1, 10, 100, t, t, t), (2, 11, 101, t, None, None), (2, 11, 101, t, t, t)])
    feeds.run_to_completion(
        jobs.start_order_ingest(feeds.read_export_stream(spark, f"{landing}/*", "order_headers"), lake, checkpoint)
    )
    _land(spark, f"{landing}/001", [(1, 10, 100, t, t, None), (3, 12, 102, t, t, t)])
    feeds.run_to_completion(
        jobs.start_order_ingest(feeds.read_export_stream(spark, f"{landing}/*", "order_headers"), lake, checkpoint)
    )
    # A restart with nothing new changes nothing.
    feeds.run_to_completion(
        jobs.start_order_ingest(feeds.read_export_stream(spark, f"{landing}/*", "order_headers"), lake, checkpoint)
    )
    got = {r["id"]: r["deliveredOn"] for r in lake.read("bronze", "orders").collect()}
    assert got == {1: None, 2: t, 3: t}


def test_overdue_parcels_are_alerted_once(spark, scratch):
    """Made-up exports, one micro-batch each or all in one: silence after dispatch is what counts."""
    day = lambda n: dt.datetime(2025, 7, 1, 20) + dt.timedelta(days=n)
    sent = day(0)
    order = lambda row, night, key, delivered=None, dispatched=sent: (row, day(night), key, 1, 1, sent, dispatched, delivered)
    nights = [
        [order(1, 0, 1), order(2, 0, 2), order(3, 0, 3), order(4, 0, 4)],
        [order(5, 10, 2, day(9))],  # tenth day: not late yet
        [order(6, 11, 3, day(11)), order(7, 11, 9, None, None)],  # order 3 arrives late, but is reported in time
        [order(8, 12, 1, day(12)), order(9, 12, 4, None, None)],  # after the alerts
        [order(10, 30, 4), order(11, 30, 5, None, day(5)), order(12, 30, 5, None, day(25))],
    ]
    want = {(1, sent, day(10).date()), (4, sent, day(10).date())}
    for name, files in (("each", nights), ("all", [[r for night in nights for r in night]])):
        lake = Lake(spark, f"{scratch}/{name}")
        for number, rows in enumerate(files):
            df = spark.createDataFrame(rows, RAW_SCHEMAS["order_exports"]).coalesce(1)
            df.write.parquet(f"{scratch}/{name}/landing/{number}")
            stream = feeds.read_export_stream(spark, f"{scratch}/{name}/landing/*", "order_exports")
            feeds.run_to_completion(jobs.start_overdue_alerts(stream, lake, f"{scratch}/{name}/checkpoint"))
        assert sorted(map(tuple, jobs.overdue_deliveries(lake).collect())) == sorted(want)


def test_orders_and_lines_meet_whichever_comes_first(spark, scratch):
    """Made-up orders and lines in three landings: a row waits for the other stream until its time is past, and no longer."""
    hour = lambda n: dt.datetime(2025, 3, 1) + dt.timedelta(hours=n)
    landings = [
        ([(1, hour(0)), (2, hour(1)), (3, None)], [(1, 5, hour(0)), (9, 1, hour(300))]),  # lines run ahead, up to those of order 9
        ([(9, hour(299)), (4, hour(300))], [(1, None, hour(168)), (2, 7, hour(170)), (8, 1, hour(301))]),  # the line of order 2 is too late
        ([(5, hour(900))], [(4, None, hour(301)), (5, 2, hour(900)), (5, 2, hour(900)), (None, 1, hour(900))]),
    ]
    for number, (orders, lines) in enumerate(landings):
        streams = []
        for name, rows, schema in (
            ("orders", orders, "id bigint, createdOn timestamp_ntz"),
            ("lines", lines, "OrderId bigint, Quantity int, addedOn timestamp_ntz"),
        ):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}/{number}")
            streams.append(spark.readStream.schema(schema).parquet(f"{scratch}/{name}/*"))
        feeds.run_to_completion(jobs.start_orders_with_lines(*streams, f"{scratch}/joined", f"{scratch}/checkpoint"))
    got = sorted(map(tuple, jobs.orders_with_lines(spark, f"{scratch}/joined").collect()))
    assert got == [(1, 1, 5), (2, 0, None), (4, 1, None), (5, 2, 4), (9, 1, 1)]
    waiting = spark.read.parquet(f"{scratch}/joined/waiting/2")
    assert {r["id"] for r in waiting.collect()} == {5}
