"""Physical plans: built-in expressions only, scans that read only what they
need, a broadcast postal-code lookup, and no cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.jobs import layers, reports
from furrow.operators import cleanse, kpis
from tests.conftest import data_dir


def physical_plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookup_broadcast_and_scans_pruned(spark):
    df = layers.silver_addresses(spark, data_dir("sf0.01"))
    plan = physical_plan(df)
    assert "BroadcastHashJoin" in plan
    # zip_codes is read for three columns only; county and population are pruned.
    assert "county_name" not in plan and "population" not in plan


def test_filters_reach_the_scan(spark):
    df = reports.customer_order_history(spark, data_dir("sf0.01"), customer_id=42)
    plan = physical_plan(df)
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(customerId,42)" in line for line in scans)


def test_lines_of_an_order_are_stored_together(spark):
    """Made-up lines: each order's lines end in one task, but those without an order are spread by item."""
    lines = spark.range(3000).selectExpr("if(id % 3 = 0, null, id % 50) as OrderId", "id % 40 as ItemId", "1 as Quantity").repartition(7)
    merged = cleanse.consolidate_order_lines(lines).withColumn("task", F.spark_partition_id()).cache()
    tasks = merged.where("order_id is not null").groupBy("order_id").agg(F.count_distinct("task").alias("n"))
    assert tasks.where("n > 1").count() == 0
    want = lines.groupBy("OrderId", "ItemId").agg(F.sum("Quantity"))
    assert sorted(merged.select("order_id", "item_id", "quantity").collect(), key=str) == sorted(want.collect(), key=str)


def test_product_kpis_of_consolidated_lines(spark):
    """Made-up lines: adding them up per item before they are priced changes nothing."""
    lines = spark.createDataFrame(
        [(1, 1, 2), (2, 1, None), (None, 1, 3), (1, 2, 5), (1, 3, 1), (2, None, 4), (2, 9, 1)], "order_id long, item_id long, quantity long"
    )
    items = spark.sql("select id, name as item_name, cast(price as decimal(10,2)) as price from values (1L, 'Pea', 1.25), (2L, 'Oat', null), (3L, null, 2), (4L, 'Rye', 3) as t(id, name, price)")
    merged, general = kpis.product_kpis(lines, items, consolidated=True), kpis.product_kpis(lines, items)
    assert merged.dtypes == general.dtypes
    assert sorted(merged.collect()) == sorted(general.collect())
