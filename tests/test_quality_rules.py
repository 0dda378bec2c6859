"""Data-quality operators on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from furrow.jobs.reports import revenue_gap
from furrow.operators import quality
from furrow.sources.lake import Lake, SchemaConflict


def test_append_refuses_changed_type_and_keeps_rows(spark, scratch):
    lake = Lake(spark, scratch)
    lake.append(spark.createDataFrame([(1, "a")], "id long, v string"), "logs", "t")
    lake.append(spark.createDataFrame([(2, "b", 1.5)], "id long, v string, w double"), "logs", "t")
    with pytest.raises(SchemaConflict):
        lake.append(spark.createDataFrame([("3",)], "id string"), "logs", "t")
    rows = sorted(tuple(r) for r in lake.read("logs", "t").collect())
    assert rows == [(1, "a", None), (2, "b", 1.5)]


def test_a_row_can_break_several_rules(spark):
    from pyspark.sql import functions as F

    from furrow.functions import has_illegal_chars
    from furrow.operators import cleanse, quality

    # Made-up address for the test: no house number and a '#' in the street.
    addresses = spark.createDataFrame(
        [(1, "Main St #B", None, "Texas", "US", None)],
        "id long, addressline string, city string, state string, country string, createdOn string",
    )
    flagged = quality.validate_addresses(cleanse.cleanse_addresses(addresses))
    row = flagged.select(
        "is_invalid",
        F.col("house_number").isNull().alias("no_house_number"),
        has_illegal_chars("street", quality.ILLEGAL_STREET_CHARS).alias("bad_street_characters"),
        F.col("city").isNull().alias("no_city"),
    ).first()
    assert all(row)


def test_revenue_gap_reports_a_difference(spark):
    money = "decimal(38,2)"
    products = spark.sql(f"select cast(10 as {money}) total_item_revenue")
    months = spark.sql(f"select cast(7 as {money}) total_monthly_revenue")
    revenue = spark.sql(f"select 1L order_id, cast(8 as {money}) order_revenue union all select 2L, cast(2 as {money})")
    (row,) = revenue_gap(products, months, revenue, spark.sql("select 1L id")).collect()
    assert (row.outside_revenue, row.gap) == (2, 3)
