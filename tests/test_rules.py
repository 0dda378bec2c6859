"""Column expressions and operators on small rows built here, odd ones
included (NULLs, overflow, accents, equal times, unknown ids)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from furrow.functions import (
    days_between,
    effective_customer_type,
    house_number,
    match_key,
    mean_half_up,
    scrub_place_name,
    street_name,
    to_price,
    value_tier,
)
from furrow.operators import cleanse, kpis, quality
from furrow.plans.model import OrderModel, flag_orders


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize(
    "line, number, street",
    [
        ("No. 007,  elm   ROAD", 7, "Elm Road"),
        ("PO Box 77", 77, ""),
        ("5th Avenue", 5, "Th Avenue"),
        ("Main Street", None, "Main Street"),
        (None, None, None),
        ("99999999999999999999 Long Rd", None, "Long Rd"),
        ("12-14 Mill\tLane", 12, "-14 Mill Lane"),
        ("9 Oak Ave #4", 9, "Oak Ave #4"),
    ],
)
def test_address_line_split(spark, line, number, street):
    row = one_col(spark, [line]).select(house_number("v"), street_name("v")).first()
    assert (row[0], row[1]) == (number, street)


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("little_rock", "Little Rock"),
        ("  AUSTIN ", "Austin"),
        ("St. Paul", "St Paul"),
        ("Boston7", "Boston"),
        ("winston-SALEM", "Winston-salem"),
        ("Cañon City", "Ca On City"),
        ("north   carolina", "North Carolina"),
        ("", ""),
        (None, None),
    ],
)
def test_place_names(spark, raw, clean):
    assert one_col(spark, [raw]).select(scrub_place_name("v")).first()[0] == clean


def test_match_key(spark):
    got = [r[0] for r in one_col(spark, ["ST PAUL", "St. Paul", "st paul", None]).select(match_key("v")).collect()]
    assert got == ["stpaul", "stpaul", "stpaul", None]


def test_price_rounding(spark):
    got = [r[0] for r in one_col(spark, [3.4949999, 3.505, 0.0, None, 1e12], "double").select(to_price("v")).collect()]
    assert got == [Decimal("3.49"), Decimal("3.51"), Decimal("0.00"), None, None]


def test_affiliates_are_regular(spark):
    rows = [("Non-Affiliate", "VIP"), (None, "VIP"), ("business", " VIP "), ("AFFILIATE ", None)]
    df = spark.createDataFrame(rows, "k string, s string")
    got = [r[0] for r in df.select(effective_customer_type("k", "s")).collect()]
    assert got == ["regular", "VIP", " VIP ", "regular"]


def test_value_tiers(spark):
    df = spark.createDataFrame(
        [(Decimal(x) if x is not None else None,) for x in ["999999.99", "1000000", "2000000", "3000000", None]],
        "v decimal(38,2)",
    )
    got = [r[0] for r in df.select(value_tier("v")).collect()]
    assert got == ["Bronze (<$1M)", "Silver ($1M - $2M)", "Gold ($2M - $3M)", "Platinum ($3M+)", "Bronze (<$1M)"]


def test_days_count_midnights(spark):
    rows = [
        (dt.datetime(2024, 3, 1, 23, 59), dt.datetime(2024, 3, 2, 0, 1)),
        (dt.datetime(2024, 3, 1, 0, 1), dt.datetime(2024, 3, 1, 23, 59)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(days_between("b", "a")).collect()] == [1, 0]


def test_mean_half_up_is_exact(spark):
    df = spark.createDataFrame([(83, 20), (41, 10), (1, 3), (-83, 20), (5, 0)], "t long, n long")
    got = [r[0] for r in df.select(mean_half_up("t", "n", 1)).collect()]
    assert got == [4.2, 4.1, 0.3, -4.2, None]


def test_zip_lookup_keeps_smallest_code(spark):
    # Made-up postal codes and addresses for the test.
    zips = spark.createDataFrame(
        [("78702", "Austin", "Texas"), ("78701", "AUSTIN", "texas"), ("02108", "Boston", "Massachusetts"),
         ("31901", "Columbus", "Georgia"), ("43085", "Columbus", "Ohio"), ("99999", None, "Texas")],
        "zip string, city string, state_name string",
    )
    addresses = spark.createDataFrame(
        [(1, "Austin", "Texas"), (2, "Boston", "Massachusetts"), (3, "Dallas", "Texas"),
         (4, "Columbus", "Georgia"), (5, None, "Texas"), (6, "Austin", "TX")],
        "id long, city string, state string",
    )
    out = dict(cleanse.lookup_postal_code(addresses, cleanse.build_zip_lookup(zips)).select("id", "postal_code").collect())
    assert out == {1: "78701", 2: "02108", 3: None, 4: "31901", 5: None, 6: None}


def _addresses(spark, rows):
    return spark.createDataFrame(rows, "id long, addressline string, city string, state string, country string, createdOn string")


def test_address_verdicts(spark):
    # Made-up addresses for the test.
    addresses = _addresses(
        spark,
        [
            (1, "No. 007,  elm   ROAD", "Austin", "Texas", " us ", "2020-01-01"),
            (2, "PO Box 77", "Austin", "Texas", "US", None),
            (3, "Main Street", "Austin", "Texas", "US", None),
            (4, "9 Oak Ave #4", "Austin", "Texas", "US", None),
            (5, "3 Peña Blvd", "Austin", "Texas", "US", None),
            (6, "3 Pine Rd", None, "Texas", "US", None),
            (7, None, "Austin", "Texas", "US", None),
        ],
    )
    flagged = quality.validate_addresses(
        cleanse.lookup_postal_code(cleanse.cleanse_addresses(addresses), cleanse.build_zip_lookup(
            spark.createDataFrame([("78701", "Austin", "Texas")], "zip string, city string, state_name string")
        )).select(*cleanse.ADDRESS_COLUMNS)
    )
    verdict = dict(flagged.select("id", "is_invalid").collect())
    assert verdict == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True}
    valid, rejected = quality.quarantine(flagged)
    assert valid.count() + rejected.count() == addresses.count()


def test_order_verdicts_types_and_coupons(spark):
    t = dt.datetime
    # Made-up orders, addresses and customers for the test.
    orders = spark.createDataFrame(
        [
            (1, 10, 100, t(2024, 1, 1), t(2024, 1, 1), t(2024, 1, 1)),      # equal times: valid
            (2, 10, 101, None, t(2024, 1, 2), t(2024, 1, 3)),               # no creation time
            (3, 10, 100, t(2024, 1, 2), t(2024, 1, 1), t(2024, 1, 3)),      # dispatched before created
            (4, 10, 101, t(2024, 1, 1), t(2024, 1, 2), t(2024, 1, 1)),      # delivered before dispatched
            (5, 11, 100, t(2024, 1, 1), t(2024, 1, 2), t(2024, 1, 3)),      # regular customer
            (6, 10, 102, t(2024, 1, 1), t(2024, 1, 2), t(2024, 1, 3)),      # rejected address
            (7, -1, -1, t(2024, 1, 1), None, None),                          # placeholders, not shipped
            (8, 10, 103, t(2024, 1, 1), t(2024, 1, 2), t(2024, 1, 3)),      # Saint Paul
        ],
        "id long, customerId long, addressId long, createdOn timestamp_ntz, deliveryDate timestamp_ntz, deliveredOn timestamp_ntz",
    )
    addresses = spark.createDataFrame(
        [(100, "Columbus", "Georgia"), (101, "Dallas", "Texas"), (103, "Saint Paul", "Minnesota")],
        "id long, city string, state string",
    )
    customers = spark.createDataFrame([(10, "VIP"), (11, "regular")], "id long, customer_type string")
    flagged = flag_orders(orders, addresses, customers)
    got = {r["id"]: (r["is_invalid"], r["order_type"], r["coupon_amount"]) for r in flagged.collect()}
    assert got == {
        1: (False, "Metropolitan", 5),
        2: (True, "Regional", 0),
        3: (True, "Metropolitan", 5),
        4: (True, "Regional", 0),
        5: (False, "Metropolitan", 0),
        6: (False, "Regional", 0),
        7: (True, "Regional", 0),
        8: (False, "Regional", 0),
    }


def test_lines_consolidate_with_null_keys(spark):
    lines = spark.createDataFrame(
        [(1, 7, 2), (1, 7, 3), (1, 7, 3), (None, 7, 1), (None, 7, None), (2, None, None)],
        "OrderId long, ItemId long, Quantity long",
    )
    out = cleanse.consolidate_order_lines(lines)
    got = {(r["order_id"], r["item_id"]): r["quantity"] for r in out.collect()}
    assert got == {(1, 7): 8, (None, 7): 1, (2, None): None}
    assert out.select("id").distinct().count() == 3


def test_customer_without_priced_lines_has_null_value(spark):
    orders = spark.createDataFrame([(1, 5, 0), (2, 6, 5)], "id long, customer_id long, coupon_amount long")
    revenue = spark.createDataFrame([(2, Decimal("10.00"))], "order_id long, order_revenue decimal(38,2)")
    got = {r["customer_id"]: (r["total_lifetime_orders"], r["total_lifetime_value"], r["value_tier"])
           for r in kpis.customer_kpis(orders, revenue).collect()}
    assert got == {5: (1, None, "Bronze (<$1M)"), 6: (1, Decimal("10.00"), "Bronze (<$1M)")}


def test_results_do_not_depend_on_session_settings(spark):
    from tests.conftest import data_dir

    raw = data_dir("odd")
    base = sorted(map(tuple, OrderModel.from_raw(spark, raw).monthly_kpis.collect()))
    keys = ["spark.sql.ansi.enabled", "spark.sql.caseSensitive", "spark.sql.session.timeZone", "spark.sql.shuffle.partitions"]
    old = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.caseSensitive", "true")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, OrderModel.from_raw(spark, raw).monthly_kpis.collect()))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert base == other
