"""Versions of every order across the nightly exports.

Bronze orders keep only the latest state. Here every export is appended to an archive,
from which come the versions with the period each was valid. An export that arrives
late can split or join periods, so the versions of the orders it holds are derived
again from all their archived rows; other orders' versions stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import cut_lineage
from furrow.sources.lake import Lake

STATE = ["customerId", "addressId", "createdOn", "deliveryDate", "deliveredOn"]


def states_by_export(exports: DataFrame) -> DataFrame:
    """One row per order and export: the one with the greatest ``exportRow``."""
    last = F.max(F.struct("exportRow", *STATE)).alias("last")
    return exports.groupBy("id", "exportedOn").agg(last).select("id", "exportedOn", *[f"last.{c}" for c in STATE])


def order_versions(states: DataFrame) -> DataFrame:
    """A version at an order's first export and at each that changes its state,
    with ``valid_from`` and ``valid_to`` (NULL for the latest)."""
    by_time = Window.partitionBy("id").orderBy("exportedOn")
    state = F.struct(*STATE)
    changed = ~state.eqNullSafe(F.lag(state).over(by_time))
    return (
        states.withColumn("changed", changed)
        .filter("changed")
        .select("id", *STATE, F.col("exportedOn").alias("valid_from"), F.lead("exportedOn").over(by_time).alias("valid_to"))
    )


def add_exports(lake: Lake, exports: DataFrame) -> None:
    """Bring exports into the stored history, in any order. Exports that it
    already holds change nothing.

    Archive and history are divided by ranges of order ids; only the ranges that the exports
    touch are read and written.
    """
    lake.append(exports.select("exportRow", "exportedOn", "id", *STATE), "bronze", "order_exports")
    if not lake.exists("silver", "order_history"):
        archive = lake.read("bronze", "order_exports")
        lake.overwrite(order_versions(states_by_export(archive)), "silver", "order_history")
        return
    touched = exports.select("id").distinct()
    archive = lake.read("bronze", "order_exports", lake.parts_of(touched, "bronze", "order_exports"))
    again = order_versions(states_by_export(archive.join(touched, "id", "left_semi")))
    lake.replace_keys(touched, again, "silver", "order_history", ["id"])


def backlog(versions: DataFrame, exports: DataFrame) -> DataFrame:
    """Orders awaiting dispatch, in transit and delivered after every export.

    A version counts from ``valid_from`` on and no more from ``valid_to`` on, so
    the totals are running sums of those changes, one row per export.
    """
    status = (
        F.when(F.col("deliveryDate").isNull(), "awaiting_dispatch")
        .when(F.col("deliveredOn").isNull(), "in_transit")
        .otherwise("delivered")
    )
    periods = F.array(
        F.struct(F.col("valid_from").alias("exported_on"), F.lit(1).alias("n")),
        F.struct(F.col("valid_to").alias("exported_on"), F.lit(-1).alias("n")),
    )
    changes = versions.select(status.alias("status"), F.inline(periods)).filter("exported_on is not null")
    nights = exports.select(F.lit(None).cast("string").alias("status"), F.col("exportedOn").alias("exported_on"), F.lit(0).alias("n"))
    names = ["awaiting_dispatch", "in_transit", "delivered"]
    per_night = (
        changes.unionByName(nights.distinct())
        .groupBy("exported_on")
        .agg(*[F.sum(F.when(F.col("status") == name, F.col("n")).otherwise(0)).alias(name) for name in names])
    )
    so_far = Window.orderBy("exported_on")  # one row per export, whose number doesn't grow with the orders
    return per_night.select("exported_on", *[F.sum(name).over(so_far).alias(name) for name in names])


def known_at_dispatch(versions: DataFrame) -> DataFrame:
    """Each dispatched order with its address as known when it left and as known now.

    The version known at a time is the one valid then; an export at that very moment counts.
    """
    latest = versions.where("valid_to is null and deliveryDate is not null").select(
        "id", F.col("deliveryDate").alias("dispatched_on"), F.col("addressId").alias("address_now")
    )
    known = versions.select(F.col("id").alias("of"), "valid_from", "valid_to", F.col("addressId").alias("address_then"))
    then = (F.col("valid_from") <= F.col("dispatched_on")) & F.coalesce(F.col("valid_to") > F.col("dispatched_on"), F.lit(True))
    changed = F.col("known_since").isNotNull() & ~F.col("address_then").eqNullSafe(F.col("address_now"))
    found = latest.join(known, (F.col("id") == F.col("of")) & then, "left").withColumnRenamed("valid_from", "known_since")
    return found.select("id", "dispatched_on", "known_since", "address_then", "address_now", changed.alias("corrected_late"))


def month_close(versions: DataFrame, exports: DataFrame, revenue: DataFrame) -> DataFrame:
    """Valid orders and revenue of each month as known by the first export after it, and by the latest one.

    ``revenue`` has the present one per ``order_id``; lines and prices have no history.
    """
    nights = cut_lineage(exports.select("exportedOn").distinct())  # one row per export
    end_of = lambda c: F.add_months(F.trunc(c, "month"), 1).cast("timestamp_ntz")
    span = nights.agg(F.min("exportedOn").alias("first"), F.max("exportedOn").alias("last")).where("first is not null")
    months = span.select(
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month"), "last"
    ).where(F.col("month") < F.trunc("last", "month"))
    closed = months.join(nights, F.col("exportedOn") >= end_of("month")).groupBy("month", "last").agg(F.min("exportedOn").alias("closed_on"))
    closed = cut_lineage(closed)  # one row per month, which Spark broadcasts
    valid = versions.where("createdOn <= deliveryDate and deliveryDate <= deliveredOn").withColumn("month", F.trunc("createdOn", "month"))
    counted = valid.join(revenue, F.col("id") == F.col("order_id"), "left").join(closed, "month")
    at = lambda t: (F.col("valid_from") <= F.col(t)) & F.coalesce(F.col("valid_to") > F.col(t), F.lit(True))
    sums = counted.groupBy("month").agg(
        *[F.count_if(at(t)).alias(f"orders_{name}") for name, t in (("at_close", "closed_on"), ("now", "last"))],
        *[F.sum(F.when(at(t), F.col("order_revenue"))).alias(f"revenue_{name}") for name, t in (("at_close", "closed_on"), ("now", "last"))],
    )
    none = F.lit(0).cast("long")
    return closed.join(sums, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("order_month"),
        "closed_on",
        F.coalesce("orders_at_close", none).alias("orders_at_close"),
        F.col("revenue_at_close").cast("decimal(38,2)").alias("revenue_at_close"),
        F.coalesce("orders_now", none).alias("orders_now"),
        F.col("revenue_now").cast("decimal(38,2)").alias("revenue_now"),
    )
