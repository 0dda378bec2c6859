"""The stream jobs: continuous upsert of orders, consolidation of order lines,
live monthly KPIs, address quarantine, delivery alerts and watermarked daily
counts.

Every ``start_*`` function takes a streaming DataFrame from
:func:`furrow.streaming.feeds.read_export_stream`, a checkpoint folder on shared
storage and a trigger, and returns the started query (or queries).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions import days_between, month_key, round_half_up
from furrow.operators import cleanse, kpis, quality
from furrow.operators.transforms import deal
from furrow.plans.history import states_by_export
from furrow.plans.model import flag_orders
from furrow.sources.lake import Lake
from furrow.streaming.feeds import AVAILABLE_NOW, ARRIVAL, instant_day, latest_per_key, wall_clock_instant

LINE_SUMS = "order_line_sums"
OPEN_DELIVERIES = "open_deliveries"
OVERDUE = "overdue_deliveries"
ORDER_COLUMNS = ["id", "customerId", "addressId", "createdOn", "deliveryDate", "deliveredOn"]


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def _stream_name(checkpoint: str) -> str:
    """Name for the folders of a stream, which its checkpoint folder tells from others."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def start_order_ingest(
    orders: DataFrame, lake: Lake, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert arriving order rows into bronze orders on ``id``.

    Inside a micro-batch the row that arrived last wins; across batches the
    later batch wins. Replaying a batch after a restart upserts the same rows
    again and changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, ["id"]).select(*ORDER_COLUMNS).persist()  # the upsert reads it more than once
        try:
            lake.upsert_or_create(latest, "bronze", "orders", ["id"])
        finally:
            latest.unpersist()

    return _start(orders, checkpoint, trigger).foreachBatch(merge).start()


def start_line_consolidation(
    lines: DataFrame, lake: Lake, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add up the quantity per (order, item) of each micro-batch as lines stream in.

    The sums of each batch go to a folder of their own, named for the stream (its checkpoint folder)
    and the batch, so that a batch that is replayed after a stop replaces itself. No state grows
    with the stream, and no batch reads an earlier one. :func:`consolidated_lines` adds the batches up.
    """
    stream = _stream_name(checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(F.col("OrderId").alias("order_id"), F.col("ItemId").alias("item_id")).agg(
            F.sum("Quantity").alias("quantity")
        )
        sums.write.mode("overwrite").parquet(f"{lake.table_path('silver', LINE_SUMS)}/{stream}/{batch_id:09d}")

    return _start(lines, checkpoint, trigger).foreachBatch(add).start()


def consolidated_lines(lake: Lake) -> DataFrame:
    """One row per (order, item) with the quantity of all lines streamed so far; NULL is an id of its own.

    A pair has at most one row per batch, so the sums are dealt to tasks of a bounded size before they are grouped."""
    sums = lake.spark.read.parquet(f"{lake.table_path('silver', LINE_SUMS)}/*/*")
    return deal(sums, "order_id", "item_id").groupBy("order_id", "item_id").agg(F.sum("quantity").alias("quantity"))


def store_consolidated_lines(lake: Lake) -> None:
    """Write the consolidated lines to silver order lines, for the jobs that read them there."""
    lake.overwrite(consolidated_lines(lake), "silver", "order_details")


def start_monthly_kpis(
    orders: DataFrame,
    silver_addresses: DataFrame,
    silver_customers: DataFrame,
    revenue: DataFrame,
    lake: Lake,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain gold monthly KPIs as orders stream in.

    Each order is judged, typed and given its coupon exactly as in silver, by
    stream-static joins against the (pre-materialised) accepted addresses, the
    customers and the order revenue. The per-month state has one row per
    calendar month, so late orders of any age still count, at no growing cost.
    """
    valid = flag_orders(orders.drop(ARRIVAL), silver_addresses, silver_customers).filter(~F.col("is_invalid"))
    with_revenue = kpis.orders_with_revenue(valid, revenue)
    monthly = with_revenue.groupBy(month_key("order_date").alias("order_month")).agg(
        F.count("id").alias("total_monthly_orders"),
        F.sum("order_revenue").alias("_revenue"),
        F.sum("coupon_amount").alias("total_monthly_coupons_issued"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "order_month",
            "total_monthly_orders",
            round_half_up("_revenue", 2).alias("total_monthly_revenue"),
            "total_monthly_coupons_issued",
        )
        lake.upsert_or_create(rows, "gold", "monthly_kpis", ["order_month"])

    return _start(monthly, checkpoint, trigger, "update").foreachBatch(merge).start()


def start_address_quarantine(
    addresses: DataFrame,
    zips: DataFrame,
    silver_path: str,
    dlq_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Cleanse, enrich and judge addresses as they stream in; accepted rows go
    to ``silver_path`` and rejected ones (with ``is_invalid``) to ``dlq_path``.

    Two queries over the same source, each with Spark's exactly-once file sink;
    the postal-code lookup is a static, fixed-size table.
    """
    clean = cleanse.lookup_postal_code(cleanse.cleanse_addresses(addresses.drop(ARRIVAL)), cleanse.build_zip_lookup(zips))
    flagged = quality.validate_addresses(clean.select(*cleanse.ADDRESS_COLUMNS))
    valid, rejected = quality.quarantine(flagged, keep_flag=True)
    q1 = _start(valid, f"{checkpoint}/silver", trigger).format("parquet").option("path", silver_path).start()
    q2 = _start(rejected, f"{checkpoint}/dlq", trigger).format("parquet").option("path", dlq_path).start()
    return [q1, q2]


def start_delivery_sla_alerts(
    orders: DataFrame, lake: Lake, checkpoint: str, max_days: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Alert on orders delivered more than ``max_days`` calendar days after
    dispatch.

    The alert table holds one row per order: a replayed or repeated row
    updates it rather than alerting again, and the values come from the
    order's last qualifying row in arrival order.
    """
    days = days_between("deliveredOn", "deliveryDate")
    late = orders.filter(F.col("deliveryDate").isNotNull() & F.col("deliveredOn").isNotNull() & (days > max_days))
    alerts = late.select("id", days.alias("delivery_days"), F.col("deliveredOn").alias("delivered_on"), ARRIVAL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lake.upsert_or_create(latest_per_key(batch, ["id"]), "gold", "delivery_alerts", ["id"])

    return _start(alerts, checkpoint, trigger).foreachBatch(merge).start()


def start_daily_order_counts(
    orders: DataFrame, lake: Lake, checkpoint: str, delay: str = "7 days", trigger: dict | None = None
) -> StreamingQuery:
    """Orders per creation day over one-day event-time windows.

    An order that arrives again within ``delay`` counts once. Rows arriving later than ``delay`` behind the newest creation time seen are
    dropped, and finished days leave the state store, so state stays bounded
    on an endless stream. Counts of open days are upserted every batch.
    """
    timed = orders.filter(F.col("createdOn").isNotNull()).withColumn("_event", wall_clock_instant(F.col("createdOn")))
    once = timed.withWatermark("_event", delay).dropDuplicatesWithinWatermark(["id"])
    counts = once.groupBy(F.window("_event", "1 day")).agg(
        F.count(F.lit(1)).alias("orders")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(instant_day(F.col("window.start")).alias("order_date"), "orders")
        lake.upsert_or_create(rows, "gold", "daily_order_counts", ["order_date"])

    return _start(counts, checkpoint, trigger, "update").foreachBatch(merge).start()


def start_overdue_alerts(
    exports: DataFrame, lake: Lake, checkpoint: str, max_days: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Alert, once per order, on parcels whose delivery no export has reported more than ``max_days``
    calendar days after dispatch.

    ``exports`` brings whole nightly exports in the order of their time; a micro-batch may hold any number. What is
    awaited is the absence of news, so every export counts for every open delivery, also those
    that it doesn't mention. Each batch therefore keeps the open deliveries, which are no more than the parcels under way, and
    finds for each the first of its nights on which it was overdue. State and alerts of a batch go to folders
    named for it: a batch that is replayed after a stop starts from the same state and replaces itself.
    """
    stream = _stream_name(checkpoint)
    open_path, alert_path = (f"{lake.table_path(*t)}/{stream}" for t in (("silver", OPEN_DELIVERIES), ("gold", OVERDUE)))

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.drop(ARRIVAL).persist()  # the arrival names a file, which is longer than the rest of a row
        try:
            nights = [r[0] for r in batch.select("exportedOn").distinct().collect()]
            states = states_by_export(batch).select("id", "exportedOn", "deliveryDate", "deliveredOn")
            if batch_id:
                none = F.lit(None).cast("timestamp_ntz")
                before = spark.read.parquet(f"{open_path}/{batch_id - 1}")
                states = states.union(before.select("id", none, "deliveryDate", none))
            until = F.lead("exportedOn").over(Window.partitionBy("id").orderBy("exportedOn"))
            under_way = states.withColumn("until", until).where("deliveryDate is not null and deliveredOn is null")

            def overdue(night):
                valid = F.coalesce(night >= F.col("exportedOn"), F.lit(True)) & F.coalesce(night < F.col("until"), F.lit(True))
                return valid & (days_between(night, F.col("deliveryDate")) > max_days)

            times = F.array(*[F.lit(str(t)).cast("timestamp_ntz") for t in nights]).cast("array<timestamp_ntz>")
            late = under_way.withColumn("night", F.array_min(F.filter(times, overdue))).where("night is not null")
            found = late.groupBy("id").agg(F.min_by("deliveryDate", "night").alias("dispatched_on"))
            if batch_id:
                earlier = spark.read.parquet(alert_path).where(F.col("batch") < batch_id)
                found = found.join(earlier, "id", "left_anti")
                under_way = under_way.join(earlier, "id", "left_anti")
            due = F.date_add(F.to_date("dispatched_on"), max_days)
            found.withColumn("due_on", due).write.mode("overwrite").parquet(f"{alert_path}/batch={batch_id}")
            alerted = spark.read.parquet(f"{alert_path}/batch={batch_id}")
            still = under_way.where("until is null").join(alerted, "id", "left_anti").select("id", "deliveryDate")
            still.write.mode("overwrite").parquet(f"{open_path}/{batch_id}")
        finally:
            batch.unpersist()

    return _start(exports, checkpoint, trigger).foreachBatch(watch).start()


def overdue_deliveries(lake: Lake) -> DataFrame:
    """All alerts so far: the order, its dispatch as known then, and the day by which it should have arrived."""
    return lake.spark.read.parquet(f"{lake.table_path('gold', OVERDUE)}/*/*")


def start_orders_with_lines(
    orders: DataFrame, lines: DataFrame, path: str, checkpoint: str, hours: int = 168, trigger: dict | None = None
) -> StreamingQuery:
    """Join orders with their lines while both stream in.

    A line (``OrderId``, ``Quantity``, ``addedOn``) belongs to its order if it comes within ``hours`` of ``createdOn``. Either
    stream may run ahead; both are in order of time, give or take an hour. A row is kept only until its
    time has passed in the other stream. Each micro-batch writes the orders that came, the lines and units it found for
    each order, and the rows still awaiting others, to folders under ``path`` named for it: a batch that is replayed after a
    stop starts from the same rows and replaces itself. :func:`orders_with_lines` adds the batches up.
    """
    placed = orders.where("createdOn is not null").selectExpr("id", "null as quantity", "createdOn as time", "false as is_line")
    added = lines.where("OrderId is not null and addedOn is not null").selectExpr(
        "OrderId as id", "cast(Quantity as bigint) as quantity", "addedOn as time", "true as is_line"
    )

    def match(batch: DataFrame, batch_id: int) -> None:
        batch.where("not is_line").select("id").write.mode("overwrite").parquet(f"{path}/orders/{batch_id}")
        rows = batch.withColumn("is_new", F.lit(True))
        if batch_id:
            waiting = batch.sparkSession.read.parquet(f"{path}/waiting/{batch_id - 1}")
            rows = rows.union(waiting.withColumn("is_new", F.lit(False)))
        these = rows.where("not is_line").selectExpr("id", "time as created", "is_new as new_order")
        those = rows.where("is_line").selectExpr("id as OrderId", "quantity", "time as added", "is_new as new_line")
        in_time = f"added >= created and added <= created + interval {hours} hours"
        matched = these.join(those, F.expr(f"id = OrderId and {in_time} and (new_order or new_line)"))
        found = matched.groupBy("id").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        found.write.mode("overwrite").parquet(f"{path}/lines/{batch_id}")

        # A row waits until the other stream is past its time. The newest of each stream stays, to tell how far it has come.
        newest = dict(rows.groupBy("is_line").agg(F.max("time")).collect())
        needed = F.lit(True)
        if len(newest) == 2:
            order, line = (f"timestamp_ntz'{newest[is_line]}'" for is_line in (False, True))
            needed = F.expr(
                f"time >= if(is_line, least({line}, {order} - interval 1 hour), least({order}, {line} - interval {hours + 1} hours))"
            )
        rows.where(needed).drop("is_new").write.mode("overwrite").parquet(f"{path}/waiting/{batch_id}")

    return _start(placed.unionByName(added), checkpoint, trigger).foreachBatch(match).start()


def orders_with_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each order so far with the number and units of its lines; units are NULL if no line has a quantity."""
    found = spark.read.parquet(f"{path}/lines/*")
    sums = found.groupBy("id").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    return spark.read.parquet(f"{path}/orders/*").join(sums, "id", "left").fillna(0, ["lines"])
