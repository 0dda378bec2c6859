"""Predictive jobs for inventory planning, delivery promises and marketing.

All are plain Spark plans: features are grouped aggregations, the churn model
and the segments are Spark ML's distributed logistic regression and k-means, and
the forecasts are exact medians per group.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions import days_between, month_key
from furrow.plans.model import OrderModel
from furrow.session import cut_lineage, run_together

# Months before the horizon that join the same-calendar-month history in the
# demand forecast's reference set.
RECENT_MONTHS = 3
HORIZON_MONTHS = 3


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _month_text(index: Column) -> Column:
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def monthly_units(m: OrderModel) -> DataFrame:
    """(item_id, order_month, units): non-NULL quantity of lines of valid
    orders, for catalogue items; pairs with no non-NULL quantity are left out."""
    orders = m.valid_orders.select(F.col("id").alias("order_id"), month_key("order_date").alias("order_month"))
    items = m.silver_items.select(F.col("id").alias("item_id"))
    lines = m.typed_lines.join(items, "item_id", "left_semi").filter(F.col("quantity").isNotNull())
    return lines.join(orders, "order_id").groupBy("item_id", "order_month").agg(F.sum("quantity").alias("units"))


def inventory_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast monthly units per item for the three latest months of the data.

    The forecast for month h is the median of the item's units (0 for a month
    without sales) over its reference months: the same calendar month in every
    earlier year of the history, and the three months before the horizon. A
    median is the forecast with least absolute error under the rare bulk
    orders that dominate unit totals, and the reference set carries both the
    spring season and the recent level. Only months before the horizon are
    read for the forecast.
    """
    m = OrderModel.from_raw(spark, raw_dir)
    # Checkpointed: read for the history and for the actuals.
    units = cut_lineage(monthly_units(m).withColumn("_mi", _month_index(F.col("order_month"))))
    months = m.valid_orders.select(_month_index(month_key("order_date")).alias("_mi")).distinct()
    horizon = months.orderBy(F.col("_mi").desc()).limit(HORIZON_MONTHS)
    h0 = horizon.agg(F.min("_mi")).scalar()
    first = months.agg(F.min("_mi")).scalar()

    history = units.filter(F.col("_mi") < h0)
    items = history.select("item_id").distinct()
    # Reference months of each horizon month, as month indexes in the history.
    hz = horizon.select(F.col("_mi").alias("_h"))
    years = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor((F.col("_h") - first) / 12).cast("int")))
    same_month = hz.select("_h", F.explode(years).alias("_k")).select("_h", (F.col("_h") - F.col("_k") * 12).alias("_ref"))
    recent = hz.select("_h", F.explode(F.sequence(F.lit(1), F.lit(RECENT_MONTHS))).alias("_k")).select(
        "_h", (h0 - F.col("_k")).alias("_ref")
    )
    refs = same_month.unionByName(recent).distinct()
    refs = refs.filter((F.col("_ref") >= first) & (F.col("_ref") < h0))

    # Every item with history, times each horizon month (a scalar array, so no
    # cross join is planned).
    horizon_list = horizon.agg(F.collect_list("_mi")).scalar()
    item_months = items.select("item_id", F.explode(horizon_list).alias("_h"))
    ref_units = (
        item_months.join(refs, "_h")
        .join(history.select("item_id", F.col("_mi").alias("_ref"), "units"), ["item_id", "_ref"], "left")
        .groupBy("item_id", "_h")
        .agg(F.percentile(F.coalesce("units", F.lit(0)), 0.5).alias("forecast_units"))
    )
    actual = units.select("item_id", F.col("_mi").alias("_h"), "units")
    out = ref_units.join(actual, ["item_id", "_h"], "left")
    return out.select(
        "item_id",
        _month_text(F.col("_h")).alias("order_month"),
        F.greatest(F.col("forecast_units"), F.lit(0.0)).cast("double").alias("forecast_units"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"),
    )


def customer_features(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer with a valid order on or before ``cutoff``: order rates,
    recency and recent order counts, from orders up to the cutoff only."""
    past = orders.filter(F.col("order_date") <= cutoff)
    days = F.datediff(cutoff, F.col("order_date"))
    agg = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min(days).alias("recency"),
        F.max(days).alias("tenure"),
        F.count_if(days < 90).alias("n_90"),
        F.count_if(days < 180).alias("n_180"),
        F.count_if(days < 365).alias("n_365"),
    )
    return agg.select(
        "customer_id",
        F.log1p("n_orders").alias("f_orders"),
        F.log1p("recency").alias("f_recency"),
        F.log1p("n_90").alias("f_90"),
        F.log1p("n_180").alias("f_180"),
        F.log1p("n_365").alias("f_365"),
        F.log((F.col("n_orders") + 1) / (F.col("tenure") + 30)).alias("f_rate"),
        F.log((F.col("n_365") + 1) / (F.least(F.col("tenure"), F.lit(365)) + 30)).alias("f_rate_365"),
    )


# Model inputs: order rates over the customer's life and the last year,
# recency and recent order counts. Lifetime value, coupons and tenure alone
# were dropped: they shift between the training and scoring cutoffs and
# lowered the ranking quality on held-out windows.
FEATURES = ["f_rate", "f_rate_365", "f_recency", "f_90", "f_180", "f_365", "f_orders"]
# Earlier windows stacked into the training set (1 = the window ending at C).
TRAINING_WINDOWS = 4
# Lead in area under the ROC curve that justifies more inputs than the order count.
CLEAR_LEAD = 0.01


def churn_labels(orders: DataFrame, cutoff: Column, window_days: int) -> DataFrame:
    """(customer_id, _active) of customers with a valid order in
    (cutoff, cutoff + window_days]; everyone else churned."""
    after = orders.filter((F.col("order_date") > cutoff) & (F.col("order_date") <= F.date_add(cutoff, window_days)))
    active = after.select("customer_id").distinct().withColumn("_active", F.lit(True))
    return active


def _churn_model(inputs: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def churn_prediction(spark: SparkSession, raw_dir: str, window_days: int = 180) -> DataFrame:
    """Probability that each active customer places no valid order in the next
    ``window_days``, scored at C = last order date - ``window_days``.

    The model is fitted on the same question asked at earlier cutoffs (features
    up to C - k * window, outcome in the following window, for k = 1..4), so
    it sees nothing dated after C. ``churned_actual`` is the observed outcome
    after C.
    """
    m = OrderModel.from_raw(spark, raw_dir)
    known = m.customers.select(F.col("id").alias("customer_id"))
    o = m.valid_orders.join(known, "customer_id", "left_semi")
    # Every feature window and label reads this compact frame: materialise it
    # once in the shared checkpoint folder instead of re-deriving silver orders.
    o = cut_lineage(o.select("customer_id", "order_date"))
    last = o.agg(F.max("order_date")).scalar()
    score_at = F.date_sub(last, window_days)
    train_at = F.date_sub(score_at, window_days)

    def labelled(at: Column) -> DataFrame:
        feats = customer_features(o, at)
        active = churn_labels(o, at, window_days)
        return feats.join(active, "customer_id", "left").withColumn(
            "label", F.col("_active").isNull().cast("double")
        ).drop("_active")

    latest = labelled(train_at)
    earlier = labelled(F.date_sub(score_at, 2 * window_days))
    for k in range(3, TRAINING_WINDOWS + 1):
        earlier = earlier.unionByName(labelled(F.date_sub(score_at, k * window_days)))
    # The richer model is used only if it ranks the latest training window clearly better
    # than order counts alone do; both are fitted on the windows before it.
    ranking = BinaryClassificationEvaluator(rawPredictionCol="probability")
    areas = [ranking.evaluate(_churn_model(inputs).fit(earlier).transform(latest)) for inputs in (FEATURES, ["f_orders"])]
    inputs = FEATURES if areas[0] >= areas[1] + CLEAR_LEAD else ["f_orders"]
    scored = _churn_model(inputs).fit(latest.unionByName(earlier)).transform(labelled(score_at))
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].cast("double").alias("churn_probability"),
        (F.col("label") == 1.0).alias("churned_actual"),
    )


# Deliveries a state needs in the past before its own median is used.
MIN_DELIVERIES = 5


def delivery_days_forecast(spark: SparkSession, raw_dir: str, window_days: int = 180) -> DataFrame:
    """Delivery days predicted at dispatch, for orders dispatched in the last
    ``window_days`` of the data, with the actual days once delivered.

    Distance decides how long a parcel takes, so the prediction is the median of
    the valid orders delivered to the same state before that time. States with
    few deliveries and unknown addresses get the median of all deliveries.
    """
    m = OrderModel.from_raw(spark, raw_dir)
    cutoff = m.valid_orders.agg(F.date_sub(F.max("order_date"), window_days)).scalar()
    states = m.addresses_flagged.select(F.col("id").alias("address_id"), "state")
    days = days_between("delivery_time", "dispatch_time")

    delivered = m.valid_orders.filter(F.to_date("delivery_time") <= cutoff).select("address_id", days.alias("days"))
    past = cut_lineage(
        delivered.join(states, "address_id", "left").groupBy("state", "days").agg(F.count(F.lit(1)).alias("n"))
    )
    usual = past.agg(F.percentile("days", 0.5, F.col("n"))).scalar()
    by_state = (
        past.groupBy("state")
        .agg(F.percentile("days", 0.5, F.col("n")).alias("state_days"), F.sum("n").alias("deliveries"))
        .filter(F.col("deliveries") >= MIN_DELIVERIES)
    )
    in_order = (F.col("created_on") <= F.col("dispatch_time")) & (
        F.col("delivery_time").isNull() | (F.col("delivery_time") >= F.col("dispatch_time"))
    )
    asked = m.orders_conformed.filter(in_order & (F.to_date("dispatch_time") > cutoff))
    return (
        asked.select("id", "address_id", days.cast("int").alias("actual_days"))
        .join(states, "address_id", "left")
        .join(by_state, "state", "left")
        .select("id", F.coalesce("state_days", usual, F.lit(0.0)).cast("double").alias("predicted_days"), "actual_days")
    )


SEGMENTS = 5
# k-means ends in a local optimum; the best of several starts is kept.
STARTS = 5


def customer_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer the days since the last order, the orders and their value, and
    ``point``: the logarithms of the three, each standardised over all customers."""
    m = OrderModel.from_raw(spark, raw_dir)
    last = m.valid_orders.agg(F.max("order_date")).scalar()
    recency = m.valid_orders.groupBy("customer_id").agg(F.datediff(last, F.max("order_date")).alias("days_since_last"))
    value = m.customer_kpis.select(
        "customer_id", F.col("total_lifetime_orders").alias("orders"), F.col("total_lifetime_value").alias("value")
    )
    customers = cut_lineage(recency.join(value, "customer_id").select("customer_id", "days_since_last", "orders", "value"))
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in customers.columns[1:]]
    moments = customers.agg(*[f(x).alias(f"{n}{i}") for i, x in enumerate(logs) for n, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    scaled = [((x - moments[f"mean{i}"]) / (moments[f"sd{i}"] or 1.0)) for i, x in enumerate(logs)]
    return customers.withColumn("point", array_to_vector(F.array(*scaled)))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers in five groups by how recently, how often and for how much they
    order; group 1 has the highest mean value."""
    points = cut_lineage(customer_points(spark, raw_dir))
    starts = [KMeans(k=SEGMENTS, featuresCol="point", seed=seed, maxIter=40, tol=1e-3) for seed in range(1, STARTS + 1)]
    fits = run_together(*[partial(start.fit, points) for start in starts])
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    grouped = best.transform(points)
    by_value = Window.orderBy(F.col("mean_value").desc(), "prediction")  # five rows
    numbers = (
        grouped.groupBy("prediction")
        .agg(F.mean(F.coalesce("value", F.lit(0))).alias("mean_value"))
        .select("prediction", F.row_number().over(by_value).alias("segment"))
    )
    return grouped.join(numbers, "prediction").select("customer_id", "days_since_last", "orders", "value", "segment")
