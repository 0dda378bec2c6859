"""Per-customer sequences (running totals, gaps between orders).

A window partitioned by customer sends all of a customer's orders to one task;
a wholesale account with a third of all orders would then bound the whole job.
These operators split the work by time bucket (hour or day) instead:

* inside one (customer, bucket) a window orders that bucket's orders;
* a per-customer window runs only over the customer's *bucket totals*, whose
  number is bounded by the hours or days in the data, not by the order volume;
* a join adds the totals of earlier buckets to each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import cut_lineage


def running_totals(
    rows: DataFrame,
    key: str,
    bucket: str,
    order_by: list[str],
    value: str,
    seq_col: str = "seq",
    total_col: str = "running_total",
) -> DataFrame:
    """Position and running sum of ``value`` within ``key``, in ``order_by`` order.

    ``bucket`` must be a non-decreasing function of ``order_by`` (for example
    the calendar date or hour of the first ordering column); the finer it is,
    the smaller the largest window group. NULL keys form one group.

    The input is shuffled by (key, bucket) for the within-bucket window, whose
    output is checkpointed to the shared folder and read twice: for each
    bucket's totals (partially aggregated before their small shuffle) and for
    the final join; the per-key window then runs over bucket totals only, and
    joining its result back on (key, bucket) is a plain equi-join because the
    key is carried as (is NULL, value).
    """
    keyed = rows.withColumns({"_kn": F.col(key).isNull(), "_kv": F.coalesce(F.col(key), F.lit(0).cast(rows.schema[key].dataType))})
    part = ["_kn", "_kv", bucket]
    within = Window.partitionBy(*part).orderBy(*order_by)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    # Checkpointed: both branches below read it, so the orders pipeline above
    # runs once; the daily branch then aggregates partially before its shuffle.
    local = cut_lineage(keyed.withColumns({"_in_n": F.row_number().over(within), "_in_v": F.sum(value).over(running)}))
    daily = local.groupBy(*part).agg(
        F.max("_in_n").alias("_bucket_n"),
        F.max_by("_in_v", "_in_n").alias("_bucket_v"),
    )
    earlier = Window.partitionBy("_kn", "_kv").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select(
        *part,
        F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_prior_n"),
        F.coalesce(F.sum("_bucket_v").over(earlier), F.lit(0)).alias("_prior_v"),
    )
    joined = local.join(prior, part, "inner")
    value_type = rows.schema[value].dataType
    return joined.select(
        *rows.columns,
        (F.col("_prior_n") + F.col("_in_n")).cast("bigint").alias(seq_col),
        (F.col("_prior_v") + F.col("_in_v")).cast(value_type).alias(total_col),
    )


def day_gaps(rows: DataFrame, key: str, day: str) -> DataFrame:
    """Gaps in days between consecutive rows of each key, as (key, gap, freq).

    Rows on the same day are 0 apart; the first row of a day is that many days
    after the key's previous active day. The per-key window runs over distinct
    days only, and ``freq`` carries the multiplicity of zero gaps.
    """
    daily = rows.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(day)
    with_prev = daily.withColumn("_prev", F.lag(day).over(w))
    between = with_prev.filter(F.col("_prev").isNotNull()).select(
        key, F.datediff(day, "_prev").alias("gap"), F.lit(1).cast("bigint").alias("freq")
    )
    same_day = with_prev.filter(F.col("_n") > 1).select(
        key, F.lit(0).alias("gap"), (F.col("_n") - 1).cast("bigint").alias("freq")
    )
    return between.unionByName(same_day)
