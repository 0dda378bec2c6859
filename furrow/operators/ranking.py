"""Top-k reports that keep ties.

``rank`` is 1 + the number of rows with a strictly greater value, so ties at
the boundary may give more than k rows. A global ranking would funnel every
row through one task; instead the k-th largest value is found with Spark's
distributed top-k (each partition keeps k rows, then the partials merge) and
used as a scalar threshold; ranks are then computed per distinct winning
value (at most k of them). The input is materialised once in the shared
checkpoint folder first, so the threshold and the filter read the same
aggregate instead of each recomputing it from the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import cut_lineage


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` (descending), with rank.

    Rows with a NULL value are not ranked. The winners hold at most ``k``
    distinct values (fewer than ``k`` rows lie strictly above the k-th), so
    ranks are computed over one row per distinct value, at most ``k`` rows,
    and joined back: however many rows tie, no task holds more than its share.
    """
    ranked = cut_lineage(df.filter(F.col(value).isNotNull()))
    kth = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value))
    winners = ranked.filter(F.col(value) >= kth.scalar())
    per_value = winners.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return winners.join(ranks, value)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], value: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, rows whose ``value`` ranks within the top ``k`` (ties kept).

    Meant for inputs already aggregated to one row per (group, member), where
    a group's size is bounded by the number of members (for example, items
    of the catalogue per month).
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return (
        df.filter(F.col(value).isNotNull())
        .withColumn(rank_col, F.rank().over(w).cast("int"))
        .filter(F.col(rank_col) <= k)
    )
