"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Documents start with one expected
copy each; the dual of the entropy problem has one multiplier per source, which
tilts the rates of its documents exponentially in their size until the
expected words meet the target, no rate above ``most_copies``. The
rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
# A multiplier is found when the expected words miss the target by less than this share.
TOLERANCE = 1e-3
BINS = 1024


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: int) -> DataFrame:
    """Per source: its size, and its target when ``total_share`` of all words is
    shared by weight and nobody gets over ``most_copies`` times its size.

    The sources in order of the share at which they are full: those before some
    point are full, the others split what is left by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (position % len(weights) + 1).cast("int"))
    full = F.lit(float(most_copies)) * F.col("source_size")
    weighed = by_source.select("*", weight.alias("weight")).withColumn("fills_at", full / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * total_share - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    first = F.min(F.when(F.col("share") <= F.col("fills_at"), F.struct("place", "share"))).over(everyone)
    level = first["share"]
    return (
        weighed.withColumns({"share": share, "place": F.row_number().over(order)})
        .withColumn("level", level)
        .select(
            "source",
            "source_size",
            F.least(full, F.coalesce(F.col("level") * F.col("weight"), full)).alias("target"),
        )
    )


def _rate(multiplier: str, most_copies: int) -> Column:
    """Expected copies of a document: most * e^(m x) / (1 + e^(m x)), x its size in units of the source's mean."""
    return F.lit(float(most_copies)) / (1 + F.exp(-F.col(multiplier) * F.col("x")))


def _newton(sizes: np.ndarray, n: np.ndarray, target: float, most_copies: int, tolerance: float) -> tuple[float, float]:
    """Multiplier of one source and the mean size that it is scaled by. A step that leaves the interval known to
    hold the root halves the interval instead, so that the iteration always ends."""
    mean = float((n * sizes).sum() / n.sum())
    x, goal = sizes / mean, target / mean
    m, low, high = 0.0, -60.0, 60.0
    while high - low >= 1e-6:
        rate = most_copies / (1 + np.exp(-m * x))
        got, slope = (n * x * rate).sum(), (n * x * x * rate * (1 - rate / most_copies)).sum()
        if abs(got - goal) <= tolerance * goal:
            break
        low, high = (low, m) if got > goal else (m, high)
        step = m - (got - goal) / slope if slope > 0 else low
        m = float(step) if low < step < high else (low + high) / 2
    return m, mean


def balance(sizes: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES, tolerance: float = TOLERANCE) -> DataFrame:
    """The multiplier of each source, by Newton's method on the convex dual.

    The dual falls apart by source, so the iterations of all sources run side by side. What one needs of its
    documents is how many have each size, which Spark sums up first. A source of T words has at most sqrt(2T)
    different sizes, a few million for the largest corpora, however many documents it has.
    """

    def solve(key: tuple, points: pa.Table) -> pa.Table:
        size, n = (points[c].to_numpy() for c in ("size", "n"))
        m, mean = _newton(size.astype(float), n.astype(float), points["target"][0].as_py(), most_copies, tolerance)
        return pa.table({"source": pa.array([key[0].as_py()], pa.string()), "m": [m], "mean": [mean]})

    equal = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    goals = targets.select(F.col("source").alias("s"), "target")
    points = equal.join(goals, F.col("source").eqNullSafe(F.col("s"))).select("source", "size", "n", "target")
    return points.groupBy("source").applyInArrow(solve, "source string, m double, mean double")


def _cut_offs(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the priority up to which its copies add up to the target.

    Three passes, each counting words in ``BINS`` slices of the interval found
    before, leave a slice of a billionth of the range: at most a few copies.
    """
    found = targets.select(
        F.col("source").alias("s"), "target", F.lit(-2.0).alias("low"), F.lit(4.0).alias("width"), F.lit(0).cast("double").alias("below")
    )
    for _ in range(3):
        place = F.floor((F.col("priority") - F.col("low")) / F.col("width") * BINS)
        slices = (
            units.join(found, F.col("source").eqNullSafe(F.col("s")))
            .withColumn("slice", place)
            .where(F.col("slice").between(0, BINS - 1))
            .groupBy("s", "target", "low", "width", "below", "slice")
            .agg(F.sum("size").alias("words"))
        )
        upto = F.col("below") + F.sum("words").over(Window.partitionBy("s").orderBy("slice"))
        found = cut_lineage(
            slices.withColumn("upto", upto)
            .withColumn("near", F.when(F.col("upto") >= F.col("target") * (1 - 1e-12), F.struct("slice", "words", "upto")))
            .groupBy("s", "target", "low", "width")
            .agg(F.min("near").alias("near"), F.max("upto").alias("all"))
            .select(
                "s",
                "target",
                (F.col("low") + F.coalesce(F.col("near.slice"), F.lit(BINS - 1)) * F.col("width") / BINS).alias("low"),
                (F.col("width") / BINS).alias("width"),
                F.coalesce(F.col("near.upto") - F.col("near.words"), F.col("all")).alias("below"),
                F.coalesce(F.col("near.upto"), F.col("all")).alias("upto"),
            )
        )
    closer = F.col("upto") - F.col("target") <= F.col("target") - F.col("below")
    return found.select("s", F.when(closer, F.col("low") + F.col("width")).otherwise(F.col("low")).alias("cut"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` (both of its source), ``copies``.

    Sizes are words. Sources are taken in order of their code points, NULL last
    and a source of its own, and get the weights in turn. A text without words
    has size 0 and is taken once. A document's priority for its k-th copy is k
    less its balanced rate less a fixed pseudo-random number of its id; each
    source takes copies in this order up to its target. So reruns agree, rows
    that repeat an id are taken alike, and a source misses its target by less
    than one document unless ids repeat.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, total_share, most_copies))
    # The few rows of each source are written first: then Spark sees their size and can split or broadcast the joins.
    tilt = cut_lineage(balance(sizes, targets, most_copies).withColumnRenamed("source", "s"))
    chance = (F.xxhash64("doc_id").bitwiseAND((1 << 40) - 1) + 0.5) / float(1 << 40)
    # The document's k-th copy has the priority first + k - 1.
    rated = cut_lineage(
        sizes.join(tilt, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("x", F.col("size") / F.col("mean"))
        .select("doc_id", "source", "size", (1 - _rate("m", most_copies) - chance).alias("first"))
    )
    places = F.explode(F.array(*[F.lit(float(k)) for k in range(most_copies)]))
    units = (
        rated.where("size > 0")
        .select("source", "size", "first", places.alias("place"))
        .select("source", "size", (F.col("first") + F.col("place")).alias("priority"))
    )
    cuts = _cut_offs(units, targets)
    goals = cut_lineage(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
            F.col("source").alias("s"), "source_size", "target", "cut"
        )
    )
    taken = F.floor(F.col("cut") - F.col("first")) + 1
    copies = F.when(F.col("size") == 0, 1).otherwise(F.greatest(F.lit(0), F.least(F.lit(most_copies), taken)))
    return rated.join(goals, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its
    columns. Rows that repeat an id are taken alike."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("document"))
    return (
        rows.join(copies, F.col("document.doc_id").eqNullSafe(F.col("taken_id")))
        .select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("document.*")
    )
