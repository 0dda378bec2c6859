"""Finding the same address more than once: exact duplicates and typing mistakes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import cut_lineage

PLACE = ["house_number", "street", "city", "state", "postal_code"]
SHORTEST = 5  # characters of a street below which two mistakes could turn it into any other
MOST_MISTAKES = 2

# Two mistakes leave one of a street's three segments as it was. Where it can stand in the other street, by the number of
# characters that this one is longer: (segment, shift). An earlier segment can only be moved by mistakes before it.
SHIFTS = {
    0: [(0, 0), (1, -1), (1, 0), (1, 1), (2, 0)],
    1: [(0, 0), (1, 0), (1, 1), (2, 1)],
    2: [(0, 0), (1, 1), (2, 2)],
}


def _same(a: DataFrame, b: DataFrame, columns: list[str]):
    return reduce(and_, (a[c].eqNullSafe(b[c]) for c in columns))


def duplicate_groups(addresses: DataFrame) -> DataFrame:
    """Every address with ``group_id``, the smallest id among those that are the same
    after cleansing (itself if it stands alone), and ``group_size``. NULL is equal to NULL."""
    groups = addresses.groupBy(*PLACE).agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return addresses.join(groups, _same(addresses, groups, PLACE)).select(addresses["*"], "group_id", "group_size")


def _segment(text: str, length, number: int, shift: int = 0):
    """Segment ``number`` of three that divide ``length`` characters, looked for ``shift`` further on in ``text``;
    the longer ones come last."""
    short, extra = F.floor(length / 3), length % 3
    before = [F.lit(0), short, 2 * short + F.when(extra == 2, 1).otherwise(0)][number]
    size = [short, short + F.when(extra == 2, 1).otherwise(0), short + F.when(extra > 0, 1).otherwise(0)][number]
    begin = before + shift
    found = F.substr(F.col(text), (begin + 1).cast("int"), size.cast("int"))
    return F.when((begin >= 0) & (begin + size <= F.length(text)), found)


def typo_pairs(addresses: DataFrame) -> DataFrame:
    """Pairs of addresses (``id_a`` < ``id_b``) whose streets differ by one or two typing mistakes (``distance``).

    House number, city and state must be the same (NULL equal to NULL), and so must the digits in both streets,
    since another flat is no mistake. Case doesn't count; streets of fewer than five characters are left out.

    Equal streets stand for each other. Two streets are compared only if they share one of three segments at a
    place that two mistakes allow, which every such pair does; so no town or house number is ever compared within itself.
    """
    place = F.struct("house_number", "city", F.coalesce("state", F.lit("\0")).alias("state"), F.regexp_replace("street", "[^0-9]", "").alias("digits"))
    known = addresses.where(F.length("street") >= SHORTEST).select("id", place.alias("place"), F.lower("street").alias("street"))
    streets = cut_lineage(known.groupBy("place", "street").agg(F.min("id").alias("first")))
    length = F.length("street")
    own = [F.struct(length.alias("of"), F.lit(i).alias("i"), _segment("street", length, i).alias("part")) for i in range(3)]
    sought = [
        F.struct((length - longer).alias("of"), F.lit(i).alias("i"), _segment("street", length - longer, i, shift).alias("part"))
        for longer, places in SHIFTS.items()
        for i, shift in places
    ]
    shorter = streets.select("place", F.col("street").alias("street_a"), F.col("first").alias("a"), F.inline(F.array(*own)))
    longer = streets.select("place", F.col("street").alias("street_b"), F.col("first").alias("b"), F.inline(F.array(*sought)))
    met = shorter.join(longer, ["place", "of", "i", "part"]).where("street_a <> street_b")
    distance = F.levenshtein("street_a", "street_b", MOST_MISTAKES)
    near = met.select("a", "b", distance.alias("distance")).where("distance > 0")
    near = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance").distinct()
    members = cut_lineage(known.join(streets, ["place", "street"]).select("id", "first"))
    side = lambda name: members.select(F.col("id").alias(f"of_{name}"), F.col("first").alias(name))
    pairs = cut_lineage(near).join(side("a"), "a").join(side("b"), "b")
    return pairs.select(F.least("of_a", "of_b").alias("id_a"), F.greatest("of_a", "of_b").alias("id_b"), "distance")
