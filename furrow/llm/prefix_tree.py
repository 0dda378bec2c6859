"""The tree of common beginnings of conversations, with totals of every subtree.

Training on conversations that begin alike can share the work on what they have in common. Each distinct
beginning is a node. Subtree totals are worked out by time-forward processing:
the nodes of a shard are sorted by falling depth, each one passes its totals to its parent through a
priority queue that spills, and by the time the parent's turn comes, all that it needs has
arrived. Shards are subtrees of bounded size. What stands above them is divided the same way in the next
round, with the totals of the shards' tops as input, until the root is done.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import cut_lineage

PART = 1024  # consecutive turns of a conversation that one window sorts
SHARD = 1 << 14  # turns below the top of a shard; the same factor more in each round
IN_MEMORY = 1 << 18  # messages that a queue holds before it spills
IDS = 1 << 16  # width of the range of ids that is listed at once


def in_order(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` with the ``place`` (from 1) of each within its ``conv_id``, by ``turn`` (NULL first) and then ``ties``,
    and the ``part`` of the conversation that it is in.

    A long conversation is sorted in parts, which only their row counts bring together.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(2**62)))
    parted = turns.withColumn("part", part)
    along = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    before = before.select("conv_id", "part", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", *ties))
    placed = parted.withColumn("place", here).join(before, ["conv_id", "part"])
    return placed.withColumn("place", F.col("place") + F.col("before")).drop("before")


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns (``depth``, 0 included): ``a`` and ``b`` identify the beginning,
    ``of_a`` and ``of_b`` lead from there to its parent's; ``size`` is that of its last text, ``total`` the conversation's turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.length(text).alias("size")
    )
    placed = in_order(hashed, "a", "b").withColumns({c: F.xxhash64(c, "place") for c in ("a", "b")})
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(c) for c in ("a", "b")])
    parts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"from_{c}") for c in ("a", "b")])
    totals = (
        turns.groupBy("conv_id").agg(F.count("*").alias("total"))
        .union(conversations.select("conv_id", F.lit(0)).distinct())
        .groupBy("conv_id").agg(F.sum("total").alias("total"))
    )
    running = placed.select("*", *[F.bit_xor(c).over(so_far).alias(f"to_{c}") for c in ("a", "b")])
    deeper = running.join(parts, ["conv_id", "part"]).join(totals, "conv_id")
    deeper = deeper.select(
        "conv_id",
        F.col("place").alias("depth"),
        *[F.col(f"from_{c}").bitwiseXOR(F.col(f"to_{c}")).alias(c) for c in ("a", "b")],
        *[F.col(c).alias(f"of_{c}") for c in ("a", "b")],
        F.col("size").cast("long").alias("size"),
        "total",
    )
    zero = F.lit(0).cast("long")
    return deeper.union(totals.select("conv_id", *[zero] * 6, "total"))


class SpillingQueue:
    """A priority queue of tuples. What it can't hold in memory waits in sorted runs on the disk that Spark
    spills to; they go with the task, which starts anew if its executor is lost."""

    def __init__(self, most: int = IN_MEMORY):
        self.most, self.heap, self.heads, self.runs = most, [], [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.most:
            run = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for held in sorted(self.heap):
                pickle.dump(held, run)
            run.seek(0)
            self.runs.append([run, len(self.heap)])
            self.heap = []
            self._advance(len(self.runs) - 1)

    def _advance(self, number: int) -> None:
        run, left = self.runs[number]
        if left:
            heapq.heappush(self.heads, (pickle.load(run), number))
            self.runs[number][1] -= 1
        else:
            run.close()

    def take(self, address: tuple) -> Iterator[tuple]:
        """The messages that begin with ``address``, which no earlier one may precede."""
        while True:
            if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
                if self.heads[0][0][: len(address)] != address:
                    return
                message, number = heapq.heappop(self.heads)
                self._advance(number)
                yield message
            elif self.heap and self.heap[0][: len(address)] == address:
                yield heapq.heappop(self.heap)
            else:
                return


_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, a bigint, b bigint"
_DONE = f"{_NODE}, parent_a bigint, parent_b bigint"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)


def _pass_up(rows: Iterator[tuple], queue: SpillingQueue) -> Iterator[tuple]:
    """Totals of all nodes, given by shard and falling depth. A node is complete, with its parent's
    smallest member, when its parent's turn comes; the top of a shard names the parent that waits elsewhere."""
    for top_a, top_b, depth, a, b, parent_a, parent_b, conv_id, n_convs, size, children, leaves, saved in rows:
        for *_, child in queue.take((top_a, top_b, -depth, a, b)):
            children, leaves, saved = children + 1, leaves + child[4], saved + child[5]
            yield *child[:2], conv_id, *child[2:], None, None
        node = conv_id, depth, n_convs, children, max(leaves, 1), saved + (n_convs - 1) * size, a, b
        if (top_a, top_b) == (a, b):
            yield *node[:2], None, *node[2:], parent_a, parent_b
        else:
            queue.push((top_a, top_b, 1 - depth, parent_a, parent_b, node))


def _subtree_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _DONE.split(", ")]
    yield from _batches(_pass_up(_rows(batches), SpillingQueue()), names, [pa.int64()] * len(names))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for key, pieces in groupby(_rows(batches), itemgetter(0, 1)):
            digest, comma = hashlib.sha256(), b""
            for *_, ids in pieces:
                digest.update(comma + ids.encode())
                comma = b","
            yield *key, digest.hexdigest()

    yield from _batches(digests(), ["a", "b", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()])


def _ends(beginnings: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node. Ids are listed by ranges, so
    that one task only reads the finished lists of a node at which very many end."""
    ends = beginnings.where("depth = total").groupBy("a", "b", F.floor(F.col("conv_id") / IDS).alias("range"))
    listed = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return listed.repartition("a", "b").sortWithinPartitions("a", "b", "range").mapInArrow(_digest, "a bigint, b bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (``role``, ``text``) of the conversations in ``turns``.

    ``conv_id``: the smallest conversation that begins so; ``depth``: number of turns, 0 for the root;
    ``parent_conv_id``: ``conv_id`` of the beginning one turn shorter (root: NULL); ``n_convs``: conversations that
    begin so; ``n_children``: ways in which they go on; ``n_leaves``: beginnings in the subtree that nothing goes on from;
    ``saved_tokens``: characters that needn't be read again, where each text below counts once for every conversation but the first;
    ``ends_sha256``: SHA-256 of the rising, comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn`` (NULL first), equal ones in a fixed order; a repeated row is a turn
    of its own. A NULL role or text is empty; rows without ``conv_id`` are left out, other columns
    ignored. ``conversations`` may name more ids, which then count also without turns. Without any, there is no row.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    conversations = turns if conversations is None else conversations.where("conv_id is not null")
    beginnings = cut_lineage(_beginnings(turns, conversations.select(F.col("conv_id").cast("long").alias("conv_id"))))
    nodes = cut_lineage(
        beginnings.groupBy("a", "b", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            *[F.min(c).alias(c) for c in ("of_a", "of_b", "size")],
            F.sum(F.col("total") - F.col("depth") + 1).alias("below"),
        )
    )
    whole = nodes.agg(F.coalesce(F.max("below"), F.lit(0))).first()[0]
    limits = [SHARD]
    while limits[-1] < whole:
        limits.append(limits[-1] * SHARD)
    turn_of = sum(((F.col("below") > limit).cast("int") for limit in limits[:-1]), F.lit(0))
    nodes = nodes.withColumn("round", turn_of)
    # Few nodes have more than a shard below them; all others are done in the first round.
    upper = cut_lineage(nodes.where("round > 0").select("a", "b", "round", F.col("conv_id").alias("upper_conv")))
    tops = (
        beginnings.join(upper.drop("upper_conv"), ["a", "b"], "left")
        .groupBy("conv_id", F.coalesce("round", F.lit(0)).alias("round"))
        .agg(F.min(F.struct("depth", "a", "b")).alias("top"))
    )
    placed = cut_lineage(nodes.join(tops, ["conv_id", "round"]))
    done, roots = [], None
    for k in range(len(limits)):
        here = placed.where(F.col("round") == k)
        if roots is None:
            arrived = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
        else:
            sums = roots.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
                F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
            )
            here = here.join(sums, ["a", "b"], "left")
            arrived = [F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
        shards = here.select(
            F.col("top.a").alias("top_a"),
            F.col("top.b").alias("top_b"),
            "depth",
            "a",
            "b",
            *[F.col(c).bitwiseXOR(F.col(f"of_{c}")).alias(f"parent_{c}") for c in ("a", "b")],
            "conv_id",
            "n_convs",
            "size",
            *arrived,
        )
        shards = shards.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", F.col("depth").desc(), "a", "b")
        done.append(cut_lineage(shards.mapInArrow(_subtree_totals, _DONE)))
        more = done[-1].where("parent_a is not null")
        roots = more if roots is None else roots.union(more)
    above = upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), "upper_conv")
    result = roots.join(above, ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("upper_conv")))
    names = [c.split()[0] for c in _NODE.split(", ")]
    result = result.select(*names)
    for part in done:
        result = result.union(part.where("parent_a is null").select(*names))
    none = hashlib.sha256(b"").hexdigest()
    result = result.join(_ends(beginnings), ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
    return result.drop("a", "b")
