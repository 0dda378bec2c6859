"""Near-duplicate documents by a chosen-path similarity join.

Texts are compared as sets of word shingles. Documents with equal sets form a
class at once. Classes are then branched by minwise tokens: a tree sends each
class down the path that its own minimum shingle hashes choose, so that similar
sets tend to stay together and others part. Small nodes are compared
exhaustively, large ones branch on; independent trees repeat this until a pair
at the threshold is missed with negligible probability. What a large node still holds apart
after that is compared with all of the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import words as w
from furrow.session import cut_lineage

SHINGLE = 5
THRESHOLD = 85  # percent
TOKENS = 60  # minwise tokens per document
TREES = 10
DEPTH = 3  # tokens that choose the first nodes of a tree
LEVELS = 2  # times that a large node branches on, by DEPTH - 1 more tokens each
SMALL = 24  # largest node that is compared exhaustively at once
BLOCK = 512  # members of a large node that one comparison takes from either side

_SEEDS = np.random.default_rng(5).integers(1, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: w.Block, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all documents of a block, one after the other, and
    where each document's begin. Texts of fewer words have one: all their words."""
    words = block.spans()
    counts = np.bincount(words.doc, minlength=len(block))
    hashes, at = w.shingles(words, length)
    docs = words.doc[at]
    for n in range(1, length):
        whole, start = w.shingles(words, n)
        short = counts[words.doc[start]] == n
        hashes, docs = np.concatenate([hashes, whole[short]]), np.concatenate([docs, words.doc[start[short]]])
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    return hashes, np.searchsorted(docs, np.arange(len(block) + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the size of its set, a 128-bit digest of it, and its minwise tokens."""
    for batch in batches:
        for block in w.text_blocks(batch.column(1)):
            hashes, begin = shingle_sets(block)
            sizes = np.diff(begin)
            full = np.flatnonzero(sizes)
            tokens = np.zeros((len(block), TOKENS), np.uint32)
            digests = np.zeros((2, len(block)), np.uint64)
            if len(full):
                for k, seed in enumerate(_SEEDS):
                    mixed = (hashes * seed) >> np.uint64(32)
                    tokens[full, k] = np.minimum.reduceat(mixed, begin[full])
                digests[0, full] = np.add.reduceat(w.mix(hashes), begin[full])
                digests[1, full] = np.add.reduceat(w.mix(hashes ^ np.uint64(0x5BD1E995)), begin[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[block.first : block.last],
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(d.view(np.int64)) for d in digests),
                    pa.array([x.tobytes() for x in tokens], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "tokens"],
            )


def _node(tree: int, first: int, count: int) -> Column:
    """Hash of ``count`` of the tree's tokens; trees use different ones as far as they last."""
    picks = [(tree * DEPTH + (first + k) * 7) % TOKENS if first else (tree * DEPTH + k) % TOKENS for k in range(count)]
    return F.xxhash64(F.lit(tree), F.lit(first), *[F.substring("tokens", 4 * p + 1, 4) for p in picks])


def _near(a: np.ndarray, b: np.ndarray, threshold: int) -> np.ndarray:
    """Whether the share of equal tokens allows the similarity: five standard deviations below it still do."""
    p = threshold / 100
    return (a == b).mean(axis=-1) >= p - 5 * np.sqrt(p * (1 - p) / TOKENS)


def _compare_nodes(threshold: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for node in batch.column(0):
                members = node.values
                ids = members.field(0).to_numpy()
                tokens = np.frombuffer(b"".join(members.field(1).to_pylist()), np.uint32).reshape(-1, TOKENS)
                i, j = np.triu_indices(len(ids), 1)
                near = _near(tokens[i], tokens[j], threshold)
                left.append(ids[i[near]])
                right.append(ids[j[near]])
            a, b = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return compare


def _compare_with_first(threshold: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, own = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, TOKENS) for c in (2, 3)
            )
            near = pa.array(_near(first, own, threshold))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(near)

    return compare


def _members() -> Column:
    return F.collect_list(F.struct("rep", "tokens")).alias("members")


def _roots(classes: DataFrame, *columns: str) -> DataFrame:
    """The first node of each class in every tree: ``columns``, ``tree`` and ``node``."""
    roots = [F.struct(F.lit(t).alias("tree"), _node(t, 0, DEPTH).alias("node")) for t in range(TREES)]
    return classes.select(*columns, F.explode(F.array(*roots)).alias("root")).select(*columns, "root.*")


def _candidates(classes: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes that share a node and whose tokens allow the similarity:
    first members of large nodes with all others, and pairs of small nodes."""
    stars, compared = [], []
    tokens = classes.select(F.col("rep").alias("owner"), "tokens")
    at = _roots(classes, "rep")
    edge = "a bigint, b bigint"
    for level in range(LEVELS + 1):
        # Written first, so that Spark can split or broadcast the join of a node with very many members.
        nodes = cut_lineage(at.groupBy("node").agg(F.count("*").alias("n"), F.min("rep").alias("first")).where("n > 1"))
        members = cut_lineage(at.join(nodes, "node").join(tokens, F.col("rep") == F.col("owner")).drop("owner"))
        compared.append(members.where(F.col("n") <= SMALL).select("node", "rep", "tokens"))
        large = members.where(F.col("n") > SMALL)
        if large.limit(1).count() == 0:
            break
        stars.append(large.where("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b")))
        if level == LEVELS:
            # What still shares a node has nearly equal tokens: parts of it, other ones in each tree, link most of it.
            part = F.pmod(F.xxhash64("rep", "node"), F.ceil(F.col("n") / (SMALL // 2)))
            compared.append(large.select(F.xxhash64("node", part).alias("node"), "rep", "tokens"))
            break
        branch = F.lit(None)
        for t in range(TREES):
            branch = F.when(F.col("tree") == t, _node(t, level + 1, DEPTH - 1)).otherwise(branch)
        at = large.select("rep", "tree", F.xxhash64("node", branch).alias("node"))
    spokes = reduce(DataFrame.union, stars, classes.sparkSession.createDataFrame([], edge)).distinct()
    for side in ("a", "b"):
        own = tokens.select(F.col("owner").alias(side), F.col("tokens").alias(f"of_{side}"))
        spokes = spokes.join(own, side)
    spokes = spokes.select("a", "b", "of_a", "of_b").mapInArrow(_compare_with_first(threshold), edge)
    small = reduce(DataFrame.union, compared).groupBy("node").agg(_members())
    return spokes, small.select("members").mapInArrow(_compare_nodes(threshold), edge).distinct()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in w.text_blocks(batch.column(1)):
            hashes, begin = shingle_sets(block)
            sets = [hashes[i:j].tobytes() for i, j in zip(begin[:-1], begin[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[block.first : block.last], pa.array(sets, pa.binary())], ["doc_id", "shingles"]
            )


def _confirm(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= threshold * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _confirmed(texts: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity. Only sets of texts in a pair are made and sent."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut_lineage(
        texts.join(needed, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_sets, "doc_id bigint, shingles binary")
    )
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(_confirm(threshold), "a bigint, b bigint")


def _count_shared(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``; ``of_a`` and ``of_b`` tell the set of each value."""
    values, column, often = np.unique(b, return_inverse=True, return_counts=True)
    at = np.minimum(np.searchsorted(values, a), len(values) - 1)
    known = values[at] == a
    at, of_a = at[known], of_a[known]
    owner = np.zeros(len(values), np.int64)
    owner[column] = of_b
    once = often[at] == 1
    shared = np.bincount(of_a[once] * shape[1] + owner[at[once]], minlength=shape[0] * shape[1])
    shared = shared.reshape(shape).astype(np.float32)
    place = np.where(often > 1, np.cumsum(often > 1) - 1, -1)
    for first in range(0, int((often > 1).sum()), 4096):
        sides = []
        for rows, columns, n in ((of_a, place[at], shape[0]), (of_b, place[column], shape[1])):
            here = (columns >= first) & (columns < first + 4096)
            side = np.zeros((n, 4096), np.float32)
            side[rows[here], columns[here] - first] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared


def _link_groups(threshold: int):
    def link(table: pa.Table) -> pa.Table:
        sides = []
        for left in (True, False):
            part = table.filter(pc.equal(table["left"], left))
            sets = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets], np.int64)
            values = np.concatenate([np.zeros(0, np.uint64), *sets])
            sides.append((part["label"].to_numpy(), sizes, values, np.repeat(np.arange(len(sets)), sizes)))
        (a, n_a, x, of_x), (b, n_b, y, of_y) = sides
        found = np.zeros((0, 2), np.int64)
        if len(x) and len(y):
            shared = _count_shared(x, of_x, y, of_y, (len(a), len(b)))
            i, j = np.nonzero(100 * shared >= threshold * (n_a[:, None] + n_b - shared))
            found = np.unique(np.stack([a[i], b[j]], axis=1)[a[i] != b[j]], axis=0)
        return pa.table({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return link


def _links_in_large_nodes(texts: DataFrame, classes: DataFrame, labels: DataFrame, threshold: int) -> DataFrame:
    """Links between different groups (``labels``) that share a large node, given by the groups' labels.

    All members outside the node's largest group are compared with all members of the node, on full sets. Where
    most are linked already, that is little; where many similar texts are no near duplicates, it
    grows with the square of their number, dealt out in blocks.
    """
    grouped = classes.join(labels, F.col("rep") == F.col("node"), "left").select(
        "rep", "tokens", F.coalesce("label", "rep").alias("label")
    )
    at = _roots(grouped, "rep", "label")
    nodes = (
        at.groupBy("node", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("node")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("largest"))
        .where((F.col("n") > SMALL) & (F.col("largest.n") < F.col("n")))
        .select("node", F.col("largest.label").alias("main"), "n", (F.col("n") - F.col("largest.n")).alias("n_apart"))
    )
    nodes = cut_lineage(nodes)
    if nodes.isEmpty():
        return texts.sparkSession.createDataFrame([], "a bigint, b bigint")
    members = cut_lineage(at.join(nodes, "node"))
    needed = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = cut_lineage(
        texts.join(needed, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_sets, "doc_id bigint, shingles binary")
    )
    blocks = lambda count: F.ceil(F.col(count) / BLOCK)
    own = lambda count: F.pmod(F.xxhash64("rep", "node"), blocks(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), blocks(count) - 1))
    left = members.where("label <> main").select(
        "node", "rep", "label", F.lit(True).alias("left"), own("n_apart").alias("i"), every("n").alias("j")
    )
    right = members.select(
        "node", "rep", "label", F.lit(False).alias("left"), every("n_apart").alias("i"), own("n").alias("j")
    )
    both = left.union(right).join(sets, F.col("rep") == F.col("doc_id")).select("node", "i", "j", "left", "label", "shingles")
    return both.groupBy("node", "i", "j").applyInArrow(_link_groups(threshold), "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches over ``links`` (``a``, ``b``), for every node with a link.

    Each round every node takes the smallest label among its neighbours' and
    then its label's label, until none changes.
    """
    both_ways = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = cut_lineage(links.select(both_ways).distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label"))
    labels = cut_lineage(labels)
    total = lambda found: found.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    before = total(labels)
    while True:
        offered = edges.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        nearest = labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        moved = nearest.join(hop, F.col("label") == F.col("via"), "left").select(
            "node", F.least("label", "further").alias("label")
        )
        labels = cut_lineage(moved)
        after = total(labels)
        if after == before:  # labels only ever fall
            return labels
        before = after


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """For each document: ``n_shingles``, ``component_id`` (the smallest ``doc_id`` it
    is linked with, over any number of links) and ``kept`` (it is that document).

    Two documents are linked if their sets of distinct five-word shingles, A-Z in
    lower case, share at least ``threshold`` percent of their union; texts of fewer words
    are one shingle, NULL and empty texts have none and no links. Every
    link is confirmed on full sets. ``threshold`` is meant for 80 and more.
    Rows without an id are left out, repeated rows give repeated results.

    Classes of equal sets stand for their members, and links inside a component
    that is already known aren't checked again, so a group of many
    near copies costs a few comparisons per member.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, tokens binary"
    sketches = cut_lineage(texts.mapInArrow(_sketch, schema))
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = cut_lineage(
        sketches.where("n_shingles > 0")
        .groupBy(*digest)
        .agg(F.min(F.struct("doc_id", "tokens")).alias("least"))
        .select(*digest, F.col("least.doc_id").alias("rep"), F.col("least.tokens").alias("tokens"))
    )
    stars, pairs = _candidates(classes, threshold)
    links = cut_lineage(_confirmed(texts, cut_lineage(stars), threshold))
    # Texts linked to the same first member need no further comparison.
    of_first = F.inline(F.array(F.struct(F.col("a").alias("node"), "a"), F.struct(F.col("b").alias("node"), "a")))
    known = links.select(of_first).groupBy("node").agg(F.min("a").alias("label"))
    at = lambda side: known.select(F.col("node").alias(f"{side}_node"), F.col("label").alias(f"{side}_label"))
    apart = (
        pairs.join(at("a"), F.col("a") == F.col("a_node"), "left")
        .join(at("b"), F.col("b") == F.col("b_node"), "left")
        .where("a_label is null or b_label is null or a_label <> b_label")
        .select("a", "b")
    )
    labels = components(links.union(_confirmed(texts, cut_lineage(apart), threshold)))
    more = cut_lineage(_links_in_large_nodes(texts, classes, labels, threshold))
    if not more.isEmpty():  # these link whole groups, by their labels
        joined = components(more).select(F.col("node").alias("label"), F.col("label").alias("further"))
        others = joined.select(F.col("label").alias("node"), "label")  # groups of a single text have no label yet
        labels = labels.union(others).groupBy("node").agg(F.min("label").alias("label"))
        labels = labels.join(joined, "label", "left").select("node", F.coalesce("further", "label").alias("label"))
    groups = classes.join(labels, F.col("rep") == F.col("node"), "left").select(
        *digest, F.coalesce("label", "rep").alias("component_id")
    )
    found = sketches.join(groups, digest, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def one_of_each(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id.

    Rows without an id come after all others, and of rows that repeat an id one stays if their texts
    are near duplicates, all if not. Texts without words have no group, so their rows all stay.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if not counts.agg(F.max(F.expr("doc_id is null or n > 1"))).first()[0]:
        gone = near_duplicates(docs, threshold).where("not kept").select(F.col("doc_id").alias("gone_id"))
        return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
    # Ids don't tell the rows apart: number the rows, and write them so that the numbers last.
    rows = cut_lineage(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), threshold)
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = (
        groups.select(F.col("doc_id").alias("of_row"), "component_id")
        .join(ids, F.col("of_row") == F.col("row"))
        .groupBy("component_id")
        .agg(F.min(order).alias("first"))
        .select(F.col("first.row").alias("kept_row"))
    )
    return rows.join(first, F.col("row") == F.col("kept_row"), "left_semi").select("document.*")
