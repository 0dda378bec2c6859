"""Benchmark passages in a corpus, found by the SimHash of sliding windows.

Windows of a few sizes, chosen from the sizes of the benchmark items, slide over
every document and get a 64-bit SimHash of their five-word shingles. Four hash
tables of 16 bits each find every item window within three bits: with three bits
wrong one of four blocks is still right. The item and the passage of its size
at that place are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import words as w

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 3
BLOCKS = RADIUS + 1
# Items that one pass over the documents looks for; the index of so many short texts takes a few MB.
ITEMS_PER_PASS = 5000


def window_size(shingles: int) -> int:
    """Window for an item: a power of two short enough for an undamaged one to lie in every passage that is
    80 % similar. Such a passage lacks a ninth of the shingles at most, and each changed word takes five."""
    intact = 8 * shingles / 9 / (shingles / 45 + 1)
    return 1 << max(0, int(np.log2(max(1.0, intact / 1.5))))


def simhashes(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, a power of two up to 128, the SimHash of every window of so many consecutive shingles."""
    ones, size = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), 1
    while sizes and size <= max(sizes) and len(ones):
        if size in sizes:
            yield size, np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()
        ones, size = ones[:-size] + ones[size:], 2 * size


class ItemIndex:
    """Benchmark items by the 16-bit blocks of their windows' fingerprints."""

    def __init__(self, texts: pa.Array):
        self.items: list[np.ndarray] = []
        prints: dict[int, list[tuple[np.uint64, int, int]]] = {}
        for block in w.text_blocks(texts):
            hashes, at = w.shingles(words := block.spans(), SHINGLE)
            begin = np.searchsorted(words.doc[at], np.arange(len(block) + 1))
            for i, j in zip(begin[:-1], begin[1:], strict=True):
                item = hashes[i:j]
                if len(item):
                    size = window_size(len(item))
                    step = max(1, size // 2)
                    for _, found in simhashes(item, [size]):
                        prints.setdefault(size, []).extend((found[k], len(self.items), k) for k in range(0, len(found), step))
                self.items.append(np.sort(item))
        self.sizes = sorted(prints)
        self.tables = {}
        for size, rows in prints.items():
            fingerprints = np.array([x[0] for x in rows], np.uint64)
            place = np.array([x[1:] for x in rows], np.int64)
            blocks = []
            for b in range(BLOCKS):
                keys = (fingerprints >> np.uint64(16 * b)).astype(np.uint16)
                order = np.argsort(keys, kind="stable")
                first = np.searchsorted(keys[order], np.arange(65537))
                blocks.append((order, first[:-1], np.diff(first)))
            self.tables[size] = (fingerprints, place, blocks)

    def near(self, size: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows within the radius of an item window: position, item, and the item window's place."""
        fingerprints, place, blocks = self.tables[size]
        hits = []
        for b, (order, first, count) in enumerate(blocks):
            keys = (found >> np.uint64(16 * b)).astype(np.uint16)
            at = np.flatnonzero(count[keys])
            n = count[keys[at]]
            begin = np.repeat(first[keys[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at, row = np.repeat(at, n), order[begin]
            near = np.bitwise_count(found[at] ^ fingerprints[row]) <= RADIUS
            hits.append(np.stack([at[near], *place[row[near]].T]))
        return tuple(np.unique(np.concatenate(hits, axis=1), axis=1))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two lists of shingles, each weighing as often as it occurs."""
    keys, x = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(x[: len(a)], minlength=len(keys)), np.bincount(x[len(a) :], minlength=len(keys))
    return np.minimum(x, y).sum() / np.maximum(x, y).sum()


def leaks_of_block(block: w.Block, index: ItemIndex, similarity: float) -> dict[tuple[int, int], tuple[float, int]]:
    """The best passage for each (document, item): its similarity and first word."""
    words = block.spans()
    hashes, at = w.shingles(words, SHINGLE)
    doc = words.doc[at]
    begin, best = np.searchsorted(doc, np.arange(len(block) + 1)), {}
    for size, found in simhashes(hashes, index.sizes):
        position, item, offset = index.near(size, found)
        inside = doc[position] == doc[position + size - 1]
        starts = np.unique(np.stack([doc[position], item, position - offset])[:, inside], axis=1)
        for d, i, start in starts.T.tolist():
            passage = hashes[max(start, begin[d]) : min(start + len(index.items[i]), begin[d + 1])]
            score = weighted_similarity(index.items[i], passage)
            if score >= similarity and score > best.get((d, i), (0,))[0]:
                best[d, i] = score, max(start, begin[d]) - begin[d]
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items in the texts of ``docs``: ``doc_id``, ``item_id``, ``similarity``, ``first_word``.

    A document holds an item if a passage of the item's size shares at least
    ``similarity`` (0.8 or more) of the five-word shingles with it, A-Z in lower case; the best passage is given.
    NULL texts and items of fewer than five words match nothing, rows
    without a ``doc_id`` are left out, repeated rows give repeated results. Items are looked for in
    passes of ``ITEMS_PER_PASS``, so that the index sent to the executors stays small for any benchmark.
    """
    texts = docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "text")
    kind = dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id bigint, item_id {kind}, similarity double, first_word bigint"
    items = benchmark.select("item_id", "text").where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        sought = items.where(part == k).toArrow()
        ids = sought.column("item_id").combine_chunks()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(sought.column("text").combine_chunks()))
        found = found.union(texts.mapInArrow(_search(ids, index, similarity), schema))
    return found


def _search(ids: pa.Array, index, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.text_blocks(batch.column(1), w.BLOCK_BYTES // 2):
                best = leaks_of_block(block, index.value, similarity)
                if best:
                    docs, items = zip(*best, strict=True)
                    scores, places = zip(*best.values(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0)[block.first : block.last].take(pa.array(docs)),
                            ids.take(pa.array(items)),
                            pa.array(scores, pa.float64()),
                            pa.array(places, pa.int64()),
                        ],
                        ["doc_id", "item_id", "similarity", "first_word"],
                    )

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item. Rows that repeat an id stay or go together, rows without one stay."""
    found = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["leaking_id"], "left_anti")
