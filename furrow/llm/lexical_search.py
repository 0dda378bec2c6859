"""Ranked lexical search of a set of items over all documents.

The terms of the items form a compact vocabulary. A tile of documents becomes a dense
matrix of how much each vocabulary term counts in each of them; one BLAS product
with the matrix of the items' term weights scores the whole tile for all items. All
values are whole numbers and every partial sum stays below 2**53, so that float64 is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm import words as w

TOP = 20
ITEMS_PER_PASS = 256
BYTES_PER_PASS = 1 << 18  # of item texts, which bounds the vocabulary sent to the executors
DOCS_PER_TILE = 256
TERMS_PER_TILE = 4096
POOL = 1 << 17  # hits that a task holds before it drops those outside the top
EXACT = 2**53
MOST_IMPACT = 10**6  # of a term in a document

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.zeros(256, bool)
BETWEEN_TERMS[:128] = True
BETWEEN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def _terms(block: w.Block) -> w.Spans:
    return block.spans(BETWEEN_TERMS, w.LOWER)


class Vocabulary:
    """The distinct terms of the items, and how often each item has each of them."""

    def __init__(self, texts: pa.Array):
        blocks = [(block.first, _terms(block)) for block in w.text_blocks(texts)]
        item = np.concatenate([np.zeros(0, np.int64), *(first + t.doc for first, t in blocks)])
        terms = np.concatenate([np.zeros(0, np.uint64), *(t.hash for _, t in blocks)])
        self.terms, place = np.unique(terms, return_inverse=True)
        pairs, self.repeats = np.unique(place * len(texts) + item, return_counts=True)
        self.place, self.item = np.divmod(pairs, max(len(texts), 1))
        self.n_items = len(texts)

    def counts(self, block: w.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each document in all; and the document, vocabulary term and frequency of what is in the vocabulary."""
        found = _terms(block)
        n = np.bincount(found.doc, minlength=len(block))
        at = np.minimum(np.searchsorted(self.terms, found.hash), len(self.terms) - 1)
        known = self.terms[at] == found.hash
        pairs, tf = np.unique(found.doc[known] * len(self.terms) + at[known], return_counts=True)
        return n, *np.divmod(pairs, len(self.terms)), tf

    def weights(self, n_docs: int, df: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Tiles of the matrix of term weights (vocabulary by items), each with its first term. A tile whose sums could
        pass 2**53 is made shorter, and one that is a single term is kept in integers."""
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        value = weight[self.place] * self.repeats
        most = np.zeros(len(self.terms), np.int64)
        np.maximum.at(most, self.place, np.abs(value))
        tiles, first = [], 0
        while first < len(most):
            room = int(np.searchsorted(np.cumsum(most[first : first + TERMS_PER_TILE]), (EXACT - 1) // MOST_IMPACT, "right"))
            last = min(first + max(room, 1), len(most))
            tile = np.zeros((last - first, self.n_items), np.float64 if room else np.int64)
            lo, hi = np.searchsorted(self.place, [first, last])
            tile[self.place[lo:hi] - first, self.item[lo:hi]] = value[lo:hi]
            tiles.append((first, tile))
            first = last
        return tiles


def _statistics(vocabulary):
    """Per task: documents that hold each vocabulary term; under -1 those with any term, under -2 the terms of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary.value
        df, n_docs, n_terms = np.zeros(len(vocab.terms), np.int64), 0, 0
        for batch in batches:
            for block in w.text_blocks(batch.column(0)):
                n, _, term, _ = vocab.counts(block)
                df += np.bincount(term, minlength=len(df))
                n_docs, n_terms = n_docs + int((n > 0).sum()), n_terms + int(n.sum())
        term = np.concatenate([[-1, -2], np.flatnonzero(df)])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(np.concatenate([[n_docs, n_terms], df[df > 0]]))], ["term", "n"])

    return count


def _length_norm(n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """75 percent, and 25 more for each time the document is as long as the mean."""
    if 25 * int(n.max(initial=0)) * n_docs < 2**63:
        return 75 + 25 * n * n_docs // max(n_terms, 1)
    return np.array([75 + 25 * x * n_docs // n_terms for x in n.tolist()], np.int64)


def best_hits(hits: np.ndarray, top: int) -> np.ndarray:
    """Of columns (item, score, document): for each item the ``top`` highest scores, equal ones by rising document."""
    hits = hits[:, np.lexsort((hits[2], -hits[1], hits[0]))]
    rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return hits[:, rank < top]


def _score(vocabulary, tiles, n_docs: int, n_terms: int, top: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, weights = vocabulary.value, tiles.value
        least = np.ones(vocab.n_items, np.int64)  # score that a hit needs to be in the top so far
        pool = np.zeros((3, 0), np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in w.text_blocks(batch.column(1)):
                n, doc, term, tf = vocab.counts(block)
                impact = 10**9 * tf // (1000 * tf + 12 * _length_norm(n, n_docs, n_terms)[doc])
                for first in range(0, len(block), DOCS_PER_TILE):
                    lo, hi = np.searchsorted(doc, [first, first + DOCS_PER_TILE])
                    scores = np.zeros((min(DOCS_PER_TILE, len(block) - first), vocab.n_items), np.int64)
                    for begin, tile in weights:
                        inside = np.flatnonzero((term[lo:hi] >= begin) & (term[lo:hi] < begin + len(tile))) + lo
                        impacts = np.zeros((len(scores), len(tile)), tile.dtype)
                        impacts[doc[inside] - first, term[inside] - begin] = impact[inside]
                        scores += (impacts @ tile).astype(np.int64)
                    row, item = np.nonzero(scores >= least)
                    hits = np.stack([item, scores[row, item], ids[block.first + first + row]])
                    pool = np.concatenate([pool, hits], axis=1)
                    if pool.shape[1] > POOL:
                        pool = best_hits(pool, top)
                        item, count = np.unique(pool[0], return_counts=True)
                        full = item[count == top]
                        least[full] = pool[1, np.searchsorted(pool[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best_hits(pool, top)], ["item", "score", "doc_id"])

    return score


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``; equal scores by rising ``doc_id``.

    Terms have A-Z in lower case. A term of the item adds its weight, ``floor(1000 ln((2N+2)/(2df+1)))`` with N documents
    that have terms and df that hold this one, times a share that grows with its frequency
    in the document and shrinks with the document's length; terms that the item repeats count again.
    Documents that score 0 aren't ranked, so an item that is NULL or without terms has no rows. Items that repeat in both
    columns are one item, documents without ``doc_id`` are left out, and repeated documents are ranked one by one.

    The documents are read twice for every pass of at most ``ITEMS_PER_PASS`` items; nothing of their size is stored or shuffled.
    """
    texts = docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    context = docs.sparkSession.sparkContext
    n_items, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(-(-n_items // ITEMS_PER_PASS), -(-size // BYTES_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    kind = dict(items.dtypes)["item_id"]
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for k in range(passes):
        sought = items.where(part == k).toArrow()
        vocab = Vocabulary(sought.column("text").combine_chunks())
        if not len(vocab.terms):
            continue
        vocabulary = context.broadcast(vocab)
        counted = texts.select("text").mapInArrow(_statistics(vocabulary), "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
        found = dict(map(tuple, counted.collect()))  # at most one row per vocabulary term
        n_docs, n_terms = found.get(-1, 0), found.get(-2, 0)
        df = np.array([found.get(t, 0) for t in range(len(vocab.terms))], np.int64)
        tiles = context.broadcast(vocab.weights(n_docs, df))
        hits = texts.mapInArrow(_score(vocabulary, tiles, n_docs, n_terms, top), "item bigint, score bigint, doc_id bigint")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
        ids = docs.sparkSession.createDataFrame(
            list(enumerate(sought.column("item_id").to_pylist())), f"item bigint, item_id {kind}"
        )
        ranked = hits.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(ids), "item")
        out = out.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return out
