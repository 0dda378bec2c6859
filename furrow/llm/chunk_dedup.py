"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of each text and cuts it where the hash is the smallest
around. The cuts depend on nearby bytes only, so a passage is cut alike wherever
it stands, whatever was inserted before it. Each chunk is known by a digest that runs on over the
next ones up to the shortest length that counts. Chunks with the same digest in several
documents, joined where they overlap, are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm import words as w
from furrow.session import cut_lineage

REACH = 16  # bytes that decide whether a place is a candidate for a cut
LONGEST = 48  # longest chunk; the average one has half of it
MIN_CHARS = 120  # shortest passage that counts, in bytes of UTF-8 without the white space

_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)
SCHEMA = "doc_id bigint, start bigint, digest bigint"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 32-bit gear hash at each byte: h = 2 h + gear[byte], of the last 32 bytes.

    Sums over 1, 2, 4, 8 and 16 bytes are combined instead of stepping through the text.
    """
    h = _GEAR[data]
    for k in (1, 2, 4, 8, 16):
        longer = h.copy()
        longer[k:] += h[:-k] << np.uint32(k)
        h = longer
    return h


def _over(best: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """The smallest or largest of each ``length`` values in a row."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start: the places with the smallest hash of any ``LONGEST`` places in a row within a document.

    The low bits of the gear hash know the last ``REACH`` bytes only. Neighbouring documents have no influence.
    """
    if len(data) < LONGEST:
        return np.zeros(0, np.int64)
    hashes = (gear_hashes(data) & np.uint32(2**REACH - 1)).astype(np.int32)
    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes[into < REACH - 1] = 2**REACH
    least = _over(np.minimum, hashes, LONGEST)
    least[into[LONGEST - 1 :] < LONGEST - 1] = -1  # these places lie in two documents
    edge = np.full(LONGEST - 1, -1, np.int32)
    return np.flatnonzero(hashes == _over(np.maximum, np.concatenate([edge, least, edge]), LONGEST))


def chunk_block(block: w.Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and first byte of each chunk of a block, and the digest of ``min_chars`` bytes from there.

    White space and the case of A-Z don't count: they are taken out first,
    and the positions refer to what is left. Chunks nearer to the end of their text are left out.
    """
    solid = ~w.WHITE_SPACE[block.data]
    data, offsets = w.LOWER[block.data[solid]], np.concatenate([[0], np.cumsum(block.count(solid))])
    start = cuts(data, offsets)
    doc = np.searchsorted(offsets, start, "right") - 1
    whole = start + min_chars <= offsets[doc + 1]
    start, doc = start[whole], doc[whole]
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none, none
    return doc, start - offsets[doc], w.span_hashes(data, start, start + min_chars).view(np.int64)


def chunks(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The chunks of each text: ``doc_id``, ``start`` (in bytes without white space), ``digest``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.text_blocks(batch.column(1)):
                doc, *columns = chunk_block(block, min_chars)
                ids = batch.column(0)[block.first : block.last].take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in columns)], ["doc_id", "start", "digest"])

    texts = docs.where("doc_id is not null and text is not null")
    return texts.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(cut, SCHEMA)


def repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Passages that a document shares with another one: ``doc_id``, ``start``, ``length``,
    ``n_chunks``, ``first_doc_id`` and ``kept``.

    Positions count bytes of UTF-8 without white space. Every passage has at least ``min_chars``
    of them, all found in ``first_doc_id``, the smallest id that holds them; ``kept`` tells that this is the
    document itself, whose copy stays. Where the first document changes, a new passage
    begins, which may overlap the one before. Dropping all that lies in a passage that isn't kept
    leaves each repeated text in exactly one document.

    Shared texts of ``min_chars + LONGEST + REACH`` bytes are always found, shorter ones if a cut
    falls early enough; up to ``LONGEST + REACH`` bytes at either end may be missing from a passage.
    NULL and empty texts have no chunks, rows without an id are left
    out, rows that repeat an id are one document with its passages given once.

    Only the smallest and the largest holder of each digest are gathered, which
    combine before the shuffle: no task sees all copies of a frequent passage.
    """
    found = chunks(docs, min_chars)
    # Written before the join, so that Spark can split the chunks of a very common passage.
    shared = cut_lineage(
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_holder"))
        .where("first_doc_id < last_holder")
        .select("digest", "first_doc_id")
    )
    again = found.join(shared, "digest").select("doc_id", "start", "first_doc_id").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start", "first_doc_id")
    goes_on = (F.col("start") <= F.lag("start").over(in_order) + min_chars) & (
        F.col("first_doc_id") == F.lag("first_doc_id").over(in_order)
    )
    return (
        again.withColumn("begins", F.when(goes_on, 0).otherwise(1))
        .withColumn("passage", F.sum("begins").over(in_order))
        .groupBy("doc_id", "passage", "first_doc_id")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + min_chars - F.min("start")).alias("length"),
            F.count("*").alias("n_chunks"),
        )
        .select("doc_id", "start", "length", "n_chunks", "first_doc_id", (F.col("doc_id") == F.col("first_doc_id")).alias("kept"))
    )
