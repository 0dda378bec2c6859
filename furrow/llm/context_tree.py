"""Context-tree weighting over the bytes of a corpus.

A byte is eight binary choices. For each choice, every recent context of up to ``ORDER``
bytes has Krichevsky-Trofimov counts, and the tree mixes the estimates of all depths with
the weights that the training texts earned them.

The tree is as large as the corpus makes it and never in one place. Contexts that agree in
their last ``SPLIT`` bytes form a subtree of their own, which a task works out in numpy; the
nodes above, of which the alphabet allows only so many, are joined on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import words as w
from furrow.session import cut_lineage

ORDER = 6
SPLIT = 3
HELD = 5 << 19  # counts that a task adds up before it passes them on, 24 bytes each
PARTS = 4096  # groups of subtrees that are shuffled together
CHUNK = 1 << 16  # runs of bytes that a task works on at a time, or one subtree if that is larger


def byte_runs(block: w.Block, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and a zero for its end, with the ``order`` bytes before it, packed
    into an integer (the latest lowest), and its document. Nothing stands before a text but zeros."""
    n = len(block)
    size = np.diff(block.offsets)
    offsets = np.concatenate([[0], np.cumsum(size + 1)])
    doc = np.repeat(np.arange(n), size + 1)
    data = np.zeros(offsets[-1], np.int64)
    inside = np.ones(len(data), bool)
    inside[offsets[1:] - 1] = False
    data[inside] = w.LOWER[block.data]
    runs = data.copy()
    for k in range(1, order + 1):
        runs[k:] |= data[:-k] << (8 * k)
    for k in range(order):  # the first bytes of a text don't see the text before it
        first = offsets[:-1][size >= k] + k
        runs[first] &= 256 ** (k + 1) - 1
    return runs, doc


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, four steps up where it is exact to about 1e-8."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to the counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _shorten(key: np.ndarray, depth: int, *sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes at ``depth`` above the nodes ``key`` (context * 256 + choice), the place of each
    ``key`` among them, and the sums over what lies below."""
    context = (key >> 8) & (256**depth - 1)
    nodes, place = np.unique((context << 8) | (key & 255), return_inverse=True)
    return nodes, place, *(np.bincount(place, x, len(nodes)) for x in sums)


def _weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the weighted probability of nodes, and the weight of their own estimate in it."""
    half = log_kt(zeros, ones) + math.log(0.5)
    weighted = np.logaddexp(half, deeper + math.log(0.5))
    return weighted, np.exp(half - weighted)


def _descend(own: np.ndarray, zeros: np.ndarray, ones: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Mixture on the way down: the probability of a one if the path ends here, what the
    depths so far add to it, and the weight left for deeper ones. Unseen nodes end the path above."""
    stop, so_far, left = above
    one = (ones + 0.5) / (zeros + ones + 1)
    return np.stack([np.where(zeros + ones > 0, so_far + left * one, stop), so_far + left * own * one, left * (1 - own)])


class Subtrees:
    """The nodes from depth ``ORDER`` up to ``SPLIT`` for runs of bytes with their training counts."""

    def __init__(self, runs: np.ndarray, seen: np.ndarray):
        byte, k = runs & 255, np.arange(8)[:, None]
        key = ((runs >> 8 << 8) | ((1 << k) + (byte >> (8 - k)))).ravel()
        self.bit = ((byte >> (7 - k)) & 1).ravel()
        n = np.tile(seen, 8)
        key, place, zeros, ones = _shorten(key, ORDER, n * (1 - self.bit), n * self.bit)
        weighted, own = log_kt(zeros, ones), np.ones(len(key))
        self.levels = [(place, own, zeros, ones)]
        for depth in range(ORDER - 1, SPLIT - 1, -1):
            key, place, zeros, ones, deeper = _shorten(key, depth, zeros, ones, weighted)
            weighted, own = _weigh(zeros, ones, deeper)
            self.levels.append((place, own, zeros, ones))
        self.above, self.place, *self.sums = _shorten(key, SPLIT - 1, zeros, ones, weighted)

    def log10(self, keys: np.ndarray, states: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run, given the mixture at the nodes above."""
        state, place = states[:, np.searchsorted(keys, self.above)], self.place
        for below, own, zeros, ones in reversed(self.levels):
            state, place = _descend(own, zeros, ones, state[:, place]), below
        one = state[0, place]
        return np.log10(np.where(self.bit == 1, one, 1 - one)).reshape(8, -1).sum(axis=0)


def _top(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mixture at all nodes of depth ``SPLIT - 1``, by key in rising order."""
    keys, place, zeros, ones, deeper = _shorten(key, SPLIT - 1, zeros, ones, deeper)
    node, levels = keys, []
    for depth in range(SPLIT - 2, -2, -1):
        weighted, own = _weigh(zeros, ones, deeper)
        levels.append((own, zeros, ones))
        if depth >= 0:
            node, place, zeros, ones, deeper = _shorten(node, depth, zeros, ones, weighted)
            levels[-1] += (place,)
    state = np.array([[0.5], [0.0], [1.0]])
    for own, zeros, ones, *place in reversed(levels):
        state = _descend(own, zeros, ones, state[:, place[0]] if place else state)
    return keys, state


def turn(runs: np.ndarray, last: int = SPLIT) -> np.ndarray:
    """Move the ``last`` bytes of each context to its front: in this order, a subtree is in one piece. The rest of a context moves back."""
    context = runs >> 8
    return ((context & (256**last - 1)) << 8 * (ORDER - last + 1)) | (context >> 8 * last << 8) | (runs & 255)


def _squeeze(rows: np.ndarray) -> bytes:
    """Rows, the first in rising order, compressed to a few bytes per column: most bytes of differences and counts are zero."""
    rows = np.ascontiguousarray(rows)
    rows[0] = np.diff(rows[0], prepend=0)
    return pa.compress(np.ascontiguousarray(rows.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for size, data in zip(batch.column("size").to_pylist(), batch.column("data"), strict=True):
            planes = np.frombuffer(pa.decompress(data.as_buffer(), 24 * size, codec="zstd"), np.uint8).reshape(8, -1)
            rows = np.ascontiguousarray(planes.T).view(np.int64).reshape(3, size)
            np.cumsum(rows[0], out=rows[0])
            yield rows


def _by_part(rows: np.ndarray) -> pa.RecordBatch:
    """One row for the runs of each part, which has whole subtrees."""
    part = (w.mix((rows[0] >> 8 * (ORDER - SPLIT + 1)).astype(np.uint64)) % np.uint64(PARTS)).astype(np.int16)
    order = np.argsort(part, kind="stable")
    sizes = np.bincount(part, minlength=PARTS)
    ends = np.cumsum(sizes)
    parts = np.flatnonzero(sizes)
    data = pa.array([_squeeze(rows[:, order[ends[k] - sizes[k] : ends[k]]]) for k in parts], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(sizes[parts]), data], ["part", "size", "data"])


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_by_part, count_runs(batches))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Add up the counts of equal runs from batches ordered by part, and cut them into chunks of whole subtrees."""
    held, size, due, last = [], 0, HELD, None
    for batch in batches:
        for part, rows in zip(batch.column("part").to_pylist(), _expand([batch]), strict=True):
            if part != last and size >= CHUNK:
                yield from _cut(_add_up(held))
                size, due = 0, HELD
            elif size >= due:
                held.append(_add_up(held))
                size = held[0].shape[1]
                due = max(HELD, 2 * size)
            held.append(rows)
            size += rows.shape[1]
            last = part
    if held:
        yield from _cut(_add_up(held))


def _cut(rows: np.ndarray) -> Iterator[np.ndarray]:
    subtree = rows[0] >> 8 * (ORDER - SPLIT + 1)
    first = 0
    while first < len(subtree):
        last = min(first + CHUNK, len(subtree)) - 1
        end = int(np.searchsorted(subtree, subtree[last]))
        if end <= first or last == len(subtree) - 1:
            end = int(np.searchsorted(subtree, subtree[last], "right"))
        yield rows[:, first:end]
        first = end


def _add_neighbours(rows: np.ndarray) -> np.ndarray:
    """One column for each run of equal values in the first row, with the sums of the others."""
    first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
    sums = np.empty((len(rows), len(first)), rows.dtype)
    sums[0] = rows[0, first]
    np.add.reduceat(rows[1:], first, axis=1, out=sums[1:])
    return sums


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk, with its runs in rising order."""
    for rows in _chunks(batches):
        runs = turn(rows[0], ORDER - SPLIT)
        order = np.argsort(runs)
        rows = np.stack([runs[order], *rows[1:, order]])
        yield pa.RecordBatch.from_arrays([pa.array([len(runs)]), pa.array([_squeeze(rows)], pa.binary())], ["size", "data"])


def _add_up(parts: list[np.ndarray]) -> np.ndarray:
    """One column per run of the ``parts`` (run, n, seen), with the sums of its counts. Empties the list, to hold less at a time."""
    rows = np.concatenate(parts, axis=1)
    parts.clear()
    order = np.argsort(rows[0], kind="stable")  # the parts are in order, so this merges them
    for row in rows:
        row[:] = row[order]
    del order
    return _add_neighbours(rows) if rows.size else rows


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """How often each run of bytes (see :func:`turn`) occurs in batches of (text, training), and how often in training
    texts. A run comes once for about each ``HELD`` different ones."""
    held, size = [np.zeros((3, 0), np.int64)], 0
    for part in _block_counts(batches):
        held.append(part)
        size += part.shape[1]
        if size > HELD:
            held.append(_add_up(held))
            size = held[0].shape[1]
            if size > HELD * 7 // 8:
                yield held.pop()
                held, size = [np.zeros((3, 0), np.int64)], 0
    yield _add_up(held)


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        flags = batch.column(1).to_numpy(zero_copy_only=False)
        for block in w.text_blocks(batch.column(0), w.BLOCK_BYTES // 2):
            runs, doc = byte_runs(block)
            runs = turn(runs)
            training = flags[block.first : block.last][doc]
            for part, learns in ((runs[training], 1), (runs[~training], 0)):
                run, n = np.unique(part, return_counts=True)
                yield np.stack([run, n, n * learns])


def run_probabilities(texts: DataFrame) -> DataFrame:
    """log10 probability of the last byte of every run of bytes (``run``, ``n`` times in all)
    in the column ``text``, by the tree of the rows whose column ``training`` is true."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _, seen in _expand(batches):
            trees = Subtrees(runs, seen)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (trees.above, *trees.sums)], ["key", "zeros", "ones", "deeper"])

    counted = texts.select("text", "training").mapInArrow(_deal, "part int, size bigint, data binary")
    # One shuffle, by the end of the context, serves both the sums and the subtrees.
    dealt = counted.repartition("part").sortWithinPartitions("part")
    runs = cut_lineage(dealt.mapInArrow(_pack, "size bigint, data binary"))
    sums = runs.mapInArrow(gather, "key bigint, zeros double, ones double, deeper double").groupBy("key")
    # At most 255 choices after each pair of bytes.
    table = sums.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "deeper")]).toArrow()
    top = texts.sparkSession.sparkContext.broadcast(_top(*(c.to_numpy() for c in table.columns)))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, n, seen in _expand(batches):
            value = Subtrees(runs, seen).log10(*top.value)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n), pa.array(value, pa.float32())], ["run", "n", "log10"])

    return runs.mapInArrow(mix, "run bigint, n bigint, log10 float")
