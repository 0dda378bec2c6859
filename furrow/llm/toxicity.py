"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams, fitted by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import words as w

DIMENSIONS = 1 << 20
# Labelled texts that the fit uses at most; with more, those first by a hash of their id.
TRAINING_ROWS = 10_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 16.0, 0.1

# Words here are runs of letters, digits and non-ASCII characters, so that signs stuck to a word don't hide it.
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def feature_rows(block: w.Block) -> tuple[np.ndarray, np.ndarray]:
    """Document and column of each word, word pair and pair with one word left out."""
    words = block.spans(_SIGNS)
    columns, docs = [w.mix(words.hash)], [words.doc]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = words.doc[:-gap] == words.doc[gap:]
        columns.append(w.mix(words.hash[:-gap] * np.uint64(salt) + words.hash[gap:])[same])
        docs.append(words.doc[:-gap][same])
    return np.concatenate(docs), (np.concatenate(columns) & np.uint64(DIMENSIONS - 1)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in w.text_blocks(batch.column(1)):
            found = np.unique(np.stack(feature_rows(block)), axis=1)
            begin = np.searchsorted(found[0], np.arange(len(block) + 1))
            columns = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(found[1], pa.int32()))
            part = slice(block.first, block.last)
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(2)[part], columns], ["doc_id", "label", "columns"])


def ftrl(rows: list[np.ndarray], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights for rows of columns that are present; the last one is the constant's.

    Each column has its own learning rate, falling with the gradients it has seen, and a weight only
    once these exceed ``L1``.
    """
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    weight = lambda z, n: -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)
    rare = len(labels) / max(1, 2 * sum(labels))  # so that both labels weigh alike
    for _ in range(epochs):
        for columns, label in zip(rows, labels, strict=True):
            columns = np.append(columns, DIMENSIONS)
            zs, ns = z[columns], n[columns]
            present = weight(zs, ns)
            gradient = (1 / (1 + np.exp(-np.clip(present.sum(), -35, 35))) - label) * (rare if label else 1)
            more = ns + gradient * gradient
            z[columns] = zs + gradient - (np.sqrt(more) - np.sqrt(ns)) / ALPHA * present
            n[columns] = more
    return weight(z, n)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [x for b in batches for x in zip(*(b.column(c).to_pylist() for c in (0, 1)), b.column(2), strict=True)]
    rows.sort(key=lambda x: (x[0] * 0x9E3779B1) % (1 << 32))
    weights = ftrl([x[2].values.to_numpy() for x in rows], [x[1] for x in rows])
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])


def fit_weights(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Columns with a weight, and the weights, from texts with a label (``doc_id``, ``toxic``) of 0 or 1.

    The fit takes ``TRAINING_ROWS`` labels at most and runs in one task; L1 leaves few weights.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(TRAINING_ROWS)
    )
    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"]).select(
        F.col("labelled").cast("long").alias("doc_id"), "text", "label"
    )
    features = rows.mapInArrow(_features, "doc_id bigint, label int, columns array<int>")
    found = features.repartition(1).mapInArrow(_fit, "at bigint, weight double").toArrow()
    return found.column(0).to_numpy(), found.column(1).to_numpy()


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each text of ``docs``.

    The model learns from labelled rows where ``held_out``, an expression of
    ``doc_id``, is false, and reads nothing but the text. NULL and empty texts get the score of the constant;
    without labels every score is 0.5. Repeated rows are scored alike, other columns are ignored.
    """
    at, values = fit_weights(docs.select("doc_id", "text"), labels.select("doc_id", "toxic").where(~held_out))
    sparse = docs.sparkSession.sparkContext.broadcast((at, values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(DIMENSIONS + 1)
        weights[sparse.value[0]] = sparse.value[1]
        for batch in batches:
            for block in w.text_blocks(batch.column(1)):
                doc, columns = feature_rows(block)
                counts = np.flatnonzero(weights[columns])
                doc, columns = np.unique(np.stack([doc[counts], columns[counts]]), axis=1)
                total = np.bincount(doc, weights[columns], len(block)) + weights[-1]
                scores = 1 / (1 + np.exp(-np.clip(total, -700, 700)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first : block.last], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
