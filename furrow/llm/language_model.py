"""Language-model scores: the probability of each text by a context tree of its bytes, beside
that of its words by their smoothed counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import words as w
from furrow.llm.context_tree import byte_runs, run_probabilities
from furrow.session import cut_lineage, scratch_path

# Runs of bytes that scoring looks up in memory: the most frequent one for each of at most so many
# slots (12 bytes each, on the disk of every executor too), or three slots for four runs. All others are joined.
SLOTS = 4_194_301
# Words with at least 1/FREQUENT of all tokens are looked up in memory: at most so many can exist.
FREQUENT = 1 << 18
END, TOP_BIT = np.uint64(0), np.uint64(1 << 63)
NO_KEY = 1 << 62  # with a text's number, a key that no word and no run has


def _tokens(block: w.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of one end per text, with their documents. The top bit is
    set, so that no hash is equal to a run of bytes."""
    words, ends = block.spans(), np.arange(len(block))
    return np.concatenate([words.hash, np.full(len(ends), END)]) | TOP_BIT, np.concatenate([words.doc, ends])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token (by 64-bit hash, as ``word``) occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.text_blocks(batch.column(0), 4 * w.BLOCK_BYTES):
                found, n = np.unique(_tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent_runs(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The runs kept in memory and their log10 probabilities, by slot."""
    slots = min(SLOTS, runs.count() * 3 // 4 | 1)
    best = runs.groupBy(F.pmod("run", F.lit(slots)).alias("slot")).agg(F.max(F.struct("n", "run", "log10")).alias("top"))
    table = best.select("slot", "top.run", "top.log10").toArrow()
    slot, run, value = (c.to_numpy() for c in table.columns)
    keys, values = np.full(slots, -1, np.int64), np.zeros(slots, np.float32)
    keys[slot], values[slot] = run, value
    return keys, values


def _frequent_words(counts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    table = counts.where(F.col("n") * FREQUENT >= total).toArrow()
    word, n = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(word)
    return word[order], n[order]


def _score(frequent_runs, frequent_words, smooth: float, total: int, distinct: int):
    """One row per text (``known``) with both scores as far as memory holds the values, and
    one for each other word and run (``key``) of the text."""
    floor = math.log10(total + smooth * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, values), (known, counts) = frequent_runs.value, frequent_words.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in w.text_blocks(batch.column(1), w.BLOCK_BYTES // 4):
                n = len(block)
                runs, run_doc = byte_runs(block)
                slot = runs % len(keys)
                found = keys[slot] == runs
                model = np.bincount(run_doc[found], values[slot[found]], n)
                tokens, doc = _tokens(block)
                at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                hit = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
                n_tokens = np.bincount(doc, minlength=n)
                base = np.bincount(doc[hit], np.log10(counts[at[hit]] + smooth), n) - n_tokens * floor
                rows = row + np.arange(n)
                texts = pa.StructArray.from_arrays(
                    [
                        batch.column(0)[block.first : block.last],
                        pa.array(np.bincount(run_doc, minlength=n)),
                        pa.array(n_tokens),
                        pa.array(np.bincount(doc[hit], minlength=n)),
                        pa.array(base, pa.float64()),
                        pa.array(model, pa.float64()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "score"],
                )
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(rows | NO_KEY), texts], ["row", "key", "known"])
                rare = np.concatenate([tokens[~hit].view(np.int64), runs[~found]])
                rare_doc = np.concatenate([doc[~hit], run_doc[~found]])
                order = np.argsort(rare_doc, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[rare_doc[order]]), pa.array(rare[order]), pa.nulls(len(rare), texts.type)],
                    ["row", "key", "known"],
                )
                row += n

    return score


def score_texts(docs: DataFrame, held_out: Column, smooth: float = 0.1) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``) by models of the rows where ``held_out`` is false.

    ``score`` is the log10 probability that the context tree gives to the text's
    bytes and its end, ``base_score`` that of its words by their smoothed counts, both with A-Z in lower
    case; ``bits_per_byte`` is the code length that the former amounts to, the end being a byte of its own. ``n_tokens`` counts words and one end, ``n_known`` those seen in training,
    ``train_tokens`` all of training. NULL reads as empty; without training rows every choice is even.
    Repeated rows count in training as often as they occur and are scored alike; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("training"))
    context = docs.sparkSession.sparkContext
    path = scratch_path(docs.sparkSession, "byte-runs")
    # Runs come in rising order: differences take a third of the room.
    run_probabilities(rows).write.option("parquet.writer.version", "v2").parquet(path, compression="zstd")
    runs = docs.sparkSession.read.parquet(path)
    counts = cut_lineage(count_words(rows.where("training")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = context.broadcast(_frequent_runs(runs)), context.broadcast(_frequent_words(counts, total))
    values = counts.where(F.col("n") * FREQUENT < total).select("word", "n", F.log10(F.col("n") + smooth).alias("log10"))
    values = values.union(runs.select("run", F.lit(None).cast("long"), "log10"))
    schema = (
        "row bigint, key bigint, known struct<doc_id: bigint, n_bytes: bigint, n_tokens: bigint, n_known: bigint, "
        "base_score: double, score: double>"
    )
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    # What memory holds travels with the rest through one join, so that no list of runs is stored.
    parts = texts.mapInArrow(_score(*frequent, smooth, total, distinct), schema)
    is_run = F.col("key") >= 0
    of_word = F.when(~is_run, F.coalesce("log10", F.lit(math.log10(smooth))))
    scored = (
        parts.join(values, F.col("key") == F.col("word"), "left")
        .groupBy("row")
        .agg(
            *[F.max(f"known.{c}").alias(c) for c in ("doc_id", "n_bytes", "n_tokens")],
            F.sum(F.coalesce("known.n_known", F.col("n").isNotNull().cast("long"))).alias("n_known"),
            F.sum(F.coalesce("known.base_score", of_word)).alias("base_score"),
            F.sum(F.coalesce("known.score", F.when(is_run, F.col("log10")))).alias("score"),
        )
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
