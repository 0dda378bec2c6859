"""Quality rules: how much of a text lies inside repeated word runs and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm import words as w

# Longest share of word characters that may lie inside word runs of a length
# that occur more than once in the text (first occurrence included).
RUN_LIMITS = {5: 0.30, 7: 0.26, 10: 0.20}
# Longest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, repeated_run_share double, repeated_line_share double"
)


def _covered(words: w.Spans, length: int) -> np.ndarray:
    """True for each word inside a run of ``length`` words that its text repeats."""
    runs, at = w.shingles(words, length)
    again = at[w.repeated(w.mix(runs ^ (words.doc[at].astype(np.uint64) << np.uint64(40))))]
    n = len(words.hash) + 1
    return np.cumsum(np.bincount(again, minlength=n) - np.bincount(again + length, minlength=n))[:-1] > 0


def measure_block(block: w.Block, run_limits: dict[int, float], line_limit: float) -> dict[str, np.ndarray]:
    """The measures of each document of a block, one array per column."""
    n = len(block)
    words = block.spans(letters=w.AS_IS)
    points = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.end] - points[words.start]
    total = np.bincount(words.doc, chars, n)
    share = lambda part: np.divide(part, total, out=np.zeros(n), where=total > 0)

    n_words = np.bincount(words.doc, minlength=n)
    n_repeat = np.bincount(words.doc[_covered(words, 3)], minlength=n)
    worst, passed = np.zeros(n), np.ones(n, bool)
    for length, limit in run_limits.items():
        inside = _covered(words, length)
        found = share(np.bincount(words.doc[inside], chars[inside], n))
        worst = np.maximum(worst, found)
        passed &= found <= limit

    lines = block.spans(w.NEW_LINE, w.AS_IS)
    per_line = np.zeros(len(words.start) + 1, np.int64)
    np.cumsum(chars, out=per_line[1:])
    line_chars = per_line[np.searchsorted(words.start, lines.end)] - per_line[np.searchsorted(words.start, lines.start)]
    with_word = np.flatnonzero(line_chars > 0)
    keys = w.mix(lines.hash[with_word] ^ (lines.doc[with_word].astype(np.uint64) << np.uint64(40)))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    again = with_word[~first]
    line_share = share(np.bincount(lines.doc[again], line_chars[again], n))
    passed &= line_share <= line_limit

    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    return {
        "n_words": n_words,
        "word_chars": total.astype(np.int64),
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(lines.doc[again], minlength=n),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & passed,
        "repeated_run_share": worst,
        "repeated_line_share": line_share,
    }


def quality_measures(
    docs: DataFrame, run_limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT
) -> DataFrame:
    """Measure and judge each text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Words are runs of anything but white space. Rolling hashes of several run
    lengths find the word runs that a text repeats; ``kept`` is false for texts
    under 50 words, texts with over half of their words in repeated three-word
    runs, and texts where the share of characters inside longer repeated runs
    or repeated lines exceeds its limit. A NULL or empty text has no words and
    isn't kept. Each row is judged alone: repeated rows give repeated results,
    an empty table an empty one.
    """
    limits = RUN_LIMITS if run_limits is None else run_limits

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.text_blocks(batch.column(1)):
                columns = measure_block(block, limits, line_limit)
                ids = batch.column(0)[block.first : block.last]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(x) for x in columns.values())], ["doc_id", *columns]
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(measure, SCHEMA)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with all columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [
                measure_block(block, RUN_LIMITS, LINE_LIMIT)["kept"] for block in w.text_blocks(batch.column(at))
            ]
            if verdicts:
                yield batch.filter(pa.array(np.concatenate(verdicts)))

    return docs.mapInArrow(keep, docs.schema)
