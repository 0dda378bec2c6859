"""Line deduplication: drop lines that many documents share, all but in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.session import cut_lineage

MIN_DOCUMENTS = 5
MIN_CHARS = 40

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def _strip(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACES))


def _lower(line: Column) -> Column:
    """A-Z in lower case; ``lower`` does the same to pure ASCII and is much faster than ``translate``."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))


def _digest(line: Column) -> Column:
    """128-bit hash of a normalised line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("second"), line).alias("b"))


def _key(line: Column, min_chars: int) -> Column:
    """Hash of a line once normalised; NULL for lines too short to count."""
    return F.when(F.char_length(_strip(line)) >= min_chars, _digest(_lower(_strip(line))))


def _keys(text: str, min_chars: int) -> Column:
    """The distinct keys of a text, normalised step by step so that no step runs twice on a line."""
    long_lines = F.filter(F.transform(_lines(text), _strip), lambda x: F.char_length(x) >= min_chars)
    return F.array_distinct(F.transform(F.transform(long_lines, _lower), _digest))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except in the
    document with the largest ``doc_id`` that holds them.

    Returns a struct column ``document`` with the row of ``docs`` as it was,
    ``text`` with the lines left over in their order, and the counts
    ``n_lines`` (before) and ``n_dropped``. Lines are compared without the white space at
    their ends and with A-Z in lower case; lines whose key is under ``min_chars``
    always stay. A NULL or empty text is one empty line. Rows without an id are
    returned as they are and don't count as holders; rows that repeat an id count as one document.

    Lines are exploded into hashes, so only hashes travel until the dropped
    ones return to their document. Distinct documents per hash are counted in
    two steps and a line that a third of all documents hold is never gathered in one task.
    """
    held = docs.where("doc_id is not null").select("doc_id", F.explode(_keys("text", min_chars)).alias("key"))
    held = cut_lineage(held)  # read twice below, and hashing the lines is most of the work
    # Written before the join, so that Spark can split the partition of a very common line.
    shared = cut_lineage(
        held.groupBy("key")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("key", "keeper")
    )
    dropped = (
        held.join(shared, "key")
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(F.collect_set("key").alias("gone"))
    )
    rows = docs.select(F.struct("*").alias("document"))
    joined = rows.join(dropped, F.col("document.doc_id") == F.col("holder"), "left")
    lines = _lines(F.col("document.text"))
    left = F.when(F.col("gone").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains("gone", _key(x, min_chars)), F.lit(False)))
    )
    return joined.select("document", F.size(lines).cast("long").alias("n_lines"), left.alias("left")).select(
        "document",
        F.array_join("left", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.size("left")).alias("n_dropped"),
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, the shared lines taken out of ``text``."""
    done = drop_shared_lines(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("document.text"))
    return done.select(*[(text if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
