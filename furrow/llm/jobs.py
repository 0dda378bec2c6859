"""The corpus operators applied to a folder of Parquet tables (``documents.parquet``,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet``). Each job takes the session and
the folder and returns one row per result, with digests in place of long texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (
    chunk_dedup,
    decontaminate,
    language_model,
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    personal_data,
    quality_rules,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _every(n: int) -> Column:
    """True for one document in ``n``, chosen by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == 0


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return quality_rules.quality_measures(_table(spark, folder, "documents"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, and the SHA-256 of the text left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    done = line_dedup.drop_shared_lines(docs)
    return done.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others."""
    return chunk_dedup.repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the similarity."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by models of nine documents in ten."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, _every(10))
    return scored.select("doc_id", _every(10).alias("held_out"), *scored.columns[1:])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of four documents in five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _table(spark, folder, "labels"), _every(5))
    return scored.select("doc_id", _every(5).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, and all spans."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best by their terms."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
