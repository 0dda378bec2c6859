"""Streaming sources and helpers shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.transforms import deal
from furrow.sources.schemas import RAW_SCHEMAS

# Process everything that has landed, then stop (a scheduled, restartable run).
AVAILABLE_NOW = {"availableNow": True}

ARRIVAL = "_arrival"
ROWS_PER_TASK = 250_000


def read_export_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one export type landing under ``source``
    (a folder or glob), with the export's declared schema.

    Adds ``_arrival``: (file modification time, file path, row index), the
    order in which rows arrived, so later rows can win even inside one
    micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(source)
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.withColumn(ARRIVAL, arrival)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = ARRIVAL) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    An aggregation (``max_by``) rather than a window, so it combines partially
    before the shuffle and a hot key costs no single task more than its share.
    It sorts rows in memory, where each is some 600 bytes long; they are therefore dealt
    to tasks of a bounded size first, whatever number of files one task reads.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    agg = deal(df, order, per_task=ROWS_PER_TASK).groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def wall_clock_instant(ntz: Column) -> Column:
    """The instant whose UTC reading equals a ``timestamp_ntz`` wall-clock time.

    Event-time watermarks need a ``timestamp``; this mapping is independent of
    the session time zone, so one-day windows line up with business days.
    """
    days = F.datediff(F.to_date(ntz), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)
    return F.timestamp_seconds(seconds)


def instant_day(ts: Column) -> Column:
    """Calendar day (UTC) of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def run_to_completion(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for queries started with :data:`AVAILABLE_NOW` to drain and stop."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
