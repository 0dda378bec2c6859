"""Generic table transforms used by the conformance steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(
    df: DataFrame,
    columns: Mapping[str, str | Column],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """One projection that renames, derives and casts in a single step.

    ``columns`` maps each output name to a source column name or expression,
    in output order; anything not listed is dropped, so mixed-case legacy
    names never depend on the session's case-sensitivity setting. ``types``
    casts outputs with ``try_cast``: a value that does not fit becomes NULL
    instead of failing the job under ANSI mode.
    """
    types = types or {}
    out = []
    for name, source in columns.items():
        c = F.col(source) if isinstance(source, str) else source
        if name in types:
            c = c.try_cast(types[name])
        out.append(c.alias(name))
    return df.select(*out)


def with_surrogate_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique, non-NULL bigint id (partition index and position; not
    consecutive and not stable across runs)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def deal(df: DataFrame, *keys: str, rows: int | None = None, per_task: int = 1_000_000) -> DataFrame:
    """``df`` dealt by ``keys`` to tasks of about ``per_task`` rows, for a grouping by keys that hardly repeat.

    Grouping such rows where they are read combines few of them, but holds nearly all: tens of millions if the file is
    well compressed. Dealt first, a task holds as many at any size. ``rows`` is their number if it is known.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // per_task)), *keys)
