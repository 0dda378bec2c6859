"""Layer tables stored as Parquet with crash-safe replace, upsert and append.

Every write goes to a new, uniquely named folder of the table, which counts from the moment
when Spark has written its ``_SUCCESS`` marker. A write that stops part-way therefore
leaves the previous rows readable and untouched, and a re-run simply writes another folder::

    <root>/<layer>/<table>/
        v00000001-3fa2c1d0/   all rows
        s00000002-9b1e77aa/   rows appended after that
        p00000003-51c0e2b4/   parts that an upsert wrote anew

The tables in ``PARTS`` are divided, orders by the quarter of their creation: within each folder Spark
partitions the rows, and an upsert writes only the parts that lose or gain a row. All others
are written whole. Older folders are kept; removing them is a retention task for the
operator, not for a job. The lake assumes one writer per table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000
IDS_PER_PART = 1_000_000


# A part's name begins with a letter, so that Spark reads it as text.
def _quarter(c: str) -> Column:
    return F.concat(F.lit("q"), F.year(c), F.lit("-"), F.quarter(c))


def _id_range(c: str) -> Column:
    return F.concat(F.lit("r"), F.floor(F.col(c) / IDS_PER_PART))


# Divided tables: the column that decides on a row's part, and how.
PARTS: dict[tuple[str, str], tuple[str, Callable[[str], Column]]] = {
    ("bronze", "orders"): ("createdOn", _quarter),
    ("silver", "orders"): ("order_date", _quarter),
    ("dlq", "orders"): ("order_date", _quarter),
    ("bronze", "order_exports"): ("id", _id_range),
    ("silver", "order_history"): ("id", _id_range),
}

_ENTRY = re.compile(r"^([vsp])(\d{8})-[0-9a-f]{8}$")
_PART = "_part"
_REPLACED = "_replaced-"  # begins the name of an empty folder for each part written anew, also if no row is left
_SCHEMA = "schema"  # a part without rows, so that an empty table still has columns
_COMMIT_MARKER = "_SUCCESS"
_NAMES = "names"  # folder of a table with one empty file for each catalog name


class KeyViolation(ValueError):
    """A keyed batch has a NULL or repeated key; it is refused whole."""


class SchemaConflict(ValueError):
    """A write would change the type of an existing column."""


@dataclass(frozen=True)
class _Entry:
    kind: str  # "v" all rows, "s" appended ones or "p" parts written anew
    seq: int
    path: str
    parts: tuple[str, ...]  # those with rows, or "" if the table isn't divided
    replaced: tuple[str, ...]  # parts of earlier folders that no longer count


def _without(rows: DataFrame, keys: Sequence[str], gone: DataFrame, how: str = "left_anti") -> DataFrame:
    """The ``rows`` whose keys are not among those of ``gone``, NULL being equal to NULL."""
    other = gone.select(*[F.col(k).alias(f"_gone_{k}") for k in keys])
    return rows.join(other, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_gone_{k}")) for k in keys)), how)


def _replace(old: DataFrame, replaced: DataFrame, new: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """The ``old`` rows of some parts without those whose part and keys are in ``replaced``, and the ``new`` rows.

    An anti join would deal all rows by key, and writing them would deal them again by part. Here they are dealt once, in
    ranges of parts and of the keys in them, so that tasks and files are of about equal size.
    """
    gone = "_gone"  # NULL for new rows
    rows = old.withColumn(gone, F.lit(False)).unionByName(new.withColumn(gone, F.lit(None).cast("boolean")), allowMissingColumns=True)
    rows = rows.unionByName(replaced.withColumn(gone, F.lit(True)), allowMissingColumns=True)
    dealt = rows.repartitionByRange(-(-n_rows // ROWS_PER_TASK) or 1, _PART, *keys)
    any_gone = F.max(gone).over(Window.partitionBy(_PART, *keys))
    return dealt.withColumn("_any_gone", any_gone).where(F.col(gone).isNull() | ~F.col("_any_gone")).drop(gone, "_any_gone")


def check_keys(df: DataFrame, keys: Sequence[str], allow_null: bool = False) -> None:
    """Raise :class:`KeyViolation` if any key repeats or, unless ``allow_null``,
    is NULL (with ``allow_null`` a NULL is a key value of its own).

    One aggregation pass: group by the key (partial aggregation keeps hot keys
    cheap), then reduce to the largest group and the number of NULL-key groups.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.max("_n").alias("largest"),
            F.count_if(null_key).alias("null_groups"),
        )
        .first()
    )
    if stats is None or stats["largest"] is None:
        return
    if stats["null_groups"] and not allow_null:
        raise KeyViolation(f"batch refused: NULL value in key {list(keys)}")
    if stats["largest"] > 1:
        raise KeyViolation(f"batch refused: repeated key {list(keys)} ({stats['largest']} rows share one)")


def evolve_to(df: DataFrame, old: StructType | None) -> DataFrame:
    """Conform ``df`` to an existing schema, additively.

    Old columns keep their position; those ``df`` lacks are added as NULL of the
    old type; new columns go last. A column whose type differs is refused.
    """
    if old is None:
        return df
    new_types = {f.name: f.dataType for f in df.schema.fields}
    for f in old.fields:
        if f.name in new_types and new_types[f.name] != f.dataType:
            raise SchemaConflict(
                f"column {f.name!r} is {f.dataType.simpleString()} in the table "
                f"but {new_types[f.name].simpleString()} in the new rows"
            )
    old_names = [f.name for f in old.fields]
    cols = [
        F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name)
        for f in old.fields
    ]
    cols += [F.col(n) for n in df.columns if n not in old_names]
    return df.select(*cols)


class Lake:
    """A folder of layer tables (bronze, silver, dlq, gold, logs...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and listing -------------------------------------------------

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _entries(self, layer: str, table: str) -> list[_Entry]:
        """Committed folders since the last one with all rows, in order."""
        fs, p = self._hadoop_path(self.table_path(layer, table))
        found = [(_ENTRY.match(f.getPath().getName()), f.getPath()) for f in fs.listStatus(p)] if fs.exists(p) else []
        entries = []
        for m, path in sorted(((m, path) for m, path in found if m), key=lambda x: int(x[0].group(2)), reverse=True):
            names = [f.getPath().getName() for f in fs.listStatus(path)]
            if _COMMIT_MARKER in names:
                parts, replaced = (
                    tuple(n.removeprefix(start) for n in names if n.startswith(start)) for start in (f"{_PART}=", _REPLACED)
                )
                parts = parts if (layer, table) in PARTS else ("",)
                entries.append(_Entry(m.group(1), int(m.group(2)), path.toString(), parts, replaced))
                if m.group(1) == "v":
                    break
        return entries[::-1]

    def _current(self, layer: str, table: str) -> dict[str, list[str]]:
        """Folders with current rows, and the parts in each that count."""
        current: dict[str, list[str]] = {}
        replaced: set[str] = set()
        for e in reversed(self._entries(layer, table)):
            found = [p for p in e.parts if p not in replaced]
            if found:
                current[e.path] = found
            replaced.update(e.replaced)
        return dict(reversed(current.items()))

    def _new_path(self, layer: str, table: str, kind: str) -> str:
        fs, p = self._hadoop_path(self.table_path(layer, table))
        used = [_ENTRY.match(f.getPath().getName()) for f in fs.listStatus(p)] if fs.exists(p) else []
        seq = max((int(m.group(2)) for m in used if m), default=0) + 1
        return f"{self.table_path(layer, table)}/{kind}{seq:08d}-{uuid.uuid4().hex[:8]}"

    # -- reading -----------------------------------------------------------

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._entries(layer, table))

    def read(self, layer: str, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Current rows, or those of some ``parts`` (see ``PARTS``) of a divided table; columns
        added by later writes read as NULL."""
        rows = self._rows(layer, table)
        if (layer, table) not in PARTS:
            return rows
        return (rows if parts is None else rows.where(F.col(_PART).isin(list(parts)))).drop(_PART)

    def _rows(self, layer: str, table: str) -> DataFrame:
        """Current rows, with the part of each if the table is divided."""
        current = self._current(layer, table)
        if not current:
            raise FileNotFoundError(f"no committed data for {layer}.{table} under {self.root}")
        if (layer, table) not in PARTS:
            return self.spark.read.option("mergeSchema", len(current) > 1).parquet(*current)
        folders = (self.spark.read.parquet(path).where(F.col(_PART).isin(found)) for path, found in current.items())
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), folders)

    def schema(self, layer: str, table: str) -> StructType | None:
        return self.read(layer, table).schema if self.exists(layer, table) else None

    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()

    # -- writing -----------------------------------------------------------

    def parts_of(self, df: DataFrame, layer: str, table: str) -> list[str]:
        """The parts of a divided table that rows like those of ``df`` are in; they are quarters or ranges of ids, so few."""
        return [r[0] for r in df.select(self._part(layer, table)).distinct().collect()]

    def _part(self, layer: str, table: str) -> Column:
        column, part = PARTS[layer, table]
        return F.coalesce(part(column), F.lit("none")).alias(_PART)

    def _write(self, df: DataFrame, layer: str, table: str, kind: str, parts: Sequence[str] = ()) -> str:
        """Write ``df`` to a new folder. Rows for a divided table that have their part already are dealt by it, too."""
        path = self._new_path(layer, table, kind)
        if (layer, table) in PARTS:
            if kind == "v":
                self.spark.createDataFrame([], df.schema).write.parquet(f"{path}/{_PART}={_SCHEMA}")
            for part in parts:
                fs, p = self._hadoop_path(f"{path}/{_REPLACED}{part}")
                fs.mkdirs(p)
            if _PART not in df.columns:
                # Spark deals the rows by part, splitting large parts and joining small ones.
                df = df.select("*", self._part(layer, table)).hint("rebalance", F.col(_PART))
            df.write.mode("append").partitionBy(_PART).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        for name in self._names(layer, table):
            self._point(name, layer, table)
        return path

    def overwrite(self, df: DataFrame, layer: str, table: str, evolve: bool = True) -> str:
        """Replace all rows. With ``evolve`` the table keeps columns the new rows
        lack (as NULL) and refuses a changed column type."""
        if evolve:
            df = evolve_to(df, self.schema(layer, table))
        return self._write(df, layer, table, "v")

    def append(self, df: DataFrame, layer: str, table: str) -> str:
        """Add rows without touching earlier ones; new columns are allowed."""
        old = self.schema(layer, table)
        if old is not None:
            evolve_to(df, old)  # type check only; appended rows keep their own shape
        return self._write(df, layer, table, "s" if old is not None else "v")

    def upsert(
        self, source: DataFrame, layer: str, table: str, keys: Sequence[str], null_safe: bool = False
    ) -> str:
        """Merge ``source`` into the table on ``keys``.

        Matched rows take every source value (NULL included), new keys are
        inserted, and rows only in the table stay. A source with a repeated
        key, or a NULL key unless ``null_safe`` (NULL then matches NULL), is
        refused before anything is written.
        """
        check_keys(source, keys, allow_null=null_safe)
        return self.replace_keys(source, source, layer, table, keys)

    def replace_keys(self, keys_of: DataFrame, rows: DataFrame, layer: str, table: str, keys: Sequence[str]) -> str:
        """Put ``rows`` in place of all rows whose keys are in ``keys_of``; a key of
        ``keys_of`` without new rows leaves the table. The keys of ``rows`` must be in ``keys_of``."""
        table_rows = self._rows(layer, table)
        if (layer, table) not in PARTS:
            merged = _without(table_rows, keys, keys_of).unionByName(evolve_to(rows, table_rows.schema), allowMissingColumns=True)
            return self._write(merged, layer, table, "v")
        rows = evolve_to(rows, table_rows.drop(_PART).schema).withColumn(_PART, self._part(layer, table))
        if PARTS[layer, table][0] in keys:
            replaced = keys_of.select(*keys, self._part(layer, table))
        else:
            replaced = _without(table_rows, keys, keys_of, "left_semi").select(*keys, _PART)
        replaced = replaced.persist()
        try:
            touched = dict(rows.select(_PART).union(replaced.select(_PART)).groupBy(_PART).count().collect())
            old = table_rows.where(F.col(_PART).isin(list(touched)))
            n_rows = old.count() + sum(touched.values())
            return self._write(_replace(old, replaced, rows, keys, n_rows), layer, table, "p", list(touched))
        finally:
            replaced.unpersist()

    def upsert_or_create(
        self, source: DataFrame, layer: str, table: str, keys: Sequence[str], null_safe: bool = False
    ) -> str:
        """Create the table from a clean batch on first load, upsert afterwards."""
        if self.exists(layer, table):
            return self.upsert(source, layer, table, keys, null_safe)
        check_keys(source, list(keys), allow_null=null_safe)
        return self._write(source, layer, table, "v")

    # -- catalog -----------------------------------------------------------

    def register(self, layer: str, names: Mapping[str, str], database: str | None = None) -> list[str]:
        """Make tables of a layer queryable by name.

        ``names`` maps catalog name to table. Each name becomes a view of the table's
        current rows and follows every later write through a lake of this folder. A name that
        already exists is left as it is. Returns the qualified names.
        """
        out = []
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, table in names.items():
            qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
            out.append(qualified)
            if not self.spark.catalog.tableExists(qualified):
                self._point(qualified, layer, table, new=True)
                fs, p = self._hadoop_path(f"{self.table_path(layer, table)}/{_NAMES}/{quote(qualified, safe='')}")
                fs.create(p, True).close()
        return out

    def _names(self, layer: str, table: str) -> list[str]:
        """Names registered for a table."""
        fs, p = self._hadoop_path(f"{self.table_path(layer, table)}/{_NAMES}")
        return [unquote(f.getPath().getName()) for f in fs.listStatus(p)] if fs.exists(p) else []

    def _point(self, name: str, layer: str, table: str, new: bool = False) -> None:
        """Let the view ``name`` read the table's current folders; a name that is
        gone or was given to something else since is left alone."""
        mark = f"current rows of {self.table_path(layer, table)}"
        if not new:
            catalog = self.spark.catalog
            if not catalog.tableExists(name) or catalog.getTable(name).description != mark:
                return
        columns = self.schema(layer, table).fields

        def select(path: str, parts: list[str]) -> str:
            own = set(self.spark.read.parquet(path).columns)
            listed = (f"`{f.name}`" if f.name in own else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
            only = f" WHERE {_PART} IN ({', '.join(repr(p) for p in parts)})" if parts != [""] else ""
            return f"SELECT {', '.join(listed)} FROM parquet.`{path}`{only}"

        folders = self._current(layer, table).items()
        how = "CREATE VIEW" if new else "CREATE OR REPLACE VIEW"
        self.spark.sql(f"{how} {name} COMMENT '{mark}' AS {' UNION ALL '.join(select(*f) for f in folders)}")
