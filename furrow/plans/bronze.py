"""Raw exports -> bronze: keyed upserts for the four keyed tables and a whole
replace of the order lines, which have no key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import run_together
from furrow.sources.lake import KeyViolation, Lake

LAYER = "bronze"

# (raw export, bronze table, key columns or None for a whole replace, audit name)
BRONZE_TABLES: tuple[tuple[str, str, tuple[str, ...] | None, str], ...] = (
    ("customers", "customers", ("id",), "Customers"),
    ("addresses", "addresses", ("id",), "Addresses"),
    ("products", "items", ("id",), "Items"),
    ("order_headers", "orders", ("id",), "Orders"),
    ("order_details", "order_details", None, "Order Details"),
)


def bronze_ingest(lake: Lake, raw: Mapping[str, DataFrame], only: Iterable[str] | None = None) -> None:
    """Load raw exports into bronze, each table independently.

    Keyed tables are created on the first run and upserted on their key
    afterwards; order lines are replaced whole. Each table write is atomic, so
    a run stopped anywhere can simply be started again. A keyed batch with a
    NULL or repeated key is refused and its table left as it was; the other
    tables still load and the refusal is raised at the end. The tables'
    Spark jobs are submitted side by side.
    """
    wanted = set(only) if only is not None else None

    def load(raw_name: str, table: str, keys: tuple[str, ...] | None):
        def step() -> str | None:
            df = raw[raw_name]
            if keys is None:
                lake.overwrite(df, LAYER, table, evolve=False)
                return None
            try:
                lake.upsert_or_create(df, LAYER, table, keys)
            except KeyViolation as e:
                return f"{table}: {e}"
            return None

        return step

    steps = [
        load(raw_name, table, keys)
        for raw_name, table, keys, _ in BRONZE_TABLES
        if wanted is None or raw_name in wanted
    ]
    refused = [r for r in run_together(*steps) if r]
    if refused:
        raise KeyViolation("; ".join(refused))


def upsert_orders(lake: Lake, batch: DataFrame) -> None:
    """Apply an orders extract: matched ids take the new row, new ids are
    inserted, other orders stay."""
    lake.upsert_or_create(batch, LAYER, "orders", ["id"])


def replace_order_lines(lake: Lake, lines: DataFrame) -> None:
    """Replace bronze order lines with the latest raw lines, row for row."""
    lake.overwrite(lines, LAYER, "order_details", evolve=False)


def table_counts(lake: Lake, tables: Iterable[tuple[str, str, str]]) -> DataFrame:
    """(table_name, row_count) of stored tables, read back in one Spark job.

    ``tables`` holds (name to report, layer, table). Every name appears, with
    0 for an empty table.
    """
    tables = list(tables)
    spark = lake.spark
    zero = spark.createDataFrame([(name, 0) for name, _, _ in tables], "table_name string, _n int")
    union = zero
    for name, layer, table in tables:
        union = union.unionByName(lake.read(layer, table).select(F.lit(name).alias("table_name"), F.lit(1).alias("_n")))
    return union.groupBy("table_name").agg(F.sum("_n").cast("bigint").alias("row_count"))


def bronze_tables() -> list[tuple[str, str, str]]:
    """(audit name, layer, table) of every bronze table."""
    return [(label, LAYER, table) for _, table, _, label in BRONZE_TABLES]


def table_profile(lake: Lake) -> DataFrame:
    """(table_name, row_count, distinct_ids) of every bronze table, read back
    from storage; order lines count distinct non-NULL ``OrderId`` values."""
    out = None
    for _, table, keys, label in BRONZE_TABLES:
        key = keys[0] if keys else "OrderId"
        df = lake.read(LAYER, table).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_ids")
        )
        part = df.select(F.lit(label).alias("table_name"), "row_count", "distinct_ids")
        out = part if out is None else out.unionByName(part)
    return out
