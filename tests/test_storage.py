"""Lake storage and the jobs that write it: results against DuckDB, and the
behaviour of upserts, replaces, schema evolution, audits and interrupted
writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from furrow.jobs import layers_sql, storage, storage_sql
from furrow.plans import audit, bronze
from furrow.plans.model import OrderModel
from furrow.sources import lake as lake_module
from furrow.sources.lake import KeyViolation, Lake, SchemaConflict
from furrow.sources.raw import ExportChanged, check_export, read_raw
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    name: getattr(storage_sql, name.upper() + "_SQL")
    for name in [
        "bronze_ingest",
        "bronze_orders_upsert",
        "bronze_order_lines_replace",
        "register_bronze_tables",
        "silver_build",
        "gold_build",
        "nightly_refresh",
        "incremental_monthly_kpis",
        "incremental_customer_kpis",
        "schema_evolving_overwrite",
    ]
}


CASES.update(
    {
        name: getattr(layers_sql, name.upper() + "_SQL")
        for name in [
            "silver_addresses",
            "dlq_addresses",
            "silver_customers",
            "silver_items",
            "silver_orders",
            "dlq_orders",
            "customer_kpis",
            "regional_kpis",
            "product_kpis",
            "monthly_kpis",
        ]
    }
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, scratch, name):
    raw = data_dir("odd")
    df = getattr(storage, name)(spark, raw, lake_root=os.path.join(scratch, "lake"))
    assert_same(df, raw, CASES[name])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_takes_source_values_and_keeps_the_rest(spark, scratch):
    lake = Lake(spark, scratch)
    lake.upsert_or_create(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), "t", "x", ["id"])
    lake.upsert_or_create(spark.createDataFrame([(2, None), (3, "c")], "id long, v string"), "t", "x", ["id"])
    assert _rows(lake.read("t", "x")) == [(1, "a"), (2, None), (3, "c")]


@pytest.mark.parametrize(
    "batch",
    [[(2, "x"), (2, "y")], [(None, "x"), (5, "y")]],
    ids=["repeated", "null"],
)
def test_bad_keys_refused_and_table_unchanged(spark, scratch, batch):
    lake = Lake(spark, scratch)
    lake.upsert_or_create(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), "t", "x", ["id"])
    with pytest.raises(KeyViolation):
        lake.upsert(spark.createDataFrame(batch, "id long, v string"), "t", "x", ["id"])
    assert _rows(lake.read("t", "x")) == [(1, "a"), (2, "b")]


def test_evolving_overwrite_keeps_old_columns_and_refuses_type_change(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([(1, "b")], "a long, b string"), "s", "t")
    lake.overwrite(spark.createDataFrame([(2, "c")], "a long, c string"), "s", "t")
    df = lake.read("s", "t")
    assert df.columns == ["a", "b", "c"]
    assert _rows(df) == [(2, None, "c")]
    with pytest.raises(SchemaConflict):
        lake.overwrite(spark.createDataFrame([("x",)], "a string"), "s", "t")
    assert _rows(lake.read("s", "t")) == [(2, None, "c")]


def test_stopped_write_leaves_previous_contents(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(5), "s", "t")
    # A write that fails part-way: some tasks finish, one raises.
    failing = spark.range(0, 1000, 1, 8).filter(
        F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.lit(True))
    )
    with pytest.raises(Exception):
        lake.overwrite(failing, "s", "t")
    assert lake.row_count("s", "t") == 5
    lake.overwrite(spark.range(7), "s", "t")
    assert lake.row_count("s", "t") == 7


def test_ingest_twice_changes_nothing(spark, scratch):
    raw_dir = data_dir("odd")
    lake = Lake(spark, scratch)
    raw = {name: read_raw(spark, raw_dir, name) for name, _, _, _ in bronze.BRONZE_TABLES}
    bronze.bronze_ingest(lake, raw)
    first = {t: _rows(lake.read("bronze", t)) for _, t, _, _ in bronze.BRONZE_TABLES}
    bronze.bronze_ingest(lake, raw)
    second = {t: _rows(lake.read("bronze", t)) for _, t, _, _ in bronze.BRONZE_TABLES}
    assert first == second


def test_audit_log_is_append_only_and_evolves(spark, scratch):
    raw_dir = data_dir("sf0.001")
    lake = Lake(spark, scratch)
    raw = {name: read_raw(spark, raw_dir, name) for name, _, _, _ in bronze.BRONZE_TABLES}
    bronze.bronze_ingest(lake, raw)
    bronze.upsert_orders(lake, read_raw(spark, raw_dir, "order_updates"))
    extracts = {label: raw[name] for name, _, _, label in bronze.BRONZE_TABLES}
    extracts["Orders"] = read_raw(spark, raw_dir, "order_updates")
    first = _rows(audit.audit_bronze(lake, extracts))
    statuses = {r[0]: r[4] for r in first}
    assert statuses["Orders"] == "WARNING (Data Duplication)"
    assert statuses["Customers"] == "SUCCESS (100% Match)"
    # A later run adds a column; earlier rows read it as NULL and are unchanged.
    lake.append(audit.read_audit_log(lake).limit(1).withColumn("note", F.lit("extra")), "bronze", "logs")
    log = audit.read_audit_log(lake)
    assert "note" in log.columns
    old = _rows(log.filter(F.col("note").isNull()).drop("note"))
    assert old == first


def test_register_keeps_existing_names(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), "bronze", "a")
    lake.register("bronze", {"reg_a": "a"}, database="furrow_test_reg")
    lake.overwrite(spark.range(4), "bronze", "b")
    lake.register("bronze", {"reg_a": "b"}, database="furrow_test_reg")
    assert spark.table("furrow_test_reg.reg_a").count() == 3


def test_reconcile_verdicts(spark):
    from furrow.operators.quality import reconcile_counts

    def n(k):
        return spark.range(k)

    out = {r["table_name"]: (r["difference"], r["status"]) for r in reconcile_counts(
        {"same": (n(3), n(3)), "loss": (n(3), n(2)), "dup": (n(2), n(3)), "empty": (n(0), n(0))}
    ).collect()}
    assert out == {
        "same": (0, "SUCCESS (100% Match)"),
        "loss": (1, "WARNING (Data Loss)"),
        "dup": (-1, "WARNING (Data Duplication)"),
        "empty": (0, "SUCCESS (100% Match)"),
    }


def test_ingest_refuses_one_table_and_loads_the_rest(spark, scratch):
    raw_dir = data_dir("sf0.001")
    lake = Lake(spark, scratch)
    raw = {name: read_raw(spark, raw_dir, name) for name, _, _, _ in bronze.BRONZE_TABLES}
    bronze.bronze_ingest(lake, raw, only=["customers"])
    before = _rows(lake.read("bronze", "customers"))
    bad = dict(raw)
    bad["customers"] = raw["customers"].unionByName(raw["customers"].limit(1))
    with pytest.raises(KeyViolation, match="customers"):
        bronze.bronze_ingest(lake, bad)
    assert _rows(lake.read("bronze", "customers")) == before
    assert lake.row_count("bronze", "orders") == raw["order_headers"].count()
    assert lake.row_count("bronze", "order_details") == raw["order_details"].count()


def test_stored_order_lines_keep_quantity_and_unique_ids(spark, scratch):
    raw = data_dir("odd")
    lines = storage.silver_order_lines(spark, raw, lake_root=os.path.join(scratch, "lake"))
    stats = lines.agg(F.count("*"), F.count_distinct("id"), F.sum("quantity")).first()
    source = read_raw(spark, raw, "order_details")
    assert stats[0] == stats[1] == source.select("OrderId", "ItemId").distinct().count()
    assert stats[2] == source.agg(F.sum("Quantity")).first()[0]


def test_incremental_refresh_keeps_untouched_rows(spark, scratch):
    from furrow.plans import gold, incremental, silver

    raw_dir = data_dir("sf0.001")
    lake = Lake(spark, scratch)
    raw = {name: read_raw(spark, raw_dir, name) for name, _, _, _ in bronze.BRONZE_TABLES}
    bronze.bronze_ingest(lake, raw)
    silver.silver_build(lake, read_raw(spark, raw_dir, "zip_codes"))
    gold.gold_build(lake)
    before = {r["customer_id"]: tuple(r) for r in lake.read("gold", "customer_kpis").collect()}
    batch = read_raw(spark, raw_dir, "order_updates")
    touched = {r[0] for r in incremental.touched_customers(lake.read("bronze", "orders"), batch).collect()}
    incremental.apply_orders_extract(lake, batch)
    after = {r["customer_id"]: tuple(r) for r in lake.read("gold", "customer_kpis").collect()}
    untouched = [c for c in before if c not in touched]
    assert untouched
    assert all(after[c] == before[c] for c in untouched)


def test_extract_keeps_silver_orders_current(spark, scratch):
    from furrow.jobs.layers_sql import silver_ctes
    from furrow.plans import gold, incremental, silver

    raw_dir = data_dir("odd")
    lake = Lake(spark, scratch)
    raw = {name: read_raw(spark, raw_dir, name) for name, _, _, _ in bronze.BRONZE_TABLES}
    bronze.bronze_ingest(lake, raw)
    silver.silver_build(lake, read_raw(spark, raw_dir, "zip_codes"))
    gold.gold_build(lake)
    incremental.apply_orders_extract(lake, read_raw(spark, raw_dir, "order_updates"))
    merged = silver_ctes(storage_sql.MERGED_ORDERS)
    assert_same(lake.read("silver", "orders"), raw_dir, merged + "SELECT * FROM silver_orders")
    assert_same(lake.read("dlq", "orders"), raw_dir, merged + "SELECT * FROM dlq_orders")


def test_registered_names_follow_later_writes(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([(1, "a")], "id int, v string"), "bronze", "t")
    (name,) = lake.register("bronze", {"t": "t"}, database="furrow_test_follow")
    lake.upsert(spark.createDataFrame([(1, "b"), (2, "c")], "id int, v string"), "bronze", "t", ["id"])
    assert sorted(spark.table(name).collect()) == [(1, "b"), (2, "c")]
    lake.append(spark.createDataFrame([(3, "d", True)], "id int, v string, more boolean"), "bronze", "t")
    assert sorted(spark.table(name).select("id", "more").collect()) == [(1, None), (2, None), (3, True)]


def test_changed_exports_are_refused(spark):
    lines = spark.createDataFrame([(1, 2, 3)], "ItemId bigint, OrderId bigint, Quantity bigint")
    assert check_export(lines, "order_details").columns == ["OrderId", "ItemId", "Quantity"]
    with pytest.raises(ExportChanged, match="Quantity.*Amount"):
        check_export(lines.withColumnRenamed("Quantity", "Amount"), "order_details")


def test_silver_build_takes_the_postal_lookup_as_csv(spark, scratch):
    raw = data_dir("sf0.001")
    read_raw(spark, raw, "zip_codes").write.option("header", True).csv(f"{scratch}/zips")
    storage.silver_build(spark, raw, f"{scratch}/lake", f"{scratch}/zips").collect()
    codes = Lake(spark, f"{scratch}/lake").read("silver", "addresses")
    expected = OrderModel.from_raw(spark, raw).silver_addresses
    assert codes.where("postal_code like '0%'").count() == expected.where("postal_code like '0%'").count() > 0


def _orders(spark, *rows):
    return spark.createDataFrame(
        [(i, m and f"{m}-05 10:00:00", v) for i, m, v in rows], "id long, createdOn string, v string"
    ).withColumn("createdOn", F.col("createdOn").cast("timestamp_ntz"))


def _files(rows):
    """Files that the rows come from, by id."""
    return dict(rows.select("id", F.input_file_name()).collect())


def test_upsert_writes_only_the_quarters_that_change(spark, scratch):
    lake = Lake(spark, scratch)
    lake.upsert_or_create(_orders(spark, (1, "2024-01", "a"), (2, "2024-04", "a"), (3, "2024-07", "a"), (4, None, "a")), "bronze", "orders", ["id"])
    (name,) = lake.register("bronze", {"o": "orders"}, database="furrow_test_quarters")
    before = _files(lake.read("bronze", "orders"))
    # Order 2 moves to the third quarter, which leaves the second without any row.
    lake.upsert(_orders(spark, (2, "2024-08", "b"), (5, "2024-12", "b")), "bronze", "orders", ["id"])
    after = _files(lake.read("bronze", "orders"))
    assert {k for k in before if before[k] == after[k]} == {1, 4}
    for rows in (lake.read("bronze", "orders"), spark.table(name)):
        assert sorted(rows.select("id", "v").collect()) == [(1, "a"), (2, "b"), (3, "a"), (4, "a"), (5, "b")]
    assert [r.id for r in lake.read("bronze", "orders", parts=["q2024-1"]).collect()] == [1]
    nobody = _orders(spark)
    lake.replace_keys(_orders(spark, *((k, None, "") for k in range(1, 6))), nobody, "bronze", "orders", ["id"])
    for rows in (lake.read("bronze", "orders"), spark.table(name)):
        assert rows.collect() == [] and rows.columns == ["id", "createdOn", "v"]


def test_stopped_upsert_leaves_all_parts(spark, scratch):
    lake = Lake(spark, scratch)
    lake.upsert_or_create(_orders(spark, (1, "2024-01", "a"), (2, "2024-02", "a")), "bronze", "orders", ["id"])
    batch = _orders(spark, (1, "2024-02", "b"), (3, "2024-03", "b"))
    fails = batch.withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        lake.upsert(fails, "bronze", "orders", ["id"])
    assert sorted(lake.read("bronze", "orders").select("id", "v").collect()) == [(1, "a"), (2, "a")]
    lake.upsert(batch, "bronze", "orders", ["id"])
    assert sorted(lake.read("bronze", "orders").select("id", "v").collect()) == [(1, "b"), (2, "a"), (3, "b")]


def test_upsert_takes_null_as_a_key(spark, scratch):
    lake = Lake(spark, scratch)
    shape = "id long, part long, v string"
    lake.overwrite(spark.createDataFrame([(1, None, "a"), (None, 2, "a"), (3, 3, "a")], shape), "t", "x")
    lake.upsert(spark.createDataFrame([(1, None, "b"), (None, None, "b")], shape), "t", "x", ["id", "part"], null_safe=True)
    assert _rows(lake.read("t", "x")) == _rows(spark.createDataFrame([(1, None, "b"), (None, None, "b"), (None, 2, "a"), (3, 3, "a")], shape))


def test_upsert_shuffles_stored_orders_once(spark, scratch, monkeypatch):
    """Made-up orders: those that stay are dealt to tasks of a bounded size by quarter, and not by id before."""
    monkeypatch.setattr(lake_module, "ROWS_PER_TASK", 100)
    lake = Lake(spark, scratch)
    created = "timestamp_ntz'2024-01-05' + make_dt_interval(cast(id % 300 as int))"
    orders = spark.range(1000).selectExpr("id", f"{created} createdOn", "'a' v")
    lake.upsert_or_create(orders, "bronze", "orders", ["id"])
    written = []
    write = Lake._write
    monkeypatch.setattr(Lake, "_write", lambda self, df, *args: written.append(df) or write(self, df, *args))
    lake.upsert(orders.where("id % 10 = 0").withColumn("v", F.lit("b")), "bronze", "orders", ["id"])
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "hashpartitioning(id" not in plan.split("InMemoryRelation")[0]
    rows = lake.read("bronze", "orders")
    assert {r.id: r.v for r in rows.collect()} == {k: "a" if k % 10 else "b" for k in range(1000)} and rows.count() == 1000
    assert max(r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()) <= 200
