"""Jobs over the archive of nightly order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.jobs.storage import open_lake
from furrow.plans import history
from furrow.plans.model import OrderModel
from furrow.session import cut_lineage
from furrow.sources.raw import read_export


def order_status_history(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every version of each order with its period of validity.

    Loads the exports as they reached the archive: first those that came in order of
    their time, then the newest, then those archived late.
    """
    lake = open_lake(spark, lake_root)
    exports = read_export(spark, raw_dir, "order_exports")
    arrival = exports.groupBy("exportedOn").agg(F.min("exportRow").alias("first_row"))
    earlier = Window.orderBy("first_row").rowsBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.col("exportedOn") < F.max("exportedOn").over(earlier), F.lit(False))
    newest = F.col("exportedOn") == F.max("exportedOn").over(Window.partitionBy())
    turn = F.when(late, 3).when(newest, 2).otherwise(1)
    turns = cut_lineage(arrival.select("exportedOn", turn.alias("turn")))
    for (number,) in turns.select("turn").distinct().orderBy("turn").collect():
        history.add_exports(lake, exports.join(turns.filter(F.col("turn") == number), "exportedOn", "left_semi"))
    return lake.read("silver", "order_history")


def order_backlog_by_night(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders awaiting dispatch, in transit and delivered as known after each nightly export."""
    exports = read_export(spark, raw_dir, "order_exports")
    return history.backlog(history.order_versions(history.states_by_export(exports)), exports)


def orders_as_known_at_dispatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parcels with the address known when they left and the one known now, to find those corrected too late."""
    exports = read_export(spark, raw_dir, "order_exports")
    return history.known_at_dispatch(cut_lineage(history.order_versions(history.states_by_export(exports))))


def month_close_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far orders and revenue of each month have moved since it closed."""
    exports = read_export(spark, raw_dir, "order_exports")
    versions = history.order_versions(history.states_by_export(exports))
    return history.month_close(versions, exports, OrderModel.from_raw(spark, raw_dir).order_revenue)
