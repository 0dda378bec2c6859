"""Structured Streaming versions of the pipeline steps.

Exports arrive as Parquet files in a landing folder. Each stream keeps its
progress and state in a checkpoint folder, so it can be stopped and started
again without losing or repeating rows; sinks are either Spark's exactly-once
file sink or ``foreachBatch`` merges that give the same result when a batch is
replayed.
"""

from furrow.streaming.feeds import AVAILABLE_NOW, latest_per_key, read_export_stream, run_to_completion
from furrow.streaming.jobs import (
    orders_with_lines,
    overdue_deliveries,
    start_address_quarantine,
    start_daily_order_counts,
    start_delivery_sla_alerts,
    start_line_consolidation,
    start_monthly_kpis,
    start_order_ingest,
    start_orders_with_lines,
    start_overdue_alerts,
)

__all__ = [
    "AVAILABLE_NOW",
    "latest_per_key",
    "orders_with_lines",
    "overdue_deliveries",
    "read_export_stream",
    "run_to_completion",
    "start_address_quarantine",
    "start_daily_order_counts",
    "start_delivery_sla_alerts",
    "start_line_consolidation",
    "start_monthly_kpis",
    "start_order_ingest",
    "start_orders_with_lines",
    "start_overdue_alerts",
]
