"""furrow: a PySpark medallion pipeline for a mail-order seed merchant.

Raw nightly exports (customers, addresses, products, orders, order lines and a
postal-code lookup) are loaded into a bronze layer with keyed upserts, cleansed
and validated into silver with a dead-letter quarantine, and aggregated into
gold KPI tables. Every step is a Spark DataFrame plan; the package never pulls
table data through the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
