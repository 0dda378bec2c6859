"""DataFrame -> DataFrame operators: cleansing, rules, quality checks, KPIs and
analytics built from Spark joins, aggregations and windows."""
