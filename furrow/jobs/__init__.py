"""Runnable jobs: each takes a SparkSession and the folder of raw exports and
returns a DataFrame (reports) or writes a lake and returns what it wrote."""
