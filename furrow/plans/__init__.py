"""Pipelines: the silver/gold model over bronze-shaped frames and the stored
bronze, silver, gold and audit runs."""
