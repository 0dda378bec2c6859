"""Preparing a text corpus for language-model training: extraction, quality,
scoring, deduplication, decontamination and mixing. Each module holds one
operator; ``jobs`` applies them to a folder of Parquet tables."""
