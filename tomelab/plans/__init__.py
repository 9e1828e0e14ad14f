"""End-to-end jobs and per-query entry points taking (spark, tables_dir)."""
