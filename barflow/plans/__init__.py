"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and
returns the result DataFrame (running any writes or streams it needs first)."""
