"""Named jobs over the input tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""
