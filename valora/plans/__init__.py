"""Jobs and queries.  Each query function takes ``(spark, base_dir)`` where
``base_dir`` holds the input tables as ``<name>.parquet`` folders, and
returns a DataFrame.  Jobs that write (ingests, fits, reconciliation,
cashflow replacement) take a :class:`valora.store.TableStore`; their query
functions run them against a fresh store under ``spark.checkpoint.dir``."""
