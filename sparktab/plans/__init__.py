"""Batch jobs and the queries built on them; each query takes ``(spark, data_dir)``."""
