"""End-to-end jobs over a folder of Parquet line tables.

Each query function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; each ``run_*`` job also writes the report or tables it produces.
"""
