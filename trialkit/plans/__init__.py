"""The jobs: each is a function of DataFrames, plus a ``*_job(spark, tables_dir)`` entry point."""
