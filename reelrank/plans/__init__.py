"""Jobs that run on a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Jobs that write output also accept `output_dir`, which defaults to scratch space kept for the lifetime of the
application. If a job's result can be expressed in SQL, the sibling `<area>_sql` module has a DuckDB reference query.
"""
