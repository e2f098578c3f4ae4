"""Jobs and queries, organized by pipeline stage.

Each subpackage has a `queries` module whose functions take `(spark, data_dir)` and return a DataFrame.
Those that write tables or reports also take `out_dir`. The other modules expose the same logic as
DataFrame functions, so it can be reused with any data source.
"""
