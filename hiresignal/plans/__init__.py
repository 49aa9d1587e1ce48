"""Silver loads, the warehouse build and the reports over them.

Each load has three layers: a pure ``build_*`` function from input
DataFrames to the silver DataFrame, a ``*_load(spark, data_dir)`` query that
scans the raw tables and returns it, and a ``run_*`` job that writes or
upserts the result into a versioned table under a warehouse folder.
"""
