"""Entry points for running each job and report on a folder of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. It reads the inputs, writes any output to a new
scratch folder, and uses the fixed run times in ``scenario``, so its result is reproducible. To use a persistent
warehouse with custom run times, call ``lakestar.plans`` or the CLI instead.
"""
