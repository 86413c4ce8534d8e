"""End-to-end jobs over a folder of survey tables.

Each job is a function ``job(spark, tables_dir, ...) -> DataFrame``. Where a job's result can be
stated in plain SQL, the SQL sits beside it as a module constant ending in ``_SQL``; it is written
for DuckDB over the same tables (registered as views under their names) and serves as an
independent check of the Spark plan.
"""
