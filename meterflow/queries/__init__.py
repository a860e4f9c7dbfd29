"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

They run the library's jobs and reports on the input tables, using the defaults in ``dates``. A
query that modifies a table does so in a new, isolated store under ``spark.checkpoint.dir``.
Queries that can be expressed in SQL have an equivalent statement of the same name in ``sql/``.
"""
