"""Batch jobs, with one module per dataset or topic.

Every job is a function that takes ``(spark, input_dir)`` and returns a DataFrame. Jobs that also save
tables, models or reports accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference implementations of the jobs with
exact results, which the tests compare against.
"""
